"""Read a roster from any supported storage format."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.roster_files import RosterFiles, get_valid_records
from touchline.sources.store import StoredTable


def read_players(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed roster from a ``.parquet`` table, a load job's output folder, or CSV files.

    CSV files are re-parsed on every scan, so run the load job first if they are large.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    stored_table = StoredTable(spark, f"{path}/players")
    if stored_table.exists():
        return stored_table.read()
    files = RosterFiles.read(spark, path)
    return get_valid_records(files.records(files.roster_types())).select("record.*")

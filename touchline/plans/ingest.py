"""Queries that read, validate and load the source files and the roster update feed."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.ingest import RosterStore, load_roster_files
from touchline.operators.roster import pack_style_ratings
from touchline.schema import PLAYER_TYPES
from touchline.sources.csv_export import read_csv, write_csv
from touchline.sources.folders import new_run_path
from touchline.sources.roster_files import RosterFiles
from touchline.sources.tables import read_table, table_path


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line of the roster files with all columns as strings."""
    return _read_roster_files(spark, data_dir).as_text()


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line of the roster files using the inferred schema."""
    return _read_roster_files(spark, data_dir).as_inferred()


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full roster to CSV and read it back."""
    players = read_table(spark, data_dir, "players")
    path = new_run_path(spark, "roster-csv")
    write_csv(players, path)
    return read_csv(spark, path, players.schema)


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of the roster files."""
    return _read_roster_files(spark, data_dir).infer_types()


def validate_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each roster file that a load would drop, truncate or partially null."""
    return _read_roster_files(spark, data_dir).validate()


def load_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster files into a typed table and return its distinct roster records."""
    source_path = table_path(data_dir, "player_files")
    loaded_df = load_roster_files(
        spark, source_path, new_run_path(spark, "loaded-files")
    )
    return pack_style_ratings(loaded_df.select(*PLAYER_TYPES)).distinct()


def merge_roster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the roster, upsert the update feed and return each row with its merge action."""
    store = RosterStore(spark, new_run_path(spark, "roster"))
    store.initialise(read_table(spark, data_dir, "players"))
    store.merge(read_table(spark, data_dir, "player_updates"))
    return store.roster.read_packed()


def _read_roster_files(spark: SparkSession, data_dir: str) -> RosterFiles:
    return RosterFiles(read_table(spark, data_dir, "player_files"))

"""Ingest roster CSV files as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import MODEL_TYPES, to_ddl
from touchline.sources.roster_files import (
    QUARANTINE_SCHEMA,
    RosterFiles,
    with_file_metadata,
    get_quarantined_lines,
    get_valid_records,
)
from touchline.sources.store import StoredTable
from touchline.streaming.base import StreamJob, cached

ROW_SCHEMA = to_ddl({"file_name": "string", **MODEL_TYPES})


def watch_folder(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files under ``inbox``, recursively. Files must be complete on arrival."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_file_metadata(reader.text(inbox))


class FileIngest(StreamJob):
    """Parse lines into typed model columns and append them with the source path as ``file_name``.

    Lines without a valid player ID or edition are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/rows", ROW_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(RosterFiles.from_splits(batch_df).records(MODEL_TYPES)) as records:
            self.table.append(
                get_valid_records(records).select("file_name", "record.*"), batch_id
            )
            self.quarantine.append(get_quarantined_lines(records), batch_id)

"""Batch and streaming readers for a data directory's Parquet tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import TABLE_TYPES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schema.TABLE_TYPES``."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))

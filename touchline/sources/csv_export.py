"""CSV exports that round-trip whitespace, quotes, line breaks, empty strings and NaN."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.functions.parsing import parse_sql
from touchline.schema import PLAYER_TYPES, quoted
from touchline.sources.folders import require_path_absent

EXPORT_TYPES = {**PLAYER_TYPES, "prediction": "double"}

# RFC 4180 quoting, with no whitespace trimming on read or write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV files with headers to a new folder. Raise ``FileExistsError`` if it exists.

    With ``single_file``, rows are computed in parallel and then written by a single task. This is
    intended for exports that are opened manually.
    """
    require_path_absent(df.sparkSession, path)
    (df.repartition(1) if single_file else df).write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output with its original ``schema``, or as strings if none is given."""
    # Use a null marker that matches no field, so only unquoted empty fields are read as null.
    options = {**CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.options(**options).csv(path, schema)


def read_export(
    spark: SparkSession, path: str, types: Mapping[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Read exported profiles, casting known columns by name. Empty strings become null."""
    raw_df = read_csv(spark, path)
    return raw_df.selectExpr(
        *(_cast_column_sql(name, types.get(name, "string")) for name in raw_df.columns)
    )


def _cast_column_sql(name: str, dtype: str) -> str:
    column = quoted(name)
    # NaN and infinity are valid values in exports, unlike in raw roster files.
    cast_expr = (
        f"try_cast({column} AS double)"
        if dtype == "double"
        else parse_sql(column, dtype)
    )
    return f"{cast_expr} AS {column}"

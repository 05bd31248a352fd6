"""Parse raw roster CSV files using each file's own header.

Spark's CSV reader maps the columns of all files by position and takes their names from one
header, which silently misaligns files with different schemas. This module reads files as text
lines, which can be partitioned freely across tasks, and joins each line to its file's header.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import (
    ANY_DOUBLE,
    infer_narrowest_type,
    parse_sql,
    split_sql,
    unquote_sql,
)
from touchline.operators.sizes import measured
from touchline.operators.skew import lookup_join, ensure_parallelism
from touchline.schema import EDITION_KEY, PLAYER_TYPES, quoted

QUARANTINE_SCHEMA = "file_name string, line string, reason string"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


class RosterFiles:
    """Parser for CSV files given as ``file_name, line_no, line`` rows. Records cannot span lines.

    The first line of each file is its header. Empty lines and repeated headers are skipped,
    empty and missing fields become null, and extra fields are ignored.
    """

    def __init__(self, lines: DataFrame, order: str = "line_no"):
        """Extract each file's header, using the ``order`` column to find its first line."""
        # If a header has duplicate column names, keep only the first occurrence.
        dedup_names_sql = "transform(names, (name, i) -> IF(array_position(names, name) = i + 1, name, NULL))"
        self.lines = ensure_parallelism(lines.select("file_name", "line"))
        self.headers = measured(
            lines.groupBy("file_name")
            .agg(F.min_by("line", order).alias("header"))
            .withColumn("names", F.expr(unquote_sql(split_sql("header"))))
            .withColumn("names", F.expr(dedup_names_sql))
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a CSV file, folder or glob, or a ``.parquet`` table of archived lines."""
        if path.rstrip("/").endswith(".parquet"):
            return cls(spark.read.parquet(path))
        return cls.from_splits(
            with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
        )

    @classmethod
    def from_splits(cls, lines: DataFrame) -> Self:
        """Build from ``with_file_metadata`` output, which must still be in read order."""
        sort_key = F.struct("split_start", F.monotonically_increasing_id())
        return cls(lines.withColumn("place", sort_key), order="place")

    def column_names(self) -> list[str]:
        """List the columns of files with data: roster columns in table order, then extras."""
        files_with_data = self._data_lines(self.headers).select("file_name").distinct()
        header_names = _collect_column_names(
            self.headers.join(files_with_data, "file_name", "left_semi")
        )
        return [name for name in PLAYER_TYPES if name in header_names] + sorted(
            header_names - set(PLAYER_TYPES)
        )

    def roster_types(self) -> dict[str, str]:
        """Return the roster's column types, followed by any extra columns typed as strings.

        Files whose header lacks a key column yield no valid records, so their columns are ignored.
        """
        valid_headers = self.headers.filter(
            F.size(F.array_except(F.lit(list(EDITION_KEY)), "names")) == 0
        )
        extra_columns = sorted(_collect_column_names(valid_headers) - set(PLAYER_TYPES))
        return PLAYER_TYPES | dict.fromkeys(extra_columns, "string")

    def records(self, types: Mapping[str, str]) -> DataFrame:
        """Return ``file_name``, ``line`` and a ``record`` struct with the fields in ``types``.

        Values that cannot be parsed as their type become null.
        """
        groups = _group_names_by_type(types)
        lines = self._split_lines(
            groups, {f"{dtype}s": _parse_fields_sql(dtype) for dtype in groups}
        )
        return lines.selectExpr(
            "file_name", "line", f"{_record_struct_sql(types)} AS record"
        )

    def rows_with_text(self, types: Mapping[str, str], edition: int) -> DataFrame:
        """Return the columns in ``types``, plus the full raw ``record`` for rows in ``edition``."""
        groups, raw_types = _group_names_by_type(types), dict.fromkeys(
            self.roster_types(), "text"
        )
        version_sql = f"{_parse_fields_sql('int', group='version')}[0]"
        column_exprs = {f"{dtype}s": _parse_fields_sql(dtype) for dtype in groups}
        column_exprs["texts"] = (
            f"IF({version_sql} = {edition:d}, {_extract_fields_sql('text')}, NULL)"
        )
        groups |= {"version": ["fifa_version"], "text": list(raw_types)}
        return (
            self._split_lines(groups, column_exprs)
            .withColumn("typed", F.expr(_record_struct_sql(types)))
            .selectExpr(
                "typed.*",
                f"IF(texts IS NULL, NULL, {_record_struct_sql(raw_types)}) AS record",
            )
        )

    def as_text(self) -> DataFrame:
        """Return one row per data line, with the columns of all files as strings."""
        return self.records(dict.fromkeys(self.column_names(), "string")).select(
            "record.*"
        )

    def as_inferred(self) -> DataFrame:
        """Return one row per data line, with columns cast to the types from ``infer_types``."""
        inferred_df = (
            self.infer_types()
            .filter("value_count > 0")
            .select("column_name", "inferred_type")
        )
        inferred_types = dict(
            inferred_df.replace("double", ANY_DOUBLE, ["inferred_type"]).collect()
        )
        types = {
            name: inferred_types.get(name, "string") for name in self.column_names()
        }
        return self.records(types).select("record.*")

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits each column's values across all files."""
        explode_fields_sql = (
            f"inline(arrays_zip(names, {unquote_sql(split_sql('line'))}))"
        )
        fields = self._data_lines(self.headers).selectExpr(
            f"{explode_fields_sql} AS (column_name, value)"
        )
        common_type = F.expr("""CASE
                WHEN bool_and(kind = 'int') THEN 'int'
                WHEN bool_and(kind IN ('int', 'bigint')) THEN 'bigint'
                WHEN bool_and(kind IN ('int', 'bigint', 'double')) THEN 'double'
                WHEN bool_and(kind = 'date') THEN 'date'
            END""")
        column_stats = (
            fields.dropna()
            .select("column_name", infer_narrowest_type("value").alias("kind"))
            .groupBy("column_name")
            .agg(common_type.alias("inferred_type"), F.count("*").alias("value_count"))
        )
        file_counts = (
            _explode_column_names(self.headers)
            .groupBy("column_name")
            .agg(F.count("*").alias("file_count"))
        )
        return (
            file_counts.join(column_stats, "column_name", "left")
            .fillna({"inferred_type": "string", "value_count": 0})
            .select("column_name", "inferred_type", "file_count", "value_count")
        )

    def validate(self) -> DataFrame:
        """Count the data quality issues in each file that a load would silently ignore.

        Ragged lines have too few or too many fields, bad-key lines lack a valid player ID or
        edition, malformed lines have a number or date that parses to null, and repeated lines
        duplicate an earlier line.
        """
        type_groups = _group_names_by_type(
            {n: dtype for n, dtype in PLAYER_TYPES.items() if dtype != "string"}
        )
        key_groups = {name: [name] for name in EDITION_KEY}
        null_key_checks = (
            f"{_parse_fields_sql(PLAYER_TYPES[name], group=name)}[0] IS NULL"
            for name in key_groups
        )
        parse_failure_sql = {
            k: f"text IS NOT NULL AND {parse_sql('text', k)} IS NULL"
            for k in type_groups
        }
        malformed_checks = (
            f"exists({_extract_fields_sql(dtype)}, text -> {sql})"
            for dtype, sql in parse_failure_sql.items()
        )
        checks = {
            "ragged_lines": "size(fields) != width",
            "bad_key_lines": " OR ".join(null_key_checks),
            "malformed_lines": " OR ".join(malformed_checks),
        }
        # Detect duplicates by hash, which is much cheaper to shuffle than the full line.
        counts = (
            self._split_lines(type_groups | key_groups, checks)
            .groupBy("file_name", F.unhex(F.sha2("line", 256)), *checks)
            .agg(F.count("*").alias("copies"))
            .groupBy("file_name")
            .agg(
                F.sum("copies").alias("data_lines"),
                *(
                    F.expr(f"sum(IF({check}, copies, 0)) AS {check}")
                    for check in checks
                ),
                F.expr("sum(copies - 1) AS repeated_lines"),
            )
        )
        missing_count = F.size(F.array_except(F.lit(list(PLAYER_TYPES)), "names"))
        return (
            self.headers.join(counts, "file_name", "left")
            .select(*counts.columns, missing_count.alias("missing_columns"))
            .fillna(0)
        )

    def _data_lines(self, headers: DataFrame) -> DataFrame:
        return lookup_join(self.lines, headers, ["file_name"]).filter(
            "line NOT IN ('', header)"
        )

    def _split_lines(
        self, groups: Mapping[str, list[str]], column_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Split each data line once and evaluate the SQL ``column_exprs`` over its ``fields``.

        Expressions may also reference the header's ``width`` and, for each group of column names,
        the ``<group>_slots`` array of their indices in the file. Using a few arrays keeps the query
        plan small regardless of the number of columns.
        """
        field_indices = {
            f"{group}_slots": F.transform(
                F.lit(names), lambda n: F.array_position("names", n) - 1
            )
            for group, names in groups.items()
        }
        index_columns = {
            name: indices.cast("array<int>") for name, indices in field_indices.items()
        }
        lines = self._data_lines(
            self.headers.withColumns({**index_columns, "width": F.size("names")})
        )
        projection = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
        # The one-element array binds the split to a variable, so no reference or filter reruns it.
        inline_sql = f"inline(transform(array({split_sql('line')}), fields -> struct({projection})))"
        return lines.selectExpr("file_name", "line", inline_sql)


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the ``records`` with a non-null player ID and edition."""
    return records.filter(
        " AND ".join(f"record.{name} IS NOT NULL" for name in EDITION_KEY)
    )


def get_quarantined_lines(records: DataFrame) -> DataFrame:
    """Return ``file_name, line, reason`` for the ``records`` with a null player ID or edition."""
    errors = (
        F.when(F.isnull(f"record.{name}"), f"no usable {name}") for name in EDITION_KEY
    )
    reason = F.concat_ws("; ", *errors).alias("reason")
    return records.select("file_name", "line", reason).filter("reason != ''")


def _explode_column_names(headers: DataFrame) -> DataFrame:
    return headers.select(F.explode("names").alias("column_name")).dropna()


def _collect_column_names(headers: DataFrame) -> set[str]:
    """Collect distinct column names to the driver. This is bounded by the output column count."""
    return {
        row.column_name for row in _explode_column_names(headers).distinct().collect()
    }


def _record_struct_sql(types: Mapping[str, str]) -> str:
    """Build SQL for a struct of the given fields, reading each from its ``<type>s`` array."""
    groups = _group_names_by_type(types)
    values = (f"{dtype}s[{groups[dtype].index(name)}]" for name, dtype in types.items())
    fields = (
        f"{v} AS {quoted(n)}"
        for v, n in zip(values, _disambiguate_names(types), strict=True)
    )
    return f"struct({', '.join(fields)})"


def _extract_fields_sql(group: str) -> str:
    return unquote_sql(f"transform({group}_slots, slot -> get(fields, slot))")


def _parse_fields_sql(dtype: str, group: str | None = None) -> str:
    fields_sql = _extract_fields_sql(group or dtype)
    return (
        fields_sql
        if dtype == "string"
        else f"transform({fields_sql}, text -> {parse_sql('text', dtype)})"
    )


def _group_names_by_type(types: Mapping[str, str]) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for name, dtype in types.items():
        groups[dtype].append(name)
    return groups


def _disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to later names that differ only in case, since Spark ignores case."""
    seen = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())

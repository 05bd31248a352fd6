"""Table size statistics used to choose between broadcast and shuffle joins."""

from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from touchline.schema import quoted
from touchline.session import get_broadcast_row_limit
from touchline.sources.folders import checkpointed_with

MAX_BROADCAST_BYTES = 64 << 20
# The size of a fixed-width value, and the overhead of a variable-width one.
SLOT_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class TableSize(NamedTuple):
    """A table's row count and the in-memory size of its values in bytes."""

    rows: int
    bytes: int


# Checkpoints are immutable, so a cached size is valid for the lifetime of its DataFrame.
_size_cache: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def measured(table: DataFrame) -> DataFrame:
    """Checkpoint a table and cache its size in the same pass, avoiding a rescan during planning."""
    if table not in _size_cache:
        table, totals = checkpointed_with(table, *_size_aggregates(_row_bytes(table)))
        _size_cache[table] = TableSize(*totals)
    return table


def get_cached_size(table: DataFrame | None) -> TableSize | None:
    """Return the cached size of a table returned by ``measured``, or None for any other table."""
    return None if table is None else _size_cache.get(table)


def fits_broadcast(table: DataFrame, part_of: DataFrame | None = None) -> bool:
    """Check whether a table is within the broadcast row and byte limits.

    The scan is skipped if its cached size, or that of its superset ``part_of``, is conclusive.
    """
    max_rows = get_broadcast_row_limit(table.sparkSession)

    def is_within_limits(size: TableSize) -> bool:
        return size.rows <= max_rows and size.bytes <= MAX_BROADCAST_BYTES

    if (superset_size := get_cached_size(part_of)) and is_within_limits(superset_size):
        return True
    if table_size := get_cached_size(table):
        return is_within_limits(table_size)
    row_sizes = table.select(_row_bytes(table).alias("bytes")).limit(max_rows + 1)
    return is_within_limits(
        TableSize(*row_sizes.agg(*_size_aggregates(F.col("bytes"))).first())
    )


def _size_aggregates(row_bytes: Column) -> tuple[Column, Column]:
    return F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))


def _row_bytes(table: DataFrame) -> Column:
    return _bytes(
        [(F.col(quoted(field.name)), field.dataType) for field in table.schema]
    )


def _bytes(values: list[tuple[Column, DataType]]) -> Column:
    variable_width = (
        (value, dtype)
        for value, dtype in values
        if isinstance(dtype, VARIABLE_WIDTH_TYPES)
    )
    content_sizes = (
        F.coalesce(_content_bytes(*typed_value), F.lit(0))
        for typed_value in variable_width
    )
    return sum(content_sizes, F.lit(SLOT_BYTES * len(values)).cast("long"))


def _content_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StructType():
            return _bytes([(value[field.name], field.dataType) for field in dtype])
        case MapType():
            keys_type = ArrayType(dtype.keyType)
            values_type = ArrayType(dtype.valueType)
            return _bytes(
                [(F.map_keys(value), keys_type), (F.map_values(value), values_type)]
            )
        case ArrayType(elementType=element_type) if isinstance(
            element_type, VARIABLE_WIDTH_TYPES
        ):
            zero = F.lit(0).cast("long")
            return F.aggregate(
                value, zero, lambda acc, x: acc + _bytes([(x, element_type)])
            )
        case ArrayType():
            return SLOT_BYTES * F.array_size(value).cast("long")
        case _:
            return F.octet_length(value)

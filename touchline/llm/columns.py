"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's regular expressions treat only the space and U+0009 to U+000D as whitespace.
WORD_PATTERN = r"\S+"


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive scan of an array of non-negative numbers (a cumulative sum by default).

    Each pass doubles the range that an element covers, so the cost is O(n log n), compared with
    O(n^2) for appending to an accumulator.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0))),
        )

    def scan(numbers: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1)
        return F.aggregate(levels, numbers, scan_step)

    return let(values, scan)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def constant_array(values: Iterable[str | int], element_type: str) -> Column:
    """Build a large array of numbers or comma-free strings from a single Spark literal."""
    elements = F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "")
    return elements.cast(f"array<{element_type}>")

"""Running totals and lag/lead values over ordered groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.skew import hot_keys
from touchline.sources.folders import checkpoint_to_shared_folder


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Small groups use a regular window. If any group is large, the rows are range-partitioned into
    slices, the window is evaluated per slice, and the results are combined with the values carried
    over from the group's other slices.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        census: DataFrame | None = None,
    ) -> Self:
        """Group ``df``, slicing if skewed. ``census`` is an optional cheaper source of sizes."""
        if keys and hot_keys(df if census is None else census, keys) is None:
            return cls(df, keys, order_by, sliced=False)
        return cls.in_slices(df, keys, order_by)

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition ``df`` without checking for skew, for groups known to be large."""
        helper_columns = {
            "_slice": F.spark_partition_id(),
            "_group": F.struct(*keys or [F.lit(0)]),
        }
        # Range bounds are sampled, so checkpoint to keep them stable across later reads.
        frame = checkpoint_to_shared_folder(
            df.repartitionByRange(*keys, *order_by).withColumns(helper_columns)
        )
        return cls(frame, keys, order_by, sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, excluding internal helper columns."""
        return self.frame.drop("_slice", "_group")

    def with_running_totals(self, **amounts: Column) -> Self:
        """Add a cumulative sum column for each named amount. Amounts must be non-null."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        frame = self.frame.withColumns(totals)
        if self.sliced:
            prior_slices = self._slice_window().rowsBetween(
                Window.unboundedPreceding, -1
            )
            summary = F.struct(
                *(F.sum(amount).alias(name) for name, amount in amounts.items())
            )
            carry = F.struct(
                *(F.sum(f"_summary.{n}").over(prior_slices).alias(n) for n in amounts)
            )
            frame = self._with_carry(frame, summary, carry).withColumns(
                {
                    name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0))
                    for name in amounts
                }
            )
        return replace(self, frame=frame.drop("_carry"))

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the cumulative maximum of ``value``, ignoring nulls."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        frame = self.frame.withColumn(name, F.max(value).over(running_window))
        if self.sliced:
            prior_slices = self._slice_window().rowsBetween(
                Window.unboundedPreceding, -1
            )
            frame = self._with_carry(
                frame, F.max(value), F.max("_summary").over(prior_slices)
            )
            frame = frame.withColumn(name, F.greatest(name, "_carry"))
        return replace(self, frame=frame.drop("_carry"))

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous``, a struct of the preceding row's ``columns``; null for the first row."""
        return self._with_adjacent("previous", F.struct(*columns), F.lag, F.max_by)

    def with_next(self, *columns: str) -> Self:
        """Add ``next``, a struct of the following row's ``columns``; null for the last row."""
        return self._with_adjacent("next", F.struct(*columns), F.lead, F.min_by)

    def _with_adjacent(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> Self:
        frame = self.frame.withColumn(name, offset_fn(value).over(self._window()))
        if self.sliced:
            boundary_value = boundary_fn(value, F.struct(*self.order))
            carry = offset_fn("_summary").over(self._slice_window())
            frame = self._with_carry(frame, boundary_value, carry)
            frame = frame.withColumn(name, F.coalesce(name, "_carry"))
        return replace(self, frame=frame.drop("_carry"))

    def _window(self) -> WindowSpec:
        keys = [*self.keys, "_slice"] if self.sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy("_group").orderBy("_slice")

    def _with_carry(
        self, frame: DataFrame, summary: Column, carry: Column
    ) -> DataFrame:
        slice_count = F.count("*").over(Window.partitionBy("_group"))
        carry_df = (
            self.frame.groupBy("_group", "_slice")
            .agg(summary.alias("_summary"))
            .withColumns({"_carry": carry, "_slices": slice_count})
            .filter("_slices > 1")
            .select("_group", "_slice", "_carry")
        )
        # Safe to broadcast: at most two rows per slice, as only its first and last group can span slices.
        return frame.join(F.broadcast(carry_df), ["_group", "_slice"], "left")

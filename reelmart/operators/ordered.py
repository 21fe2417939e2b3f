"""Row numbers, lags and running counts that do not require a whole group in one task.

A window partitioned by account sends all of that account's rows to one task, and an unpartitioned
window does so for the whole table. These operators range-partition the rows into even slices
instead. Each slice is processed independently, then adjusted by an aggregate of preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.operators.scratch import materialize

_SLICE = "_slice"
_CARRY = "_carry"


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    series: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must not have ties.

    If ``series`` names a low-cardinality column of fixed labels, each label is numbered separately.
    The result is materialized, so it is cheap to read more than once.
    """
    label, order_by = (
        (F.col(series), [series, *order_by]) if series else (F.lit(""), order_by)
    )
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        ),
        "numbered",
    )
    # Ids are already consecutive within a slice, so one summary row per slice gives its offset.
    slice_stats = sorted(
        indexed_df.groupBy(label, _SLICE).agg(F.min(output_col), F.count("*")).collect()
    )
    offset = F.lit(0)
    for label_value, slices in groupby(slice_stats, key=itemgetter(0)):
        offsets, next_number = {}, start
        for _, index, first_id, count in slices:
            offsets[index] = next_number - first_id
            next_number += count
        offsets_sql = ", ".join(
            f"{offsets.get(index, 0)}L" for index in range(max(offsets) + 1)
        )
        offset = F.when(
            label == label_value, F.expr(f"array({offsets_sql})[{_SLICE}]")
        ).otherwise(offset)
    return indexed_df.withColumn(output_col, F.col(output_col) + offset).drop(_SLICE)


@dataclass(frozen=True)
class OrderedGroups:
    """Per-group window functions that scale to groups of any size.

    Create with ``OrderedGroups.of``, chain the ``with_`` methods and read the result from ``rows``.
    """

    sliced: DataFrame
    group: str
    order: Sequence[str]
    split_groups: list

    @classmethod
    def of(cls, df: DataFrame, group_col: str, order_by: Sequence[str]) -> Self:
        """Range-partition by the non-null ``group_col`` and ascending, tie-free ``order_by``."""
        # Range bounds come from a sample, so materialize the slices to keep them stable.
        sliced_df = materialize(
            df.repartitionByRange(group_col, *order_by).withColumn(
                _SLICE, F.spark_partition_id()
            ),
            "sliced",
        )
        # Only a slice's last group can continue into the next, so at most one per slice is split.
        bounds = sorted(
            sliced_df.groupBy(_SLICE).agg(F.min(group_col), F.max(group_col)).collect()
        )
        split_groups = {
            last for (_, _, last), (_, first, _) in pairwise(bounds) if last == first
        }
        return cls(sliced_df, group_col, order_by, sorted(split_groups))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def with_previous(self, output_col: str, *columns: str) -> Self:
        """Add a struct of the previous row's ``columns``, or null for a group's first row."""
        value = F.struct(*columns)
        carry_df = self._with_carry(F.max_by(value, F.struct(*self.order)), F.last)
        return self._add(
            carry_df, output_col, F.coalesce(F.lag(value).over(self._window), _CARRY)
        )

    def with_running_count(self, output_col: str, condition: Column) -> Self:
        """Add a per-group running count of rows matching ``condition``, current row included."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry_df = self._with_carry(F.count_if(condition), F.sum)
        return self._add(
            carry_df,
            output_col,
            F.count_if(condition).over(running_window) + F.zeroifnull(_CARRY),
        )

    def with_row_number(self, output_col: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_count(output_col, F.lit(True))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(self.group, _SLICE).orderBy(*self.order)

    def _with_carry(
        self, slice_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add a carry column that combines ``slice_agg`` over the group's preceding slices."""
        if not self.split_groups:
            return self.sliced.withColumn(_CARRY, F.lit(None))
        slice_window = Window.partitionBy(self.group).orderBy(_SLICE)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_carries_df = (
            self.sliced.filter(F.col(self.group).isin(self.split_groups))
            .groupBy(self.group, _SLICE)
            .agg(slice_agg.alias(_CARRY))
            .withColumn(_CARRY, combine(_CARRY).over(preceding_window))
        )
        # Safe to broadcast: at most two rows per slice, for its first and last groups.
        return self.sliced.join(
            F.broadcast(slice_carries_df), [self.group, _SLICE], "left"
        )

    def _add(self, carry_df: DataFrame, output_col: str, value: Column) -> Self:
        return replace(
            self, sliced=carry_df.select(*self.sliced.columns, value.alias(output_col))
        )

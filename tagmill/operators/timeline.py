"""Skew-resistant window functions for keys with too many rows for one task.

A standard window sorts all rows of a key in one task. Here a key's rows are partitioned into
blocks, for example by arrival minute. Each block is processed independently, and one or two of its
boundary rows are shuffled with those of the other blocks to propagate values between them. Blocks
can be subdivided in the same way. The results match those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    desc,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from tagmill.functions.arrays import add_present

# One task sorts this many rows in well under a second.
MAX_GROUP_ROWS = 50_000


class RunningAggregate(NamedTuple):
    """An aggregate over all preceding or all following rows of a key; null if there are none."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Aggregate over a window. A descending sort covers following rows in linear time."""
        ordered = window.orderBy(*map(self.direction, order))
        return self.aggregate(self.value).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum preceding `value`, which is the nearest for a struct led by the sort key."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum following `value`, which is the nearest for a struct led by the sort key."""
    return RunningAggregate(value, F.min, least, desc)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum of all preceding values."""
    return RunningAggregate(value, F.sum, add_present, asc)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum of all following values."""
    return RunningAggregate(value, F.sum, add_present, desc)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` and totally ordered by `order`.

    `blocks` are listed from coarse to fine. They must be non-null and non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[Column]

    def fitted_to(self, rows: DataFrame) -> Timeline:
        """Return a timeline with the fewest block levels needed to keep groups of `rows` small.

        Each level adds shuffles, but this check runs a count, so use it on rows that are cheap to scan.
        """
        for depth in range(len(self.blocks)):
            group_sizes = rows.groupBy(*self.keys, *self.blocks[:depth]).count()
            if group_sizes.filter(col("count") > MAX_GROUP_ROWS).isEmpty():
                return replace(self, blocks=self.blocks[:depth])
        return self

    def _block_columns(self) -> dict[str, Column]:
        return {f"_block{depth}": block for depth, block in enumerate(self.blocks)}

    def _meeting(self, depth: int, is_boundary: Column) -> WindowSpec:
        """Partition boundary rows by the first `depth` block levels, and other rows by all levels."""
        blocks = list(self._block_columns())
        finer_blocks = [when(~is_boundary, col(block)) for block in blocks[depth:]]
        return Window.partitionBy(*self.keys, *blocks[:depth], *finer_blocks)

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` of the key's previous row as `name`; null for its first row."""
        is_first = col("_opens")
        is_last = col("_closes")
        helper_cols = {
            **self._block_columns(),
            "_opens": lit(True),
            "_closes": lit(True),
        }
        rows = rows.withColumns({**helper_cols, name: lit(None)})
        for depth in reversed(range(len(self.blocks) + 1)):
            window = self._meeting(depth, is_first | is_last).orderBy(*self.order)
            rows = rows.withColumns(
                {
                    name: when(is_first, lag(value).over(window)).otherwise(col(name)),
                    "_opens": is_first & lag(is_first).over(window).isNull(),
                    "_closes": is_last & lead(is_last).over(window).isNull(),
                }
            )
        return rows.drop(*helper_cols)

    def _scan(
        self,
        rows: DataFrame,
        depth: int,
        is_active: Column,
        keep: Column,
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Add running aggregates over the active rows, for those that match `keep`."""
        window = self._meeting(depth, is_active)
        local_cols = {name: agg.over(window, self.order) for name, agg in aggs.items()}
        if depth == 0:
            return rows.withColumns(local_cols)

        # A block's first row passes its total to the parent level and receives that of the other blocks.
        boundary_col = f"_envoy{depth}"
        keep_col = f"_awaited{depth}"
        ordered = window.orderBy(*self.order)
        block_window = ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_cols[boundary_col] = is_active & (row_number().over(ordered) == 1)
        local_cols[keep_col] = bool_or(keep).over(block_window)
        is_boundary = col(boundary_col)
        carry_aggs = {}
        combined_cols = {}
        for name, agg in aggs.items():
            carry_col = f"_carry{depth}_{name}"
            local_cols[carry_col] = agg.aggregate(agg.value).over(block_window)
            carry_aggs[carry_col] = agg._replace(value=col(carry_col))
            carry_in = first(when(is_boundary, col(carry_col)), ignorenulls=True).over(
                window
            )
            combined_cols[name] = agg.combine(col(name), carry_in)
        rows = rows.withColumns(local_cols).filter(is_boundary | keep)
        rows = self._scan(rows, depth - 1, is_boundary, col(keep_col), carry_aggs)
        return rows.withColumns(combined_cols).drop(boundary_col, keep_col, *carry_aggs)

    def with_running(
        self, rows: DataFrame, keep: Column | None = None, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates.

        With `keep`, all rows contribute to the aggregates but only matching rows are returned. The
        others are filtered out as early as possible. This supports an as-of join of two row types.
        """
        blocks = self._block_columns()
        always_true = lit(True)
        keep = always_true if keep is None else keep
        scanned = self._scan(
            rows.withColumns(blocks), len(blocks), always_true, keep, columns
        )
        return scanned.filter(keep).drop(*blocks)


def lower_median(
    rows: DataFrame, keys: Sequence[str], value: str, block_width: int
) -> DataFrame:
    """Compute the exact median of integer column `value` per key; the lower one for an even count.

    Rows are pre-aggregated by value, and a task sorts at most `block_width` distinct values of a key.
    """
    counts = rows.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    timeline = Timeline(keys, [value], [floor(col(value) / block_width)])
    count = col("count")
    running_counts = timeline.with_running(
        counts, below=sum_before(count), above=sum_after(count)
    )
    return (
        running_counts.fillna(0, ["below", "above"])
        .filter("below < count + above AND below + count >= above")
        .select(*keys, value)
    )

"""Skew-tolerant window functions that stay parallel when one key has a large share of the rows.

A standard window sends all rows of a key to one task. A timeline does that only for non-hot keys. A hot key is
split into slices, and each slice evaluates the window independently, seeded with a one-row partial aggregate of
the preceding slices. The results match those of a standard window::

    Timeline.of(sales, ["pay_hour"], ARRIVAL_ORDER).scan(revenue=running_sum("total_price")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.operators.slicing import (
    SLICE_COLUMN,
    find_slice_boundaries,
    split_hot_keys,
)
from tillstream.storage import materialize

_FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, 0)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_CARRY_COLUMN = "_carrier"


@dataclass(frozen=True)
class Scan:
    """A window ``aggregate`` of ``value``. ``summarize`` reduces a whole slice to one partial aggregate."""

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _FRAME_THROUGH_CURRENT_ROW
    backward: bool = False

    def directed(self, order: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.backward else F.asc(name) for name in order]


def running_sum(value: Column | str) -> Scan:
    """Sum values up to and including the current row."""
    return Scan(_to_column(value), F.sum, lambda values, _: F.sum(values))


def running_count(condition: Column | bool = True) -> Scan:
    """Count rows matching ``condition`` up to and including the current row."""
    return running_sum(F.when(F.lit(condition), 1).otherwise(0))


def running_max(value: Column | str) -> Scan:
    """Find the maximum value up to and including the current row."""
    return Scan(_to_column(value), F.max, lambda values, _: F.max(values))


def last_non_null(value: Column | str) -> Scan:
    """Find the nearest non-null value at or before the current row (forward fill)."""
    return _nearest_non_null(value, _FRAME_THROUGH_CURRENT_ROW, backward=False)


def previous_non_null(value: Column | str) -> Scan:
    """Find the nearest non-null value before the current row."""
    return _nearest_non_null(value, _FRAME_BEFORE_CURRENT_ROW, backward=False)


def next_non_null(value: Column | str) -> Scan:
    """Find the nearest non-null value after the current row."""
    return _nearest_non_null(value, _FRAME_BEFORE_CURRENT_ROW, backward=True)


def _nearest_non_null(
    value: Column | str, frame: tuple[int, int], backward: bool
) -> Scan:
    last_in_scan_order = F.min_by if backward else F.max_by
    return Scan(
        _to_column(value),
        aggregate=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: last_in_scan_order(
            values, F.when(values.isNotNull(), sort_key)
        ),
        frame=frame,
        backward=backward,
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. As in a standard window, tie order is nondeterministic.

    ``whole`` holds the non-hot keys and ``sliced`` the hot keys, if any. A scan reads the sliced rows twice,
    so it materializes them first unless they are ``cheap`` to recompute.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    cheap: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline, eagerly running a small job to detect hot keys.

        ``df`` is materialized first so that sampling does not compute it twice. To skip that, pass ``like``: a
        DataFrame that is cheap to read and has roughly the same keys and order columns, such as ``df`` itself.
        """
        if like is None:
            df = like = materialize(df)
        boundaries = find_slice_boundaries(like, keys, order)
        unsliced, sliced = (
            (df, None)
            if boundaries is None
            else split_hot_keys(df, keys, order, boundaries)
        )
        # Repartition once so that every later step on the non-hot keys reuses this shuffle.
        return cls(keys, order, unsliced.repartition(*keys), sliced, cheap=df is like)

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE_COLUMN))
        )

    def where(self, condition: Column | str) -> Timeline:
        return self._each(lambda df: df.where(condition))

    def derive(self, **columns: Column) -> Timeline:
        return self._each(lambda df: df.withColumns(columns))

    def distinct(self) -> Timeline:
        return replace(self._each(lambda df: df.distinct()), cheap=False)

    def scan(self, within: Sequence[str] = (), **scans: Scan) -> Timeline:
        """Add one column per scan. ``within`` lists extra partition columns for these scans only."""
        partition_keys = [*self.keys, *within]
        window = Window.partitionBy(*partition_keys)
        unsliced = self.whole.withColumns(
            {
                name: scan.aggregate(scan.value).over(
                    window.orderBy(scan.directed(self.order)).rowsBetween(*scan.frame)
                )
                for name, scan in scans.items()
            }
        )
        if self.sliced is None:
            return Timeline(self.keys, self.order, unsliced)
        sliced = self._scan_slices(
            self.sliced if self.cheap else materialize(self.sliced),
            partition_keys,
            scans,
        )
        casts = {
            name: F.col(name).cast(unsliced.schema[name].dataType) for name in scans
        }
        return Timeline(self.keys, self.order, unsliced, sliced.withColumns(casts))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)

    def _scan_slices(
        self, sliced: DataFrame, partition_keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """Scan each slice, seeded with a carry row that aggregates the preceding slices in scan order."""
        partial_aggregates = []
        carry_values = {}
        result_columns = {}
        for name, scan in scans.items():
            cross_slice_window = Window.partitionBy(*partition_keys).orderBy(
                scan.directed([SLICE_COLUMN])
            )
            slice_window = Window.partitionBy(*partition_keys, SLICE_COLUMN).orderBy(
                F.desc(_CARRY_COLUMN), *scan.directed(self.order)
            )
            value = F.when(F.col(_CARRY_COLUMN), F.col(name)).otherwise(scan.value)
            partial_aggregates.append(
                scan.summarize(scan.value, F.struct(*self.order)).alias(name)
            )
            carry_values[name] = scan.aggregate(F.col(name)).over(
                cross_slice_window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
            )
            result_columns[name] = scan.aggregate(value).over(
                slice_window.rowsBetween(*scan.frame)
            )
        carry_rows = (
            sliced.groupBy(*partition_keys, SLICE_COLUMN)
            .agg(*partial_aggregates)
            .withColumns(carry_values | {_CARRY_COLUMN: F.lit(True)})
        )
        return (
            union_all([sliced, carry_rows])
            .withColumns(result_columns)
            .where(F.isnull(_CARRY_COLUMN))
            .drop(_CARRY_COLUMN)
        )

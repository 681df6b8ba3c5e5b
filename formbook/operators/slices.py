"""Exact window functions over skewed groups that are too large for one task.

``Window.partitionBy(key)`` sends a whole group to one task, and a single team or model can hold a
third of a table. This module range-partitions large groups into ordered slices of similar size,
using sampled boundaries. Windows run per slice, and the state that a slice needs from the others
(a few overlapping rows, or a running total) is passed to it separately.

The boundaries only affect load balancing. Any choice of boundaries gives the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formbook.operators.joins import repartition_if_needed, estimate_partition_count

MIN_SLICE_ROWS_SETTING = "spark.formbook.minSliceRows"
MIN_SLICE_ROWS = 10_000
MAX_SLICES = 20_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 25

_SLICE = "_slice"

# Deduplicates rows, comparing only those with the same values in the given columns.
Dedup = Callable[[DataFrame, Sequence[str]], DataFrame]


def nulls_last(name: str) -> list[Column]:
    """Return ascending sort keys that order a column's nulls last."""
    return [F.col(name).isNull(), F.col(name)]


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split a table's large groups into slices."""

    count: int
    covers: Column
    slice_no: Column


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by the ``order`` expressions, ascending, nulls first.

    The sort key must be unique within each group. Create instances with ``sliced_window``. Rows in
    sliced groups are read more than once, so the input DataFrame must be deterministic.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    cuts: SliceBoundaries | None = None
    planned_rows: int = 0

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
        dedup: Dedup | None = None,
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        ``dedup`` first drops superseded rows, reusing the window's shuffle. Only sliced groups need an
        extra shuffle, since versions of the same row may fall into different slices.
        """
        base_rows = overlap_source = self.tag(df)
        if dedup and self.cuts:
            overlap_source = self.tag(dedup(df.filter(self.cuts.covers), self.keys))
            unsliced = df.filter(~self.cuts.covers.eqNullSafe(True))
            base_rows = overlap_source.unionByName(
                unsliced.withColumn(_SLICE, F.lit(0))
            )
        rows = base_rows.withColumn("_borrowed", F.lit(False))
        for overlap_size, backwards in ((before, False), (after, True)):
            if self.cuts and overlap_size:
                overlap_rows = self._lend(overlap_source, overlap_size, backwards)
                rows = rows.unionByName(
                    overlap_rows.withColumn("_borrowed", F.lit(True))
                )
        partition_cols = [*self.keys, _SLICE] if self.cuts else self.keys
        if dedup and partition_cols:
            rows = rows.repartition(*partition_cols)
        rows = repartition_if_needed(rows, partition_cols, self.planned_rows)
        if dedup:
            rows = dedup(rows, partition_cols)
        result = rows.withColumns(dict(build_columns(self._within_slice())))
        return _drop_slice_column(
            result.filter(~F.col("_borrowed")).drop("_borrowed"), df
        )

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each non-null value within the group, including the current row."""
        return self._running(
            df, values, F.sum, lambda current, prior: current + F.zeroifnull(prior), 0
        )

    def max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum of each value over the preceding rows of the group."""
        return self._running(df, values, F.max, F.greatest, -1)

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 64-bit row number within each group, starting at 1.

        With no keys, the result is globally sorted across partitions.
        """
        return self.running_sum(df, **{name: F.lit(1)})

    def tag(self, df: DataFrame) -> DataFrame:
        """Tag each row with its slice number. Running totals chained on tagged rows share one shuffle."""
        if _SLICE in df.columns:
            return df
        if not self.cuts:
            return df.withColumn(_SLICE, F.lit(0))
        return df.withColumn(
            _SLICE, F.when(self.cuts.covers, self.cuts.slice_no).otherwise(0)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _lend(self, tagged: DataFrame, overlap_size: int, backwards: bool) -> DataFrame:
        """Replicate the last ``overlap_size`` rows of each slice to later slices whose frames include them.

        A slice may be shorter than ``overlap_size``, so several slices can need the same row. The second
        window processes only ``overlap_size`` rows per slice.
        """
        forward_order = [key.desc() if backwards else key.asc() for key in self.order]
        reverse_order = [key.asc() if backwards else key.desc() for key in self.order]
        rank_from_end = F.row_number().over(
            Window.partitionBy(*self.keys, _SLICE).orderBy(*reverse_order)
        )
        following_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*forward_order)
            .rowsBetween(1, overlap_size)
        )
        return (
            tagged.filter(self.cuts.covers)
            .withColumn("_from_end", rank_from_end)
            .filter(F.col("_from_end") <= overlap_size)
            .withColumn("_readers", F.collect_set(_SLICE).over(following_window))
            .withColumn(_SLICE, F.explode(F.array_remove("_readers", F.col(_SLICE))))
            .drop("_from_end", "_readers")
        )

    def _running(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> DataFrame:
        tagged = self.tag(df)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        slice_aggs = {
            name: aggregate(value).over(running_window)
            for name, value in values.items()
        }
        if not self.cuts:
            return _drop_slice_column(tagged.withColumns(slice_aggs), df)

        slice_id = F.struct(*self.keys, _SLICE)
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            tagged.filter(self.cuts.covers)
            .groupBy(*self.keys, _SLICE)
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
            .select(
                slice_id.alias("_slice_id"),
                F.row_number().over(group_window).alias("_slice_place"),
                F.struct(
                    *[
                        aggregate(F.col(n)).over(preceding_window).alias(n)
                        for n in values
                    ]
                ).alias("_past"),
            )
            .filter(F.col("_slice_place") > 1)
        )
        if not self.keys:
            tagged = tagged.repartitionById(self.cuts.count + 1, _SLICE)
        # Only slices that start at a boundary have a prefix aggregate, so at most MAX_SLICES rows are broadcast.
        result = (
            tagged.withColumns(slice_aggs)
            .join(F.broadcast(prefix_aggs), slice_id == F.col("_slice_id"), "left")
            .withColumns(
                {name: combine(F.col(name), F.col("_past")[name]) for name in values}
            )
        )
        return _drop_slice_column(result.drop(*prefix_aggs.columns), df)


def _drop_slice_column(result: DataFrame, input_df: DataFrame) -> DataFrame:
    return result if _SLICE in input_df.columns else result.drop(_SLICE)


def sliced_window(
    reference_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rows: int | None = None,
    min_rows: int = MIN_SLICE_ROWS,
) -> SlicedWindow:
    """Plan a sliced window for tables with group sizes similar to those of ``reference_df``.

    Counts ``reference_df``, unless ``rows`` is given, and samples its key and order columns. It need
    not be the table that the window is applied to: raw data is cheaper to scan than cleaned data.
    Groups of up to ``min_rows`` rows are not sliced. The session config can override that threshold.
    """
    conf = reference_df.sparkSession.conf
    rows = reference_df.count() if rows is None else rows
    num_slices = min(
        MAX_SLICES,
        SLICES_PER_PARTITION
        * estimate_partition_count(reference_df.sparkSession, rows),
    )
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(min_rows))), -(-rows // num_slices)
    )
    boundaries = (
        _find_slice_boundaries(reference_df, keys, order, rows_per_slice)
        if rows > rows_per_slice
        else None
    )
    return SlicedWindow(keys, order, boundaries, rows)


def _find_slice_boundaries(
    reference_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rows_per_slice: int,
) -> SliceBoundaries | None:
    """Place a boundary at every ``step``-th sampled row whose ``step`` preceding rows are in the same group.

    The sample has about SAMPLES_PER_SLICE rows for each of at most MAX_SLICES slices, regardless of
    table size.
    """
    sort_cols = [*map(F.col, keys), *order]
    sort_key = F.struct(*[col.alias(f"p{i}") for i, col in enumerate(sort_cols)])
    key_fields = [f"p{i}" for i in range(len(keys))]
    step = min(SAMPLES_PER_SLICE, rows_per_slice)

    def is_boundary(current: Column, index: Column) -> Column:
        previous = F.get("points", index - step)
        same_group = [
            current[field].eqNullSafe(previous[field]) for field in key_fields
        ]
        return reduce(and_, same_group, (index > 0) & (index % step == 0))

    sample = reference_df.sample(step / rows_per_slice, seed=0).select(
        sort_key.alias("point")
    )
    boundary_summary = (
        sample.agg(F.sort_array(F.collect_list("point")).alias("points"))
        .select(F.slice(F.filter("points", is_boundary), 1, MAX_SLICES).alias("cuts"))
        .select(
            F.size("cuts"),
            F.to_json("cuts"),
            *[F.array_distinct(F.col("cuts")[field]) for field in key_fields],
        )
    )
    count, boundaries_json, *sliced_key_values = boundary_summary.first()
    if not count:
        return None
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sample.schema["point"].dataType)
    )
    is_sliced = reduce(and_, map(_null_safe_isin, keys, sliced_key_values), F.lit(True))
    return SliceBoundaries(count, is_sliced, _bisect_right(boundaries, count, sort_key))


def _null_safe_isin(name: str, values: list) -> Column:
    in_values = F.col(name).isin([value for value in values if value is not None])
    return in_values | F.col(name).isNull() if None in values else in_values


def _bisect_right(boundaries: Column, count: int, value: Column) -> Column:
    """Binary search the ``count`` sorted, constant ``boundaries`` and return how many are <= ``value``."""
    strides = F.lit([1 << bit for bit in reversed(range(count.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda offset, stride: F.when(
            F.get(boundaries, offset + stride - 1) <= value, offset + stride
        ).otherwise(offset),
    )

"""Sliced windows match standard window results without placing a large group in a single task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formbook.operators.slices import MIN_SLICE_ROWS_SETTING, nulls_last, sliced_window
from formbook.sources.scratch import materialize
from tests.comparison import assert_same_table

NUM_ROWS = 600


@pytest.fixture
def skewed(table):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"cold {i}" for i in range(30)]
    days = [None, None, 0, 0, 0, *range(1, 6)]
    rows = [
        (rng.choice(keys), rng.choice(days), str(i), rng.randrange(99))
        for i in range(NUM_ROWS)
    ]
    return materialize(
        table("key string, day int, id string, value int", rows), "skewed"
    )


def order():
    return [*nulls_last("day"), F.col("id")]


def neighbours(window):
    return {
        "before": F.collect_list("id").over(window.rowsBetween(-7, -1)).cast("string"),
        "ahead": F.lead("id", 2).over(window),
    }


# With 100 partitions, a slice has fewer rows than the window frame.
@pytest.mark.parametrize("partitions", ["3", "100"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_standard_windows(skewed, settings, keys, partitions):
    with settings({"spark.sql.shuffle.partitions": partitions}):
        sliced = sliced_window(skewed, keys, order())
    assert sliced.cuts.count > 1
    standard_window = Window.partitionBy(*keys).orderBy(*order())
    value = F.col("value")

    actual_df = sliced.with_neighbours(skewed, neighbours, before=7, after=2)
    assert_same_table(
        actual_df.toArrow(), skewed.withColumns(neighbours(standard_window)).toArrow()
    )
    aggregate_cases = [
        (sliced.running_sum, F.sum(value).over(standard_window)),
        (
            sliced.max_before,
            F.max(value).over(
                standard_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        ),
    ]
    for aggregate_fn, expected_col in aggregate_cases:
        expected_df = skewed.withColumn("so_far", expected_col)
        assert_same_table(
            aggregate_fn(skewed, so_far=value).toArrow(), expected_df.toArrow()
        )


def test_empty_slices_from_reused_boundaries_do_not_change_results(skewed):
    sliced = sliced_window(skewed, ["key"], order())
    sparse_df = skewed.filter("day IS NULL OR day = 1")
    expected_df = sparse_df.withColumns(
        neighbours(Window.partitionBy("key").orderBy(*order()))
    )
    assert_same_table(
        sliced.with_neighbours(sparse_df, neighbours, 7, 2).toArrow(),
        expected_df.toArrow(),
    )


def test_hot_key_is_split_even_when_all_rows_have_same_day(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "1 AS day", "id"
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    slice_sizes_df = sliced_window(df, ["key"], order()).with_neighbours(
        df,
        lambda window: {
            "held": F.count("*").over(window.rowsBetween(*unbounded_frame))
        },
    )
    assert slice_sizes_df.agg(F.max("held")).first()[0] < 30_000 / 10


def test_small_tables_are_not_sliced(skewed, settings):
    with settings({MIN_SLICE_ROWS_SETTING: str(NUM_ROWS)}):
        unsliced = sliced_window(skewed, ["key"], order())
    assert unsliced.cuts is None
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy(*order())).cast("bigint")
    )
    assert_same_table(
        unsliced.row_number(skewed, "no").toArrow(),
        skewed.withColumn("no", row_number).toArrow(),
    )

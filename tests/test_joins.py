"""Tests that salted joins match unsalted joins and mitigate key skew without adaptive query execution."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from formbook.operators import joins
from formbook.operators.joins import salted_join
from formbook.operators.names import resolve_substring

ROWS = "id long, key string"
TABLE = "key string, value int"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_for_hot_null_and_duplicate_keys(
    table, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    keys = ["hot"] * 40 + [None] * 30 + ["unknown"] * 20 + ["warm"] * 9 + ["cold"]
    skewed_df = table(ROWS, [*enumerate(keys), (0, "hot"), (None, "hot")])
    lookup_df = table(
        TABLE,
        [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("warm", 4), ("cold", None)],
    )
    salted_df = salted_join(skewed_df, lookup_df, "key", F.col("id"), how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, settings, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    key_expr = f"if(id % 10 > 0, {hot_key}, id % 999) AS key"
    skewed_df = spark.range(50_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(999).toDF("key")
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", F.col("id"), "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 50_000 / 4


def test_salted_join_handles_empty_input_and_rejects_full_outer_join(table):
    empty_df = table(ROWS, [])
    lookup_df = table(TABLE, [("a", 1)])
    assert salted_join(empty_df, lookup_df, "key", F.col("id")).collect() == []
    with pytest.raises(ValueError, match="copied rows"):
        salted_join(empty_df, lookup_df, "key", F.col("id"), "full")


def test_resolve_substring_returns_first_alphabetical_match_with_skewed_prefixes(
    table, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    team_names = [f"Town {i} Owls" for i in range(60)]
    schedule_names = ["w", "Owls", "Town 42", "7 Owls", "Elks"]
    names_df = table("schedule_name string", [(name,) for name in schedule_names])
    teams_df = table("team_name string", [(team,) for team in team_names])
    expected = [
        (name, min(team for team in team_names if name in team))
        for name in schedule_names[:-1]
    ]
    assert sorted(resolve_substring(names_df, teams_df).collect()) == sorted(expected)

"""Entity resolution that groups team ids connected by shared names into clubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import is_blank
from formbook.operators.joins import lookup
from formbook.sources.scratch import materialize


def group_clubs(lines: DataFrame) -> DataFrame:
    """Map each team id to its club's minimum id, with the club's id, name and game counts."""
    name = F.when(~is_blank(F.col("team_name")), F.col("team_name")).alias("team_name")
    name_counts = materialize(
        lines.groupBy("team_id", name).agg(F.count("*").alias("games")), "name-uses"
    )
    min_id_by_name = (
        name_counts.dropna().groupBy("team_name").agg(F.min("team_id").alias("owner"))
    )
    edges = lookup(name_counts, min_id_by_name, ["team_name"]).select(
        "team_id", "owner"
    )
    roots = connected_components(edges).toDF("team_id", "root")

    # Each name belongs to one club, so count it under its minimum team id to avoid double counting.
    unique_names = min_id_by_name.select(
        F.col("owner").alias("team_id"), F.lit(1).alias("names")
    )
    teams = (
        name_counts.unionByName(unique_names, allowMissingColumns=True)
        .groupBy("team_id")
        .agg(F.sum("games").alias("games"), F.count("names").alias("names"))
        .join(roots, "team_id", "left")
        .withColumn("club_id", F.coalesce("root", "team_id"))
    )
    clubs = teams.groupBy("club_id").agg(
        F.count("*").alias("club_team_ids"),
        F.sum("names").alias("club_names"),
        F.sum("games").alias("club_games"),
    )
    return lookup(teams, clubs, ["club_id"]).select("team_id", *clubs.columns)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to its root, the minimum node in its component.

    Roots are omitted. Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014):
    a chain converges in a logarithmic number of iterations, and adjacency lists are never built.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), F.count("*").alias("neighbours"))
        .filter((F.col("is_high") == 1) & (F.col("neighbours") > 1))
        .isEmpty()
    )

"""Resolve schedule team names to the team names in historical data.

Each matching tier takes distinct ``schedule_name`` values and distinct known ``team_name`` values and
returns the matched pairs. Matching is literal, with no trimming, case folding or normalization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import is_blank
from formbook.operators.dedup import BATCH_NO, dedup_keep_last, union_batches
from formbook.operators.joins import salted_join
from formbook.sources.scratch import materialize

# Lengths of the name prefixes used as join keys in substring matching.
PREFIX_LENGTHS = (8, 4, 2, 1)


def get_schedule_names(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-null names in ``columns`` as ``schedule_name``."""
    return (
        listings.select(F.explode(F.array(*columns)).alias("schedule_name"))
        .dropna()
        .distinct()
    )


def resolve_exact(names: DataFrame, teams: DataFrame) -> DataFrame:
    """Match non-blank schedule names to identical known team names."""
    schedule_name = F.col("schedule_name")
    return names.filter(~is_blank(schedule_name)).join(
        teams, schedule_name == F.col("team_name")
    )


def resolve_alias(names: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each alias to the known team with the lowest ``priority``, breaking ties by ascending name."""
    return (
        aliases.withColumnRenamed("alias", "schedule_name")
        .join(names, "schedule_name", "left_semi")
        .join(teams, "team_name", "left_semi")
        .groupBy("schedule_name")
        .agg(F.min(F.struct("priority", "team_name"))["team_name"].alias("team_name"))
    )


def resolve_substring(names: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each name to the lexicographically smallest known team name that contains it."""
    min_team_name = F.min("team_name").alias("team_name")
    return (
        name_pieces(names, teams)
        .groupBy("schedule_name")
        .agg(min_team_name)
        .join(names, "schedule_name")
    )


def name_pieces(names: DataFrame, teams: DataFrame) -> DataFrame:
    """Return team names with their candidate substrings as ``schedule_name``, covering every match.

    This avoids a cross join. Wherever a schedule name's prefix occurs in a team name, a substring
    of the schedule name's length is extracted for use in an equi-join. Each position yields one
    substring per distinct length, regardless of how many names share a prefix. Skewed prefixes,
    such as a single letter that occurs at many positions, are salted.
    """
    name = F.col("schedule_name")
    team_name = F.col("team_name")
    prefix = F.coalesce(
        *[F.when(F.length(name) >= n, name.substr(1, n)) for n in PREFIX_LENGTHS]
    )
    search_keys = names.select(
        prefix.alias("opening"), F.length(name).alias("length")
    ).distinct()
    prefixes_at_position = F.array(
        *[F.substring(team_name, "start", n) for n in PREFIX_LENGTHS]
    )
    positions = (
        teams.filter(team_name != "")
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(team_name))))
        .withColumn("opening", F.explode(F.array_distinct(prefixes_at_position)))
    )
    candidate = F.substring(team_name, "start", "length").alias("schedule_name")
    prefix_matches = salted_join(
        positions, search_keys, "opening", spread_by=F.struct(*teams.columns, "start")
    )
    return prefix_matches.select(candidate, *teams.columns)


def resolve_names(names: DataFrame, teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each name with its first matching ``tier`` and resolved ``team_name``.

    The tiers are ``blank``, ``exact``, ``alias``, ``substring`` and ``unresolved``. ``teams`` is
    scanned several times, so pass a materialized table.
    """
    names = materialize(names, "schedule-names")
    matches_by_tier = {
        "blank": names.filter(is_blank(F.col("schedule_name"))),
        "exact": resolve_exact(names, teams),
        "alias": resolve_alias(names, aliases, teams),
        "unresolved": names,
    }
    tier_batches = [
        df.withColumn("tier", F.lit(tier))
        for tier, df in reversed(matches_by_tier.items())
    ]
    best_matches = dedup_keep_last(
        union_batches(tier_batches), ["schedule_name"], [BATCH_NO]
    )
    lookup_results = materialize(
        best_matches.select("schedule_name", "tier", "team_name"), "looked-up-names"
    )

    # Substring matching is expensive, so run it only on names the other tiers left unresolved.
    is_unresolved = F.col("tier") == "unresolved"
    unresolved = lookup_results.filter(is_unresolved).select("schedule_name")
    tier = F.when(F.col("team_name").isNull(), "unresolved").otherwise("substring")
    substring_results = unresolved.join(
        resolve_substring(unresolved, teams), "schedule_name", "left"
    )
    return lookup_results.filter(~is_unresolved).unionByName(
        substring_results.withColumn("tier", tier)
    )

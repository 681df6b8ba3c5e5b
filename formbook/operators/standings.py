"""Estimate final league standings by Monte Carlo simulation of the remaining schedule.

A league's schedule is fetched as a single document, so its games fit in one task. The cost comes from
simulating thousands of seasons, so the simulations of a large league are sharded across several tasks.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook import defaults
from formbook.functions.games import score_value
from formbook.functions.values import flag
from formbook.operators.dedup import dedup_keep_last
from formbook.operators.joins import lookup
from formbook.schemas import SIDES
from formbook.sources.scratch import materialize

# Keeps the standard error of each estimated probability at or below 0.005.
SIMULATED_SEASONS = 10_000
DRAWS_PER_TASK = 20_000_000

LEAGUE_TEAM_KEY = ["league_id", "team_id"]

# Probabilities are quantized to this many levels so that floating-point noise does not change outcomes.
_QUANTIZATION_LEVELS = 1 << 15
ODDS_PRECISION = 1 / _QUANTIZATION_LEVELS
# Ranking a team takes about as much time and memory as sampling this many game outcomes.
_DRAWS_PER_TEAM = 10


def league_games(listings: DataFrame, run_date: date) -> DataFrame:
    """Return the last listing per league and game, for games with an ID and two different teams.

    ``remains`` is true for games on or after the run date. Earlier games have a ``winner`` if both
    scores are numeric and not tied.
    """
    with_game_id = listings.dropna(subset=["game_id"])
    latest = dedup_keep_last(
        with_game_id, ["league_id", "game_id"], ["date_pos", "game_pos"]
    )
    home, away = (F.col(f"team_id_{side}") for side in SIDES)
    home_pts, away_pts = (score_value(F.col(f"pts_{side}")) for side in SIDES)
    is_remaining = F.col("game_date") >= run_date
    winner = (
        F.when(is_remaining, None)
        .when(home_pts > away_pts, home)
        .when(home_pts < away_pts, away)
    )
    return latest.filter(home != away).select(
        "league_id",
        "game_id",
        home,
        away,
        is_remaining.alias("remains"),
        winner.alias("winner"),
    )


def with_strength_odds(games: DataFrame, strengths: DataFrame) -> DataFrame:
    """Add ``p_home`` based on the ``strength`` of each ``team_id``. Missing strengths default to 1."""
    joined = games
    for side in SIDES:
        side_strengths = strengths.select("team_id", "strength").toDF(
            f"team_id_{side}", side
        )
        joined = joined.join(side_strengths, f"team_id_{side}", "left").na.fill(
            {side: 1.0}
        )
    home, away = map(F.col, SIDES)
    return joined.select(*games.columns, (home / (home + away)).alias("p_home"))


def with_odds_overrides(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Override ``p_home`` with valid probabilities from ``odds``, which must have one row per ``game_id``.

    Other games keep their existing ``p_home``, or default to 0.5 if the column is absent.
    """
    overrides = odds.filter(F.col("p_home").between(0, 1)).select(
        "game_id", F.col("p_home").alias("given")
    )
    fallback = F.col("p_home") if "p_home" in games.columns else F.lit(0.5)
    joined = games.join(overrides, "game_id", "left")
    return joined.withColumn("p_home", F.coalesce("given", fallback)).drop("given")


def simulate_standings(
    games: DataFrame, num_seasons: int = SIMULATED_SEASONS, seed: int = defaults.SEED
) -> DataFrame:
    """Estimate every team's ``chance`` of each final ``place`` from ``league_games`` rows with ``p_home``.

    Teams are ranked by wins, with ties broken at random. Each season maps teams to places one-to-one,
    so probabilities sum to 1 per team and per place. Random draws depend only on the seed, the league
    and its games. Also returns each team's current ``wins`` and ``games_left``.
    """
    games = materialize(games, "league-games")
    teams = materialize(_compute_team_records(games), "league-teams")
    num_draws = (F.sum("games_left") / 2 + _DRAWS_PER_TEAM * F.count("*")) * num_seasons
    leagues = teams.groupBy("league_id").agg(
        _collect_sorted_list("team_id", "wins").alias("teams"),
        F.least(F.ceil(num_draws / DRAWS_PER_TASK), F.lit(num_seasons)).alias("shares"),
    )
    game_cols = ["game_id", "team_id_home", "team_id_away", "p_home"]
    remaining = (
        games.filter("remains")
        .groupBy("league_id")
        .agg(_collect_sorted_list(*game_cols).alias("games"))
    )
    shards = leagues.join(remaining, "league_id", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    num_partitions = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place_counts = _simulate_seasons(
        shards.repartition(num_partitions, "league_id", "share"), num_seasons, seed
    )

    league_sizes = teams.groupBy("league_id").agg(
        F.count("*").cast("int").alias("places")
    )
    place_col = F.explode(F.sequence(F.lit(1), "places"))
    team_places = lookup(teams, league_sizes, ["league_id"]).withColumn(
        "place", place_col
    )
    key = [*LEAGUE_TEAM_KEY, "place"]
    return team_places.join(
        place_counts.groupBy(key).agg(F.sum("times").alias("times")), key, "left"
    ).select(
        *key,
        "wins",
        "games_left",
        (F.zeroifnull("times") / num_seasons).alias("chance"),
    )


def _compute_team_records(games: DataFrame) -> DataFrame:
    team_games = games.withColumn(
        "team_id", F.explode(F.array("team_id_home", "team_id_away"))
    )
    return team_games.groupBy(LEAGUE_TEAM_KEY).agg(
        F.sum(flag(F.col("winner") == F.col("team_id"))).alias("wins"),
        F.count_if("remains").alias("games_left"),
    )


def _collect_sorted_list(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _simulate_seasons(shards: DataFrame, num_seasons: int, seed: int) -> DataFrame:
    """Simulate each shard of a league's seasons and count the ``times`` each team finishes in each ``place``."""

    def simulate_rankings(shard: dict) -> np.ndarray:
        rng = np.random.default_rng([seed, shard["league_id"] % 2**64, shard["share"]])
        num_trials = len(range(shard["share"], num_seasons, shard["shares"]))
        wins = {
            team["team_id"]: np.full(num_trials, team["wins"], np.int32)
            for team in shard["teams"]
        }
        for game in shard["games"] or []:
            home_won = rng.integers(
                0, _QUANTIZATION_LEVELS, num_trials, np.uint16
            ) < round(game["p_home"] * _QUANTIZATION_LEVELS)
            wins[game["team_id_home"]] += home_won
            wins[game["team_id_away"]] += ~home_won
        tiebreakers = rng.random((num_trials, len(wins)))
        return np.argsort(tiebreakers - np.column_stack(list(wins.values())), axis=1)

    def count_places(batches):
        for shard in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            team_ids = np.array([team["team_id"] for team in shard["teams"]])
            flat_indices = simulate_rankings(shard) * len(team_ids) + np.arange(
                len(team_ids)
            )
            counts = np.bincount(flat_indices.ravel())
            team_idx, place_idx = np.divmod(np.flatnonzero(counts), len(team_ids))
            league_ids = np.full(len(team_idx), shard["league_id"])
            columns = league_ids, team_ids[team_idx], place_idx + 1, counts[counts > 0]
            yield pa.record_batch(
                list(columns), ["league_id", "team_id", "place", "times"]
            )

    return shards.mapInArrow(
        count_places, "league_id long, team_id long, place long, times long"
    )

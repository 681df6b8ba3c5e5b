"""Team, situational and head-to-head win-loss records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import flag
from formbook.operators.slices import nulls_last, sliced_window
from formbook.schemas import PAIR_KEY, SIDES
from formbook.sources.scratch import materialize


def compute_season_splits(team_games: DataFrame) -> DataFrame:
    """Aggregate scoring and overall, home, away and back-to-back records per team, season and type."""
    split_conditions = {
        "": F.lit(True),
        "home_": F.col("home_away_flag") == "home",
        "away_": F.col("home_away_flag") == "away",
        "b2b_": F.col("is_b2b") == 1,
    }
    aggregations = []
    for prefix, condition in split_conditions.items():
        aggregations.append(F.count_if(condition).alias(f"{prefix}games"))
        aggregations.append(
            F.count_if(condition & (F.col("team_win") == 1)).alias(f"{prefix}wins")
        )
    return team_games.groupBy("season", "season_type", "team_id").agg(
        *aggregations,
        F.avg("pts").alias("mean_pts"),
        F.avg("plus_minus").alias("mean_plus_minus"),
    )


def home_record_by_situation(matchups: DataFrame) -> DataFrame:
    """Aggregate the home record by each side's rest and by which side won more of its last ten games.

    ``matchups`` must not have its nulls filled, or unknown rest would be treated as zero rest days.
    """

    def classify_rest(side: str) -> Column:
        rest_days = F.col(f"{side}_rest_days")
        category = (
            F.when(rest_days <= 1, "b2b")
            .when(rest_days == 2, "normal")
            .when(rest_days >= 3, "rested")
        )
        return category.otherwise("unknown").alias(f"{side}_rest")

    win_diff = F.col("home_win_streak_10") - F.col("away_win_streak_10")
    better_form = (
        F.when(win_diff > 0, "home")
        .when(win_diff < 0, "away")
        .when(win_diff == 0, "level")
    )
    return matchups.groupBy(
        *map(classify_rest, SIDES),
        better_form.otherwise("unknown").alias("better_form"),
    ).agg(
        F.count("*").alias("games"),
        F.sum("home_win").alias("home_wins"),
        F.avg("home_win").alias("home_win_rate"),
        F.avg(F.col("home_pts").cast("double") - F.col("away_pts")).alias(
            "mean_margin"
        ),
    )


def compute_prior_meetings(matchups: DataFrame) -> DataFrame:
    """Compute each matchup's prior head-to-head record at either venue, from the home team's perspective.

    Running totals are relative to the lower team id, and their sign is flipped when that team is away.
    """
    home_id = F.col("home_team_id")
    away_id = F.col("away_team_id")
    sign = F.when(home_id < away_id, 1).otherwise(-1)
    meetings = matchups.select(
        F.col("home_game_id").alias("game_id"),
        home_id,
        away_id,
        F.col("home_game_date").alias("game_date"),
        F.least(home_id, away_id).alias("low_id"),
        F.greatest(home_id, away_id).alias("high_id"),
        (sign * (2 * F.col("home_win") - 1)).alias("lead"),
        (sign * (F.col("home_pts").cast("bigint") - F.col("away_pts"))).alias("margin"),
    )
    meetings = materialize(meetings, "meetings")
    increments = {
        "games": F.lit(1),
        "leads": F.col("lead"),
        "scored_games": flag(F.col("margin").isNotNull()),
        "margins": F.zeroifnull("margin"),
    }
    prior_totals = {name: F.col(name) - value for name, value in increments.items()}
    order_by = [*nulls_last("game_date"), F.col("game_id")]
    running_totals = sliced_window(
        meetings, ["low_id", "high_id"], order_by
    ).running_sum(meetings, **increments)
    return running_totals.select(
        *PAIR_KEY,
        "game_date",
        prior_totals["games"].alias("meetings_before"),
        F.shiftright(prior_totals["games"] + sign * prior_totals["leads"], 1).alias(
            "wins_before"
        ),
        F.try_divide(
            sign * prior_totals["margins"], prior_totals["scored_games"]
        ).alias("mean_margin_before"),
    )

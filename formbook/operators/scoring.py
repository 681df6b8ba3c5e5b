"""Build scoring features from scheduled games and format predictions for publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.games import percentage, predict_home_win
from formbook.operators.columns import prefix_columns
from formbook.operators.dedup import dedup_keep_last
from formbook.operators.matchups import rolled_statistics, add_stat_differentials
from formbook.operators.names import get_schedule_names, resolve_names
from formbook.operators.point_in_time import attach_form_as_of
from formbook.schemas import LISTING_KEY, SIDES
from formbook.sources.scratch import materialize

SCHEDULE_NAME_COLUMNS = {"home": "home", "away": "visitor"}

# Maps column names to their headers in the published sheet, in output order.
SHEET_HEADINGS = {
    "game_date": "Date",
    "visitor": "Visitor",
    "home": "Home",
    "home_win_pct": "Home_Win_Probability (%)",
    "predicted_winner": "Predicted_Winner",
}


def attach_team_names(
    schedule: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the canonical names ``home_team`` and ``away_team``, null where a name does not resolve."""
    resolved = resolve_names(
        get_schedule_names(schedule, *SCHEDULE_NAME_COLUMNS.values()), teams, aliases
    )
    resolved = materialize(
        resolved.select("schedule_name", "team_name"), "resolved-names"
    )
    joined = schedule
    for side, name_col in SCHEDULE_NAME_COLUMNS.items():
        joined = joined.join(resolved.toDF(name_col, f"{side}_team"), name_col, "left")
    return joined.select(*schedule.columns, "home_team", "away_team")


def attach_latest_features(
    schedule: DataFrame, latest_features: DataFrame
) -> DataFrame:
    """Join each team's latest features, prefixed by side. Games missing either side are dropped."""
    joined = schedule
    for side in SIDES:
        team_col = f"{side}_team"
        side_features = prefix_columns(latest_features, f"{side}_").withColumnRenamed(
            f"{side}_team_name", team_col
        )
        joined = joined.join(side_features, team_col).select(
            *joined.columns, *side_features.drop(team_col).columns
        )
    return joined


def build_scoring_rows(
    schedule: DataFrame, latest_features: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build model inputs for listings with two resolved teams, using the training layout and null filling.

    ``schedule`` and ``latest_features`` are read several times, so pass materialized tables.
    """
    resolved = attach_team_names(schedule, latest_features.select("team_name"), aliases)
    with_features = attach_latest_features(resolved, latest_features)
    rows = add_stat_differentials(with_features, rolled_statistics(latest_features))
    return rows.na.fill(0, subset=rows.drop(*resolved.columns).columns)


def build_fresh_scoring_rows(
    resolved_schedule: DataFrame, logs: DataFrame
) -> DataFrame:
    """Build model inputs for listings with two resolved teams, using their form as of the game date."""
    sides = materialize(
        attach_form_as_of(unpivot_listing_sides(resolved_schedule), logs), "fresh-form"
    )
    form_cols = sides.drop(*LISTING_KEY, "side", "team_name", "game_date").columns
    rows = resolved_schedule
    for side in SIDES:
        prefixed = [F.col(name).alias(f"{side}_{name}") for name in form_cols]
        rows = rows.join(
            sides.filter(F.col("side") == side).select(*LISTING_KEY, *prefixed),
            LISTING_KEY,
        )
    return rows


def unpivot_listing_sides(schedule: DataFrame) -> DataFrame:
    """Unpivot to one row per listing and side, dropping sides with an unresolved team name."""
    sides = [
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_team").alias("team_name"))
        for side in SIDES
    ]
    return schedule.select(*LISTING_KEY, F.inline(F.array(*sides)), "game_date").filter(
        F.col("team_name").isNotNull()
    )


def add_picks(scored: DataFrame) -> DataFrame:
    """Add ``home_win_pct`` and ``predicted_winner``, using the team name as spelled in the schedule."""
    p_home = F.col("p_home")
    winner = F.when(predict_home_win(p_home) == 1, F.col("home")).otherwise(
        F.col("visitor")
    )
    return scored.withColumns(
        {"home_win_pct": percentage(p_home), "predicted_winner": winner}
    )


def compare_scoring_runs(
    old_run: DataFrame, new_run: DataFrame, updated_teams: DataFrame
) -> DataFrame:
    """Return every listing in either run with its ``action``: added, dropped, rescored or kept.

    A listing is marked rescored if either run used a row of an updated team, or if its features
    differ for any other reason, such as a job that was interrupted after applying an update.
    """
    display_cols = ["game_date", "visitor", "home"]

    def summarize_run(run: DataFrame, name: str) -> DataFrame:
        for side in SIDES:
            update_flags = updated_teams.toDF(f"{side}_team_id").withColumn(
                f"{side}_touched", F.lit(True)
            )
            run = run.join(update_flags, f"{side}_team_id", "left")
        is_updated = F.coalesce("home_touched", "away_touched", F.lit(False)).alias(
            "touched"
        )
        return run.select(
            *LISTING_KEY,
            F.struct(*display_cols, "features_hash", is_updated).alias(name),
        )

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(
            old.touched | new.touched | (old.features_hash != new.features_hash),
            "rescored",
        )
        .otherwise("kept")
    )
    joined = summarize_run(old_run, "old").join(
        summarize_run(new_run, "new"), LISTING_KEY, "full"
    )
    coalesced_cols = [F.coalesce(new, old)[name].alias(name) for name in display_cols]
    return joined.select(*LISTING_KEY, *coalesced_cols, action.alias("action"))


def format_predictions(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` followed by the five published columns, renamed to their sheet headers."""
    return predictions.select(*extra_cols, *SHEET_HEADINGS).withColumnsRenamed(
        SHEET_HEADINGS
    )


def compute_expected_wins(scored: DataFrame) -> DataFrame:
    """Count games and sum win probabilities per team, deduplicating games listed more than once."""
    game_key = F.struct(
        "game_id", F.when(F.col("game_id").isNull(), F.struct(*LISTING_KEY))
    )
    win_probs = {"home": F.col("p_home"), "away": 1 - F.col("p_home")}
    sides = [
        F.struct(
            F.col(f"{side}_team").alias("team_name"),
            F.lit(side).alias("side"),
            p.alias("p"),
        )
        for side, p in win_probs.items()
    ]
    return (
        dedup_keep_last(scored.withColumn("game", game_key), ["game"], LISTING_KEY)
        .select(F.inline(F.array(*sides)))
        .groupBy("team_name")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"{side}_games")
                for side in SIDES
            ],
            F.sum("p").alias("expected_wins"),
        )
    )

"""Data quality checks for inconsistencies across game log lines, feeds and forecasts."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.games import predict_home_win, score_value
from formbook.operators.names import name_pieces
from formbook.schemas import SIDES


def _count_rows_per_side() -> list[Column]:
    return [
        F.count_if(F.col("home_away_flag") == side).alias(f"{side}_rows")
        for side in SIDES
    ]


def find_pairing_problems(lines: DataFrame) -> DataFrame:
    """Find games that the home/away join would drop or duplicate.

    Games with unflagged rows or without exactly one winner are also reported.
    """
    pair_count = F.col("home_rows") * F.col("away_rows")
    problem = (
        F.when(pair_count == 0, "lost")
        .when(pair_count > 1, "multiplied")
        .when(F.col("unflagged_rows") > 0, "stray_row")
        .when(F.col("winners") != 1, "bad_result")
    )
    games = lines.groupBy("game_id").agg(
        *_count_rows_per_side(),
        F.count_if(F.col("home_away_flag").isNull()).alias("unflagged_rows"),
        F.sum("team_win").alias("winners"),
    )
    return games.select(
        "game_id",
        problem.alias("problem"),
        *games.columns[1:],
        pair_count.alias("pairs"),
    ).filter(F.col("problem").isNotNull())


def compare_with_master(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Reconcile log lines with the master table, reporting each game's first mismatch or ``match``."""
    line = F.struct("team_id", "game_date", "pts")
    log_games = lines.groupBy("game_id").agg(
        F.count("*").alias("log_rows"),
        *_count_rows_per_side(),
        *[
            F.max(F.when(F.col("home_away_flag") == side, line)).alias(side)
            for side in SIDES
        ],
    )
    team_pairs = [
        (F.col(f"{side}.team_id"), F.col(f"team_id_{side}")) for side in SIDES
    ]
    score_pairs = [
        (F.col(f"{side}.pts"), score_value(F.col(f"pts_{side}"))) for side in SIDES
    ]

    def has_mismatch(*pairs: tuple[Column, Column]) -> Column:
        return reduce(
            or_, [~log_col.eqNullSafe(master_col) for log_col, master_col in pairs]
        )

    log_rows = F.coalesce("log_rows", F.lit(0))
    status = (
        F.when(log_rows == 0, "master_only")
        .when(F.col("in_master").isNull(), "logs_only")
        .when(
            (log_rows != 2) | (F.col("home_rows") != 1) | (F.col("away_rows") != 1),
            "unpaired",
        )
        .when(has_mismatch(*team_pairs), "teams_differ")
        .when(
            has_mismatch((F.col("home.game_date"), F.col("game_date"))), "date_differs"
        )
        .when(has_mismatch(*score_pairs), "score_differs")
        .otherwise("match")
    )
    return log_games.join(
        master.withColumn("in_master", F.lit(True)), "game_id", "full"
    ).select("game_id", log_rows.alias("log_rows"), status.alias("status"))


def audit_visitor_sensitivity(forecasts: DataFrame) -> DataFrame:
    """Count, per model, how often a scoring run gave a home team the same probability for all visitors.

    Comparing min and max detects multiple distinct values without a second shuffle.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    tested_count = F.count_if("several_visitors")
    insensitive_count = F.count_if(
        F.col("several_visitors") & ~F.col("several_chances")
    )
    return (
        forecasts.dropna(subset=["home_name", "visitor_name"])
        .select(
            "forecast_id",
            "model_name",
            "issued_at",
            "home_name",
            "visitor_name",
            "p_home",
        )
        .distinct()
        .groupBy("model_name", "issued_at", "home_name")
        .agg(
            F.count("*").alias("forecasts"),
            F.sum(predict_home_win(F.col("p_home"))).alias("home_picks"),
            has_multiple_values("visitor_name").alias("several_visitors"),
            has_multiple_values("p_home").alias("several_chances"),
        )
        .groupBy("model_name")
        .agg(
            F.sum("forecasts").alias("forecasts"),
            F.sum("home_picks").alias("home_picks"),
            tested_count.alias("tested_groups"),
            insensitive_count.alias("blind_groups"),
            F.try_divide(insensitive_count, tested_count).alias("blind_share"),
        )
    )


def audit_aliases(
    aliases: DataFrame, teams: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Assign a ``status`` to each distinct alias row, using the name resolution results in ``resolved``.

    The status is ``chosen``, ``unknown_target``, ``outranked`` (another row takes precedence) or
    ``never_asked`` (the alias is blank or is itself a known name).
    """
    resolutions = resolved.withColumnsRenamed(
        {"schedule_name": "alias", "team_name": "resolved_to"}
    )
    status = (
        F.when(F.col("is_known").isNull(), "unknown_target")
        .when(F.col("tier") != "alias", "never_asked")
        .when(F.col("resolved_to") != F.col("team_name"), "outranked")
        .otherwise("chosen")
    )
    return (
        aliases.distinct()
        .join(teams.withColumn("is_known", F.lit(True)), "team_name", "left")
        .join(resolutions, "alias")
        .select(*aliases.columns, status.alias("status"), "resolved_to")
    )


def find_ambiguous_matches(resolved: DataFrame, team_names: DataFrame) -> DataFrame:
    """Find names resolved by substring that match more than one team id."""
    substring_matches = resolved.filter(F.col("tier") == "substring").drop("tier")
    match_counts = (
        name_pieces(substring_matches, team_names)
        .groupBy("schedule_name")
        .agg(
            F.count_distinct("team_name").alias("matching_names"),
            F.count_distinct("team_id").alias("matching_team_ids"),
        )
    )
    return substring_matches.join(match_counts, "schedule_name").filter(
        F.col("matching_team_ids") > 1
    )


def find_unreliable_form(
    sides: DataFrame, latest: DataFrame, as_of: date, max_age_days: int
) -> DataFrame:
    """Find teams in the listing ``sides`` whose latest feature row is unreliable for scoring.

    ``problem`` is the first that applies of ``undated``, ``future_date``, ``stale`` and ``gaps``.
    ``gaps`` means that at least one rolling mean is null and is imputed as 0 during scoring.
    """
    age_days = F.datediff(F.lit(as_of), "game_date")
    means = F.array(*[name for name in latest.columns if "_roll_" in name])
    null_count = F.size(means) - F.size(F.array_compact(means))
    problem = (
        F.when(age_days.isNull(), "undated")
        .when(age_days < 0, "future_date")
        .when(age_days > max_age_days, "stale")
        .when(null_count > 0, "gaps")
    )
    listing_counts = sides.groupBy("team_name").agg(F.count("*").alias("listings"))
    return (
        latest.join(listing_counts, "team_name")
        .filter(problem.isNotNull())
        .select(
            "team_name",
            problem.alias("problem"),
            F.col("game_date").alias("last_game_date"),
            null_count.alias("missing_means"),
            "listings",
        )
    )

"""Latest feature row per team name, without computing rolling features over the full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.dedup import get_last_n_rows
from formbook.operators.form import LONGEST_WINDOW, add_form, latest_per_team
from formbook.schemas import LOG_KEY
from formbook.sources.scratch import materialize

# Cap each team's array of target games, because it is joined to every one of the team's lines.
LISTED_PER_TEAM = 16


def latest_form(lines: DataFrame) -> DataFrame:
    """Compute the equivalent of ``latest_per_team(add_form(lines))`` from 11 lines per team name.

    The latest line per name is selected first. Its features need only the team's previous 10 games.
    """
    latest = latest_per_team(lines.select(*LOG_KEY, "team_name", "game_date"))
    return latest_per_team(
        add_form(materialize(get_lines_with_lookback(lines, latest), "last-lines"))
    )


def get_lines_with_lookback(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each line in ``targets`` plus its team's preceding lines within the longest window.

    The target games split a team's history into segments, and only the tail of each is needed. If a
    team reaches the ``LISTED_PER_TEAM`` cap, all lines before its earliest retained target are also kept.
    """
    sort_key = F.col("place")
    boundaries = F.col("marks")
    latest = get_last_n_rows(
        targets.withColumn("place", _place()), ["team_id"], ["place"], LISTED_PER_TEAM
    )
    team_boundaries = latest.groupBy("team_id").agg(
        F.sort_array(F.collect_list(sort_key)).alias("marks")
    )
    is_overflow = (F.size(boundaries) == LISTED_PER_TEAM) & (sort_key < boundaries[0])
    next_boundary = F.get(
        F.filter(boundaries, lambda boundary: boundary >= sort_key), 0
    )
    segments = (
        lines.withColumn("place", _place())
        .join(materialize(team_boundaries, "chosen-games"), "team_id")
        .filter(sort_key <= F.element_at(boundaries, -1))
        .withColumn(
            "end", F.when(is_overflow, sort_key).otherwise(next_boundary).game_id
        )
    )
    return get_last_n_rows(
        segments, ["team_id", "end"], ["place"], LONGEST_WINDOW + 1
    ).select(lines.columns)


def _place() -> Column:
    """Build a sort key matching the team window's order: date (nulls last), then game id."""
    return F.struct(F.isnull("game_date").alias("is_undated"), "game_date", "game_id")

"""Row filters on dates and scores."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook import defaults


def filter_trailing_window(
    df: DataFrame,
    as_of: date,
    days: int = defaults.HISTORY_DAYS,
    column: str = "game_date",
) -> DataFrame:
    """Keep rows from the ``days`` days up to and including ``as_of``. Rows with null dates are dropped."""
    return df.filter(F.col(column).between(as_of - timedelta(days - 1), as_of))


def filter_by_cutoff(
    df: DataFrame, as_of: date | Column, keep: str, column: str = "game_date"
) -> DataFrame:
    """Keep either ``upcoming`` rows (at or after ``as_of``) or ``past`` rows (before it)."""
    cutoff = F.lit(as_of).cast(df.schema[column].dataType)
    conditions = {"upcoming": F.col(column) >= cutoff, "past": F.col(column) < cutoff}
    if keep not in conditions:
        raise ValueError(f"keep must be 'upcoming' or 'past', not {keep!r}")
    return df.filter(conditions[keep])


def filter_completed(games: DataFrame) -> DataFrame:
    """Keep games where both scores are non-null, even if they are zero, empty or malformed."""
    return games.filter(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())

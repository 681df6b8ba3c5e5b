"""Pre-game rolling form and rest features for each team.

A team's history includes home and away games and spans seasons. Windows are measured in games, not
days, and return null until they are full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formbook.defaults import MEAN_WINDOWS, WIN_WINDOWS
from formbook.functions.values import flag, quoted
from formbook.operators.columns import statistic_columns
from formbook.operators.dedup import dedup_keep_last, get_last_n_rows
from formbook.operators.joins import prefilter_by_key_bitmap
from formbook.operators.slices import Dedup, SlicedWindow, nulls_last, sliced_window

LONGEST_WINDOW = max(*MEAN_WINDOWS, *WIN_WINDOWS)


def build_team_window(
    like: DataFrame, tie_breakers: Sequence[str] = ("game_id",)
) -> SlicedWindow:
    """Build a per-team window ordered by date (nulls last), sliced for data similar to ``like``."""
    return sliced_window(
        like, ["team_id"], [*nulls_last("game_date"), *map(F.col, tie_breakers)]
    )


def _lag_columns(
    history: WindowSpec, statistics: Sequence[str], games: int
) -> dict[str, Column]:
    """Build ``_back_n`` structs of the statistics lagged by ``n`` games, for ``n`` from 0 to ``games``."""
    stats = F.struct(*statistics)
    return {"_back_0": stats} | {
        f"_back_{n}": F.lag(stats, n).over(history) for n in range(1, games + 1)
    }


def _rolling_mean_columns(
    statistics: Sequence[str], windows: Sequence[int] = MEAN_WINDOWS, lag: int = 1
) -> dict[str, Column]:
    """Build ``X_roll_w`` columns: the mean of ``X`` over ``w`` games ending ``lag`` games back.

    Summing the ``_lag_columns`` uses codegen, whereas a sliding window frame would re-aggregate every
    statistic for each row. Nulls propagate through the sum, so any missing value makes the mean null.
    """

    def build_mean(name: str, games: int) -> Column:
        values = [f"_back_{n}.{quoted(name)}" for n in range(lag, lag + games)]
        return F.expr(f"(0D + {' + '.join(values)}) / {games}")

    return {
        f"{name}_roll_{games}": build_mean(name, games)
        for name in statistics
        for games in windows
    }


def _rolling_win_columns(
    history: WindowSpec, windows: Sequence[int] = WIN_WINDOWS, lag: int = 1
) -> dict[str, Column]:
    """Build ``win_streak_w`` columns: the win count over ``w`` games ending ``lag`` games back.

    The wins do not have to be consecutive.
    """
    frames = {games: history.rowsBetween(1 - lag - games, -lag) for games in windows}
    return {
        f"win_streak_{games}": F.when(
            F.count("team_win").over(frame) == games, F.sum("team_win").over(frame)
        )
        for games, frame in frames.items()
    }


def _previous_date_column(history: WindowSpec) -> dict[str, Column]:
    """Build the ``prev_game_date`` column: the date of the previous game."""
    return {"prev_game_date": F.lag("game_date").over(history)}


def rolling_means(
    df: DataFrame,
    statistics: Sequence[str],
    windows: Sequence[int] = MEAN_WINDOWS,
    timeline: SlicedWindow | None = None,
) -> DataFrame:
    """Add each statistic's rolling means over the team's previous games (null if ``team_id`` is null)."""
    max_lag = max(windows)
    has_team = F.col("team_id").isNotNull()
    means = _rolling_mean_columns(statistics, windows)
    return (
        (timeline or build_team_window(df))
        .with_neighbours(
            df,
            lambda history: _lag_columns(history, statistics, max_lag),
            before=max_lag,
        )
        .select(
            *df.columns,
            *[F.when(has_team, mean).alias(name) for name, mean in means.items()],
        )
    )


def rolling_wins(
    df: DataFrame,
    windows: Sequence[int] = WIN_WINDOWS,
    timeline: SlicedWindow | None = None,
) -> DataFrame:
    """Add the number of wins in the team's previous games."""
    timeline = timeline or build_team_window(df)
    return timeline.with_neighbours(
        df, lambda history: _rolling_win_columns(history, windows), max(windows)
    )


def previous_game_date(
    df: DataFrame, timeline: SlicedWindow | None = None
) -> DataFrame:
    """Add the date of the team's previous game."""
    return (timeline or build_team_window(df)).with_neighbours(
        df, _previous_date_column, before=1
    )


def rest_days(df: DataFrame) -> DataFrame:
    """Add the number of days since ``prev_game_date`` (1 for games on consecutive days)."""
    return df.withColumn("rest_days", F.datediff("game_date", "prev_game_date"))


def rest_flags(df: DataFrame) -> DataFrame:
    """Flag back-to-back games and rests of three days or more. Null ``rest_days`` sets neither flag."""
    rest = F.col("rest_days")
    return df.withColumns({"is_b2b": flag(rest <= 1), "rest_3plus": flag(rest >= 3)})


def add_form(
    lines: DataFrame, timeline: SlicedWindow | None = None, dedup: Dedup | None = None
) -> DataFrame:
    """Add all rolling means, win counts and rest columns, with one shuffle and one sort.

    If ``dedup`` is given, each team's lines are deduplicated first, reusing the same shuffle.
    """
    statistics = statistic_columns(lines)

    def build_window_columns(history: WindowSpec) -> dict[str, Column]:
        lag_cols = _lag_columns(history, statistics, LONGEST_WINDOW)
        return lag_cols | _rolling_win_columns(history) | _previous_date_column(history)

    timeline = timeline or build_team_window(lines)
    windowed = timeline.with_neighbours(
        lines, build_window_columns, before=LONGEST_WINDOW, dedup=dedup
    )
    means = [
        mean.alias(name) for name, mean in _rolling_mean_columns(statistics).items()
    ]
    wins = [f"win_streak_{games}" for games in WIN_WINDOWS]
    return rest_flags(
        rest_days(windowed.select(*lines.columns, *means, *wins, "prev_game_date"))
    )


def compute_closing_form(
    lines: DataFrame,
    team_col: str,
    order: Sequence[str],
    period_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each team's last line, optionally per period, with its post-game ``form`` struct.

    ``period_cols`` (such as day or season) must be a prefix of ``order``. Only the last few lines of
    each period are shuffled.
    """
    statistics = statistic_columns(lines)
    history = Window.partitionBy(team_col).orderBy(*order)
    means = _rolling_mean_columns(statistics, lag=0)
    wins = _rolling_win_columns(history, lag=0)
    form = F.struct(*[mean.alias(name) for name, mean in means.items()], *wins)
    return (
        get_last_n_rows(
            lines, [team_col, *period_cols], order, LONGEST_WINDOW, "_from_end"
        )
        .withColumns(_lag_columns(history, statistics, LONGEST_WINDOW - 1) | wins)
        .filter(F.col("_from_end") == 1)
        .select(*lines.columns, form.alias("form"))
    )


def latest_per_team(team_games: DataFrame) -> DataFrame:
    """Return the latest row per team name, without ``home_away_flag``. Null dates sort as oldest."""
    named_games = team_games.filter(F.col("team_name").isNotNull()).drop(
        "home_away_flag"
    )
    return dedup_keep_last(
        named_games, ["team_name"], ["game_date", "game_id", "team_id"]
    )


def latest_per_team_from_stored(team_games: DataFrame) -> DataFrame:
    """Run ``latest_per_team`` on a stored table, prefiltering by each name's max date to sort fewer rows."""
    latest_dates = team_games.groupBy("team_name").agg(
        F.max("game_date").alias("game_date")
    )
    return latest_per_team(prefilter_by_key_bitmap(team_games, latest_dates))


def compute_current_form(lines: DataFrame) -> DataFrame:
    """Compute each team's form up to and including its latest dated game."""
    dated_lines = lines.filter(F.col("game_date").isNotNull())
    last_game = compute_closing_form(dated_lines, "team_id", ["game_date", "game_id"])
    game_counts = dated_lines.groupBy("team_id").agg(F.count("*").alias("games"))
    return last_game.join(game_counts, "team_id").select(
        "team_id",
        "games",
        F.col("game_id").alias("last_game_id"),
        F.col("game_date").alias("last_game_date"),
        "form.*",
    )


def add_result_streaks(
    lines: DataFrame, timeline: SlicedWindow | None = None
) -> DataFrame:
    """Add ``run_before``: the pre-game streak length, positive for wins and negative for losses.

    The streak is the row number of the last win minus that of the last loss, both running maxima.
    """
    timeline = timeline or build_team_window(lines)
    numbered = timeline.row_number(timeline.tag(lines), "_place")
    won = F.col("team_win") == 1
    row_num = F.col("_place")
    maxima = timeline.max_before(
        numbered, _last_win=F.when(won, row_num), _last_loss=F.when(~won, row_num)
    )
    streak = F.zeroifnull("_last_win") - F.zeroifnull("_last_loss")
    return maxima.select(*lines.columns, streak.alias("run_before"))

"""Column expressions for box-score fields, game scores and win probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.values import flag

_DECIMAL_NUMERAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def home_away_flag(matchup: Column) -> Column:
    """Return ``home`` for ``AAA vs. BBB`` (case-insensitive), otherwise ``away``. Preserves nulls."""
    return F.when(F.lower(matchup).contains("vs."), "home").when(
        matchup.isNotNull(), "away"
    )


def team_win(wl: Column) -> Column:
    """Return 1 for exactly ``W`` and 0 for anything else, including null."""
    return flag(wl == "W")


def score_value(score: Column) -> Column:
    """Cast a string or numeric score to double; invalid values like ``PPD`` or ``NaN`` become null."""
    text = score.cast("string")
    return F.when(text.rlike(_DECIMAL_NUMERAL), text.try_cast("double"))


def predict_home_win(p_home: Column) -> Column:
    """Return 1 if the home-win probability exceeds 0.5, else 0. Exactly 0.5 predicts an away win."""
    return flag(p_home > 0.5)


def percentage(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half to even to one decimal place."""
    return F.bround(probability * 100, 1)


def squared_error(probability: Column, outcome: Column) -> Column:
    """Return the per-game squared error used in the Brier score."""
    return (probability - outcome) * (probability - outcome)

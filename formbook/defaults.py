"""Default job parameters.

The library never reads the system clock, so runs are reproducible. The CLI passes in today's date.
"""

from datetime import date

RUN_DATE = date(2025, 12, 1)
PAST_RUN_DATE = date(2025, 10, 15)
HISTORY_DAYS = 182
RECENT_DAYS = 30
REGULAR_SEASON = "Regular Season"

# Lookback window sizes, in previous games, for rolling means and win counts.
MEAN_WINDOWS = (3, 5, 10)
WIN_WINDOWS = (1, 3, 5, 10)

SEED = 42
TEST_FRACTION = 0.2
LOGISTIC_ITERATIONS = 500
FOREST_TREES = 400
FOREST_DEPTH = 8
# Number of trees for model studies, where forests are only compared and never saved.
STUDY_FOREST_TREES = 50

"""Tests that approximate reports match the exact results within their error bounds."""

import pytest
from formbook.plans.forecasts import approx_roc_curve
from formbook.plans.log_reports import approx_log_summary, approx_stat_quantiles
from tests.comparison import run_reference_sql, run_sql

EXACT_COUNTS_SQL = """
SELECT if(grouping(season) = 1, 'all', 'season'), coalesce(season, 'all'), count(*),
  count(DISTINCT game_id), count(DISTINCT team_id), count(DISTINCT (game_id, team_id)),
  count(DISTINCT team_name)
FROM team_logs GROUP BY ROLLUP (season) ORDER BY ALL
"""


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = (
        run_sql(data_dir, EXACT_COUNTS_SQL)
        .to_pandas()
        .itertuples(index=False, name=None)
    )
    approx_rows = sorted(approx_log_summary(spark, data_dir).collect())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_roc_curve_is_within_tolerance(spark, data_dir):
    exact_pdf = (
        run_reference_sql(data_dir, "forecast_roc_curve")
        .to_pandas()
        .dropna(subset=["tpr", "fpr"])
    )
    approx_pdf = approx_roc_curve(spark, data_dir).toPandas().sort_values("fpr_pct")
    assert set(approx_pdf.model_name) == set(exact_pdf.model_name)
    for model_name, exact_curve in exact_pdf.groupby("model_name"):
        approx_curve = approx_pdf[approx_pdf.model_name == model_name]
        assert list(approx_curve.fpr_pct) == list(range(101))
        assert (
            approx_curve.tpr.is_monotonic_increasing and approx_curve.tpr.iloc[-1] == 1
        )
        assert set(approx_curve.games) == {exact_curve.tp.max() + exact_curve.fp.max()}
        for fpr_pct, tpr in zip(approx_curve.fpr_pct, approx_curve.tpr):
            lower_bound = max(
                exact_curve.tpr[exact_curve.fpr <= fpr_pct / 100 - 0.005], default=0
            )
            upper_bound = max(exact_curve.tpr[exact_curve.fpr <= fpr_pct / 100 + 0.005])
            assert lower_bound - 0.005 <= tpr <= upper_bound + 0.005

WITH runs AS (
  SELECT model_name, count(*) AS n, count(*) FILTER (p_home > 0.5) AS picks,
    count(DISTINCT visitor_name) AS visitors, count(DISTINCT p_home) AS chances
  FROM (SELECT DISTINCT * FROM forecast_archive)
  WHERE home_name IS NOT NULL AND visitor_name IS NOT NULL
    AND p_home BETWEEN 0 AND 1 AND NOT isnan(p_home)
  GROUP BY model_name, issued_at, home_name
)
SELECT model_name, sum(n)::BIGINT AS forecasts, sum(picks)::BIGINT AS home_picks,
  count(*) FILTER (visitors > 1) AS tested_groups,
  count(*) FILTER (visitors > 1 AND chances = 1) AS blind_groups,
  blind_groups / nullif(tested_groups, 0) AS blind_share
FROM runs
GROUP BY model_name

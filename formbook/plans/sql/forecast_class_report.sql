WITH classes AS (
  SELECT model_name, class::VARCHAR AS line,
    coalesce(avg(correct) FILTER (predicted = class), 0) AS p,
    coalesce(avg(correct) FILTER (home_win = class), 0) AS r,
    if(p + r > 0, 2 * p * r / (p + r), 0) AS f1,
    count(*) FILTER (home_win = class) AS support
  FROM (SELECT *, unnest([0, 1]) AS class FROM $grade_forecasts)
  GROUP BY model_name, class
)
SELECT model_name, line, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name

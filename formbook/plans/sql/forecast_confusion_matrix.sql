SELECT model_name, actual AS home_win, pick AS predicted,
  count(*) FILTER (g.home_win = actual AND g.predicted = pick) AS games
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS pick FROM $grade_forecasts) g
GROUP BY model_name, actual, pick

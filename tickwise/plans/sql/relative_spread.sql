-- Mean spread above three times the trailing five-minute median.
WITH m AS (
  SELECT a.window_start, a.symbol, a.avg_spread,
         list_sort(list(b.avg_spread) FILTER (WHERE b.avg_spread IS NOT NULL)) AS v
  FROM spread_metrics a LEFT JOIN spread_metrics b
    ON b.symbol = a.symbol AND b.window_start >= a.window_start - INTERVAL 300 SECOND AND b.window_start < a.window_start
  GROUP BY a.window_start, a.symbol, a.avg_spread
), med AS (
  SELECT *, CASE WHEN len(v) > 0 THEN
      ((v[(len(v) + 1) // 2] + v[len(v) // 2 + 1])::DECIMAL(21,8) / 2)::DECIMAL(21,9) END AS baseline FROM m
)
SELECT window_start, symbol, baseline, coalesce(avg_spread > 3.0 * baseline, false) AS relative_warning FROM med

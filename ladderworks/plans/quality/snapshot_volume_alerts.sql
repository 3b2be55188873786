WITH sizes AS (
  SELECT ladder_id, snapshot_date, count(*) AS records FROM player_snapshots GROUP BY ladder_id, snapshot_date
), judged AS (
  SELECT s.ladder_id, s.snapshot_date, s.records, median(CAST(e.records AS DOUBLE)) AS baseline, count(*) AS baseline_days
  FROM sizes s JOIN sizes e ON e.ladder_id = s.ladder_id AND s.snapshot_date - e.snapshot_date BETWEEN 1 AND 7
  GROUP BY s.ladder_id, s.snapshot_date, s.records
)
SELECT *, CASE WHEN records < baseline THEN 'low' ELSE 'high' END AS alert
FROM judged
WHERE baseline_days >= 3 AND records NOT BETWEEN 0.75 * baseline AND 1.25 * baseline

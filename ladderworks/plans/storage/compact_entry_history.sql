SELECT snapshot_date, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after,
       count(DISTINCT ladder_id) AS ladders, count(*) FILTER (landed_at > fetched_at + INTERVAL 24 HOUR) AS late_rows
FROM (SELECT *, count(*) AS copies FROM ladder_entries GROUP BY ALL)
GROUP BY snapshot_date

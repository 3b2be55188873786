WITH snapshots AS (
  SELECT ladder_id, snapshot_date, count(*) AS records,
         list_sort(list(CAST(json_array(tier, summoner_name, puuid, league_points, rank, wins, losses) AS VARCHAR)))
           AS contents
  FROM player_snapshots GROUP BY ladder_id, snapshot_date
), compared AS (
  SELECT ladder_id, snapshot_date, records, lag(snapshot_date) OVER days AS previous_date,
         contents IS NOT DISTINCT FROM lag(contents) OVER days AS stale
  FROM snapshots WINDOW days AS (PARTITION BY ladder_id ORDER BY snapshot_date)
)
SELECT ladder_id, snapshot_date, previous_date,
       (SELECT max(e.snapshot_date) FROM compared e
        WHERE e.ladder_id = c.ladder_id AND e.snapshot_date < c.snapshot_date AND NOT e.stale) AS fresh_date,
       records
FROM compared c
WHERE stale

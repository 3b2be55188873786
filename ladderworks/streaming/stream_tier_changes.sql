WITH daily AS (
  SELECT ladder_id, puuid, snapshot_date, min(league) AS league FROM ladder_entries
  WHERE puuid <> '' AND league IN ('challenger', 'grandmaster', 'master')
  GROUP BY ladder_id, puuid, snapshot_date
)
SELECT ladder_id, puuid, snapshot_date, lag(snapshot_date) OVER history AS previous_date,
       lag(league) OVER history AS from_league, league AS to_league,
       CASE WHEN league < from_league THEN 'promoted' ELSE 'demoted' END AS direction
FROM daily
WINDOW history AS (PARTITION BY ladder_id, puuid ORDER BY snapshot_date)
QUALIFY from_league <> to_league

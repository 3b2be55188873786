WITH scored AS (
  SELECT * FROM ladder_entries WHERE puuid <> '' AND league_points IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ladder_id, puuid, snapshot_date ORDER BY league, entry_pos) = 1
)
SELECT e.ladder_id,
       CAST(row_number() OVER (PARTITION BY e.ladder_id
                               ORDER BY e.league_points - s.league_points DESC, e.league_points DESC, e.puuid)
            AS INTEGER) AS place,
       e.puuid, s.league AS start_league, e.league AS end_league, s.league_points AS start_points,
       e.league_points AS end_points, e.league_points - s.league_points AS gain
FROM scored e JOIN scored s ON s.ladder_id = e.ladder_id AND s.puuid = e.puuid AND s.snapshot_date = e.snapshot_date - 7
WHERE e.snapshot_date = (SELECT max(snapshot_date) FROM ladder_entries) AND e.league_points > s.league_points
QUALIFY place <= 10

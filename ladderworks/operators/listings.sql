-- One listing per ladder, player and day.
SELECT ladder_id, puuid, snapshot_date, league, coalesce(league_points, 0) AS league_points, wins, losses
FROM ladder_entries
WHERE puuid <> ''
QUALIFY row_number() OVER (PARTITION BY ladder_id, puuid, snapshot_date ORDER BY league, entry_pos) = 1

SELECT DISTINCT ladder_id, snapshot_date, league, entry_pos, coalesce(league_points, 0) AS leaguePoints,
       league_points IS NULL AS defaulted
FROM ladder_entries

-- uses: ranked_entries
SELECT ladder_id, snapshot_date, league, entry_pos,
       row_number() OVER (PARTITION BY ladder_id, snapshot_date, league ORDER BY sort_pos) AS league_pos,
       puuid, league_points
FROM ranked_entries
WHERE selected

-- uses: ranked_entries
SELECT ladder_id, snapshot_date, league, entry_pos,
       row_number() OVER (PARTITION BY ladder_id, snapshot_date ORDER BY league, sort_pos) AS snapshot_pos
FROM ranked_entries
WHERE selected AND league IN ('challenger', 'grandmaster', 'master')

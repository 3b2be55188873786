-- uses: ranked_entries
SELECT ladder_id, snapshot_date, league, entry_pos, puuid FROM ranked_entries WHERE selected AND puuid <> ''

-- uses: league_entries
SELECT ladder_id, league, entry_pos, response_id, puuid, leaguePoints, wins, losses
FROM league_entries JOIN (
  SELECT ladder_id, response_id FROM league_documents JOIN collection_runs USING (run_id)
  WHERE status = 200 AND defect IS NULL AND league IN ('challenger', 'grandmaster', 'master')
  QUALIFY row_number() OVER (PARTITION BY ladder_id, league ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (response_id)

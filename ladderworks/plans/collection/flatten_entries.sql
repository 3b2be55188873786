-- uses: league_entries
SELECT response_id, entry_pos, run_id, league, puuid, leaguePoints, rank, wins, losses
FROM league_entries
WHERE league IN ('challenger', 'grandmaster', 'master')

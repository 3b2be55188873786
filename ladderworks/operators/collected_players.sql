-- The snapshot of every run.
-- uses: stopped_runs
SELECT run_id,
       row_number() OVER (PARTITION BY run_id
                          ORDER BY list_position(['challenger', 'grandmaster', 'master'], league), sort_pos) AS snapshot_pos,
       upper(league) AS tier, summoner_name AS summonerName, puuid, leaguePoints, rank, wins, losses
FROM run_entries
WHERE summoner_name IS NOT NULL AND run_id NOT IN (SELECT run_id FROM stopped_runs)

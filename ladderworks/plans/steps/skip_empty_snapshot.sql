-- uses: collected_players
SELECT run_id, ladder_id, count(puuid) AS records, count(puuid) > 0 AS written, count(puuid) AS stored_records
FROM collection_runs LEFT JOIN collected_players USING (run_id)
GROUP BY run_id, ladder_id

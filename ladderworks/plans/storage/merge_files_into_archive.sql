-- uses: file_records
WITH winners AS (
  SELECT object_key, ladder_id, snapshot_date FROM file_verdicts WHERE first_failure IS NULL
  QUALIFY row_number() OVER (PARTITION BY ladder_id, snapshot_date ORDER BY written_at DESC, object_key DESC) = 1
)
SELECT ladder_id, snapshot_date, 'archive' AS origin, tier, summoner_name, puuid, league_points, rank, wins, losses
FROM player_snapshots ANTI JOIN winners USING (ladder_id, snapshot_date)
UNION ALL
SELECT ladder_id, snapshot_date, 'file', tier, summonerName, puuid, leaguePoints, rank, wins, losses
FROM file_records SEMI JOIN winners USING (object_key)

-- uses: file_records
SELECT ladder_id, object_key, tier, summonerName, leaguePoints, rank, wins, losses,
       wins / nullif(wins + losses, 0) AS winRate
FROM file_records
WHERE object_key IN (
  SELECT object_key FROM file_verdicts WHERE first_failure IS NULL
  QUALIFY row_number() OVER (PARTITION BY ladder_id ORDER BY written_at DESC, object_key DESC) = 1
)

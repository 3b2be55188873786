-- uses: file_verdicts
WITH closed AS (
  SELECT puuid
  FROM (SELECT puuid, status, fetched_at FROM accounts UNION ALL SELECT puuid, status, fetched_at FROM account_responses)
  WHERE puuid <> '' GROUP BY puuid
  HAVING max(fetched_at) FILTER (status = 404) > coalesce(max(fetched_at) FILTER (status = 200), '-infinity')
), raw AS (
  SELECT 'snapshot_files' AS store, ladder_id, snapshot_date, unnest(elements)::VARCHAR AS e FROM file_verdicts
  UNION ALL
  SELECT 'snapshot_lines', ladder_id, snapshot_date, CASE WHEN json_valid(line_text) THEN line_text END FROM snapshot_lines
), records AS (
  SELECT store, ladder_id, snapshot_date, CASE WHEN json_type(e, '$.puuid') = 'VARCHAR' THEN e ->> '$.puuid' END AS puuid
  FROM raw
  UNION ALL SELECT 'player_snapshots', ladder_id, snapshot_date, puuid FROM player_snapshots
  UNION ALL SELECT 'ladder_entries', ladder_id, snapshot_date, puuid FROM ladder_entries
)
SELECT store, ladder_id, snapshot_date, count(c.puuid) AS removed, count(*) - count(c.puuid) AS kept,
       count(DISTINCT r.puuid) FILTER (c.puuid IS NULL AND r.puuid <> '') AS players
FROM records r LEFT JOIN closed c ON r.puuid = c.puuid
GROUP BY ALL

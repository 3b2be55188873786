WITH players AS (
  SELECT puuid, snapshot_date, max(coalesce(league_points, 0)) AS league_points
  FROM ladder_entries
  WHERE puuid <> '' AND snapshot_date = (SELECT max(snapshot_date) FROM ladder_entries)
  GROUP BY puuid, snapshot_date
), judged AS (
  SELECT p.puuid,
         CASE WHEN a.puuid IS NULL THEN 'unknown'
              WHEN status IS DISTINCT FROM 200 THEN 'failed'
              WHEN coalesce(game_name, '') = '' OR coalesce(tag_line, '') = '' THEN 'incomplete'
              WHEN fetched_at + INTERVAL 7 DAY < CAST(snapshot_date AS TIMESTAMP) THEN 'old' END AS reason,
         league_points
  FROM players p LEFT JOIN accounts a ON a.puuid = p.puuid
)
SELECT *, row_number() OVER (ORDER BY league_points DESC, puuid) AS queue_pos, (queue_pos - 1) * 1300 AS start_offset_ms
FROM judged
WHERE reason IS NOT NULL

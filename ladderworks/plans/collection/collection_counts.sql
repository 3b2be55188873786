-- uses: ranked_entries
SELECT ladder_id, snapshot_date, league, count(*) AS seen,
       count(*) FILTER (outcome <> 'over_cap') AS selected,
       count(*) FILTER (outcome = 'over_cap') AS over_cap,
       count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(*) FILTER (outcome = 'lookup_failed') AS lookup_failed,
       count(*) FILTER (outcome = 'incomplete_name') AS incomplete_name,
       count(*) FILTER (outcome = 'kept') AS kept
FROM (
  SELECT ladder_id, snapshot_date, league,
         CASE WHEN NOT selected THEN 'over_cap'
              WHEN coalesce(puuid, '') = '' THEN 'missing_key'
              WHEN status IS DISTINCT FROM 200 THEN 'lookup_failed'
              WHEN coalesce(game_name, '') = '' OR coalesce(tag_line, '') = '' THEN 'incomplete_name'
              ELSE 'kept' END AS outcome
  FROM ranked_entries LEFT JOIN accounts USING (puuid)
)
GROUP BY ladder_id, snapshot_date, league

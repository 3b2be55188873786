-- uses: ranked_entries
SELECT snapshot_date, league, entries,
       points[(entries * 10 + 99) // 100] AS p10, points[(entries * 50 + 99) // 100] AS p50,
       points[(entries * 90 + 99) // 100] AS p90, points[(entries * 99 + 99) // 100] AS p99,
       points[entries] AS max_points
FROM (
  SELECT snapshot_date, league, count(*) AS entries, list(league_points ORDER BY league_points) AS points
  FROM ranked_entries GROUP BY snapshot_date, league
)

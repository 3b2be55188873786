-- uses: named_accounts
WITH best AS (
  SELECT puuid, ladder_id, league, coalesce(league_points, 0) AS points
  FROM ladder_entries
  WHERE puuid <> '' AND snapshot_date = (SELECT max(snapshot_date) FROM ladder_entries)
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY points DESC, ladder_id, league) = 1
)
SELECT puuid, ladder_id, league, points AS league_points, rank() OVER (ORDER BY points DESC) AS place,
       place / count(*) OVER () * 100 AS top_percent, summonerName
FROM best LEFT JOIN named_accounts USING (puuid)

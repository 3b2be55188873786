-- uses: listings
WITH counted AS (
  SELECT * FROM listings WHERE wins IS NOT NULL AND losses IS NOT NULL
), today AS (
  SELECT * FROM counted WHERE snapshot_date = (SELECT max(snapshot_date) FROM ladder_entries)
)
SELECT t.ladder_id, t.puuid, t.league, t.league_points, min(c.snapshot_date) AS idle_since,
       CAST(t.snapshot_date - min(c.snapshot_date) AS INTEGER) AS idle_days,
       arg_min(c.league_points, c.snapshot_date) - t.league_points AS points_lost
FROM today t JOIN counted c ON c.ladder_id = t.ladder_id AND c.puuid = t.puuid
WHERE NOT EXISTS (
  SELECT 1 FROM counted d
  WHERE d.ladder_id = t.ladder_id AND d.puuid = t.puuid AND d.snapshot_date >= c.snapshot_date
    AND (d.wins <> t.wins OR d.losses <> t.losses)
)
GROUP BY t.ladder_id, t.puuid, t.league, t.league_points, t.snapshot_date
HAVING idle_days >= 7

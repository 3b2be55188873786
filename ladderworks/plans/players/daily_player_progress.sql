-- uses: listings
WITH steps AS (
  SELECT c.ladder_id, c.puuid, c.snapshot_date, CAST(c.snapshot_date - p.snapshot_date AS INTEGER) AS days_elapsed,
         c.league_points - p.league_points AS points_gained, c.wins - p.wins AS won, c.losses - p.losses AS lost,
         c.wins >= p.wins AND p.wins >= 0 AND c.losses >= p.losses AND p.losses >= 0 AS sound
  FROM listings c
  ASOF JOIN listings p ON p.ladder_id = c.ladder_id AND p.puuid = c.puuid AND c.snapshot_date > p.snapshot_date
)
SELECT ladder_id, puuid, snapshot_date, days_elapsed, points_gained,
       CASE WHEN sound THEN won END AS games_won, CASE WHEN sound THEN lost END AS games_lost,
       sum(won) FILTER (sound) OVER week / nullif(sum(won + lost) FILTER (sound) OVER week, 0) AS form_7d
FROM steps
WINDOW week AS (PARTITION BY ladder_id, puuid ORDER BY snapshot_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)

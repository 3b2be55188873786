-- uses: listings, ladder_days
WITH spells AS (
  SELECT ladder_id, puuid, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, league,
         count(*) AS snapshots, max(league_points) AS peak_points
  FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY ladder_id, puuid, league ORDER BY day_no) AS stretch
    FROM listings JOIN ladder_days USING (ladder_id, snapshot_date)
  )
  GROUP BY ladder_id, puuid, league, stretch
)
SELECT s.*, CASE WHEN d.day_after IS NULL THEN 'open' WHEN n.puuid IS NULL THEN 'left' ELSE 'moved' END AS ended_by
FROM spells s
JOIN ladder_days d ON d.ladder_id = s.ladder_id AND d.snapshot_date = s.end_date
LEFT JOIN listings n ON n.ladder_id = s.ladder_id AND n.puuid = s.puuid AND n.snapshot_date = d.day_after

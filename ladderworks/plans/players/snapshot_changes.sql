-- uses: listings, ladder_days
SELECT ladder_id, snapshot_date, puuid,
       CASE WHEN o.league IS NULL THEN 'entered' WHEN n.league IS NULL THEN 'left' ELSE 'updated' END AS change_type,
       o.league AS old_league, n.league AS new_league, o.league_points AS old_points, n.league_points AS new_points,
       o.wins AS old_wins, n.wins AS new_wins, o.losses AS old_losses, n.losses AS new_losses
FROM (
  SELECT l.* REPLACE (day_after AS snapshot_date) FROM listings l JOIN ladder_days USING (ladder_id, snapshot_date)
  WHERE day_after IS NOT NULL
) o FULL JOIN (
  SELECT l.* FROM listings l JOIN ladder_days USING (ladder_id, snapshot_date) WHERE day_before IS NOT NULL
) n USING (ladder_id, snapshot_date, puuid)
WHERE o.league IS DISTINCT FROM n.league OR o.league_points IS DISTINCT FROM n.league_points
   OR o.wins IS DISTINCT FROM n.wins OR o.losses IS DISTINCT FROM n.losses

SELECT puuid, count(DISTINCT ladder_id) AS ladders, count(DISTINCT snapshot_date) AS days_listed,
       count(DISTINCT snapshot_date) FILTER (league = 'challenger') AS challenger_days,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, max(points) AS peak_points,
       first(snapshot_date ORDER BY points DESC, snapshot_date, ladder_id) AS peak_date,
       first(ladder_id ORDER BY points DESC, snapshot_date, ladder_id) AS peak_ladder_id,
       min(league) FILTER (league IN ('challenger', 'grandmaster', 'master')) AS best_league
FROM (SELECT *, coalesce(league_points, 0) AS points FROM ladder_entries WHERE puuid <> '')
GROUP BY puuid

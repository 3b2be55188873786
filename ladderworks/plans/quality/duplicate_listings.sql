-- uses: ranked_entries
SELECT ladder_id, snapshot_date, puuid, count(*) AS listings, list_sort(list(DISTINCT league)) AS leagues,
       min(league_points) AS min_points, max(league_points) AS max_points
FROM ranked_entries
WHERE puuid <> ''
GROUP BY ladder_id, snapshot_date, puuid
HAVING count(*) > 1

-- uses: listings, ladder_days
WITH moves AS (
  SELECT ladder_id, snapshot_date, o.league AS from_league, n.league AS to_league
  FROM (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM listings) o
  FULL JOIN listings n USING (ladder_id, snapshot_date, puuid)
)
SELECT snapshot_date, from_league, to_league, count(*) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_league) AS share
FROM moves JOIN ladder_days USING (ladder_id, snapshot_date)
WHERE day_before = snapshot_date - 1
GROUP BY snapshot_date, from_league, to_league

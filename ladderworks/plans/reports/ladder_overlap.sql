WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY ladder_id) AS players
  FROM (SELECT DISTINCT ladder_id, puuid FROM ladder_entries WHERE puuid <> '')
)
SELECT a.ladder_id AS ladder_a, b.ladder_id AS ladder_b, a.players AS players_a, b.players AS players_b,
       count(*) AS shared_players, count(*) / (a.players + b.players - count(*)) AS jaccard
FROM members a JOIN members b ON a.puuid = b.puuid AND a.ladder_id < b.ladder_id
GROUP BY a.ladder_id, b.ladder_id, a.players, b.players

WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY fetched_at, lookup_id) AS n
  FROM (SELECT DISTINCT * FROM account_responses)
), episodes AS (
  SELECT arg_min(lookup_id, n) AS first_lookup_id, client_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
         count(*) AS lookups, count(DISTINCT puuid) AS players, max(n) AS last_n
  FROM (SELECT *, n - row_number() OVER (PARTITION BY client_id ORDER BY n) AS stretch FROM numbered WHERE status = 429)
  GROUP BY client_id, stretch
)
SELECT * EXCLUDE (last_n),
       (SELECT min(fetched_at) FROM numbered s WHERE s.client_id = e.client_id AND s.status = 200 AND s.n > e.last_n)
         AS recovered_at
FROM episodes e

WITH marked AS (
  SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY client_id ORDER BY fetched_at) + INTERVAL 5 MINUTE AS after_pause
  FROM (SELECT DISTINCT * FROM account_responses)
)
SELECT client_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS lookups,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failures
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_id ORDER BY fetched_at) AS pauses FROM marked)
GROUP BY client_id, pauses

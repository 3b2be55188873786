SELECT client_id, window_start, count(*) AS requests, count(*) FILTER (status = 429) AS throttled,
       count(*) > 100 AS over_quota
FROM (
  SELECT *, unnest([date_trunc('minute', fetched_at), date_trunc('minute', fetched_at) - INTERVAL 1 MINUTE]) AS window_start
  FROM (SELECT DISTINCT * FROM account_responses WHERE landed_at <= fetched_at + INTERVAL 1 HOUR)
)
GROUP BY client_id, window_start
HAVING requests > 100 OR throttled >= 5

SELECT client_id, CAST(fetched_at + INTERVAL 9 HOUR AS DATE) AS request_date, count(*) AS requests,
       max(in_1s) AS peak_1s, max(in_120s) AS peak_120s,
       count(*) FILTER (in_1s > 20) AS short_breaches, count(*) FILTER (in_120s > 100) AS long_breaches,
       count(*) FILTER (status = 429) AS throttled
FROM (
  SELECT *, count(*) OVER (timeline RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS in_1s,
         count(*) OVER (timeline RANGE BETWEEN 119999999 PRECEDING AND CURRENT ROW) AS in_120s
  FROM (SELECT DISTINCT * FROM account_responses)
  WINDOW timeline AS (PARTITION BY client_id ORDER BY epoch_us(fetched_at))
)
GROUP BY client_id, request_date

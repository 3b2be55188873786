WITH answers AS (
  SELECT run_id, count(*) FILTER (is_last AND status = 200 AND league IN ('challenger', 'grandmaster', 'master')) AS ok,
         max(fetched_at) AS last_at
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, league ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_last
        FROM league_responses)
  GROUP BY run_id
), asked AS (
  SELECT run_id, count(DISTINCT lookup_id) AS sent, count(DISTINCT puuid) AS ids,
         count(*) FILTER (is_last AND status IS DISTINCT FROM 200) AS failed, max(fetched_at) AS last_at
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, puuid ORDER BY fetched_at DESC, lookup_id DESC) = 1 AS is_last
        FROM account_responses)
  GROUP BY run_id
)
SELECT run_id, ladder_id, coalesce(ok, 0) AS leagues_ok, coalesce(sent, 0) AS lookups, coalesce(ids, 0) AS ids_asked,
       coalesce(failed, 0) AS ids_failed, greatest(answers.last_at, asked.last_at) AS finished_at,
       CASE WHEN leagues_ok = 0 OR ids_failed = ids_asked THEN 'failed'
            WHEN leagues_ok = 3 AND ids_failed = 0 THEN 'complete' ELSE 'partial' END AS outcome
FROM collection_runs LEFT JOIN answers USING (run_id) LEFT JOIN asked USING (run_id)

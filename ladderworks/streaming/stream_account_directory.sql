-- uses: decoded_lookups
SELECT puuid,
       arg_min(summoner_name, age) FILTER (summoner_name IS NOT NULL) AS summonerName,
       max(fetched_at) FILTER (summoner_name IS NOT NULL) AS named_at,
       max(status) FILTER (age = 1) AS last_status, max(fetched_at) AS last_fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, lookup_id DESC) AS age FROM decoded_lookups)
GROUP BY puuid

-- uses: decoded_lookups
SELECT puuid, status, game_name AS gameName, tag_line AS tagLine, summoner_name AS summonerName, fetched_at,
       count(*) OVER (PARTITION BY puuid) AS attempts
FROM decoded_lookups
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, lookup_id DESC) = 1

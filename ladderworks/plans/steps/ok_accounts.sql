-- uses: decoded_lookups
SELECT run_id, puuid, game_name AS gameName, tag_line AS tagLine FROM decoded_lookups
QUALIFY row_number() OVER (PARTITION BY run_id, puuid ORDER BY fetched_at DESC, lookup_id DESC) = 1 AND status = 200

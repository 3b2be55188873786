-- uses: decoded_lookups
SELECT lookup_id, game_name AS gameName, tag_line AS tagLine, defect FROM decoded_lookups

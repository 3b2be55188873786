SELECT puuid, game_name, tag_line, nullif(game_name, '') || '#' || nullif(tag_line, '') AS summonerName FROM accounts

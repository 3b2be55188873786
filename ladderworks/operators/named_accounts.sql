-- The stored accounts with a complete name.
SELECT puuid, game_name || '#' || tag_line AS summonerName
FROM accounts
WHERE status = 200 AND game_name <> '' AND tag_line <> ''

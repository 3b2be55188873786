-- uses: collected_players
SELECT * FROM collected_players

-- uses: archive_by_tier
SELECT tier, numberOfPlayers, totalPlayers, percentage FROM archive_by_tier

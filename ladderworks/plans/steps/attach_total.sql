-- uses: archive_by_tier
SELECT tier, numberOfPlayers, totalPlayers FROM archive_by_tier

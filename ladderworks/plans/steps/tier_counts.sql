-- uses: archive_by_tier
SELECT tier, numberOfPlayers FROM archive_by_tier

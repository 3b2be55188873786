-- uses: archive_by_tier
SELECT tier, averageWinRate, averageLeaguePoints, numberOfPlayers FROM archive_by_tier

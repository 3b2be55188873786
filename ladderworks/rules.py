"""Ladder collection and validation rules, used as job defaults."""

from types import MappingProxyType
from typing import NamedTuple


class Quota(NamedTuple):
    """A rate limit per API key: at most `requests` in any sliding window of `seconds`."""

    requests: int
    seconds: int


# Leagues from highest to lowest, which is also the collection order.
LEAGUES = ("challenger", "grandmaster", "master")

# Maximum entries per league in a snapshot. Leagues not listed here are uncapped.
CAPPED_LEAGUE = "master"
CAP = 100
CAPS = MappingProxyType({CAPPED_LEAGUE: CAP})

# Time zone that defines day boundaries for the daily run. All stored timestamps are UTC.
SCHEDULE_ZONE = "Asia/Seoul"

# Snapshot validation requirements.
MIN_SNAPSHOT_BYTES = 10
PLAYER_KEY = "puuid"

# The database table that analysts query.
SUMMARY_TABLE = "league_summary_stats"

# HTTP status codes that get special handling.
HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429

# API rate limits per key, and a delay between name lookups that satisfies both.
SHORT_QUOTA = Quota(requests=20, seconds=1)
LONG_QUOTA = Quota(requests=100, seconds=120)
LOOKUP_PAUSE_MS = 1300

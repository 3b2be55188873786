"""Test data for one run of one ladder, covering every possible entry outcome. Names and ids are synthetic."""

from tests.tables import make_league_response, make_lookup

CAPS = {"master": 2}

ENTRIES = {
    "challenger": [
        {"puuid": "a", "leaguePoints": 1500, "rank": "I", "wins": 60, "losses": 40},
        {"puuid": "b", "rank": "I", "wins": 1, "losses": 0},
        {"puuid": "c", "leaguePoints": 900, "rank": "I", "wins": 0, "losses": 0},
        {"puuid": "", "leaguePoints": 800, "rank": "I", "wins": 5, "losses": 5},
    ],
    "grandmaster": [
        {"puuid": "d", "leaguePoints": 700, "rank": "I", "wins": 5, "losses": 5},
        {"puuid": "e", "leaguePoints": 650, "rank": "I", "wins": 5, "losses": 5},
        {"puuid": "a", "leaguePoints": 600, "rank": "I", "wins": 1, "losses": 3},
        {"puuid": "f", "leaguePoints": 500, "rank": "I", "losses": 4},
    ],
    "master": [
        {"puuid": "i", "leaguePoints": 100, "rank": "I", "wins": 3, "losses": 1},
        {"puuid": "h", "leaguePoints": 300, "rank": "I", "wins": 5, "losses": 5},
        {"puuid": "g", "leaguePoints": 100, "rank": "I", "wins": 1, "losses": 9},
    ],
}

# Player, status, name, tag.
ACCOUNT_RESPONSES = [
    ("a", 200, "가람", "KR1"),
    ("b", 200, "Bo", "KR2"),
    ("c", 200, "Cy", "KR3"),
    ("d", 429, "Di", "KR0"),
    ("e", 200, "Eli", ""),
    ("f", 200, " ", "KR4"),
    ("i", 200, "Io", "KR5"),
    ("h", 404, "Hu", "KR0"),
    ("g", 200, "Gil", "KR6"),
]

SNAPSHOT = [
    ("CHALLENGER", "가람#KR1", "a", 1500, "I", 60, 40),
    ("CHALLENGER", "Bo#KR2", "b", 0, "I", 1, 0),
    ("CHALLENGER", "Cy#KR3", "c", 900, "I", 0, 0),
    ("GRANDMASTER", "가람#KR1", "a", 600, "I", 1, 3),
    ("GRANDMASTER", " #KR4", "f", 500, "I", None, 4),
    ("MASTER", "Io#KR5", "i", 100, "I", 3, 1),
]

# Tier, mean win rate, mean points, players, total, percentage.
EXPECTED_SUMMARY = [
    ("CHALLENGER", 0.8, 800.0, 3, 6, 50.0),
    ("GRANDMASTER", 0.25, 550.0, 2, 6, 100 / 3),
    ("MASTER", 0.75, 100.0, 1, 6, 100 / 6),
]


def league_responses(run_id: int = 1, failed: tuple[str, ...] = ()) -> list[dict]:
    return [
        make_league_response(
            run_id * 10 + i,
            league,
            entries,
            run_id=run_id,
            status=503 if league in failed else 200,
        )
        for i, (league, entries) in enumerate(ENTRIES.items())
    ]


def lookups(run_id: int = 1) -> list[dict]:
    return [
        make_lookup(run_id * 100 + i, puuid, name, tag, run_id=run_id, status=status)
        for i, (puuid, status, name, tag) in enumerate(ACCOUNT_RESPONSES)
    ]

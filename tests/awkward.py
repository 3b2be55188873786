"""Small test tables covering the edge cases that their data contracts allow.

Values are sampled from short lists and timestamps at coarse intervals, so ties, duplicates and boundary values are
common. All names and malformed documents are synthetic.
"""

import json
import random
from datetime import timedelta

from tests.tables import (
    account,
    at,
    day,
    make_entry,
    make_league_response,
    make_lookup,
    record,
    run,
    make_snapshot,
    make_upload,
)

LEAGUES = ["challenger", "grandmaster", "master"]
PLAYERS = [f"p{i}" for i in range(24)] + ["P1", " p1", "p1 ", "한", "😀", "￮"]
EXTRA_PLAYERS = [f"crowd{i}" for i in range(104)]
NAMES = [
    "Ann",
    "ann",
    "A nn",
    "Zoë",
    "Zoë",
    "가람",
    " ",
    'a"b,c',
    "x\\y",
    "a#b",
    "😀",
    "￮",
    "a b",
]
POINTS = [None, 0, 0, 0, 10, 10, 20, 50, 99, 100, 500, 1500, -5]
RANKS = ["I", "I", "I", "II", "i", " I", "", None]
STATUSES = [200] * 9 + [429, 429, 404, 403, 500, 599, 600, None]
WRONG_TYPE_VALUES = [None, "7", 1.5, 2.0, True, [1], {"a": 1}]
NON_OBJECTS = [None, 5, "has puuid", ["puuid"]]
UNREADABLE_BODIES = [
    None,
    "",
    " ",
    "<html>busy</html>",
    '{"entries":[{"puuid":"p1"},',
    "[]",
    "null",
    "{'a':1}",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = _make_runs()
    files = _make_files(rng)
    return {
        "ladders": [
            {
                "ladder_id": ladder_id,
                "realm": realm,
                "platform": "x1",
                "queue_type": queue,
            }
            for ladder_id, realm, queue in [
                (1, "north", "solo"),
                (2, None, "solo"),
                (3, "north", "team"),
                (9, "", "a"),
            ]
        ],
        "collection_runs": runs,
        "league_responses": _with_duplicates(rng, _make_league_responses(rng, runs)),
        "account_responses": _with_duplicates(
            rng, _make_lookups(rng, runs) + _make_request_bursts(rng)
        ),
        "accounts": _make_accounts(rng),
        "ladder_entries": _with_duplicates(rng, _entries(rng)),
        "player_snapshots": _make_snapshots(rng),
        "expected_snapshots": [*files[2:], make_upload("never/arrived", b"")],
        "snapshot_files": files,
        "snapshot_lines": _make_lines(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_totals(rng: random.Random, base: int) -> dict:
    typical = (base + 5, base + 3)
    edge_cases = [
        (None, base),
        (base, None),
        (0, 0),
        (1, -1),
        (5, -1),
        (base, 0),
        (1, 49),
        (29, 21),
        (2, 1),
    ]
    wins, losses = typical if rng.random() < 0.8 else rng.choice(edge_cases)
    return {"wins": wins, "losses": losses}


def _maybe_corrupt(rng: random.Random, document: dict) -> object:
    """Return the JSON object, occasionally with a missing key or a wrong type, or replaced by a non-object."""
    random_value = rng.random()
    key = rng.choice(list(document))
    if random_value < 0.04:
        return rng.choice([*NON_OBJECTS, {}])
    if random_value < 0.10:
        return {name: value for name, value in document.items() if name != key} | {
            key.upper(): 1
        }
    if random_value < 0.22:
        return document | {
            key: rng.choice([*WRONG_TYPE_VALUES, 7]),
            "extra.key": {"puuid": "nested"},
        }
    return document


def _make_runs() -> list[dict]:
    starts = [
        (1, 0),
        (1, 24),
        (1, 24),
        (2, 23.99),
        (2, 30),
        (3, 5),
        (4, 47.99),
        (5, 25),
        (6, 26),
        (7, 27),
        (8, 28),
    ]
    return [
        run(i + 1, ladder_id, at(hours=hours))
        for i, (ladder_id, hours) in enumerate(starts)
    ]


def _make_league_responses(rng: random.Random, runs: list[dict]) -> list[dict]:
    responses = []
    ids = iter(rng.sample(range(1000), 1000))
    for run_row in [*runs[:-1], run(99)]:
        for league in [*LEAGUES, "Master", "diamond"]:
            for _ in range(rng.choice([1, 1, 2, 3])):
                puuids = rng.choices([*PLAYERS, "", None], k=rng.choice([0, 3, 8]))
                if league == "master" and run_row["run_id"] in (3, 5):
                    puuids += EXTRA_PLAYERS[: rng.choice([92, 104])]
                entries = [
                    _maybe_corrupt(
                        rng,
                        {"puuid": p, "leaguePoints": rng.choice(POINTS), "rank": "I"}
                        | _make_totals(rng, 5),
                    )
                    for p in puuids
                ]
                fetched_at = run_row["started_at"] + timedelta(
                    minutes=rng.choice([0, 0, 1])
                )
                response = make_league_response(
                    next(ids), league, entries, fetched_at, run_id=run_row["run_id"]
                )
                response["status"] = rng.choice([200] * 8 + [503, None])
                if rng.random() < 0.1:
                    response["body"] = rng.choice(
                        ["{}", '{"entries":null}', '{"entries":{"puuid":"p1"}}']
                    )
                if run_row["run_id"] in (1, 8, 99) and rng.random() < 0.6:
                    response["body"] = rng.choice(UNREADABLE_BODIES)
                responses.append(response)
    return responses


def _make_lookups(rng: random.Random, runs: list[dict]) -> list[dict]:
    lookups = []
    ids = iter(rng.sample(range(10_000), 10_000))
    for run_row in [*runs[:-1], run(99)]:
        puuids = [*PLAYERS, "", *rng.choices(PLAYERS, k=15)] + (
            EXTRA_PLAYERS if run_row["run_id"] in (3, 5) else []
        )
        for puuid in puuids:
            fetched_at = run_row["started_at"] + timedelta(
                minutes=rng.choice([0, 1, 1, 2, 7, 12, 18, 180, 181, -1])
            )
            name = rng.choice([*NAMES, "", 5])
            tag = rng.choice(["1"] * 8 + ["", None])
            row = make_lookup(
                next(ids),
                puuid,
                name,
                tag,
                fetched_at,
                run_id=run_row["run_id"],
                status=rng.choice(STATUSES),
            )
            row["client_id"] = run_row["ladder_id"] % 3
            row["landed_at"] += timedelta(
                seconds=rng.choice([0, 5, 3600, 3601, 200_000])
            )
            if run_row["run_id"] in (2, 9, 99) and rng.random() < 0.4:
                row["body"] = rng.choice(UNREADABLE_BODIES)
            lookups.append(row)
    return lookups


def _make_request_bursts(rng: random.Random) -> list[dict]:
    """Generate lookups from an API key that exceeds its rate limit around midnight in Seoul, ending in 429s."""
    offsets = [
        rng.choice([-120, -119.5, -60, -1, -0.5, 0, 0.000001, 1, 59, 60, 119, 120])
        for _ in range(260)
    ]
    return [
        make_lookup(
            20_000 + i,
            rng.choice(["probe", "probe", "p1"]),
            fetched_at=at(days=1, seconds=offset),
            client_id=7,
            run_id=99,
            status=429 if offset >= 119 else rng.choice([200, 429, 429, None]),
        )
        for i, offset in enumerate(offsets)
    ]


def _make_accounts(rng: random.Random) -> list[dict]:
    return [
        account(
            puuid,
            status=rng.choice(STATUSES),
            game_name=rng.choice([*NAMES, "", None]),
            tag_line=rng.choice(["1"] * 6 + ["", None, " 1"]),
            fetched_at=rng.choice(
                [
                    at(days=1, minutes=1),
                    at(days=9, hours=9),
                    at(days=9, hours=8.99),
                    at(days=15),
                ]
            ),
        )
        for puuid in [*PLAYERS[3:], *EXTRA_PLAYERS[5:], ""]
    ]


def _entries(rng: random.Random) -> list[dict]:
    days_by_ladder = {
        1: range(17),
        2: [0, 1, 2, 5, 6, 9, 15, 16],
        3: [3, 4, 5, 6],
        4: [9, 16],
        5: [7],
        70: [15, 16],
    }
    entries = []
    for ladder_id, days in days_by_ladder.items():
        members = rng.sample(PLAYERS, 20)
        for day_offset in days:
            listings = [
                (p, rng.choice([*LEAGUES, "master", "master"]))
                for p in members
                if rng.random() < 0.8
            ]
            listings += [
                (
                    rng.choice([*members, "", None]),
                    rng.choice([*LEAGUES, "Master", "diamond"]),
                )
                for _ in "abcd"
            ]
            if ladder_id == 2 and day_offset in (5, 6, 16):
                master_count = sum(league == "master" for _, league in listings)
                listings += [
                    (p, "master")
                    for p in EXTRA_PLAYERS[
                        : {5: 100 - master_count, 6: 101 - master_count, 16: 104}[
                            day_offset
                        ]
                    ]
                ]
            positions = rng.sample(range(30_000), len(listings))
            for (puuid, league), entry_pos in zip(listings, positions):
                totals = (
                    _make_totals(rng, day_offset * 3)
                    if puuid not in PLAYERS[:6]
                    else {"wins": 9, "losses": 9}
                )
                row = make_entry(
                    puuid, day_offset, league, entry_pos, ladder_id=ladder_id, **totals
                )
                row["landed_at"] += timedelta(
                    seconds=rng.choice([0, 60, 86_400, 86_401, 900_000])
                )
                entries.append(
                    row
                    | {"league_points": rng.choice(POINTS), "rank": rng.choice(RANKS)}
                )
    return entries + [make_entry(None, 8, ladder_id=3), make_entry("", 3, ladder_id=6)]


def _make_snapshots(rng: random.Random) -> list[dict]:
    days_by_ladder = {
        1: range(-9, 3),
        2: [-9, -8, -7, -6, -2, 0],
        3: [-5, -4, -3],
        4: [2],
    }
    rows = []
    for ladder_id, days in days_by_ladder.items():
        previous = []
        for day_offset in days:
            tiers = rng.choice(
                [[league.upper() for league in LEAGUES]] * 3
                + [["MASTER", "Master", ""], [' a,"b']]
            )
            current = [
                make_snapshot(
                    puuid,
                    ladder_id=ladder_id,
                    tier=rng.choice(tiers),
                    summoner_name=rng.choice(
                        [f"{puuid}#1"] * 12
                        + [f"{name}#1" for name in NAMES[:2]]
                        + NAMES[-3:]
                    ),
                    league_points=rng.choice(POINTS),
                    rank=rng.choice(RANKS),
                    **_make_totals(rng, 20 + day_offset),
                )
                for puuid in rng.choices(
                    PLAYERS[ladder_id * 5 :], k=rng.choice([3, 9, 12, 12, 12, 15, 16])
                )
            ]
            if day_offset in (-7, -6, -2):
                current = previous[::-1]
            if day_offset == -4:
                # Reuse the previous day's records, dropping one and duplicating another.
                current = previous[1:] + previous[-1:]
            collected_at = at(days=day_offset, hours=rng.choice([0, 0, 23.99, 24]))
            for row in current + (current[:1] if day_offset == 1 else []):
                landed_at = collected_at + timedelta(hours=rng.choice([0, 0, 24, 50]))
                rows.append(
                    row
                    | {
                        "snapshot_date": day(day_offset),
                        "collected_at": collected_at,
                        "landed_at": landed_at,
                    }
                )
            previous = current
    return rows


def _make_files(rng: random.Random) -> list[dict]:
    edge_cases = [
        b"",
        b"[]",
        b"[{}]",
        b'[{"a":1}]',
        b'[{"a":12}]',
        b"[        ]",
        b'[{"puuid":"a"},{"puuid":',
    ]
    edge_cases += [
        b"[{'puuid':'a'}]",
        b'[{"puuid":"\xff"}]',
        b'{"puuid":"a"}',
        b'["has puuid"]',
        b'[{"puuid":null}]',
    ]
    edge_cases += [
        b"1234567890",
        b'[{"PUUID":1},{"puuid":"a"}]',
        b'\n [{"puuid":"\\ud55c\\n"}]\n',
    ]
    well_formed = [
        [
            _maybe_corrupt(
                rng,
                record(
                    p,
                    tier=rng.choice(["MASTER", "", " x", "a\nb", None]),
                    **_make_totals(rng, 4),
                ),
            )
            for p in rng.choices(PLAYERS, k=6)
        ]
        for _ in range(20)
    ]
    contents = rng.sample(edge_cases + well_formed, len(edge_cases + well_formed))
    files = [
        make_upload(
            f"raw/{i},{rng.choice(NAMES)}",
            content,
            rng.choice([1, 1, 2, 3, 8]),
            rng.choice([0, 1, 2]),
        )
        for i, content in enumerate(contents)
    ]
    return files + [
        make_upload("raw/only-bad", b"[]", 9),
        make_upload("raw/also-bad", b"", 9),
    ]


def _make_lines(rng: random.Random) -> list[dict]:
    valid = [
        json.dumps(record("p1")),
        ' {"puuid":null}\t',
        '{"puuid":5,"wins":"3"}',
        "",
        " \t",
    ]
    invalid = [
        '{"puuid":"a"',
        "{'puuid':'a'}",
        '[{"puuid":"a"}]',
        '{"Puuid":"a"}',
        "7",
        "null",
        " ",
    ]
    files = {
        "good": valid,
        "mixed": rng.choices(valid + invalid, k=40),
        "blank": ["", " "],
        "bad": invalid,
    }
    return [
        {
            "object_key": key,
            "line_no": i * 2 + 1,
            "ladder_id": 1,
            "snapshot_date": day(0),
            "line_text": text,
        }
        for key, lines in files.items()
        for i, text in enumerate(lines)
    ]

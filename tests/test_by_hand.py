"""Test reports on small inputs against hand-computed results."""

import pytest

from ladderworks.catalog import all_queries
from tests.compare import assert_same_rows
from tests.tables import (
    account,
    at,
    day,
    make_entry,
    make_league_response,
    make_lookup,
    run,
    make_snapshot,
    write_tables,
)

QUERIES = all_queries()


@pytest.fixture
def result(spark, tmp_path_factory):
    def run_query(name, *args, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path_factory.mktemp("data"), **tables), *args
        ).collect()

    return run_query


def test_burst_counts_toward_short_rate_limit_for_one_second(result):
    burst = [make_lookup(i, "a", fetched_at=at(seconds=-0.5)) for i in range(20)]
    later_lookups = [
        make_lookup(20, "a", fetched_at=at(seconds=0.25), status=429),
        make_lookup(21, "a", fetched_at=at(seconds=0.5)),
    ]
    expected = [(1, day(-1), 20, 20, 20, 0, 0, 0), (1, day(0), 2, 21, 22, 1, 0, 1)]
    assert_same_rows(
        result(
            "rate_limit_breaches", account_responses=[*burst, *later_lookups, burst[0]]
        ),
        expected,
    )


def test_tier_spells_end_on_tier_change_or_exit_but_not_on_collection_gap(result):
    rows = [
        make_entry("a", 0),
        make_entry("a", 2, league_points=150),
        make_entry("a", 3, "grandmaster"),
    ]
    rows += [
        make_entry("b", 0, entry_pos=1, league_points=None),
        make_entry("b", 3, entry_pos=1),
    ]
    expected = [
        (1, "a", day(0), day(2), "master", 2, 150, "moved"),
        (1, "a", day(3), day(3), "grandmaster", 1, 100, "open"),
        (1, "b", day(0), day(0), "master", 1, 0, "left"),
        (1, "b", day(3), day(3), "master", 1, 100, "open"),
    ]
    assert_same_rows(result("tier_spells", ladder_entries=rows), expected)


def test_snapshot_is_stale_when_records_match_previous_including_duplicates(result):
    players_by_day = {0: "ab", 1: "ba", 4: "ab", 5: "abb", 6: "bab"}
    rows = [
        make_snapshot(puuid, offset, wins=None)
        for offset, puuids in players_by_day.items()
        for puuid in puuids
    ]
    expected = [
        (1, day(1), day(0), day(0), 2),
        (1, day(4), day(1), day(0), 2),
        (1, day(6), day(5), day(5), 3),
    ]
    assert_same_rows(result("stale_snapshots", player_snapshots=rows), expected)


def test_each_entry_is_counted_under_exactly_one_outcome(result):
    ranked_puuids = ["", "unknown", "refused", "nameless", *["kept"] * 99]
    rows = [
        make_entry(puuid, entry_pos=pos, league_points=1000 - pos)
        for pos, puuid in enumerate(ranked_puuids)
    ]
    rows += [*rows[:50], *[make_entry("kept", league="challenger")] * 2]
    accounts = [
        account("refused", status=429),
        account("nameless", tag_line=""),
        account("kept"),
    ]
    expected = [
        (1, day(0), "master", 103, 100, 3, 1, 2, 1, 96),
        (1, day(0), "challenger", 1, 1, 0, 0, 0, 0, 1),
    ]
    assert_same_rows(
        result("collection_counts", ladder_entries=rows, accounts=accounts), expected
    )


def test_run_with_no_valid_players_is_reported_as_skipped(result, output):
    tables = {
        "collection_runs": [run(1)],
        "league_responses": [make_league_response(1, "master", [{"puuid": "a"}])],
    }
    assert result(
        "skip_empty_snapshot", output, account_responses=[make_lookup(1, "a")], **tables
    ) == [(1, 1, 1, True, 1)]
    assert result("skip_empty_snapshot", output, **tables) == [(1, 1, 0, False, 1)]


def test_response_body_must_be_a_single_valid_json_document(result):
    # These malformed bodies are synthetic.
    valid_body = '{"entries":[{"puuid":"a"},{"puuid":"x","puuid":"b"}]}'
    bodies = [
        valid_body,
        f"{valid_body}<html>",
        f"{valid_body}}}",
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
    ]
    responses = [
        make_league_response(i, "master", [], body=body, run_id=i)
        for i, body in enumerate(bodies)
    ]
    assert sorted(
        row.puuid for row in result("flatten_entries", league_responses=responses)
    ) == ["a", "b"]

    account_body = '{"x":1,"x":2,"gameName":"Old","gameName":"New","tagLine":"1"}'
    lookups = [
        make_lookup(1, "a", body=account_body),
        make_lookup(2, "b", body=f"{account_body} <html>"),
        make_lookup(3, "c", body="null"),
    ]
    expected = [
        (1, "New", "1", None),
        (2, None, None, "not_json"),
        (3, None, None, "not_object"),
    ]
    assert_same_rows(result("json_fields", account_responses=lookups), expected)

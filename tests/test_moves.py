"""Tests for the change feed: snapshot gaps, edge-case rows and shuffle volume."""

import re

from pyspark.sql.functions import col

from ladderworks.operators import listings
from ladderworks.plans.players.movement import build_change_feed
from ladderworks.session import preferring
from tests.compare import assert_same_rows
from tests.tables import day, make_entry, make_df


def changes(entries):
    return build_change_feed(entries).select(
        "ladder_id", "snapshot_date", "puuid", "change_type", "old_points", "new_points"
    )


def test_handles_gaps_duplicates_and_missing_keys(spark):
    # Ladder 1 has players on days 0, 1, 2 and 5. Day 3 has only rows with a null or empty puuid.
    rows = [
        make_entry("a", n, league_points=points)
        for n, points in [(0, None), (1, 0), (2, 7), (5, 8)]
    ] * 2
    rows += [
        make_entry("a", 2, entry_pos=1),
        make_entry("b", 0),
        make_entry("b", 2),
        make_entry(None, 3),
        make_entry("", 3),
    ]
    rows += [
        make_entry("c", snapshot_date=None),
        *(make_entry("a", n, ladder_id=None, league_points=n) for n in (0, 1, 4)),
    ]
    assert_same_rows(
        changes(make_df(spark, "ladder_entries", rows)).collect(),
        [
            (1, day(2), "a", "updated", 0, 7),
            (1, day(5), "a", "updated", 7, 8),
            (1, day(1), "b", "left", 100, None),
            (1, day(2), "b", "entered", None, 100),
            (1, day(5), "b", "left", 100, None),
            (None, day(1), "a", "updated", 0, 1),
            (None, day(4), "a", "updated", 1, 4),
        ],
    )


def test_shuffles_entries_once_and_reshuffles_only_streak_boundaries(
    spark, monkeypatch
):
    join_inputs = []
    original_join_groups = listings.join_groups

    def spy_join_groups(df, *args):
        join_inputs.append(df)
        return original_join_groups(df, *args)

    monkeypatch.setattr(listings, "join_groups", spy_join_groups)
    rows = [
        make_entry(f"p{player}", n, league_points=n)
        for player in range(100)
        for n in range(10)
    ]
    with preferring(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plan = (
            build_change_feed(make_df(spark, "ladder_entries", rows))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(.*puuid", plan)) == 1
        and "Broadcast" not in plan
    )
    assert [boundaries.count() for boundaries in join_inputs] == [200]


def test_hot_key_is_deduplicated_before_repartitioning(spark):
    rows = [make_entry(f"p{player}", n) for player in range(200) for n in (0, 1)]
    rows += [
        make_entry("hot", n, entry_pos=position, league_points=n + position)
        for position in range(200)
        for n in (0, 1)
    ]
    entries = make_df(spark, "ladder_entries", rows)
    assert (
        listings._repartition_by_member(entries).filter(col("puuid") == "hot").count()
        == 2
    )
    assert changes(entries).collect() == [(1, day(1), "hot", "updated", 0, 1)]

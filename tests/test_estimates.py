"""Tests that sketches and samples stay within their error bounds on edge-case data and inputs above their capacity."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_add,
    floor,
    greatest,
    lit,
    sort_array,
    when,
    xxhash64,
)

from ladderworks.plans.collection.sampling import sample_league
from ladderworks.plans.lookups.quota import find_frequent_ids
from ladderworks.plans.reports.estimates import (
    estimate_points_quantiles,
    estimate_player_overlap,
    estimate_distinct_players,
)
from ladderworks.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import day


@pytest.fixture(scope="module", params=["awkward", "large"])
def entries(request, spark, awkward_dir):
    if request.param == "awkward":
        return read_table(spark, awkward_dir, "ladder_entries")
    row_id = col("id")
    return spark.range(160_000, numPartitions=5).select(
        (row_id % 3 + 1).alias("ladder_id"),
        date_add(lit(day(0)), (row_id % 4 * 3).cast("int")).alias("snapshot_date"),
        lit("master").alias("league"),
        concat(lit("p"), floor(row_id / 4) + row_id % 4 * 15_000).alias("puuid"),
        greatest(xxhash64(row_id) % 3_000, lit(0)).alias("league_points"),
    )


@pytest.fixture(scope="module")
def rows(entries):
    return entries.toArrow().to_pylist()


def group_players_by(rows, key_func):
    players = defaultdict(set)
    for row in rows:
        if row["puuid"]:
            players[key_func(row)].add(row["puuid"])
    return players


def test_distinct_player_estimates_are_within_tolerance(entries, rows):
    daily_ids = group_players_by(
        rows, lambda row: (row["snapshot_date"], row["league"])
    )
    estimates = estimate_distinct_players(entries).collect()
    assert sorted(row[:2] for row in estimates) == sorted(daily_ids)
    for date, league, daily_players, weekly_players in estimates:
        weekly_ids = set().union(
            *(
                ids
                for (d, name), ids in daily_ids.items()
                if name == league and 0 <= (date - d).days < 7
            )
        )
        assert daily_players == pytest.approx(
            len(daily_ids[date, league]), rel=0.05, abs=2
        )
        assert weekly_players == pytest.approx(len(weekly_ids), rel=0.05, abs=2)


def test_player_overlap_estimates_are_within_tolerance(entries, rows):
    daily_ids = group_players_by(rows, lambda row: row["snapshot_date"])
    estimates = estimate_player_overlap(entries).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(daily_ids), 2)
    )
    for earlier, later, intersection_estimate, union_estimate in estimates:
        union_size = len(daily_ids[earlier] | daily_ids[later])
        assert union_estimate == pytest.approx(
            union_size, abs=max(2, 0.05 * union_size)
        )
        assert intersection_estimate == pytest.approx(
            len(daily_ids[earlier] & daily_ids[later]), abs=max(2, 0.05 * union_size)
        )


def test_points_quantiles_are_within_rank_error(spark, awkward_dir, entries, rows):
    ladders = read_table(spark, awkward_dir, "ladders")
    realms = {row.ladder_id: row.realm for row in ladders.collect()}
    groups = defaultdict(list)
    for row in rows:
        if row["league_points"] is not None:
            groups[realms.get(row["ladder_id"]), row["league"]].append(
                row["league_points"]
            )
    estimates = estimate_points_quantiles(entries, ladders).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(groups, 6)
    for realm, league, percentile, count, points in estimates:
        values = groups[realm, league]
        assert count == len(values) and points in values
        assert 100 * sum(value < points for value in values) <= (percentile + 1) * count
        assert (
            100 * sum(value <= points for value in values) >= (percentile - 1) * count
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_finds_frequent_ids_in_long_tailed_data(spark, partitions):
    total, row_id = 300_000, col("id")
    puuid = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 3_000 < 300, concat(lit("often"), floor(row_id % 300 / 5)))
        .when(row_id % 3_000 < 600, concat(lit("sometimes"), row_id % 300))
        .otherwise(concat(lit("once"), row_id))
    )
    lookups = spark.range(total, numPartitions=partitions).select(puuid.alias("puuid"))
    counts = Counter(lookups.toArrow()["puuid"].to_pylist())
    estimates = {row.puuid: row for row in find_frequent_ids(lookups).collect()}
    assert (
        len(
            heavy_hitters := {
                puuid for puuid, count in counts.items() if count >= 0.001 * total
            }
        )
        == 61
    )
    assert heavy_hitters <= set(estimates)
    for puuid, row in estimates.items():
        assert counts[puuid] >= 0.0005 * total and row.total_lookups == total
        assert abs(row.lookups - counts[puuid]) <= 0.0005 * total


def test_frequent_ids_are_exact_for_small_input(spark, awkward_dir):
    lookups = read_table(spark, awkward_dir, "account_responses")
    counts = Counter(row.puuid for row in lookups.collect())
    expected = [
        (puuid, count, counts.total())
        for puuid, count in counts.items()
        if count >= 0.001 * counts.total()
    ]
    assert_same_rows(find_frequent_ids(lookups).collect(), expected)


def test_sample_is_distinct_and_independent_of_partitioning(spark, awkward_dir):
    entries = read_table(spark, awkward_dir, "ladder_entries")
    strata = defaultdict(set)
    for row in entries.filter("league = 'master'").collect():
        strata[row.ladder_id, row.snapshot_date].add(
            (row.entry_pos, row.puuid, row.league_points or 0)
        )
    sample = sample_league(entries, size=5).collect()
    for key, population in strata.items():
        sampled_rows = [row for row in sample if row[:2] == key]
        assert (
            len({row[2:5] for row in sampled_rows} & population)
            == len(sampled_rows)
            == min(5, len(population))
        )
        assert sum(row.weight for row in sampled_rows) == pytest.approx(len(population))
    assert_same_rows(sample_league(entries.repartition(7), size=5).collect(), sample)


def test_sampling_is_uniform_over_subsets(spark):
    num_ladders, position = 3_000, col("id") % 5
    entries = spark.range(num_ladders * 5).select(
        floor(col("id") / 5).alias("ladder_id"),
        lit(day(0)).alias("snapshot_date"),
        lit("master").alias("league"),
        position.alias("entry_pos"),
        lit("a").alias("puuid"),
        position.alias("league_points"),
    )
    samples = (
        sample_league(entries, size=2)
        .groupBy("ladder_id")
        .agg(sort_array(collect_list("entry_pos")))
    )
    counts = Counter(tuple(row[1]) for row in samples.collect())
    assert len(counts) == 10
    assert all(
        abs(count - num_ladders / 10) < 4 * math.sqrt(num_ladders * 0.1 * 0.9)
        for count in counts.values()
    )

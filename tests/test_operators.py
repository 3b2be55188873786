"""Tests for the large-group operators against plain Python reference implementations."""

import random
from itertools import accumulate as running

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    greatest,
    lit,
)

from ladderworks.operators.components import connected_components
from ladderworks.operators.entries import cap_leagues
from ladderworks.operators.ranking import (
    add_global_row_number,
    add_row_number_by_position,
    top_n_per_key,
)
from ladderworks.operators.running import (
    add_cumulative_columns,
    cumulative_max,
    reverse_cumulative_min,
    cumulative_sum,
)
from ladderworks.sources.workspace import get_checkpoint_dir
from tests.compare import assert_same_rows
from tests.tables import make_entry, make_df

FEW_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@FEW_EXAMPLES
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.integers(-30, 30)),
        st.none() | st.integers(-9, 9),
        min_size=8,
    )
)
def test_cumulative_aggregates_carry_across_blocks(spark, values):
    rows = [(key, position, value) for (key, position), value in sorted(values.items())]
    result = add_cumulative_columns(
        spark.createDataFrame(rows, "key string, position bigint, value bigint"),
        ["key"],
        ["position"],
        floor(col("position") / 7),
        total=cumulative_sum(coalesce("value", lit(0))),
        highest=cumulative_max(col("value")),
        lowest=reverse_cumulative_min(col("value")),
    )
    expected = []
    for key, position, value in rows:
        non_null = [(p, v) for k, p, v in rows if k == key and v is not None]
        prefix = [v for p, v in non_null if p <= position]
        suffix = [v for p, v in non_null if p >= position]
        expected.append(
            (
                key,
                position,
                value,
                sum(prefix),
                max(prefix, default=None),
                min(suffix, default=None),
            )
        )
    assert_same_rows(result.collect(), expected)


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.sampled_from(["master", "other"]), st.none() | st.integers(0, 3))
    ),
    st.integers(0, 4),
)
def test_league_cap_uses_stable_sort_by_points(spark, entries, cap):
    rows = [
        make_entry("a", 0, league, position, league_points=points)
        for position, (league, points) in enumerate(entries)
    ]
    masters = [row for row in rows if row["league"] == "master"]
    if len(masters) > cap:
        masters = sorted(masters, key=lambda row: -(row["league_points"] or 0))[:cap]
    expected = masters + [row for row in rows if row["league"] != "master"]
    capped = cap_leagues(
        make_df(spark, "ladder_entries", rows), caps={"master": cap}
    ).orderBy("league", "sort_pos")
    assert [row.entry_pos for row in capped.collect()] == [
        row["entry_pos"] for row in expected
    ]


def test_keeps_all_entries_without_caps(spark):
    rows = [make_entry("a", entry_pos=position) for position in range(120)]
    assert cap_leagues(make_df(spark, "ladder_entries", rows), caps={}).count() == 120


def test_top_n_is_exact_when_limit_exceeds_threshold(spark):
    top_rows = top_n_per_key(
        spark.range(9_000).withColumn("key", col("id") % 2),
        ["key"],
        [desc("id")],
        1_500,
    )
    assert_same_rows(
        top_rows.collect(),
        [(n, n % 2, (8_999 - n) // 2 + 1) for n in range(6_000, 9_000)],
    )


def test_sparse_positions_get_consecutive_row_numbers(spark):
    positions = list(
        running(random.Random(1).choices([1, 2, 7_000, 10**12], k=60), initial=-20_000)
    )
    rows = [
        (key, section, position)
        for key in "ab"
        for section in (1, 2)
        for position in positions
    ]
    df = spark.createDataFrame(rows[::-1], "key string, section int, position bigint")
    numbered = add_row_number_by_position(
        df, ["key"], ["section", "position"], "number"
    )
    assert_same_rows(
        numbered.collect(), [(*row, index % 122 + 1) for index, row in enumerate(rows)]
    )


def test_global_row_numbers_span_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5_000).select(
        greatest(col("id") - 4_000, lit(0)).alias("tie"), "id"
    )
    assert (
        add_global_row_number(df.repartition(5), ["tie", "id"], "number")
        .filter("number = id + 1")
        .count()
        == 5_000
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [
        (f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(110)
    ] + [("alone", "alone")]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)

    grouped = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).groupBy("component")
    actual = [
        sorted(row.nodes)
        for row in grouped.agg(collect_list("node").alias("nodes")).collect()
    ]
    assert sorted(actual) == sorted(
        map(
            list,
            {tuple(sorted(nodes)) for nodes in components.values() if len(nodes) > 1},
        )
    )


class FakeClusterSession:
    """Minimal SparkSession stub with a non-local master."""

    master = "spark://cluster.example:7077"

    def __init__(self, conf):
        self.conf, self.sparkContext = conf, self

    def getCheckpointDir(self):
        return None


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            FakeClusterSession({"spark.checkpoint.dir": "hdfs://nn/tmp/"})
        )
        == "hdfs://nn/tmp"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(FakeClusterSession({}))

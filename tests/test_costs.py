"""Test that jobs limit broadcasts, caching, shuffles and streaming state so they scale to large tables."""

import re

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sin, struct, when

from ladderworks.catalog import all_queries
from ladderworks.operators.entries import (
    MAX_SORTED_ENTRIES,
    cap_raw_entries,
    cap_leagues,
    max_snapshot_size,
    add_snapshot_positions,
)
from ladderworks.operators.regression import fit_linear, fit_logistic
from ladderworks.plans.models import week_ahead
from ladderworks.schemas import SNAPSHOT_KEY
from ladderworks.session import preferring
from ladderworks.sources.partitioned_table import PartitionedTable
from ladderworks.streaming import responses
from tests.tables import day, make_entry, make_df

QUERIES = all_queries()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_record_counts_do_not_broadcast(spark, small_dir):
    assert "Broadcast" not in get_executed_plan(
        QUERIES["skip_empty_snapshot"](spark, small_dir)
    )


@pytest.mark.parametrize(
    ("fit", "family"), [(fit_linear, "gaussian"), (fit_logistic, "binomial")]
)
def test_fit_from_moments_matches_mllib_glm(spark, fit, family):
    levels = (-1.0, 0.0)
    weights = (0.25, 1.0)
    row_id = col("id")
    labels = when(row_id % 5 > 0, row_id % 7 > row_id % 4), row_id % 7 > row_id % 3
    df = spark.range(200, numPartitions=2).select(
        row_id % 7 / 7, sin(row_id), *(x.cast("double") for x in labels)
    )
    df = df.toDF("a", "b", "y0", "y1")
    label_structs = (
        struct(
            lit(level).alias("level"),
            lit(weight).alias("weight"),
            col(f"y{n}").alias("label"),
        )
        for n, (level, weight) in enumerate(zip(levels, weights))
    )
    examples = df.select("a", "b", inline(array(*label_structs))).dropna()
    examples = examples.withColumn(
        "features", array_to_vector(array("a", "b", "level"))
    )
    penalty = 20 / examples.agg(F.sum("weight")).first()[0]
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", tol=1e-4, regParam=penalty
    ).fit(examples)
    assert fit(df, levels, weights, 20) == pytest.approx(
        [model.intercept, *model.coefficients], abs=1e-8
    )


def test_points_forecast_does_not_cache_training_data(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("cached")
    )
    assert not QUERIES["forecast_player_points"](spark, small_dir).isEmpty()


def test_exit_forecast_does_not_cache_training_data(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("cached")
    )
    assert not QUERIES["predict_ladder_exit"](spark, small_dir).isEmpty()


def test_exit_labels_use_shuffled_hash_join_on_snapshot_date(spark, monkeypatch):
    materialized = {}
    original_materialize = week_ahead.materialize

    def spy_materialize(df, label):
        materialized[label] = df
        return original_materialize(df, label)

    # Day 2 has no snapshot, and day 10 is past the training cutoff. league_points encodes the day offset.
    days_by_player = {"a": (0, 3, 10), "b": (0, 1)}
    rows = [
        make_entry(puuid, snapshot_date=day(n), league_points=n)
        for puuid, days in days_by_player.items()
        for n in days
    ]
    monkeypatch.setattr(week_ahead, "materialize", spy_materialize)
    week_ahead.predict_exit_probabilities(make_df(spark, "ladder_entries", rows))
    (join,) = re.findall(
        r"\w+Join \[.*?\]", get_executed_plan(materialized["exit-examples"])
    )
    labels = (
        materialized["exit-examples"]
        .select("league_points", *(f"label_{days}" for days in range(1, 8)))
        .collect()
    )
    null_labels = (None,) * 4
    assert sorted(labels, key=lambda row: row[:2]) == [
        (0, 0.0, None, 1.0, *null_labels),
        (0, 1.0, None, 0.0, *null_labels),
        (1, None, 1.0, None, *null_labels),
    ]
    assert join.startswith("ShuffledHashJoin") and "snapshot_date" in join


@pytest.fixture
def partitioned_writes(monkeypatch):
    """Capture the physical plan of each DataFrame saved with the `partitionBy` option."""
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        if "partitionBy" in kwargs:
            plans.append(get_executed_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return plans


def test_purge_writes_tables_without_shuffle(spark, small_dir, partitioned_writes):
    QUERIES["purge_closed_accounts"](spark, small_dir)
    assert len(partitioned_writes) > 4 and not [
        plan for plan in partitioned_writes if "Exchange" in plan
    ]


def test_small_purge_stages_tables_without_shuffle(spark, small_dir, monkeypatch):
    plans = []
    original_stage = PartitionedTable._stage

    def spy_stage(table, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_stage(table, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "_stage", spy_stage)
    QUERIES["purge_closed_accounts"](spark, small_dir)
    assert plans and not [
        plan for plan in plans if "Exchange" in plan[: plan.index("FileScan")]
    ]


def test_cap_raw_entries_deduplicates_without_aggregation(spark):
    rows = [make_entry(f"p{n}", entry_pos=n, league_points=n) for n in range(5)] * 2
    capped = cap_raw_entries(
        make_df(spark, "ladder_entries", rows),
        "puuid",
        "league_points",
        caps={"master": 3},
    )
    assert sorted(capped.select("sort_pos", "puuid").collect()) == [
        (1, "p4"),
        (2, "p3"),
        (3, "p2"),
    ]
    assert "Aggregate" not in get_executed_plan(capped.filter("league = 'master'"))


def test_small_snapshots_are_numbered_in_one_pass(spark, small_dir):
    assert (
        len(
            re.findall(
                r"WindowGroupLimit.*Partial",
                get_executed_plan(QUERIES["snapshot_order"](spark, small_dir)),
            )
        )
        == 1
    )


def test_blockwise_positions_for_large_snapshots_match_single_sort(spark):
    rows = [
        make_entry("p", league=league, entry_pos=n)
        for league in ("master", "challenger")
        for n in (0, 3, 20_000)
    ]
    entries = make_df(spark, "ladder_entries", rows)
    max_size = max_snapshot_size(entries)
    single_sort_df, blockwise_df = (
        add_snapshot_positions(cap_leagues(entries), SNAPSHOT_KEY, largest=size)
        for size in (max_size, MAX_SORTED_ENTRIES + 1)
    )
    assert max_size == 103 and "_block" in get_executed_plan(blockwise_df)
    assert sorted(single_sort_df.collect()) == sorted(blockwise_df.collect())


def test_merged_archive_is_read_without_shuffle(spark, medium_dir):
    # At this threshold, the set of changed dates is small enough to broadcast, but the rows for those dates are not.
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert "Exchange hashpartitioning" not in get_executed_plan(
            QUERIES["merge_files_into_archive"](spark, medium_dir)
        )


def test_enrichment_stream_keeps_dedup_state_per_response_not_per_entry(
    spark, small_dir, monkeypatch
):
    plans = []

    def capture_plan(df, *_):
        plans.append(df._jdf.queryExecution().analyzed().toString())

    monkeypatch.setattr(responses, "start_appends", capture_plan)
    monkeypatch.setattr(responses, "await_all", lambda _: None)
    QUERIES["stream_enrich_entries"](spark, small_dir)
    dedup_keys = re.findall(r"Deduplicate \[(.*)\]", re.sub(r"#\d+L?", "", plans[0]))
    assert sorted(dedup_keys) == ["lookup_id", "response_id"]


def test_json_snapshot_sink_does_not_shuffle_after_row_numbering(
    spark, small_dir, partitioned_writes
):
    QUERIES["json_snapshot_sink"](spark, small_dir)
    (plan,) = partitioned_writes
    assert "Exchange" not in plan[: plan.index("Window")]

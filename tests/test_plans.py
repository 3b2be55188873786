"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from ladderworks.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["top_climbers", "sample_master_league"])
def test_top_n_applies_partial_limit_before_shuffle(plan, name):
    limits = [
        line
        for line in plan(name).splitlines()
        if "row_number()" in line and line.startswith("Arguments")
    ]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize("name", ["cap_league", "failed_lookups", "collection_counts"])
def test_league_cap_applies_before_first_shuffle(spark, small_dir, capsys, name):
    QUERIES[name](spark, small_dir).explain()
    (child_plan,) = re.findall(
        r"(?s)WindowGroupLimit[^\n]*Partial\n(.*?)FileScan", capsys.readouterr().out
    )
    assert "Exchange" not in child_plan


def test_league_union_uses_single_scan(plan):
    assert plan("union_leagues").count("ReadSchema") == 1


def test_existence_check_prunes_content_column(plan):
    assert "content:binary" not in plan("check_exists")


@pytest.mark.parametrize(
    "name",
    [
        "enrich_accounts",
        "rate_limit_breaches",
        "recover_failed_lookups",
        "snapshot_changes",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan, name):
    plan_text = plan(name)
    assert not [
        node
        for node in ("EvalPython", "InPandas", "CartesianProduct", "NestedLoopJoin")
        if node in plan_text
    ]

"""Test the collection job. The malformed response bodies are synthetic."""

import json
import logging

import pytest

from ladderworks.plans.collection.responses import (
    quarantine_bad_responses,
    write_entries,
)
from tests import ladder
from tests.compare import assert_same_rows
from tests.tables import at, make_df, make_league_response, make_lookup, write_tables


def numbered(records, run_id=1):
    return [
        (run_id, position, *values) for position, values in enumerate(records, start=1)
    ]


def test_flattening_logs_unparseable_bodies(spark, output, caplog):
    truncated = make_league_response(
        99, "master", [], body='{"entries":[{"puuid":"a"},'
    )
    responses = [
        *ladder.league_responses(),
        truncated,
        truncated,
        make_league_response(98, "master", [], body="{}"),
    ]
    with caplog.at_level(logging.WARNING):
        assert (
            write_entries(make_df(spark, "league_responses", responses), output).count()
            == 11
        )
    assert "1 league bodies were unreadable" in caplog.text


def test_quarantine_preserves_raw_bodies(spark, output, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        league_responses=[make_league_response(1, "master", [], body="<html>")],
        account_responses=[
            make_lookup(2, "a", body='{"gameName":"A"}'),
            make_lookup(3, "b"),
        ],
    )
    quarantine_bad_responses(spark, data_dir, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").collect(),
        [
            ("league", 1, 1, "not_json", True, "<html>"),
            ("account", 2, 1, "incomplete_name", False, '{"gameName":"A"}'),
        ],
    )

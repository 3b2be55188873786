"""End-to-end CLI tests, from raw responses to published outputs."""

import json
import logging
from pathlib import Path

import pytest

from ladderworks.catalog import all_queries
from ladderworks.cli import main
from tests.compare import assert_same_rows
from tests.tables import (
    make_league_response,
    make_lookup,
    record,
    run,
    write_files,
    write_tables,
)


@pytest.fixture(autouse=True)
def session_and_log(spark, caplog):
    """Run commands in the shared test SparkSession and restore the log level after each test."""
    caplog.set_level(logging.INFO, "ladderworks")


@pytest.fixture
def data(tmp_path):
    scores = {"a": 10, "b": 30, "c": 20}
    entries = [
        {"puuid": puuid, "leaguePoints": points, "wins": 3, "losses": 1}
        for puuid, points in scores.items()
    ]
    return write_tables(
        tmp_path / "data",
        collection_runs=[run(1)],
        league_responses=[make_league_response(1, "master", entries)],
        account_responses=[
            make_lookup(lookup_id, puuid) for lookup_id, puuid in enumerate(scores)
        ],
    )


def read_summary(spark, output_dir):
    summary = spark.read.csv(f"{output_dir}/summary", header=True, inferSchema=True)
    return summary.select(
        "tier", "averageWinRate", "averageLeaguePoints", "numberOfPlayers"
    ).collect()


def test_collected_files_pass_validation_and_are_processed(spark, data, output):
    files_dir = f"{output}/files"
    published_dir = f"{output}/published"
    assert (
        main(
            [
                "collect",
                "--data",
                data,
                "--output",
                output,
                "--caps",
                "master=2",
                "--array-files",
                files_dir,
            ]
        )
        == 0
    )
    assert main(["check", "--folder", files_dir]) == 0
    assert (
        main(
            [
                "process",
                "--folder",
                files_dir,
                "--gated",
                "--output",
                published_dir,
                "--no-database",
            ]
        )
        == 0
    )
    assert_same_rows(read_summary(spark, published_dir), [("MASTER", 0.75, 25.0, 2)])


def test_collect_check_process_matches_refresh(spark, data, output):
    collected_dir = f"{output}/collected"
    published_dir = f"{output}/published"
    assert main(["collect", "--data", data, "--output", collected_dir]) == 0
    assert main(["check", "--folder", f"{collected_dir}/snapshots"]) == 0
    assert (
        main(["check", "--folder", collected_dir, "--expect", "run_id=1", "run_id=2"])
        == 1
    )
    assert (
        main(
            [
                "process",
                "--folder",
                collected_dir,
                "--gated",
                "--output",
                published_dir,
                "--no-database",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "refresh",
                "--data",
                data,
                "--output",
                f"{output}/refreshed",
                "--no-database",
            ]
        )
        == 0
    )
    assert_same_rows(
        read_summary(spark, published_dir), read_summary(spark, f"{output}/refreshed")
    )


def test_publishing_without_database_requires_explicit_flag(data, output):
    with pytest.raises(SystemExit, match="--no-database"):
        main(["refresh", "--data", data, "--output", output])
    assert not Path(output).exists()


def test_refresh_publishes_to_configured_database(spark, data, output):
    url = "jdbc:derby:memory:commandline;create=true"
    assert (
        main(
            [
                "refresh",
                "--data",
                data,
                "--output",
                output,
                "--jdbc-url",
                url,
                "--jdbc-table",
                "figures",
            ]
        )
        == 0
    )
    assert_same_rows(read_summary(spark, output), [("MASTER", 0.75, 20.0, 3)])
    assert [
        row.numberOfPlayers for row in spark.read.jdbc(url, "figures").collect()
    ] == [3]


def test_invalid_file_fails_validation_and_blocks_processing(tmp_path, output, capsys):
    files_dir = tmp_path / "files"
    files_dir.mkdir()
    (files_dir / "good.json").write_text(json.dumps([record("a")]))
    (files_dir / "empty.json").write_text("")
    assert main(["check", "--folder", str(files_dir)]) == 1
    assert "empty.json: too_small" in capsys.readouterr().err
    assert (
        main(
            [
                "process",
                "--folder",
                str(files_dir),
                "--gated",
                "--output",
                output,
                "--no-database",
            ]
        )
        == 1
    )
    assert not Path(output).exists()


def test_process_preserves_outputs_when_input_has_no_players(spark, tmp_path, output):
    process_args = ["process", "--output", output, "--no-database", "--folder"]
    assert (
        main(
            [
                *process_args,
                write_files(tmp_path / "good", {"a.json": json.dumps([record("a")])}),
            ]
        )
        == 0
    )
    # Synthetic uploads: truncated JSON, an empty array and an array of numbers.
    invalid_dir = write_files(
        tmp_path / "bad",
        {"a.json": '[{"puuid": "a"}, {"pu', "b.json": "[]", "c.json": "[1, 2]"},
    )
    with pytest.raises(ValueError, match="outputs stay"):
        main([*process_args, invalid_dir])
    with pytest.raises(FileNotFoundError, match="outputs stay"):
        main([*process_args, str(tmp_path / "absent")])
    assert read_summary(spark, output) == [("MASTER", 0.5, 100.0, 1)]
    assert spark.read.parquet(f"{output}/problems").select("object_key").collect() == [
        ("a.json",)
    ]


def test_refresh_preserves_outputs_when_no_snapshot_is_valid(
    spark, data, tmp_path, output
):
    refresh_args = [
        "refresh",
        "--no-database",
        "--summary",
        f"{output}/summary",
        "--data",
    ]
    assert main([*refresh_args, data, "--output", str(tmp_path / "old")]) == 0
    no_responses_dir = write_tables(tmp_path / "silent", collection_runs=[run(2)])
    assert (
        main([*refresh_args, no_responses_dir, "--output", str(tmp_path / "new")]) == 0
    )
    assert read_summary(spark, output) == [("MASTER", 0.75, 20.0, 3)]


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

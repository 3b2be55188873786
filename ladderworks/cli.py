"""Command-line interface for configuring and running the daily jobs and named queries."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from ladderworks.catalog import all_queries
from ladderworks.operators.gate import (
    inspect_parts,
    join_validation_results,
    aggregate_part_results,
    filter_valid_files,
)
from ladderworks.plans.daily.backfill import (
    check_history,
    collect_history,
    process_history,
)
from ladderworks.plans.daily.check import SnapshotsRejected, require_passed
from ladderworks.plans.daily.collect import collected_files, run_collection
from ladderworks.plans.daily.process import (
    Outputs,
    publish_files,
    require_files,
    run_processing,
)
from ladderworks.plans.daily.refresh import run_refresh
from ladderworks.plans.storage.names import refresh_directory
from ladderworks.rules import (
    CAPS,
    LEAGUES,
    MIN_SNAPSHOT_BYTES,
    SCHEDULE_ZONE,
    SUMMARY_TABLE,
)
from ladderworks.schemas import TABLES
from ladderworks.session import build_session
from ladderworks.sources.database import (
    DatabaseTable,
    get_configured_table,
    is_files_only,
)
from ladderworks.sources.layouts import BUCKETS, load_archive, load_directory
from ladderworks.sources.sinks import PREVIEW_ROWS, overwrite_parquet
from ladderworks.sources.tables import read_table
from ladderworks.sources.uploads import read_folder, read_uploads
from ladderworks.sources.workspace import materialize

log = logging.getLogger(__name__)

_BACKFILL_JOBS = ("collect", "check", "process")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a snapshot is rejected. Other errors propagate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ladderworks").setLevel(logging.INFO)
    try:
        options.command(options)
    except SnapshotsRejected as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _collect(options: argparse.Namespace) -> None:
    spark = build_session("ladderworks collect")
    response_dfs = [
        read_table(spark, options.data, name)
        for name in ("league_responses", "account_responses")
    ]
    run_collection(
        *response_dfs,
        options.output,
        options.leagues,
        _get_league_caps(options),
        options.array_files,
    )


def _check(options: argparse.Namespace) -> None:
    spark = build_session("ladderworks check")
    _, validation_df = _validate_snapshot_files(spark, options)
    if options.report:
        overwrite_parquet(validation_df, options.report)
    require_passed(validation_df)
    log.info("All %d snapshot(s) passed.", validation_df.count())


def _process(options: argparse.Namespace) -> None:
    spark = build_session("ladderworks process")
    outputs = _outputs(spark, options)
    if options.gated:
        files_df, validation_df = _validate_snapshot_files(spark, options)
        require_passed(validation_df)
        publish_files(
            filter_valid_files(files_df, require_files(validation_df)), outputs
        )
    else:
        run_processing(_read_snapshot_files(spark, options), outputs)


def _run_refresh_command(options: argparse.Namespace) -> None:
    spark = build_session("ladderworks refresh")
    raw_dfs = _read_raw_run_tables(spark, options)
    run_refresh(
        *raw_dfs,
        options.output,
        _outputs(spark, options),
        options.leagues,
        _get_league_caps(options),
        options.zone,
    )


def _backfill(options: argparse.Namespace) -> None:
    """Run the selected backfill jobs. Invalid snapshots do not block the rest, but fail the command at the end."""
    spark = build_session("ladderworks backfill")
    outputs = _outputs(spark, options) if "process" in options.jobs else None
    if "collect" in options.jobs and not options.folder:
        collect_history(
            *_read_raw_run_tables(spark, options),
            options.output,
            options.leagues,
            _get_league_caps(options),
            options.zone,
        )
    validation_df = (
        check_history(spark, options.output, options.folder)
        if "check" in options.jobs
        else None
    )
    if outputs:
        process_history(spark, options.output, outputs, options.folder)
    if validation_df:
        require_passed(validation_df)


def _load(options: argparse.Namespace) -> None:
    table = "account_responses" if options.table == "lookups" else options.table
    source_df = (
        build_session("ladderworks load")
        .read.schema(TABLES[table])
        .parquet(options.source)
    )
    if options.table == "accounts":
        load_directory(source_df, options.data, options.buckets)
    elif options.table == "lookups":
        refresh_directory(source_df, options.data)
    else:
        log.info("Loaded %d day(s).", len(load_archive(source_df, options.data)))


def _run_query(options: argparse.Namespace) -> None:
    query_fn = all_queries()[options.query]
    accepts_output = "output" in inspect.signature(query_fn).parameters
    if options.output and not accepts_output:
        raise SystemExit(
            f"{options.query} keeps no tables; use --result to save what it returns."
        )
    spark = build_session(f"ladderworks {options.query}")
    result_df = (
        query_fn(spark, options.data, options.output)
        if accepts_output
        else query_fn(spark, options.data)
    )
    if options.result:
        overwrite_parquet(result_df, options.result)
    else:
        result_df.show(PREVIEW_ROWS, truncate=40)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query_fn in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query_fn)}")


def _read_raw_run_tables(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    if not options.data:
        raise SystemExit("Give the landed tables with --data.")
    return [
        read_table(spark, options.data, n)
        for n in ("collection_runs", "league_responses", "account_responses")
    ]


def _read_snapshot_files(
    spark: SparkSession,
    options: argparse.Namespace,
    expected_df: DataFrame | None = None,
) -> DataFrame:
    if options.folder:
        return collected_files(spark, options.folder) or read_folder(
            spark, options.folder, expected_df, options.min_bytes
        )
    if not options.data:
        raise SystemExit("Give the snapshots with --folder or --data.")
    return read_uploads(spark, options.data, expected_df, options.min_bytes)


def _validate_snapshot_files(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    """Return the snapshot files and their validation results.

    Validates the keys passed with --expect, falling back to the `expected_snapshots` table and then to all files.
    """

    def build_keys_df(*object_keys: str) -> DataFrame:
        return spark.range(1).select(
            explode(lit(sorted(set(object_keys))).cast("array<string>")).alias(
                "object_key"
            )
        )

    if options.expect or options.data:
        expected_df = (
            build_keys_df(*options.expect)
            if options.expect
            else read_table(spark, options.data, "expected_snapshots")
        )
        files_df = _read_snapshot_files(spark, options, expected_df)
        join_type = "left"
    else:
        files_df = _read_snapshot_files(spark, options)
        join_type = "full"
        expected_df = (
            build_keys_df(options.folder) if files_df.isEmpty() else build_keys_df()
        )
    file_results_df = aggregate_part_results(
        inspect_parts(files_df), min_bytes=options.min_bytes
    )
    return files_df, materialize(
        join_validation_results(expected_df, file_results_df, how=join_type), "verdicts"
    )


def _get_league_caps(options: argparse.Namespace) -> dict[str, int]:
    return (
        dict(CAPS)
        if options.caps is None
        else {league: int(cap) for league, cap in options.caps}
    )


def _outputs(spark: SparkSession, options: argparse.Namespace) -> Outputs:
    database = get_configured_table(spark)
    if options.jdbc_url:
        jdbc_options = dict(options.jdbc_options)
        if options.jdbc_password_env:
            jdbc_options["password"] = os.environ[options.jdbc_password_env]
        database = DatabaseTable(options.jdbc_url, options.jdbc_table, jdbc_options)
    if options.no_database or is_files_only(spark):
        database = None
    elif database is None:
        raise SystemExit(
            "Give the summary's database with --jdbc-url, or waive it with --no-database."
        )
    path_overrides = {
        name: path
        for name in ("processed", "summary", "distribution")
        if (path := getattr(options, name))
    }
    return replace(Outputs.under(options.output, database), **path_overrides)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    league_args = argparse.ArgumentParser(add_help=False)
    league_args.add_argument(
        "--leagues", nargs="+", default=LEAGUES, help="leagues to collect, from the top"
    )
    league_args.add_argument(
        "--caps",
        nargs="*",
        type=_parse_key_value,
        metavar="LEAGUE=N",
        help="default: master=100",
    )

    collect_args = argparse.ArgumentParser(add_help=False, parents=[league_args])
    collect_args.add_argument(
        "--data", required=True, help="folder of the landed tables"
    )

    check_args = argparse.ArgumentParser(add_help=False)
    check_args.add_argument(
        "--data",
        help="folder of expected_snapshots, and of snapshot_files as table or folder",
    )
    check_args.add_argument(
        "--folder",
        help="the output of collect, JSON Lines or arrays; instead of snapshot_files",
    )
    check_args.add_argument(
        "--expect",
        nargs="+",
        metavar="KEY",
        help="expected files, instead of expected_snapshots",
    )
    check_args.add_argument("--min-bytes", type=int, default=MIN_SNAPSHOT_BYTES)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="folder for everything that is written"
    )
    for name in ("processed", "summary", "distribution"):
        output_args.add_argument(
            f"--{name}", metavar="PATH", help=f"default: OUTPUT/{name}"
        )
    output_args.add_argument(
        "--jdbc-url",
        help="database for the summary; default: spark.ladderworks.jdbc.url",
    )
    output_args.add_argument(
        "--no-database", action="store_true", help="publish only the files"
    )
    output_args.add_argument("--jdbc-table", default=SUMMARY_TABLE)
    output_args.add_argument(
        "--jdbc-options",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
    )
    output_args.add_argument(
        "--jdbc-password-env",
        metavar="VARIABLE",
        help="environment variable with the password",
    )

    parser = argparse.ArgumentParser(
        prog="ladderworks", description="Collect, check and analyse ranked ladders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    collect = add_command(
        "collect",
        _collect,
        "Turn landed responses into each run's snapshot.",
        collect_args,
    )
    collect.add_argument(
        "--output", required=True, help="folder for the snapshots and the problems"
    )
    collect.add_argument(
        "--array-files",
        metavar="FOLDER",
        help="also write the snapshots as JSON array files",
    )

    check = add_command(
        "check",
        _check,
        "Run the quality gate, and fail if any snapshot does.",
        check_args,
    )
    check.add_argument("--report", metavar="PATH", help="write all verdicts as Parquet")

    process = add_command(
        "process",
        _process,
        "Publish players, summary and distribution.",
        check_args,
        output_args,
    )
    process.add_argument(
        "--gated",
        action="store_true",
        help="publish only expected files, and only if all pass",
    )

    refresh = add_command(
        "refresh",
        _run_refresh_command,
        "Collect, check and process the newest day.",
        collect_args,
        output_args,
    )
    refresh.add_argument(
        "--zone", default=SCHEDULE_ZONE, help="time zone of the schedule"
    )

    backfill = add_command(
        "backfill",
        _backfill,
        "Collect, check and process every day.",
        league_args,
        output_args,
    )
    backfill.add_argument("--data", help="folder of the landed tables, for collecting")
    backfill.add_argument(
        "--jobs",
        nargs="+",
        choices=_BACKFILL_JOBS,
        default=_BACKFILL_JOBS,
        help="default: all",
    )
    backfill.add_argument(
        "--folder", help="JSON Lines or arrays by ladder and day, instead of collecting"
    )
    backfill.add_argument(
        "--zone", default=SCHEDULE_ZONE, help="time zone of the schedule"
    )

    load = add_command(
        "load",
        _load,
        "Store the archive by day or the directory in buckets, or merge lookups into that.",
    )
    load.add_argument("table", choices=("player_snapshots", "accounts", "lookups"))
    load.add_argument(
        "--source",
        required=True,
        metavar="PATH",
        help="Parquet rows to add, or the whole new directory",
    )
    load.add_argument("--data", required=True, help="folder of the landed tables")
    load.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="for accounts; default: %(default)s",
    )

    run = add_command("run", _run_query, "Run a named query, job or stream.")
    run.add_argument(
        "query", choices=all_queries(), metavar="QUERY", help="see the command list"
    )
    run.add_argument("--data", required=True, help="folder of the landed tables")
    run.add_argument(
        "--output",
        help="folder in which a job keeps its tables; use it again to continue",
    )
    run.add_argument(
        "--result",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )

    add_command("list", _list_queries, "List the named queries.")
    return parser

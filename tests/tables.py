"""Helpers for building small test tables. Each row factory returns one row, with defaults for omitted fields."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ladderworks.schemas import TABLES

FIRST_DAY = date(2025, 10, 25)

# Midnight in Seoul at the start of FIRST_DAY, expressed in UTC.
START_TIME = datetime(2025, 10, 24, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in TABLES[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def keys(spark: SparkSession, object_keys) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"object_key": pa.array(list(object_keys), pa.string())})
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def make_entry(puuid, days=0, league="master", entry_pos=0, **overrides) -> dict:
    fetched_at = at(days=days)
    row = {
        "ladder_id": 1,
        "snapshot_date": day(days),
        "league": league,
        "entry_pos": entry_pos,
        "puuid": puuid,
    }
    stats = {"league_points": 100, "rank": "I", "wins": 10, "losses": 10}
    return row | stats | {"fetched_at": fetched_at, "landed_at": fetched_at} | overrides


def make_snapshot(puuid, days=0, **overrides) -> dict:
    collected_at = at(days=days)
    row = {
        "ladder_id": 1,
        "snapshot_date": day(days),
        "tier": "MASTER",
        "summoner_name": f"{puuid}#1",
        "puuid": puuid,
    }
    stats = {"league_points": 100, "rank": "I", "wins": 10, "losses": 10}
    return (
        row
        | stats
        | {"collected_at": collected_at, "landed_at": collected_at}
        | overrides
    )


def account(puuid, **overrides) -> dict:
    return {
        "puuid": puuid,
        "status": 200,
        "game_name": puuid,
        "tag_line": "1",
        "fetched_at": START_TIME,
    } | overrides


def run(run_id, ladder_id=1, started_at=START_TIME) -> dict:
    return {
        "run_id": run_id,
        "ladder_id": ladder_id,
        "run_type": "scheduled",
        "started_at": started_at,
    }


def make_league_response(
    response_id, league, entries, fetched_at=START_TIME, **overrides
) -> dict:
    row = {"response_id": response_id, "run_id": 1, "league": league, "status": 200}
    return (
        row
        | {
            "body": json.dumps({"entries": entries}),
            "fetched_at": fetched_at,
            "landed_at": fetched_at,
        }
        | overrides
    )


def make_lookup(
    lookup_id, puuid, name=None, tag="1", fetched_at=START_TIME, **overrides
) -> dict:
    body = json.dumps({"gameName": puuid if name is None else name, "tagLine": tag})
    row = {
        "lookup_id": lookup_id,
        "run_id": 1,
        "client_id": 1,
        "puuid": puuid,
        "status": 200,
        "body": body,
    }
    return row | {"fetched_at": fetched_at, "landed_at": fetched_at} | overrides


def record(puuid, **overrides) -> dict:
    """Return a player record in the snapshot file format."""
    player = {"tier": "MASTER", "summonerName": f"{puuid}#1", "puuid": puuid}
    return (
        player
        | {"leaguePoints": 100, "rank": "I", "wins": 10, "losses": 10}
        | overrides
    )


def make_upload(object_key, content, ladder_id=1, days=0, **overrides) -> dict:
    if not isinstance(content, bytes):
        content = json.dumps(content, ensure_ascii=False, indent=4).encode()
    row = {"object_key": object_key, "ladder_id": ladder_id, "snapshot_date": day(days)}
    return row | {"written_at": at(days=days), "content": content} | overrides

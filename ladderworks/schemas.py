"""Explicit schemas for the landing tables and their JSON documents. Schema inference is never used."""

from pyspark.sql.types import LongType, StringType, StructType

# Timestamps are stored in UTC as timestamp_ntz, so results do not depend on the session time zone.
TABLES = {
    "ladders": "ladder_id bigint, realm string, platform string, queue_type string",
    "collection_runs": "run_id bigint, ladder_id bigint, run_type string, started_at timestamp_ntz",
    "league_responses": (
        "response_id bigint, run_id bigint, league string, status int, body string, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "account_responses": (
        "lookup_id bigint, run_id bigint, client_id bigint, puuid string, status int, body string, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "accounts": "puuid string, status int, game_name string, tag_line string, fetched_at timestamp_ntz",
    "ladder_entries": (
        "ladder_id bigint, snapshot_date date, league string, entry_pos bigint, puuid string, "
        "league_points bigint, rank string, wins bigint, losses bigint, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "player_snapshots": (
        "ladder_id bigint, snapshot_date date, tier string, summoner_name string, puuid string, "
        "league_points bigint, rank string, wins bigint, losses bigint, "
        "collected_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "expected_snapshots": "object_key string, ladder_id bigint, snapshot_date date",
    "snapshot_files": (
        "object_key string, ladder_id bigint, snapshot_date date, written_at timestamp_ntz, content binary"
    ),
    "snapshot_lines": "object_key string, line_no bigint, ladder_id bigint, snapshot_date date, line_text string",
}

# One element of the `entries` array in a league response.
ENTRY_SCHEMA = (
    StructType()
    .add("puuid", StringType())
    .add("leaguePoints", LongType())
    .add("rank", StringType())
    .add("wins", LongType())
    .add("losses", LongType())
)

# The response body of a name lookup.
ACCOUNT_SCHEMA = StructType().add("gameName", StringType()).add("tagLine", StringType())

# One snapshot record.
PLAYER_SCHEMA = StructType(
    [
        *StructType().add("tier", StringType()).add("summonerName", StringType()),
        *ENTRY_SCHEMA,
    ]
)

# One player record in the published output.
PROCESSED_PLAYER_SCHEMA = "tier string, summonerName string, leaguePoints bigint, rank string, wins bigint, losses bigint, winRate double"

# JSON documents and published outputs use the API's camelCase field names; tables use snake_case.
COLUMN_NAMES = {
    "summonerName": "summoner_name",
    "leaguePoints": "league_points",
    "gameName": "game_name",
    "tagLine": "tag_line",
}
API_NAMES = {column: key for key, column in COLUMN_NAMES.items()}

PLAYER_COLUMNS = tuple(COLUMN_NAMES.get(key, key) for key in PLAYER_SCHEMA.names)

# Composite keys for a ladder's daily snapshot and for an entry within it.
SNAPSHOT_KEY = ("ladder_id", "snapshot_date")
ENTRY_KEY = (*SNAPSHOT_KEY, "league", "entry_pos")

"""Deduplicate retries of landed API responses and parse their bodies.

Only successful responses are parsed. For an invalid body, `defect` gives the reason: `empty`, `not_json`
and `not_object` mean the body is unreadable; `no_entries` and `incomplete_name` mean it is a JSON object
without the expected fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ladderworks.functions.documents import (
    json_type,
    parse_json_array_field,
    extract_typed_fields,
    to_variant_schema,
    parse_json_document,
)
from ladderworks.functions.players import (
    display_name,
    is_success_status,
    points_or_zero,
)
from ladderworks.operators.decoding import evaluate_once, explode_records
from ladderworks.operators.ranking import last_row_per_key
from ladderworks.rules import LEAGUES
from ladderworks.schemas import ACCOUNT_SCHEMA, COLUMN_NAMES, ENTRY_SCHEMA

# Chronological sort keys. IDs are only tie-breakers because they are not assigned in time order.
RESPONSE_ORDER = ("fetched_at", "response_id")
LOOKUP_ORDER = ("fetched_at", "lookup_id")


def filter_leagues(df: DataFrame, leagues: Sequence[str] = LEAGUES) -> DataFrame:
    """Keep rows whose `league` exactly matches one of `leagues`."""
    return df.filter(col("league").isin(list(leagues)))


def get_latest_league_responses(
    responses_df: DataFrame, leagues: Sequence[str] = LEAGUES
) -> DataFrame:
    """Return the latest response per run and league, regardless of status."""
    return last_row_per_key(
        filter_leagues(responses_df, leagues), ["run_id", "league"], RESPONSE_ORDER
    )


def get_latest_lookups(
    lookups_df: DataFrame, keys: Sequence[str] = ("puuid",)
) -> DataFrame:
    """Return the latest lookup per key, regardless of status."""
    return last_row_per_key(lookups_df, keys, LOOKUP_ORDER)


def deduplicate_lookups(lookups_df: DataFrame, *columns: str) -> DataFrame:
    """Select `lookup_id` and the given columns, dropping duplicate deliveries."""
    return lookups_df.select("lookup_id", *columns).distinct()


def is_unreadable(defect_col: str = "defect") -> Column:
    """Return whether the defect indicates a body that is not a JSON object."""
    return coalesce(col(defect_col).isin("empty", "not_json", "not_object"), lit(False))


def parse_league_bodies(responses_df: DataFrame) -> DataFrame:
    """Add `entries`, the untyped array elements of each valid body, and `defect`."""
    parsed_df = evaluate_once(
        responses_df,
        "entries",
        when(is_success_status(), parse_json_array_field(col("body"), "entries")),
    )
    defect = when(
        is_success_status() & col("entries").isNull(),
        _unreadable_reason().otherwise("no_entries"),
    )
    return evaluate_once(parsed_df, "defect", defect)


def explode_entries(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed league responses into one typed row per entry, with `entry_pos`. Missing points default to 0."""
    entries_df = explode_records(
        parsed_df.drop("body"), "entries", ENTRY_SCHEMA, "entry_pos", keep_empty
    )
    return (
        entries_df.drop("is_record")
        .withColumnsRenamed(COLUMN_NAMES)
        .withColumn("league_points", points_or_zero())
    )


def parse_account_bodies(lookups_df: DataFrame) -> DataFrame:
    """Add `game_name`, `tag_line`, `summoner_name` (null unless both name parts are non-empty) and `defect`."""
    account = col("_account")
    document = parse_json_document(col("body"))
    parsed_df = evaluate_once(
        lookups_df,
        "_account",
        when(is_success_status(), document.try_cast(to_variant_schema(ACCOUNT_SCHEMA))),
    )
    defect = when(account.isNull(), _unreadable_reason()).when(
        col("summoner_name").isNull(), "incomplete_name"
    )
    return (
        parsed_df.withColumns(
            {
                COLUMN_NAMES[key]: value
                for key, value in extract_typed_fields(account, ACCOUNT_SCHEMA).items()
            }
        )
        .withColumn("summoner_name", display_name())
        .withColumn("defect", when(is_success_status(), defect))
        .drop("_account")
    )


def parse_valid_lookups(lookups_df: DataFrame) -> DataFrame:
    """Parse successful lookups and keep those with a complete name."""
    parsed_df = parse_account_bodies(lookups_df.filter(is_success_status()))
    return parsed_df.filter(col("summoner_name").isNotNull()).drop("body", "defect")


def _unreadable_reason() -> Column:
    document = parse_json_document(col("body"))
    return (
        when(coalesce("body", lit("")) == "", "empty")
        .when(document.isNull(), "not_json")
        .when(json_type(document) != "object", "not_object")
    )

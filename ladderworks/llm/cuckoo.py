"""A sharded cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014).

Each key is stored as a 15-bit fingerprint in one of two buckets of its shard. Either bucket can be derived from
the other and the fingerprint, so fingerprints can be relocated and deleted without their keys. Each shard is a
4 kB table row, and a lookup is a join on the shard id: Spark broadcasts a small filter and shuffles a large one.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from ladderworks.llm.frames import join_lookup, arrow_udf_column, checkpoint_step

BUCKETS = 512
BUCKET_SLOTS = 4

_NUM_FINGERPRINTS = 2**15 - 1
_HASH_MULTIPLIER = 40503
_MAX_KICKS = 500
# The target load factor after a rebuild, and the load factor above which the filter is rebuilt.
_INITIAL_LOAD_FACTOR = 0.5
_MAX_LOAD_FACTOR = 0.85


@dataclass(frozen=True)
class ShardedCuckooFilter:
    """An approximate set of keys with no false negatives and a false positive rate of about 1 in 5,000."""

    table: DataFrame
    shards: int

    @classmethod
    def build(cls, members: DataFrame) -> "ShardedCuckooFilter":
        """Build a filter from a table of distinct `key`s, using as many shards as needed."""
        num_shards = _required_shards(members.count(), _INITIAL_LOAD_FACTOR)
        while True:
            shard_changes = _group_changes_by_shard(
                members.withColumn("present", lit(True)), num_shards
            )
            if table := _apply_shard_changes(
                shard_changes.withColumn("slots", lit(None).cast("array<short>"))
            ):
                return cls(table, num_shards)
            num_shards *= 2

    def update(self, changes: DataFrame, members: DataFrame) -> "ShardedCuckooFilter":
        """Insert the `key`s in `changes` where `present` is true and delete those where it is false.

        Deleting a key that was never inserted could remove another key's fingerprint, so `changes` must come
        from an exact table. `members` holds that table's current keys and is used to rebuild a full filter.
        """
        if _required_shards(members.count(), _MAX_LOAD_FACTOR) <= self.shards:
            if table := _apply_shard_changes(
                self.table.join(
                    _group_changes_by_shard(changes, self.shards), "shard", "full"
                )
            ):
                return ShardedCuckooFilter(table, self.shards)
        return self.build(members)

    def probe(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `key` may be in the filter."""
        fingerprint = _key_hash() % _NUM_FINGERPRINTS + 1
        primary_bucket = shiftright(_key_hash(), 31) % BUCKETS
        alternate_bucket = primary_bucket.bitwiseXOR(
            fingerprint * _HASH_MULTIPLIER % BUCKETS
        )
        slots = [
            get("slots", (bucket * BUCKET_SLOTS + slot).cast("int"))
            for bucket in (primary_bucket, alternate_bucket)
            for slot in range(BUCKET_SLOTS)
        ]
        joined = join_lookup(df, {"shard": _shard_id(self.shards)}, self.table, "inner")
        return joined.filter(fingerprint.isin(*slots)).drop("slots")


def _required_shards(num_keys: int, load_factor: float) -> int:
    return max(1, math.ceil(num_keys / (BUCKETS * BUCKET_SLOTS * load_factor)))


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("key", lit("shard")), lit(num_shards).cast("long"))


def _key_hash() -> Column:
    """Return the hash that determines a key's fingerprint and primary bucket."""
    return shiftrightunsigned(xxhash64("key"), 1)


def _group_changes_by_shard(changes: DataFrame, num_shards: int) -> DataFrame:
    return changes.groupBy(_shard_id(num_shards).alias("shard")).agg(
        sort_array(collect_list(when(col("present"), _key_hash()))).alias("inserted"),
        sort_array(collect_list(when(~col("present"), _key_hash()))).alias("deleted"),
    )


def _apply_shard_changes(shards: DataFrame) -> DataFrame | None:
    """Apply each shard's inserts and deletes and return the updated table, or None if any shard overflows."""

    def edit_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(edit_shard, *(column.to_pylist() for column in columns)),
            pa.list_(pa.int16()),
        )

    slots = arrow_udf_column(
        shards, edit_batch, "array<short>", "slots", "inserted", "deleted"
    )
    table = checkpoint_step(shards.select("shard", slots.alias("slots")), "cuckoo")
    return table if table.filter(col("slots").isNull()).isEmpty() else None


def edit_shard(
    slots: list[int] | None, inserted: list[int] | None, deleted: list[int] | None
) -> list[int] | None:
    """Delete and insert key hashes in one shard. Return its slots (0 means empty), or None on overflow."""
    slots = slots or [0] * (BUCKETS * BUCKET_SLOTS)
    for key_hash in deleted or ():
        fingerprint, bucket = _fingerprint_and_bucket(key_hash)
        slots[
            _find_slot(
                slots, fingerprint, bucket, _alternate_bucket(bucket, fingerprint)
            )
        ] = 0
    for key_hash in inserted or ():
        fingerprint, bucket = _fingerprint_and_bucket(key_hash)
        for kick in range(_MAX_KICKS):
            if (
                free_slot := _find_slot(
                    slots, 0, bucket, _alternate_bucket(bucket, fingerprint)
                )
            ) is not None:
                slots[free_slot] = fingerprint
                break
            victim_slot = bucket * BUCKET_SLOTS + hash((key_hash, kick)) % BUCKET_SLOTS
            fingerprint, slots[victim_slot] = slots[victim_slot], fingerprint
            bucket = _alternate_bucket(bucket, fingerprint)
        else:
            return None
    return slots


def _fingerprint_and_bucket(key_hash: int) -> tuple[int, int]:
    return key_hash % _NUM_FINGERPRINTS + 1, (key_hash >> 31) % BUCKETS


def _alternate_bucket(bucket: int, fingerprint: int) -> int:
    return bucket ^ (fingerprint * _HASH_MULTIPLIER % BUCKETS)


def _find_slot(slots: list[int], value: int, *buckets: int) -> int | None:
    indices = (
        bucket * BUCKET_SLOTS + slot
        for bucket in buckets
        for slot in range(BUCKET_SLOTS)
    )
    return next((index for index in indices if slots[index] == value), None)

"""Test line deduplication against a reference implementation, including index inserts and deletes."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ladderworks.llm import cuckoo
from ladderworks.llm.line_dedup import LineIndex, dedup_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
BOILERPLATE_LINE = "Subscribe to our made-up newsletter"


def normalize_line(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\v\f\r"))


def reference_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize_line(line)) >= 20:
                doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_dedup_lines_matches_reference_on_edge_cases(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\nown line\n{BOILERPLATE_LINE}"),
        (2, f" \t{BOILERPLATE_LINE.upper()}\r\n"),
        (3, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
    ]
    rows += [
        (4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
        (-5, "\n".join([make_text(30, 1), BOILERPLATE_LINE] * 3000)),
    ]
    rows += [
        (
            10 + n,
            f"{'é' * 19}\n{'é' * 20}\n{'ÉÀ'[n % 2] * 20}\n\u00a0{BOILERPLATE_LINE[n:]}",
        )
        for n in range(4)
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 20)
    result = dedup_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines", "slots")
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), reference_line_dedup(rows)
    )
    assert (
        result.filter("doc_id = 1").first().text == "own line"
        and result.filter("doc_id = 4").first().n_dropped == 0
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, output):
    rng = random.Random(3)
    shared_lines = [make_text(8, seed) for seed in range(40)]
    docs = {doc_id: "\n".join(rng.sample(shared_lines, 5)) for doc_id in range(30)}

    def assert_matches_reference(index, current_docs):
        result = index.deduplicate(documents(spark, current_docs.items()))
        assert_same_rows(
            result.select(*RESULT_COLUMNS).collect(),
            reference_line_dedup(list(current_docs.items())),
        )
        occupied_slots = sum(
            slot != 0
            for shard in index.repeated.table.collect()
            for slot in shard.slots
        )
        assert occupied_slots == index.counts.filter("documents >= 3").count()

    initial_docs = {doc_id: text for doc_id, text in docs.items() if doc_id < 18}
    initial_index = LineIndex.build(documents(spark, initial_docs.items()))
    upserted_docs = {doc_id: text for doc_id, text in docs.items() if doc_id >= 18} | {
        17: shared_lines[0]
    }
    index_after_insert = initial_index.insert(documents(spark, upserted_docs.items()))
    assert_matches_reference(index_after_insert, docs | upserted_docs)

    index_after_insert.save(output)
    index_after_delete = LineIndex.load(spark, output).delete(
        documents(spark, [*upserted_docs.items(), (999, None)])
    )
    del initial_docs[17]
    assert_matches_reference(index_after_delete, initial_docs)
    assert_same_rows(
        index_after_delete.counts.collect(),
        LineIndex.build(documents(spark, initial_docs.items())).counts.collect(),
    )


def test_cuckoo_filter_resizes_with_no_false_negatives_and_few_false_positives(spark):
    def make_keys(start, end):
        return spark.range(start, end).select(
            col("id").cast("string").cast("binary").alias("key")
        )

    initial = cuckoo.ShardedCuckooFilter.build(make_keys(0, 1000))
    changes = (
        make_keys(1000, 1900)
        .withColumn("present", lit(True))
        .union(make_keys(0, 200).select("key", lit(False)))
    )
    updated = initial.update(changes, make_keys(200, 1900))
    assert updated.shards == initial.shards == 1
    assert (
        updated.probe(make_keys(200, 1900)).count() == 1700
        and updated.probe(make_keys(0, 200)).count() <= 1
    )
    resized = updated.update(
        make_keys(1900, 9000).withColumn("present", lit(True)), make_keys(200, 9000)
    )
    assert resized.shards > 1 and resized.probe(make_keys(200, 9000)).count() == 8800
    assert resized.probe(make_keys(10_000, 110_000)).count() < 40


@pytest.mark.parametrize(("marks", "fits"), [(1900, True), (2049, False)])
def test_shard_enforces_capacity_and_is_empty_after_deletes(marks, fits):
    rng = random.Random(1)
    inserted = [rng.getrandbits(63) for _ in range(marks)]
    slots = cuckoo.edit_shard(None, inserted, None)
    assert (slots is not None) == fits
    assert not fits or not any(cuckoo.edit_shard(slots, None, inserted))

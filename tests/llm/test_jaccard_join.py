"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ladderworks.llm import jaccard_join
from ladderworks.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from ladderworks.llm.minhash import Banding, jaccard_matrix, ngram_sets
from ladderworks.llm.queries import near_copies
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def shingles(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    }


def links_of(rows):
    sets = [shingles(text) for _, text in rows]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (similarity := overlap / (len(sets[a]) + len(sets[b]) - overlap)) >= 0.8:
            yield a, b, similarity


def reference_jaccard_join(rows):
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b, _ in links_of(rows):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    for (doc_id, _), members, degree in zip(rows, components, degrees):
        ids = [rows[member][0] for member in members]
        yield doc_id, None if None in ids else min(ids), degree, len(members)


def mutate_tokens(tokens, n_edits, seed):
    rng, tokens = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicates, chained overlaps, a shared passage, a pair exactly at the threshold, and edge cases."""
    base_tokens = words(300, 1)
    chain_tokens = words(600, 2)
    passage = make_text(70, 3)
    long_tokens = words(30_000, 4)
    boundary = [f"w{n}" for n in range(14)]
    texts = [mutate_tokens(base_tokens, 1 + n % 5, n) for n in range(60)] + [
        " ".join(base_tokens).upper()
    ] * 3
    texts += [
        " ".join(chain_tokens[start : start + 200]) for start in range(0, 400, 15)
    ]
    texts += [f"{passage} {make_text(25, 100 + n)}" for n in range(20)] + [
        mutate_tokens(long_tokens, 40, n) for n in range(2)
    ]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:12]),
        " ".join(boundary[3:]),
        "two words",
        "Two\nwords ",
        *EDGE_CASE_TEXTS[:6],
    ]
    return [
        *enumerate(texts),
        (1, texts[1]),
        (2, make_text(50, 9)),
        (None, make_text(50, 10)),
        (500, make_text(50, 10)),
    ]


@pytest.fixture
def tiles(monkeypatch):
    """Record the tile count of each join executed during a test."""
    make_tiles, counts = jaccard_join._tiles, []

    def spy_on_tiles(*dfs):
        counts.append(make_tiles(*dfs).count())
        return make_tiles(*dfs)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    return counts


@pytest.mark.parametrize(
    "settings", [JoinSettings(cell_nodes=8, crowd_nodes=3), JoinSettings()]
)
def test_classes_and_link_counts_match_reference(spark, rows, settings):
    docs = with_conflicting_columns(
        documents(spark, rows), "class_id", "digest", "cell"
    )
    result = similarity_classes(docs, settings)
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), reference_jaccard_join(rows)
    )
    assert_conflicting_columns_preserved(result)


def test_finds_all_similar_pairs_between_representatives(spark, rows):
    rows = rows[:-4]
    pairs, members = find_similar_pairs(
        documents(spark, rows), JoinSettings(cell_nodes=16)
    )
    representatives = {
        frozenset(shingles(text)): doc_id for doc_id, text in reversed(rows)
    }
    expected = [
        (doc_id, representatives[frozenset(shingles(text))]) for doc_id, text in rows
    ]
    assert_same_rows(members.select("doc_id", "representative").collect(), expected)
    assert_same_rows(
        pairs.collect(),
        [
            link
            for link in links_of(rows)
            if set(link[:2]) <= set(representatives.values())
        ],
    )


def test_deduplication_keeps_one_row_per_class(spark):
    rows = [
        (3, make_text(200, 1)),
        (3, make_text(200, 1)),
        (5, make_text(199, 1)),
        (4, make_text(200, 2)),
        (7, None),
        (6, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).collect(),
        [rows[0], rows[3], rows[5]],
    )


def test_deduplicates_large_groups_to_one_row_per_class(spark, rows):
    deduplicated = (
        drop_near_duplicates(documents(spark, rows[:-4]), JoinSettings(cell_nodes=8))
        .select("doc_id")
        .collect()
    )
    assert {row.doc_id for row in deduplicated} == {
        class_id for _, class_id, *_ in reference_jaccard_join(rows[:-4])
    }


def test_counts_nearly_identical_documents_without_pairwise_comparison(spark, tiles):
    rows = [(n, f"{make_text(200, 1)} visitor{n}") for n in range(600)]
    result = similarity_classes(documents(spark, rows), JoinSettings(cell_nodes=20))
    assert_same_rows(
        result.select(*RESULT_COLUMNS).collect(), [(n, 0, 599, 600) for n in range(600)]
    )
    assert tiles == [0]


def test_prunes_candidate_pairs_among_templated_pages(spark, tiles):
    template = make_text(170, 1)
    rows = [
        (n, " ".join([template, *(f"page{n}word{position}" for position in range(30))]))
        for n in range(400)
    ]
    rows += [(400, f"{rows[0][1]} more")]
    result = similarity_classes(documents(spark, rows), JoinSettings(cell_nodes=10))
    expected = [(0, 0, 1, 2), (400, 0, 1, 2), *((n, n, 0, 1) for n in range(1, 400))]
    assert_same_rows(result.select(*RESULT_COLUMNS).collect(), expected)
    # Only the pivot and the matching pair are compared with the 41 cells; a full self-join would need 861 tiles.
    assert tiles[0] <= 3 * (41 + 3)


def test_sample_dataset_classes_match_reference(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        near_copies(spark, small_dir).collect(), reference_jaccard_join(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
    assert [df.collect() for df in find_similar_pairs(documents(spark, []))] == [[], []]


def test_lsh_band_collision_rate_matches_theoretical_probability():
    banding = Banding.for_recall(0.8, 0.999, 256)
    assert (banding.bands, banding.rows) == (30, 7)
    samples = np.random.default_rng(1).integers(0, 2**64, (2000, 100), np.uint64)
    collisions = np.array(
        [
            banding.hashes(ngrams[:90]) == banding.hashes(ngrams[10:])
            for ngrams in samples
        ]
    )
    assert (
        collisions.mean() == pytest.approx(0.8**7, abs=0.01)
        and collisions.any(axis=1).mean() >= 0.997
    )
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.999, 16)


def test_jaccard_matrix_is_exact_across_column_blocks(monkeypatch):
    monkeypatch.setattr("ladderworks.llm.minhash._MATRIX_CELLS", 50)
    texts = [mutate_tokens(words(120, 1), n, n) for n in range(6)]
    sets = list(ngram_sets(pa.array(texts), 5))
    reference_sets = [shingles(text) for text in texts]
    expected = np.array(
        [[len(a & b) / len(a | b) for b in reference_sets] for a in reference_sets]
    )
    assert (jaccard_matrix(sets, sets) == expected).all()
    assert (jaccard_matrix(sets[:2], sets[2:]) == expected[:2, 2:]).all()

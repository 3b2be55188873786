"""Test that each corpus pipeline stage is applied and that clean documents pass through unchanged."""

import zlib

import pyarrow as pa
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_dataframe,
    make_text,
    with_conflicting_columns,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
BOILERPLATE_LINE = "kaki taku kata kiku takik kuta kiki"


def make_corpus_df(spark, rows):
    return make_dataframe(
        spark,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows],
        **COLUMNS,
    )


def test_each_stage_produces_expected_output(spark, output):
    clean = [
        (n, make_text(150, n, language), language)
        for n, language in enumerate(list(SYLLABLES) * 10)
    ]
    multilingual_text = " ".join(make_text(60, 99, language) for language in SYLLABLES)
    rejected = [
        (40, None, "ka"),
        (41, "", None),
        (42, "12 34 !!", "lo"),
        (43, multilingual_text, None),
    ]
    with_boilerplate = [
        (50 + n, f"{make_text(100, 50 + n)}\n{BOILERPLATE_LINE}", None)
        for n in range(3)
    ]
    duplicates = [(60, clean[0][1] + " kaka", "ka"), clean[1]]
    edge_cases = [(None, make_text(80, 70), None), (71, make_text(20_000, 71), "ka")]
    docs = with_conflicting_columns(
        make_corpus_df(
            spark, clean + rejected + with_boilerplate + duplicates + edge_cases
        ),
        "score",
        "n_lines",
        "_document",
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs, "").write.parquet(
            f"{output}/{name}"
        )
        results.append(spark.read.parquet(f"{output}/{name}"))
    identified_df, cleaned_df, deduped_df, packed_df = results

    def collect_sorted_docs(df):
        return sorted(
            map(tuple, df.select("doc_id", "text", "lang").collect()), key=repr
        )

    line_deduped = [
        (doc_id, text.removesuffix(f"\n{BOILERPLATE_LINE}"), lang)
        for doc_id, text, lang in with_boilerplate[:2]
    ] + with_boilerplate[2:]
    assert collect_sorted_docs(identified_df) == sorted(
        clean + with_boilerplate + duplicates + edge_cases, key=repr
    )
    assert collect_sorted_docs(cleaned_df) == sorted(
        clean + line_deduped + duplicates + edge_cases, key=repr
    )
    assert collect_sorted_docs(deduped_df) == sorted(
        clean + line_deduped + edge_cases, key=repr
    )
    assert identified_df.dtypes == cleaned_df.dtypes == deduped_df.dtypes == docs.dtypes
    assert deduped_df.filter(col("n_chars") != length("text")).isEmpty()
    assert deduped_df.select("score", "n_lines", "_document").distinct().collect() == [
        ("mine",) * 3
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert {row.doc_id for row in packed_df.collect()} == {
        doc_id for doc_id, *_ in collect_sorted_docs(deduped_df)
    }
    assert packed_df.filter("doc_id = 71").count() > 1


def test_written_sequences_match_chunk_metadata(spark, output):
    docs = make_corpus_df(spark, [(n, make_text(700 * n, n), None) for n in range(6)])
    chunks = corpus_pipeline.pack_sequences(spark, docs, "", output).collect()
    sequences = {row.sequence_id: row for row in spark.read.parquet(output).collect()}
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(
        chunk.length for chunk in chunks
    )
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * chunk.offset :][: 4 * chunk.length])
            == chunk.ids_crc32
        )
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_language_filter_keeps_all_documents_in_unlabelled_corpus(spark):
    docs = make_corpus_df(spark, [(1, "some words", None), (2, None, None)])
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
        == docs.collect()
    )


def test_empty_corpus_produces_empty_output(spark, output):
    make_corpus_df(spark, []).write.parquet(f"{output}/documents.parquet")
    assert corpus_pipeline.run(spark, output, f"{output}/sequences").collect() == []
    assert spark.read.parquet(f"{output}/sequences").collect() == []

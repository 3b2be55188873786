"""Tests for language identification on held-out texts, and for CRF inference against brute-force enumeration."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, when

from ladderworks.llm import language_id
from ladderworks.llm.crf import (
    HASH_BITS,
    ForwardBackward,
    Crf,
    Lexicon,
    Words,
    features,
)
from ladderworks.llm.language_id import LanguageModel
from ladderworks.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_dataframe,
    make_text,
    with_conflicting_columns,
    words,
)


def make_labelled_df(spark, rows):
    return make_dataframe(
        spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, make_text(80, n, language), language)
        for n, language in enumerate(list(SYLLABLES) * 30)
    ]
    return make_labelled_df(
        spark,
        rows
        + [
            (None, None, "ka"),
            (900, "1 2 3", "lo"),
            (901, make_text(9, 1), None),
            rows[0],
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.train(training)


@pytest.mark.parametrize("block", [1, 2, 3, 512])
def test_forward_backward_matches_brute_force_enumeration(block):
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = []
    expected_transitions = np.zeros((3, 3))
    for sequence in filter(len, np.split(scores, np.cumsum(lengths)[:-1])):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        emission_scores = sequence[np.arange(len(sequence)), paths]
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(emission_scores.sum(axis=1) + transition_scores.sum(axis=1))
        weights /= weights.sum()
        marginals += [np.bincount(labels, weights, 3) for labels in paths.T]
        np.add.at(expected_transitions, (paths[:, :-1], paths[:, 1:]), weights[:, None])
    chain = ForwardBackward(scores, lengths, transitions, block)
    assert chain.marginals() == pytest.approx(np.array(marginals))
    assert chain.expected_transitions() == pytest.approx(expected_transitions)


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    text = Words.of(pa.array(["kaki lomu kaki szewe"]))
    labels = np.array([0, 1, 1, 0])
    lexicon = Lexicon(pa.array(["kaki"]), np.array([[True, False]]))
    word_ids, feature_ids = map(np.concatenate, zip(*features(text.distinct, lexicon)))

    def compute_log_likelihood(weights, transitions):
        scores = np.array(
            [
                weights[:, feature_ids[word_ids == code]].sum(axis=1)
                for code in text.codes
            ]
        )
        paths = np.array([labels, *product(range(2), repeat=4)])
        path_scores = scores[np.arange(4), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        return path_scores[0] - np.log(np.exp(path_scores[1:]).sum())

    params, direction = (
        [rng.normal(0, 0.3, (2, size)) for size in (2**HASH_BITS + 2, 2)]
        for _ in range(2)
    )
    for index, gradient in enumerate(Crf(lexicon, *params).gradients(text, labels)):
        perturbed = (
            [p + step * direction[n] * (n == index) for n, p in enumerate(params)]
            for step in (1e-5, -1e-5)
        )
        ll_plus, ll_minus = (compute_log_likelihood(*values) for values in perturbed)
        assert (gradient * direction[index]).sum() == pytest.approx(
            (ll_plus - ll_minus) / 2e-5, rel=1e-3
        )


def test_learns_words_at_large_offsets_across_batches(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_BATCH_BYTES", 100_000)
    monkeypatch.setattr(language_id, "_BATCHES_HELD", 2)
    padding = "1234 " * 2000
    rows = [
        (n, f"{padding}{make_text(8, n, lang)} {padding}", lang)
        for n, lang in enumerate(list(SYLLABLES) * 12)
    ]
    predictions = LanguageModel.train(make_labelled_df(spark, rows[:24])).identify(
        make_labelled_df(spark, rows[24:])
    )
    assert all(row.lang_pred == row.lang for row in predictions.collect())


def test_learns_single_document_language_among_many_batches(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_BATCH_BYTES", 2000)
    rows = [
        (n, make_text(150, n, lang), lang)
        for n, lang in enumerate(["ze", *["ka", "lo"] * 30, *["ze"] * 5])
    ]
    predictions = LanguageModel.train(make_labelled_df(spark, rows[:-5])).identify(
        make_labelled_df(spark, rows[-5:])
    )
    assert all(
        row.lang_pred == "ze" and row.score > 0.9 for row in predictions.collect()
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, training, output):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    results = []
    for name, lang in {
        "true": col("lang"),
        "wrong": when(is_held_out, "xx").otherwise(col("lang")),
    }.items():
        training.withColumn("lang", lang).write.parquet(
            f"{output}/{name}/documents.parquet"
        )
        results.append(
            document_languages(spark, f"{output}/{name}")
            .withColumn("score", F.round("score", 4))
            .collect()
        )
    assert sorted(results[0], key=repr) == sorted(results[1], key=repr)


def test_rejects_sample_size_below_language_count(training):
    with pytest.raises(ValueError, match="every language"):
        LanguageModel.train(training, sample_rows=2)


def test_edge_case_texts_and_empty_input_return_no_words(spark, model):
    assert [
        row.words
        for row in model.label_words(
            documents(spark, enumerate(EDGE_CASE_TEXTS[:5]))
        ).collect()
    ] == [[]] * 5
    assert model.label_words(documents(spark, [])).collect() == []


def test_labels_each_word_in_code_switched_text(spark, model):
    segments = [("ka", 30), ("ze", 6), ("ka", 10), ("lo", 14)]
    text = " -- ".join(
        make_text(count, 1000 + count, language) for language, count in segments
    )
    (row,) = model.label_words(model.identify(documents(spark, [(1, text)]))).collect()
    assert [word.lang for word in row.words] == [
        language for language, count in segments for _ in range(count)
    ]
    assert row.lang_pred == "ka" and row.score == pytest.approx(40 / 60, abs=0.03)


def test_learned_transitions_propagate_language_to_unknown_words(spark, model):
    assert (np.diag(model.crf.transitions) > model.crf.transitions.mean()).all()
    texts = [
        " ".join([*words(5, 1, language), "qq", *words(5, 2, language)])
        for language in SYLLABLES
    ]
    labelled_words = model.label_words(documents(spark, enumerate(texts))).collect()
    assert [row.words[5].lang for row in labelled_words] == list(SYLLABLES)


def test_edge_case_texts_return_valid_predictions(spark, model):
    long_text = f"{make_text(10_000, 5, 'ka')} {make_text(30_000, 6, 'lo')}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "k" * 100_000),
        (50, long_text),
        (50, long_text),
    ]
    result = model.identify(with_conflicting_columns(documents(spark, rows), "score"))
    actual = result.select("lang_pred", "score").collect()
    assert actual[:5] == [("und", 0.0)] * 5
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in actual[5:])
    assert actual[-1] == actual[-2] and actual[-1] == (
        "lo",
        pytest.approx(0.75, abs=0.01),
    )
    assert_conflicting_columns_preserved(result)


def test_training_sample_is_independent_of_partitioning(training):
    first, second = (
        LanguageModel.train(training.repartition(n), sample_rows=12, steps=2)
        for n in (1, 5)
    )
    assert (
        first.languages == tuple(SYLLABLES)
        and (first.crf.weights == second.crf.weights).all()
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_labelled_df(spark, [(1, "some words", None)])
    assert LanguageModel.train(docs).identify(docs).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert LanguageModel.train(docs.limit(0)).identify(docs.limit(0)).collect() == []


def test_labelled_texts_without_letters_provide_no_training_signal(spark):
    docs = make_labelled_df(spark, [(1, "123", "ka"), (2, "", "lo"), (3, "word", None)])
    assert [
        row.lang_pred for row in LanguageModel.train(docs).identify(docs).collect()
    ] == ["und", "und", "ka"]


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    ground_truth_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert count > 250 and accuracy >= 0.98

"""Test URL rules against hand-written cases and the model on held-out URLs. All URLs are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import transform, xxhash64

from ladderworks.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    with_conflicting_columns,
    words,
)

RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "a.test", "/b"),
    Rule(BLOCK, "test", "/bcd"),
]


def make_labelled_df(spark, rows):
    return make_dataframe(spark, rows, url=pa.string(), blocked=pa.bool_())


def generate_labelled_urls(seed):
    rng = random.Random(seed)
    for n, (site, page) in enumerate(zip(words(300, seed), words(300, -seed))):
        if n % 10 == 0:
            yield f"http://{site}-{rng.choice(['casino', 'pills'])}.example.com/{page}", True
        elif n % 10 == 1:
            yield f"https://www.{site}.example.net/{page}/jackpot", True
        else:
            yield f"https://{rng.choice(['www.', 'm.', ''])}{site}.example.{rng.choice(['com', 'net'])}/{page}", False


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1),
        (None, False),
        ("http://unlabelled.example.com/", None),
    ]
    return UrlModel.train(
        with_conflicting_columns(
            make_labelled_df(spark, rows), "label", "features", "weight"
        )
    )


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    predictions = classify_urls(
        make_labelled_df(spark, generate_labelled_urls(2)), model
    ).collect()
    assert sum(
        (row.verdict == BLOCK) == row.blocked for row in predictions
    ) >= 0.98 * len(predictions)


def test_block_probability_matches_logistic_regression_on_reference_ngrams(
    spark, model
):
    def extract_ngrams(row):
        anchored_parts = {"host": f"^{row.host}$", "path": f"^{row.path}$"}.items()
        return list(
            {
                (part, s[i : i + n])
                for part, s in anchored_parts
                for n in (3, 4, 5)
                for i in range(len(s) - n + 1)
            }
        )

    predictions = classify_urls(
        make_labelled_df(
            spark, [*generate_labelled_urls(3), (None, None), ("a://é/😀😀😀😀", None)]
        ),
        model,
    ).collect()
    ngrams_df = spark.createDataFrame(
        [(extract_ngrams(row),) for row in predictions],
        "found array<struct<part string, gram string>>",
    )
    hashed_df = ngrams_df.select(
        transform("found", lambda ngram: xxhash64(ngram["part"], ngram["gram"])).alias(
            "ngrams"
        )
    )
    vectors = (
        HashingTF(numFeatures=len(model.weights), inputCol="ngrams", outputCol="x")
        .transform(hashed_df)
        .collect()
    )
    logits = [
        model.intercept + sum(model.weights[i] * n for i, n in zip(x.indices, x.values))
        for _, x in vectors
    ]
    assert [row.block_probability for row in predictions] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits], abs=1e-4
    )


def test_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "HTTPS://Shop.EXAMPLE.org/es/A?x=/en/#y": (
            "shop.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        "http://casino-pills.example.org/ES/": (
            "casino-pills.example.org",
            "/ES/",
            "org/",
            ALLOW,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://a.test/bcd": ("a.test", "/bcd", "test/bcd", BLOCK),
        "http://ki-casino.example.com/ta": (
            "ki-casino.example.com",
            "/ta",
            None,
            BLOCK,
        ),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "a://É.org:80/x://y\nz#": ("É.org:80", "/x://y\nz", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://org/" + "é" * 100_000: ("org", "/" + "é" * 100_000, "org/", ALLOW),
    }
    urls = [*expected, None]
    result = classify_urls(
        with_conflicting_columns(
            make_dataframe(spark, zip(urls), url=pa.string()), "host", "verdict"
        ),
        model,
        RULES,
    )
    assert_same_rows(
        result.select("host", "path", "rule", "verdict").collect(),
        [expected[url] for url in urls],
    )
    assert_conflicting_columns_preserved(result)


def test_classification_plan_has_no_python_udf_or_shuffle(
    spark, model, small_dir, capsys
):
    classify_urls(
        spark.read.parquet(f"{small_dir}/pages.parquet"), model, RULES
    ).select("verdict").explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Exchange" not in plan and "struct<url:string>" in plan
    )


@pytest.mark.parametrize("rows", [[], [("http://casino.example.com/", True)]])
def test_allows_all_urls_when_training_data_lacks_a_class(spark, rows):
    df = make_labelled_df(spark, rows)
    assert [row.verdict for row in classify_urls(df, UrlModel.train(df)).collect()] == [
        ALLOW
    ] * len(rows)

"""URL filtering with allow/block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Inference is a single
projection of built-in functions, with no shuffle or Python UDFs.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from ladderworks.llm.frames import checkpoint_step

ALLOW = "allow"
BLOCK = "block"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 2**15

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_MAX_ITERATIONS = 30
_WEIGHT_DIGITS = 10


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Parse `url` into `host` (ASCII-lowercased) and `path` (without query or fragment) columns.

    The host runs from the first `://` to the next `/`, `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket, added to the log-odds of blocking on each occurrence."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        num_features: int = NUM_FEATURES,
        reg_param: float = 1e-3,
    ) -> "UrlModel":
        """Train on `url` and the boolean label `blocked`, using balanced class weights.

        Unlabelled rows are ignored. If either class has no examples, the model blocks nothing.
        """
        examples = with_host_and_path(labelled_df.filter(col("blocked").isNotNull()))
        examples = examples.select(
            col("blocked").cast("double").alias("label"),
            _hashed_ngrams().alias("ngrams"),
        )
        examples = checkpoint_step(examples, "labelled-urls")
        class_counts = dict(examples.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return cls((0.0,), -math.inf)
        class_weight = when(col("label") == 1, 1 / class_counts[1]).otherwise(
            1 / class_counts[0]
        ) * sum(class_counts.values())
        features_df = HashingTF(
            numFeatures=num_features, inputCol="ngrams", outputCol="features"
        ).transform(examples)
        estimator = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            weightCol="weight",
            maxIter=_MAX_ITERATIONS,
        )
        model = estimator.fit(features_df.withColumn("weight", class_weight))
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def probability(self) -> Column:
        """Return the probability that a URL should be blocked, computed from the `host` and `path` columns."""
        # Pack fixed-width weights into one binary literal; an array would add an expression per weight to the plan.
        weight_table = lit(
            "".join(
                f"{weight:+0{_WEIGHT_DIGITS}.5f}" for weight in self.weights
            ).encode()
        )

        def lookup_weight(ngram: Column) -> Column:
            # Matches the bucket that HashingTF assigns to the n-gram during training.
            bucket = pmod(F.hash(ngram), lit(len(self.weights)))
            return (
                substring(
                    weight_table, bucket * _WEIGHT_DIGITS + 1, lit(_WEIGHT_DIGITS)
                )
                .cast("string")
                .cast("double")
            )

        log_odds = aggregate(
            _hashed_ngrams(),
            lit(self.intercept),
            lambda acc, ngram: acc + lookup_weight(ngram),
        )
        return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `block_probability` and `verdict` columns.

    `rule` is the host and path of the longest matching rule, or null. Block rules win ties. If no rule matches,
    a URL is blocked when the model's probability exceeds `threshold`. A URL that is null or has no `://` is
    classified with an empty host and path. Existing columns with the same names are overwritten. Rules are
    inlined into the query plan, which scales to a few hundred of them. Long URLs are not truncated, duplicate
    rows get the same verdict, and empty input returns no rows.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    host, path = col("host"), col("path")
    conditions = [
        ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        for r in sorted_rules
    ]
    matched_rule = coalesce(
        *(
            when(condition, r.host + r.path)
            for condition, r in zip(conditions, sorted_rules)
        ),
        lit(None).cast("string"),
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(
        *(
            when(condition, rule.verdict)
            for condition, rule in zip(conditions, sorted_rules)
        ),
        model_verdict,
    )
    scored = with_host_and_path(pages).withColumns(
        {"rule": matched_rule, "block_probability": model.probability()}
    )
    return scored.withColumn("verdict", verdict)


def _hashed_ngrams() -> Column:
    """Return the distinct n-grams of `host` and `path`, each hashed together with its source column name."""

    def hash_column_ngrams(column_name: str) -> Column:
        # A lookahead extracts overlapping n-grams in one scan, whereas each substring call would rescan from the start.
        padded = concat(lit("^"), col(column_name), lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
                for size in NGRAM_SIZES
            )
        )
        return transform(ngrams, lambda ngram: xxhash64(lit(column_name), ngram))

    return array_distinct(
        concat(hash_column_ngrams("host"), hash_column_ngrams("path"))
    )

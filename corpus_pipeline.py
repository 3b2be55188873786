"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the
last preserve their input columns, regardless of column names. Texts are never truncated, and every stage
returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ladderworks.llm.frames import (
    read_corpus_table,
    checkpoint_step,
    unique_column_name,
)
from ladderworks.llm.jaccard_join import drop_near_duplicates
from ladderworks.llm.language_id import LanguageModel
from ladderworks.llm.line_dedup import dedup_lines
from ladderworks.llm.queries import packing_manifest

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have null text, no letters, or no dominant language.

    The model is trained on the input's `lang` column. If no document is labeled, the input is returned as is.
    Retained rows are unchanged, including duplicates and rows with a null id.
    """
    model = LanguageModel.train(docs)
    if not model.languages:
        return docs
    row_col = unique_column_name(docs, "_document")
    scored_df = model.identify(docs.select("text", struct("*").alias(row_col)))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(f"{row_col}.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in the last, and recompute `n_chars`.

    No rows are dropped. Null texts and texts with all lines removed become empty strings. Rows with the same id
    count as one document, and rows with a null id keep all their lines.
    """
    row_col = unique_column_name(docs, "_document")
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias(row_col))
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.select(
        *(
            updated_cols.get(name, col(row_col)[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster linked by 5-word shingle similarity >= 0.8.

    Null texts and texts with no words form one cluster. Null ids sort first, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, sequences: str | None = None
) -> DataFrame:
    """Pack each row's tokens into sequences of at most 4,096 tokens, splitting only texts that exceed the limit.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with a null id are also packed.
    """
    return packing_manifest(docs, sequences=sequences)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, sequences: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to shared storage.

    Returns the packing manifest, which locates every chunk of every document. If `sequences` is set, the training
    token ids are also written to that new directory: one row per sequence, with its document ids and offsets.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (pack_name, pack_fn) = STAGES
    for name, stage in [
        *cleaning_stages,
        (pack_name, partial(pack_fn, sequences=sequences) if sequences else pack_fn),
    ]:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs

"""Queries that apply the LLM data operators to the tables in a data directory. Large outputs are reported as digests."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    col,
    concat,
    crc32,
    every,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_sum,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ladderworks.llm.byte_bpe import ByteBpe
from ladderworks.llm.chat_layouts import normalize_turns
from ladderworks.llm.chat_template import ChatTemplate
from ladderworks.llm.clustering import cluster_vectors
from ladderworks.llm.exact_dedup import mark_exact_duplicates
from ladderworks.llm.fill_in_middle import FillInMiddle
from ladderworks.llm.frames import (
    arrow_udf_column,
    map_batches,
    read_corpus_table,
    checkpoint_step,
    tokenizer_path,
    text_or_empty,
)
from ladderworks.llm.jaccard_join import similarity_classes
from ladderworks.llm.language_id import LanguageModel
from ladderworks.llm.lexicon_bpe import LexiconBpe
from ladderworks.llm.line_dedup import dedup_lines
from ladderworks.llm.packing import (
    assemble_sequences,
    assign_sequences,
    tokenize_and_split,
)
from ladderworks.llm.top_k import exact_top_k, quantize
from ladderworks.llm.warc import read_archives, write_archives
from ladderworks.sources.workspace import resolve_output_dir

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEXICON_TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_CHAT_DIGEST_SCHEMA = StructType(
    [
        StructField("conv_id", LongType()),
        StructField("n_turns", LongType()),
        StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()),
        StructField("loss_sha256", StringType()),
        StructField("formatted_chars", LongType()),
        StructField("layout", StringType()),
    ]
)
_DIGESTS_PER_BATCH = 10_000


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and a digest of the remaining text."""
    deduplicated = dedup_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def conversation_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render JSON records, parse the output back, and return digests of each conversation's turns and loss text.

    `records` has the schema returned by `collect_turns`, with a `record` column in place of the turns. Segments are
    rendered and parsed on any partition. Partial digests cannot be merged, so segments are then hashed in order.

    Turns are never truncated, and empty input returns no rows. If any record in a conversation matches no layout,
    all of its result columns are null rather than computed from the remaining records.
    """
    whole, split = (
        _round_trip_conversations(records.where(col("is_whole") == is_whole), template)
        for is_whole in (True, False)
    )
    split = split.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    whole, split = (
        map_batches(segments, _digest_conversations, _CHAT_DIGEST_SCHEMA)
        for segments in (whole, split)
    )
    return whole.union(split)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, with a digest of their shared text."""
    docs = _read_documents(spark, data_dir)
    docs = docs.withColumn(
        "text_sha256",
        arrow_udf_column(docs, _lowercase_digests, "string", text_or_empty()),
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return similarity_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def byte_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of its token ids and decoded bytes."""
    bpe = ByteBpe.from_file(tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return bpe.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = LanguageModel.train(docs.where(~is_held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = _read_vectors(spark, data_dir)
    return exact_top_k(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 4,096 tokens."""
    return packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, sequences: str | None = None
) -> DataFrame:
    """Return the sequence assignment for each piece of `docs`, with a checksum in place of its token ids.

    If `sequences` is set, also write the packed sequences to a new Parquet table at that path, tokenizing only once.
    """
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if sequences is None:
        return assign_sequences(pieces.drop("ids"))
    packed = checkpoint_step(assign_sequences(pieces), "packed-pieces")
    assemble_sequences(packed).write.parquet(sequences)
    return packed.drop("ids")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read them back and return the record metadata."""
    output_dir = resolve_output_dir(spark, output, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = read_archives(spark, output_dir).where(col("part") == 0)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and return digests of each output and its restored text."""
    fim = FillInMiddle()
    return fim.transform(_read_documents(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fim.restore(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings, quantized to steps of 1/64, into 16 clusters in three iterations, with centroid digests."""
    assignments, clusters = cluster_vectors(
        _read_vectors(spark, data_dir), k=16, dimensions=64, rounds=3
    )
    global_window = Window.partitionBy()
    total_inertia = when(
        every(isnotnull("inertia")).over(global_window),
        try_sum("inertia").over(global_window),
    )
    clusters = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        total_inertia.alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return assignments.join(broadcast(clusters), "cluster").select(
        *assignments.columns, *clusters.columns[1:]
    )


def lexicon_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document using a lexicon of frequent corpus words, with digests of its ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    bpe = LexiconBpe.compile(
        docs, tokenizer_path(LEXICON_TOKENIZER_FILE, tokenizer_dir)
    )
    return bpe.round_trip(docs).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 64)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _round_trip_conversations(records: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")
    segments = template.render(normalize_turns(records)).withColumn(
        "turns", template.parse(formatted)
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return segments.select(
        col("conv_id").cast("long"),
        "segment",
        "layout",
        array_size("turns").alias("n_turns"),
        array_join(serialized_turns, "").alias("said"),
        template.text_under_loss(formatted, col("loss_spans")).alias("loss"),
        length(formatted).alias("formatted_chars"),
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def digest_conversation(conv_id: int | None, segments: Iterator[dict]) -> tuple:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        layout = None
        for segment in segments:
            if segment["layout"] is None:
                return conv_id, *[None] * (len(_CHAT_DIGEST_SCHEMA) - 1)
            turns_hash.update(segment["said"].encode())
            loss_hash.update(segment["loss"].encode())
            n_turns += segment["n_turns"]
            loss_chars += len(segment["loss"])
            formatted_chars += segment["formatted_chars"]
            layout = layout or segment["layout"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            layout,
        )

    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        digest_conversation(*conversation)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), to_arrow_schema(_CHAT_DIGEST_SCHEMA))


def _lowercase_digests(texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array([sha256(text).hexdigest() for text in lowercased], pa.string())

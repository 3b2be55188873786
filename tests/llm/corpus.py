"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "tak", "ik", "ta", "kkä"],
    "lo": ["lo", "lu", "mol", "oo", "mu", "nol", "ló"],
    "ze": ["ze", "sze", "rz", "ez", "we", "dze", "żе"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "12 + 34 = 46!",
    "x",
    "It's  spaced\u00a0out \u2003 \r\n\r\n we'll see   ",
    "naïve e\u0301 ΟΔΟΣ İ 語言模型 가람 😀👩‍👩‍👧 \x00\x1f\x85 end",
    "<|endoftext|> inside",
]


def words(count: int, seed: int, language: str = "ka") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(count: int, seed: int, language: str = "ka") -> str:
    return " ".join(words(count, seed, language))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    schema = pa.schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_dataframe(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or internal columns."""
    internal_columns = (
        "key",
        "version",
        "shard",
        "keeper",
        "node",
        "rank",
        "row",
        "_fields",
        "_surplus",
        "_key_doc_id",
        "a.b",
    )
    return df.withColumns({name: lit("mine") for name in (*internal_columns, *names)})


def assert_conflicting_columns_preserved(result: DataFrame, *excluded: str) -> None:
    """Assert that the default columns from `with_conflicting_columns` appear exactly once, with unchanged values."""
    names = [
        name
        for name in with_conflicting_columns(result.select()).columns
        if name not in excluded
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {
        value
        for row in result.select(*(f"`{name}`" for name in names)).collect()
        for value in row
    } == {"mine"}

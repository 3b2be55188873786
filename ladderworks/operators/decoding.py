"""Decode JSON documents into typed rows, parsing each document only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, posexplode_outer
from pyspark.sql.types import ArrayType, StructType

from ladderworks.functions.documents import extract_typed_fields, to_variant_schema
from ladderworks.session import SETTINGS, apply_default_settings


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it once. Also apply the library's JSON settings.

    The optimizer inlines a regular column's expression into every filter on it, and generated code can
    re-evaluate it for every element of a later explode. Neither happens to the output of a generator.
    """
    apply_default_settings(df.sparkSession, SETTINGS)
    return df.withColumn(name, F.explode(array(expression)))


def explode_records(
    df: DataFrame,
    array_col: str,
    schema: StructType,
    position_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array of variants into one row per element, with its zero-based position and the `schema` fields.

    `is_record` is true for objects; all fields are null for other elements. With `keep_empty`, rows without
    elements are retained with a null position.
    """
    explode = posexplode_outer if keep_empty else posexplode
    records = col(array_col).try_cast(ArrayType(to_variant_schema(schema)))
    record = col("_record")
    return (
        df.select("*", explode(records).alias(position_col, "_record"))
        .withColumns(
            {
                position_col: col(position_col).cast("long"),
                "is_record": record.isNotNull(),
            }
        )
        .withColumns(extract_typed_fields(record, schema))
        .drop(array_col, "_record")
    )

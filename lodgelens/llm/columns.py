"""Helpers for adding result columns to a DataFrame regardless of the rest of its schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from lodgelens.operators.joins import join_skewed


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns with the same names.

    The struct is passed through a generator. Otherwise the optimizer would inline its expression
    into every downstream filter on one of the fields and re-evaluate it there.
    """
    temp_col = unused_column_name(df)
    nested_df = df.withColumn(temp_col, explode(array(struct_col)))
    return (
        nested_df.drop(*nested_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def document_key(*columns: str) -> Column:
    """Build the non-null `document` join key, which distinguishes texts that share an id."""
    return struct("doc_id", xxhash64("text").alias("text_hash"), *columns).alias(
        "document"
    )


def join_on_document_key(
    documents: DataFrame, results_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `documents` to `results_df`, which must have at most one row per `document`."""
    key_col = unused_column_name(documents)
    keyed_df = documents.withColumn(key_col, document_key() if key is None else key)
    keyed_df = keyed_df.drop(*results_df.drop("document").columns)
    return join_skewed(
        keyed_df, results_df.withColumnRenamed("document", key_col), key_col, "left"
    ).drop(key_col)

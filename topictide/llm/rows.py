"""Helpers for selecting operator inputs from documents and joining the results back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite key that identifies a document in intermediate results. Rows share a key only if they
# have the same ID and text, in which case every operator gives them the same result.
KEY_COLUMN_NAMES = ("key_id", "key_hash")
KEY_SCHEMA = "key_id bigint, key_hash bigint"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a costly UDF as nondeterministic so the optimiser does not inline it into every expression that uses it."""
    return udf.asNondeterministic()


def build_key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(0)).alias(KEY_COLUMN_NAMES[0]),
        F.xxhash64(doc_id.isNull(), text_or_empty()).alias(KEY_COLUMN_NAMES[1]),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the key, text and ``extra_columns`` to avoid name collisions with intermediate columns."""
    return docs.select(
        *build_key_columns(), text_or_empty().alias("text"), *extra_columns
    )


def nest_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unnest_columns(df: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing any columns with the same name."""
    replaced_names = {name.lower() for name in result_columns}
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in retained_names),
        *(column.alias(name) for name, column in result_columns.items()),
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    nested_df = nest_columns(df, struct_column.alias("result"))
    return unnest_columns(
        nested_df,
        {
            name: F.col("result")[name]
            for name in nested_df.schema["result"].dataType.names
        },
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table with one row per key, using salting to spread skewed keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys need just one copy.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts))
    )
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to the documents. ``results`` must have at most one row per key."""
    joined_df = nest_columns(docs, *build_key_columns()).join(
        results, list(KEY_COLUMN_NAMES), "left"
    )
    return unnest_columns(
        joined_df,
        {name: F.col(name) for name in results.columns if name not in KEY_COLUMN_NAMES},
    )

"""Corpus table schemas and helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yescast.operators.lookup import skew_safe_join, broadcast_if_small
from yescast.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute ``value`` once per row and add the columns derived from it, replacing any with the same name."""
    temp_name = unique_column_name(df, "value")
    return (
        df.withColumn(temp_name, value)
        .withColumns(dict(derive_columns(F.col(temp_name))))
        .drop(temp_name)
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the lexicographically greatest text. Rows with a null id are all kept.

    Duplicate detection reads only the id column, and only duplicate rows are sorted.
    """
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    duplicate_ids, rank_col = broadcast_if_small(duplicate_ids), unique_column_name(
        docs, "place"
    )
    order = [F.desc(name) for name in ("text", "source") if name in docs.columns]
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    unique, duplicates = (
        skew_safe_join(packed, duplicate_ids, "doc_id", how).select("row.*")
        for how in ("left_anti", "left_semi")
    )
    ranked = duplicates.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    )
    return unique.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))

"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables. All but the last
return the columns of ``documents``. Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Every stage accepts empty tables and texts of any length. Extra columns, regardless of name, pass through the
first four stages unchanged, as does a null lang or source.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from yescast.llm.corpus import load_corpus_table
from yescast.llm.decontamination import decontaminate
from yescast.llm.mixing import plan_mix
from yescast.llm.near_duplicates import drop_near_duplicates
from yescast.llm.personal_data import redact, train_tagger
from yescast.llm.personal_examples import create_synthetic_examples
from yescast.llm.quality import filter_by_quality
from yescast.llm.queries import rotating_weights
from yescast.runtime import unique_shared_path, get_session
from yescast.sources.tables import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as likely good by the quality rules, weighted by their estimated accuracies.

    Null, empty and very short texts are dropped. Duplicate rows and rows with a null id are evaluated as usual.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents that share 80% of their five-word shingles.

    Rows are deduplicated by id. Rows with a null id or no words are never matched and are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and remove the passages from the rest.

    Null and empty texts are retained, duplicate rows are evaluated separately, and ``n_chars`` is set to the text length.
    """
    return decontaminate(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL].

    All rows are retained, null and empty texts are unchanged, and ``n_chars`` is set to the text length.
    """
    return redact(docs, train_tagger(create_synthetic_examples(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as document chunks, to be read in (slot, position) order.

    A null source sorts last. Rows are deduplicated by id; those with a null id or no words produce no chunks.
    """
    return plan_mix(docs, rotating_weights).texts()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's output is written to shared storage and read by the next."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    staging_dir = unique_shared_path(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_folder).orderBy("slot", "position").write.parquet(
        arguments.output_folder
    )

"""Predefined reports, each applying one operator with its production settings to full tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.llm.corpus import load_corpus_table
from yescast.llm.decontamination import find_overlaps
from yescast.llm.language_model import fit_and_score
from yescast.llm.licenses import scan_licenses
from yescast.llm.mixing import plan_mix
from yescast.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from yescast.llm.personal_data import PATTERNS, find_personal_data, train_tagger
from yescast.llm.personal_examples import create_synthetic_examples
from yescast.llm.quality import assess_quality
from yescast.llm.toxicity import learn_density, learn_insults, score_toxicity
from yescast.llm.url_filter import UrlRule, classify_urls, label_pages

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count, matched items and spans."""
    docs, benchmark = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',') AS removal_spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, filter decision and posterior probability of being good."""
    scored_df = assess_quality(
        load_corpus_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (80% overlap of four-word shingles) and whether it is retained."""
    return cluster_near_duplicates(
        load_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's PII pattern matches, plus all spans as kind:start:end."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(
        docs, train_tagger(create_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return the default mixing weights, cycling through 1, 2, 3 in source order."""
    return [1 + i % 3 for i in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and the words it contributes to the default mix."""
    return plan_mix(
        load_corpus_table(spark, data_dir, "documents"), rotating_weights
    ).usage()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licenses, their most restrictive terms, and all notices as JSON."""
    licenses_df = scan_licenses(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return licenses_df.selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(licenses, ',') AS licenses",
        "terms",
        "to_json(notices) AS notices",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under unigram and trigram models, with a 20% holdout."""
    held_out = _assign_fold(5) == 1
    scored_df = fit_and_score(
        load_corpus_table(spark, data_dir, "documents"), ~held_out
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to the share of its host's content failing quality rules."""
    pages = load_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_pages(pages), URL_RULES
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and predicted label, with 25% of the labels held out."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(4) == 2
    train_labels = labels.filter(~held_out)
    insults = learn_insults(docs, train_labels)
    scored_df = score_toxicity(
        docs.select("doc_id", "text"),
        insults,
        learn_density(docs, train_labels, insults),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        F.size("clauses").alias("n_clauses"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds

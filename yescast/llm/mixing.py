"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled for every epoch, concatenated up to the source's target, and split into
equal-sized blocks. Slot ``k`` of the training order is assigned to the source whose cumulative weight interval
contains ``k * golden ratio mod 1``, and a source's n-th slot holds its n-th block. Any contiguous range of slots
therefore contains every source in proportion, to within a few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yescast.llm.corpus import deduplicate_by_id
from yescast.operators.ordering import with_running_aggregates
from yescast.runtime import (
    collect_bounded,
    reliable_checkpoint,
    n_cores,
    create_local_df,
)

BLOCK_WORDS = 1024
MAX_EPOCHS = 3
MAX_SOURCES = 1_000_000

_GOLDEN_FRACTION = "0.618033988749894848BD"
_MAX_SLICE_ROWS = 1_000_000
_SLICES_PER_CORE = 8

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    ``sizes`` holds each document's doc_id, source and size in words. ``sources`` holds each source's source_size
    and target. ``schedule`` gives the training order when sorted by slot and position: each row selects
    ``n_words`` words of a document, starting at the zero-based offset ``first_word``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source_size, target, taken (words scheduled), source and first_slot."""
        doc_usage = self.schedule.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = (
            _join_sources(self.sizes, self.sources)
            .join(doc_usage, "doc_id", "left")
            .fillna({"taken": 0})
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def texts(self) -> DataFrame:
        """Return the schedule with each chunk's text. A document's chunks in one epoch concatenate to its exact text.

        Each text is shuffled only once, regardless of how many chunks it has.
        """
        chunk = F.struct(*(name for name in self.schedule.columns if name != "doc_id"))
        chunks_by_doc = self.schedule.groupBy("doc_id").agg(
            F.collect_list(chunk).alias("pieces")
        )
        words = F.regexp_extract_all("text", F.lit(r"\s*+\S++\s*+"), 0)
        tokenized = self.docs.join(chunks_by_doc, "doc_id").select(
            "doc_id", words.alias("words"), "pieces"
        )
        text = F.expr("concat_ws('', slice(words, first_word + 1, n_words)) AS text")
        return tokenized.select("doc_id", "words", F.inline("pieces")).select(
            *self.schedule.columns, text
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 42,
    max_sources: int = MAX_SOURCES,
) -> Mix:
    """Plan a mix of (doc_id, source, text) rows with a budget of ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a function that
    takes all sources (in code point order, null last) and returns their weights. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others. Every source contributes its target,
    rounded to a whole word. The plan is deterministic for the same rows and seed. Inputs with more than
    ``max_sources`` sources are rejected.

    A null source is treated as its own source. Texts that are null or have no words have size 0 and are never
    scheduled, and long texts span multiple blocks. Rows are deduplicated by id (see ``deduplicate_by_id``); rows
    with a null id cannot be scheduled and are dropped. Other columns are ignored. Empty input gives an empty mix.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(
        docs.select("doc_id", "source", "text").filter("doc_id IS NOT NULL")
    )
    size_expr = r"bigint(coalesce(regexp_count(text, r'\S++'), 0)) AS size"
    sizes = reliable_checkpoint(
        docs.selectExpr("doc_id", "string(source) AS source", size_expr)
    )

    source_totals = collect_bounded(
        sizes.groupBy("source").agg(F.sum("size"), F.count("*")), max_sources, "sources"
    )
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    names, source_sizes, n_docs = (
        [row[field] for row in source_totals] for field in range(3)
    )
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_budget(
        budget_share * sum(source_sizes),
        source_weights,
        [max_epochs * n for n in source_sizes],
    )
    sources = create_local_df(
        spark,
        zip(
            range(len(names)),
            names,
            source_sizes,
            n_docs,
            targets,
            map(round, targets),
            strict=True,
        ),
        "source_no int, source string, source_size bigint, n_docs bigint, target double, quota bigint",
    )

    n_blocks = [math.ceil(round(target) / block_words) for target in targets]
    chunks = _split_into_blocks(
        _join_sources(sizes, sources),
        _compute_slice_size(docs, sum(n_docs)),
        block_words,
        seed,
    )
    # The sequence can give a source slightly too many or too few slots. Append unassigned blocks at the end.
    slot_expr = f"coalesce(slot, {sum(n_blocks)} + (n_blocks - 1 - block) * {len(names)} + source_no) AS slot"
    assigned = chunks.join(
        _assign_ranked_slots(sources, n_blocks), ["source_no", "block"], "left"
    )
    schedule = assigned.selectExpr(
        "doc_id", "source", slot_expr, "position", "epoch", "first_word", "n_words"
    )
    return Mix(docs.select("doc_id", "text"), sizes, sources, schedule)


def allocate_capped_budget(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate a budget in proportion to the weights, redistributing any excess until no cap is exceeded."""
    if len(weights) != len(caps) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("Every source needs one finite weight of at least 0")
    saturation_order = sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    )
    remaining_weights = reversed(
        list(accumulate(weights[i] for i in reversed(saturation_order)))
    )
    allocations = [0.0] * len(weights)
    for i, remaining_weight in zip(saturation_order, remaining_weights, strict=True):
        allocations[i] = float(min(caps[i], budget * weights[i] / remaining_weight))
        budget -= allocations[i]
    return allocations


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "known_source"))
    return df.join(source_lookup, F.expr("source <=> known_source")).drop(
        "known_source"
    )


def _compute_slice_size(df: DataFrame, n_rows: int) -> int:
    """Return the target row count per window partition within a source. This only affects parallelism."""
    return min(
        _MAX_SLICE_ROWS, 1 + n_rows // (_SLICES_PER_CORE * n_cores(df.sparkSession))
    )


def _split_into_blocks(
    doc_sizes: DataFrame, slice_rows: int, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into blocks, returning one row per document, epoch and block."""
    doc_epochs = doc_sizes.filter("size > 0 AND quota > 0").selectExpr(
        "doc_id",
        "source",
        "source_no",
        "size",
        "quota",
        f"ceil(n_docs / {slice_rows}) AS n_slices",
        "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch",
    )
    shuffled = doc_epochs.withColumn(
        "lot", F.expr(f"shiftrightunsigned(xxhash64(doc_id, epoch, {seed}L), 32)")
    )
    sliced = shuffled.withColumn(
        "slice_no", F.expr("epoch * n_slices + shiftright(lot * n_slices, 32)")
    )
    offsets = with_running_aggregates(
        sliced,
        ["source_no"],
        "slice_no",
        F.struct("lot", "doc_id"),
        {"end": (F.sum, F.col("size"))},
    )
    within_quota = offsets.withColumns(
        {"start": F.expr("end - size"), "end": F.least("end", "quota")}
    ).filter("start < end")
    blocks = F.expr(
        f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    return within_quota.withColumn("block", blocks).selectExpr(
        "doc_id",
        "source",
        "source_no",
        "epoch",
        "block",
        f"ceil(quota / {block_words}) AS n_blocks",
        f"greatest(start - block * {block_words}, 0) AS position",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least(end, (block + 1) * {block_words}) - greatest(start, block * {block_words}) AS n_words",
    )


def _assign_ranked_slots(sources: DataFrame, n_blocks: Sequence[int]) -> DataFrame:
    """Return each slot with its source_no and, as ``block``, its zero-based rank within that source.

    The cumulative weights are divided into one equal-width bin per source, which turns the range lookup into an
    equi-join against a table with at most twice as many rows as there are sources.
    """
    spark = sources.sparkSession
    n_slots = sum(n_blocks)
    bin_width = 1 + n_slots // max(1, len(n_blocks))
    intervals = [
        (bin_idx, source_idx, end - n, end)
        for source_idx, (n, end) in enumerate(
            zip(n_blocks, accumulate(n_blocks), strict=True)
        )
        for bin_idx in range((end - n) // bin_width, (end - 1) // bin_width + 1)
    ]
    intervals = F.broadcast(
        create_local_df(
            spark, intervals, "cell bigint, source_no int, start bigint, end bigint"
        )
    )
    point_expr = (
        f"floor(double((id + 1) * {_GOLDEN_FRACTION} % 1) * {n_slots}) AS point"
    )
    points = spark.range(n_slots).selectExpr("id AS slot", point_expr)
    assigned = points.join(
        intervals,
        F.expr(f"point DIV {bin_width} = cell AND point >= start AND point < end"),
    )
    sliced = assigned.selectExpr(
        "slot",
        "source_no",
        f"slot DIV {_compute_slice_size(sources, n_slots)} AS slice_no",
    )
    ranked = with_running_aggregates(
        sliced, ["source_no"], "slice_no", F.col("slot"), {"rank": (F.sum, F.lit(1))}
    )
    return ranked.selectExpr("source_no", "rank - 1 AS block", "slot")

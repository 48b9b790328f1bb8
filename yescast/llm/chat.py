"""Convert reply trees into training conversations.

Paths are resolved by pointer jumping: each self-join doubles the distance to a message's known ancestor, so a tree
of depth d needs log2(d) joins, and only selected paths are collected into lists. A selected path is formatted as

    <|im_start|>user
    ...<|im_end|>
    <|im_start|>assistant
    ...<|im_end|>

Message text is escaped by inserting a backslash after the ``<`` of every ``<|``, ``<\\|`` and so on. The escaping
is reversible and prevents text from injecting control tokens to forge a turn. Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yescast.operators.lookup import skew_safe_join, broadcast_if_small
from yescast.operators.ordering import top_n_per_group, with_rank
from yescast.runtime import reliable_checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Longer conversations are split across rows so that no single row or task has to hold all of their turns.
TURNS_PER_PART = 1000

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (conv_id, turn, role, text) to reply trees where each row replies to the previous.

    Rows are ordered by turn, role and text, with nulls last. Duplicate rows are kept.
    """
    order = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    numbered = with_rank(
        turns.select("conv_id", "turn", "role", "text"),
        ["conv_id"],
        order,
        "message_id",
    )
    parent_expr = "nullif(message_id - 1, 0) AS parent_id"
    return numbered.selectExpr(
        "conv_id", "message_id", parent_expr, "role", "text", "0D AS score"
    )


def format_branches(
    messages: DataFrame,
    n_branches: int | None = 1,
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of messages (conv_id, message_id, parent_id, role, text, score).

    Paths are ranked by mean message score, then length, then lowest leaf id. The top ``n_branches`` per conv_id are
    selected, or all if None. The result has conv_id, rank_no, leaf_id, score, n_parts, part_no (zero-based), the
    part's ``formatted`` text, and its ``loss_mask``: the character ranges (start, end) of the assistant's messages.
    Only conversations longer than ``turns_per_part`` have multiple parts.

    A null role or text is treated as empty, a missing score as 0, and a null conv_id as its own conversation.
    A message whose parent is null or missing is a root. Messages without an id, and messages in or descending from
    a cycle, are dropped. Duplicate ids resolve to the minimum (parent_id, score, role, text). Text is never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    # Struct join keys match even when conv_id is null.
    keyed = messages.filter("message_id IS NOT NULL").selectExpr(
        "struct(conv_id, message_id) AS node",
        "parent_id",
        "coalesce(nanvl(double(score), NULL), 0D) AS score",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    deduplicated_edges = keyed.groupBy("node").agg(
        F.min(F.struct("parent_id", "score")).alias("least")
    )
    edges = reliable_checkpoint(deduplicated_edges.select("node", "least.*"))
    rooted, jumps = _compute_depths_and_jumps(edges)
    leaves = rooted.join(
        edges.select(_parent_key().alias("node")).distinct(), "node", "left_anti"
    )
    id_exprs = "node.conv_id", "node.message_id AS leaf_id"
    branches = leaves.selectExpr("node", *id_exprs, "total / depth AS score", "depth")
    order = [F.desc("score"), F.desc("depth"), F.asc("leaf_id")]
    if n_branches is None:
        selected = with_rank(branches, ["conv_id"], order)
    else:
        selected = top_n_per_group(branches, ["conv_id"], order, n_branches)

    path_nodes = _expand_leaf_paths(
        selected.withColumn("n_turns", F.col("depth")), jumps
    )
    tree_key = F.struct("node.conv_id").alias("tree")
    large_trees = broadcast_if_small(
        edges.groupBy(tree_key)
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("tree")
    )
    contents = keyed.select(
        "node", F.struct("parent_id", "score", "role", "text").alias("content")
    )

    def filter_by_size(how: str) -> list[DataFrame]:
        return [
            skew_safe_join(df.select("*", tree_key), large_trees, "tree", how).drop(
                "tree"
            )
            for df in (path_nodes, contents)
        ]

    return _format_small_trees(*filter_by_size("left_anti")).union(
        _format_large_trees(*filter_by_size("left_semi"), turns_per_part)
    )


def _parent_key() -> Column:
    return F.expr("struct(node.conv_id, parent_id AS message_id)")


def _compute_depths_and_jumps(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return rooted messages with their depth and total score, plus ancestor jump tables for distances 1, 2, 4, ..."""
    nodes = edges.selectExpr("node AS above")
    paths = edges.join(nodes, _parent_key() == F.col("above"), "left")
    paths = reliable_checkpoint(
        paths.selectExpr("node", "above", "1L AS depth", "score AS total")
    )
    jumps, prev_unresolved = [], None
    # If an iteration resolves no message to its root, the remaining ones are in or descend from a cycle.
    while (n_unresolved := paths.filter("above IS NOT NULL").count()) not in (
        0,
        prev_unresolved,
    ):
        jumps.append(paths.filter("above IS NOT NULL").select("node", "above"))
        ancestors = paths.toDF("above", "further", "more_depth", "more_total")
        extended = paths.filter("above IS NOT NULL").join(ancestors, "above")
        extended = extended.selectExpr(
            "node", "further AS above", "depth + more_depth", "total + more_total"
        )
        merged = paths.filter("above IS NULL").union(extended)
        paths = reliable_checkpoint(merged.hint("rebalance"))
        prev_unresolved = n_unresolved
    return paths.filter("above IS NULL"), jumps


def _expand_leaf_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path, with that message's node and depth.

    The longest jumps are applied first, while the row count is still small.
    """
    path_nodes = leaves
    for power, jump in reversed(list(enumerate(jumps))):
        path_nodes = reliable_checkpoint(path_nodes.hint("rebalance"))
        ancestors = path_nodes.filter(f"depth > {2**power}").join(jump, "node")
        ancestors = ancestors.withColumns(
            {"node": F.col("above"), "depth": F.col("depth") - 2**power}
        )
        path_nodes = path_nodes.unionByName(ancestors.drop("above"))
    return path_nodes


def _format_small_trees(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Format trees that fit in one part, co-locating each tree's paths and contents with a single shuffle."""
    combined = path_nodes.unionByName(
        contents.select("*", "node.conv_id"), allowMissingColumns=True
    ).repartition("conv_id")
    enriched = combined.withColumn(
        "content", F.min("content").over(Window.partitionBy("conv_id", "node"))
    )
    return _format_parts(
        enriched.filter("rank_no IS NOT NULL").selectExpr(
            "*", "1L AS n_parts", "0L AS part_no"
        )
    )


def _format_large_trees(
    path_nodes: DataFrame, contents: DataFrame, turns_per_part: int
) -> DataFrame:
    """Format larger trees with two shuffles: by message to join contents to paths, then by part for formatting."""
    enriched = path_nodes.join(
        contents.groupBy("node").agg(F.min("content").alias("content")), "node"
    )
    part_exprs = (
        f"ceil(n_turns / {turns_per_part}) AS n_parts",
        f"(depth - 1) DIV {turns_per_part} AS part_no",
    )
    return _format_parts(enriched.selectExpr("*", *part_exprs))


def _format_parts(path_nodes: DataFrame) -> DataFrame:
    path_nodes = path_nodes.select("*", "content.role", "content.text")
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    turns = path_nodes.withColumns(
        {"turn": F.concat(header, body, F.lit(TURN_END)), "n_header": F.length(header)}
    )

    turn_end = F.sum(F.length("turn")).over(
        Window.partitionBy("conv_id", "rank_no", "part_no").orderBy("depth")
    )
    text_range = F.expr(
        f"struct(end - length(turn) + n_header AS start, end - {len(TURN_END)} AS end)"
    )
    return (
        turns.withColumn("end", turn_end)
        .groupBy("conv_id", "rank_no", "leaf_id", "score", "n_parts", "part_no")
        .agg(
            F.concat_ws(
                "", F.sort_array(F.collect_list(F.struct("depth", "turn")))["turn"]
            ).alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == TRAINED_ROLE, text_range))
            ).alias("loss_mask"),
        )
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    # UTF-32 allows constant-time character indexing. Decode each range with its preceding line feed so that
    # its first character is not mistaken for a byte-order mark.
    def decode_span(utf32: Column, span: Column) -> Column:
        decoded = F.decode(
            utf32.substr(4 * span.start - 3, 4 * (span.end - span.start + 1)), "UTF-32"
        )
        return unescape(F.substr(decoded, F.lit(2)))

    encoded_once = F.array(F.encode(formatted, "UTF-32"))
    segments = F.transform(
        encoded_once,
        lambda utf32: F.transform(loss_mask, lambda span: decode_span(utf32, span)),
    )
    return F.concat_ws("", segments[0])


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and digests for reconciliation against the source."""
    turns = parse_turns(F.col("formatted"))
    trained_text = extract_trained_text(F.col("formatted"), F.col("loss_mask"))
    parts = conversations.withColumns(
        {"turns": turns, "loss": trained_text}
    ).selectExpr(
        "conv_id",
        "rank_no",
        "n_parts",
        "part_no",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(loss)) AS loss_chars",
        "bigint(length(formatted)) AS formatted_chars",
        r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS turns",
        "loss",
    )
    single_part = parts.filter("n_parts = 1").selectExpr(
        "conv_id",
        *_COUNT_COLUMNS,
        "sha2(turns, 256) AS turns_sha256",
        "sha2(loss, 256) AS loss_sha256",
    )
    multi_part = parts.filter("n_parts > 1").repartition("conv_id", "rank_no")
    multi_part = multi_part.sortWithinPartitions("conv_id", "rank_no", "part_no")
    digests = single_part.union(
        multi_part.mapInArrow(_digest_parts, single_part.schema.toNullable())
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts and hash each conversation's parts incrementally, since SHA-256 cannot be parallelized."""
    for row in (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    ):
        (part,) = row.to_pylist()
        if part["part_no"] == 0:
            counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
                "turns": sha256(),
                "loss": sha256(),
            }
        for name in counts:
            counts[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
        if part["part_no"] == part["n_parts"] - 1:
            summary = counts | {
                f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
            }
            yield pa.record_batch(
                {"conv_id": row["conv_id"]}
                | {name: [value] for name, value in summary.items()}
            )

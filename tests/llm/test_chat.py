"""All turns in these tests are synthetic, including the turn injection attempts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_same_rows, get_executed_plan
from yescast.llm.chat import (
    audit_conversations,
    turns_to_reply_trees,
    format_branches,
    parse_turns,
    extract_trained_text,
)
from yescast.llm.corpus import CORPUS_SCHEMAS
from yescast.runtime import create_local_df

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def make_linear_conversations(spark, rows):
    return turns_to_reply_trees(
        with_extra_columns(
            create_local_df(spark, rows, CORPUS_SCHEMAS["conversations"]),
            "score",
            "message_id",
        )
    )


def collect_branch_texts(branches_df) -> list[tuple]:
    return branches_df.select(
        "conv_id", "rank_no", parse_turns(F.col("formatted"))["text"]
    ).collect()


def test_applies_chat_template_and_loss_mask(spark):
    formatted_df = format_branches(
        make_linear_conversations(
            spark, [(1, 5, "assistant", "a<|b"), (1, 2, "user", "😀")]
        )
    )
    text = "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<\\|b<|im_end|>\n"
    assert_same_rows(formatted_df, [(1, 1, 2, 0.0, 1, 0, text, [(51, 56)])])
    digests = [
        sha256(content.encode()).hexdigest()
        for content in ("user\n😀\nassistant\na<|b\n", "a<|b")
    ]
    assert_same_rows(
        audit_conversations(formatted_df),
        [(1, 2, digests[0], 4, digests[1], len(text))],
    )


@pytest.mark.parametrize(
    ("n_branches", "turns_per_part"), [(2, 1000), (None, 1000), (None, 89)]
)
def test_branches_match_brute_force_path_enumeration(
    spark, many_partitions, n_branches, turns_per_part
):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in [(None, 9), (1, 1), (2, 16), (3, 90)]:
        parents = [None, *(rng.randint(max(0, i - 4), i - 1) for i in range(1, size))]
        scores, branches = [float(rng.randint(0, 2)) for _ in parents], []
        rows += [
            (conv_id, i, parents[i], "user", str(i), scores[i]) for i in range(size)
        ]
        for leaf in set(range(size)) - set(parents):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            branches.append(
                (
                    -sum(scores[i] for i in path) / len(path),
                    -len(path),
                    leaf,
                    list(map(str, path)),
                )
            )
        expected += [
            (conv_id, rank, branch[-1])
            for rank, branch in enumerate(sorted(branches)[:n_branches], 1)
        ]
    formatted_df = format_branches(
        create_local_df(spark, rows, MESSAGES_SCHEMA),
        n_branches,
        turns_per_part=turns_per_part,
    )
    assert_same_rows(collect_branch_texts(formatted_df), expected)


def test_small_tree_is_formatted_without_shuffling_by_branch(spark):
    formatted_df = format_branches(
        create_local_df(spark, [(1, 1, None, "user", "a", 0.0)], MESSAGES_SCHEMA)
    )
    assert collect_branch_texts(formatted_df) == [(1, 1, ["a"])]
    assert not re.search(
        r"hashpartitioning\(.*rank_no", get_executed_plan(formatted_df)
    )


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant", *"<<\\\\||\n$1%+ é\ufeff"]
    texts = [
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 300_000 + "|",
        *("".join(rng.choices(fragments, k=7)) for _ in range(600)),
    ]
    rows = [
        (i // 4, i, rng.choice(["assistant", "assistant", None, text]), text)
        for i, text in enumerate(texts)
    ]
    text = F.col("formatted")
    mask = F.col("loss_mask")
    branches_df = format_branches(make_linear_conversations(spark, rows))
    parsed_rows = branches_df.select(
        "conv_id", parse_turns(text), extract_trained_text(text, mask), text
    ).collect()
    assert len(parsed_rows) == len(rows) // 4
    for conv_id, turns, trained_text, formatted in parsed_rows:
        assert turns == [
            (role or "", text or "")
            for _, _, role, text in rows[4 * conv_id : 4 * conv_id + 4]
        ]
        assert trained_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert formatted.count("<|") == 2 * len(turns)


def test_skewed_conversation_is_formatted_in_bounded_parts(spark):
    rows = [
        (min(i // 3, 9), i, ["user", "assistant"][i % 2], f"é<|{i}")
        for i in range(2500)
    ]
    split_df, unsplit_df = (
        format_branches(make_linear_conversations(spark, rows), turns_per_part=n)
        for n in (100, 10_000)
    )
    parts = split_df.filter("conv_id = 9").orderBy("part_no").collect()
    assert len(parts) == 25
    assert (
        "".join(part.formatted for part in parts)
        == unsplit_df.filter("conv_id = 9").first().formatted
    )
    assert_same_rows(
        audit_conversations(split_df), audit_conversations(unsplit_df).collect()
    )


def test_retains_tied_null_and_duplicate_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "c"),
        (1, 1, "assistant", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    assert collect_branch_texts(
        format_branches(make_linear_conversations(spark, rows))
    ) == [(1, 1, ["a", "a", "b", "c", "z"])]


def test_handles_orphans_cycles_duplicate_ids_and_column_collisions(spark):
    edges = [
        (1, 99, "orphan"),
        (2, 1, "reply"),
        (2, 1, "reply again"),
        (None, 2, "no id"),
    ]
    edges += [
        (3, 3, "loop"),
        (4, 5, "cycle"),
        (5, 4, "cycle"),
        (6, 5, "below the cycle"),
    ]
    rows = [
        (1, msg_id, parent, "user", text, float("nan") if msg_id == 1 else None)
        for msg_id, parent, text in edges
    ]
    messages_df = with_extra_columns(
        create_local_df(spark, rows, MESSAGES_SCHEMA), "depth", "node", "formatted"
    )
    assert collect_branch_texts(format_branches(messages_df, None)) == [
        (1, 1, ["orphan", "reply"])
    ]


def test_handles_empty_input(spark):
    assert (
        audit_conversations(
            format_branches(make_linear_conversations(spark, []))
        ).collect()
        == []
    )

"""All names, addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import pattern_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from yescast.llm import queries
from yescast.llm.crf import compute_marginals, viterbi
from yescast.llm.personal_data import PATTERNS, find_personal_data, redact, train_tagger
from yescast.llm.personal_examples import (
    EXAMPLES_SCHEMA,
    generate_example_rows,
    create_synthetic_examples,
)
from yescast.runtime import create_local_df

POSITIONS = np.array([2, 3, 4, 5, 8, 11, 12])
CHAINS = [slice(0, 4), slice(4, 5), slice(5, 7)]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_synthetic_examples(spark))


def score_all_paths(scores: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: scores[range(len(path)), path].sum()
        + sum(transitions[step] for step in pairwise((0, *path, 0)))
        for path in product(range(3), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(3))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    for scale in [0.3, 1, 5] * 10:
        scores = scale * rng.normal(size=(7, 3))
        transitions = rng.normal(size=(3, 3))
        best_path = []
        marginals = np.zeros((7, 3))
        counts = np.zeros((3, 3))
        for chain in CHAINS:
            path_scores = score_all_paths(scores[chain], transitions)
            best_path += max(path_scores, key=path_scores.get)
            normalizer = np.exp(list(path_scores.values())).sum()
            for path, score in path_scores.items():
                marginals[range(chain.start, chain.stop), path] += (
                    np.exp(score) / normalizer
                )
                np.add.at(counts, ((0, *path), (*path, 0)), np.exp(score) / normalizer)
        assert viterbi(scores, POSITIONS, transitions).tolist() == best_path
        assert all(
            map(
                np.allclose,
                compute_marginals(scores, POSITIONS, transitions),
                (marginals, counts),
            )
        )


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    texts, spans = zip(*generate_example_rows(1500, seed=7), strict=True)
    expected = {
        (i, span["start"], span["end"], span["kind"])
        for i, doc_spans in enumerate(spans)
        for span in doc_spans
    }
    actual = set(tagger.tag(pa.array(texts)))
    assert len(actual & expected) >= 0.96 * max(len(actual), len(expected))


def test_redacts_handwritten_sentences(spark, tagger):
    expected = {
        "😀 Ask Dr. Émile Quarn about it": "😀 Ask Dr. [NAME] about it",
        "Hello, my name is Tova Brindle and I moved": "Hello, my name is [NAME] and I moved",
        "She lives at 221 Larkspur Street, near the park": "She lives at [ADDRESS], near the park",
        'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" first': 'set token = "[SECRET]" first',
        "ring (555) 555-0142 or +1 (555) 555-0143 today": "ring [LOCAL_PHONE] or [PHONE] today",
        "write to a.b@mail.example.com from 10.0.0.255.": "write to [EMAIL] from [IP].",
        "then use QZXW7KDM2PLRTVB4NHCY there": "then use [SECRET] there",
        "pay with 4111 1111 1111 1111 now": "pay with [CARD] now",
    }
    clean_texts = [
        "The United Nations met in New York on 2020-03-14.",
        "It costs 1,250.00 since 1999.",
        generate_prose(5000, 1),
    ]
    expected |= {text: text for text in clean_texts + EDGE_CASE_TEXTS}
    assert [
        row.text for row in sorted(redact(documents(spark, expected), tagger).collect())
    ] == [*expected.values()]


def test_redacts_adjacent_numbers_missed_by_patterns(spark, tagger):
    expected = {
        "use 4111111111111111 5500005555555559 for it": "use [ACCOUNT] [ACCOUNT] for it",
        "from 10.20.30.41 4111111111111111 was sent": "from [IP] [ACCOUNT] was sent",
        "ring +1 (555) 555-0143 4111111111111111 now": "ring [LOCAL_PHONE] [ACCOUNT] now",
        "BUY!! 4111111111111112!! NOW!!": "BUY!! [ACCOUNT]!! NOW!!",
    }
    assert [
        row.text for row in sorted(redact(documents(spark, expected), tagger).collect())
    ] == [*expected.values()]


def test_pattern_spans_match_brute_force(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"a_@@..--+ é(",
        "0",
        "25",
        "256",
        "0255",
        "1.2.",
        "+1",
        "4111",
        "1111",
        "b@c.d",
        "0000 0000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(3000)),
    ]
    rows = sorted(find_personal_data(documents(spark, texts), tagger).collect())
    actual = [[span[:3] for span in row.spans if span.by_pattern] for row in rows]
    assert actual == list(map(pattern_spans, texts))
    assert {span[0] for doc_spans in actual for span in doc_spans} == set(PATTERNS)


def test_handles_very_long_tokens_and_texts(spark, tagger):
    texts = [
        f"{prefix} x 1.2.3.4 a@b.co"
        for prefix in (
            "7" * 500_000,
            "a" * 500_000,
            "1 " * 20_000,
            generate_prose(100_000, 1),
        )
    ]
    for row in find_personal_data(documents(spark, texts), tagger).collect():
        assert row.redacted.endswith(" [IP] [EMAIL]") and row.spans[-1].end == len(
            row.text
        )


def test_handles_duplicates_null_ids_and_column_name_collisions(spark, tagger):
    docs_df = with_extra_columns(
        create_local_df(spark, [(None, "to a@b.co")] * 2, "doc_id bigint, text string"),
        "spans",
        "n_chars",
    )
    spans_df = find_personal_data(docs_df, tagger).select("spans", "value")
    assert_same_rows(spans_df, [([("email", 3, 9, True)], "value")] * 2)
    redacted_df = redact(docs_df, tagger)
    assert (
        redacted_df.columns == docs_df.columns
        and get_executed_plan(redacted_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        redacted_df.select("text", "n_chars", "spans"),
        [("to [EMAIL]", 10, "spans")] * 2,
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("Dr. No", [{"kind": None, "start": 4, "end": 6}])]]
)
def test_only_patterns_match_without_valid_training_examples(spark, examples):
    untrained_tagger = train_tagger(create_local_df(spark, examples, EXAMPLES_SCHEMA))
    assert (
        redact(documents(spark, ["Dr. Quarn a@b.co"]), untrained_tagger).first().text
        == "Dr. Quarn [EMAIL]"
    )
    assert find_personal_data(documents(spark, []), untrained_tagger).collect() == []


def test_report_matches_patterns_and_does_not_flag_plain_prose(spark, small_dir):
    texts = dict(read_parquet_rows(small_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in pattern_spans(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") >= text.count('token = "')
        assert not row.spans or sum(map(str.isdigit, text)) > 2

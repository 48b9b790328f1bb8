"""Detect and redact personal data (PII).

Regexes with validators detect email addresses, IP addresses, card numbers and international phone numbers. A
conditional random field detects entities that require token shape and context: names, street addresses, keys, and
local phone, account and identity numbers. Both run in a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.llm.corpus import with_derived_columns, replace_text
from yescast.llm.crf import Tagger
from yescast.llm.personal_examples import CUES
from yescast.llm.shards import per_text, replace_spans, make_struct_array

MAX_EXAMPLES = 5000

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_RESULT_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, by_pattern boolean>>, redacted string"


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0").rjust(3, "0") for octet in match[0].split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each kind to (cheap prefilter regex, full regex, match validator). No pattern is retried within a run of
# characters, which would take quadratic time: the email pattern consumes a run even if no domain follows it,
# and the IP pattern only matches from the start of a run of digits.
PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: match[1],
    ),
    "ip": (r"[0-9]\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": ("[0-9]([ -]?[0-9]){11}", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def train_tagger(
    examples: DataFrame,
    *,
    cue_groups: Sequence[str] = tuple(CUES.values()),
    max_examples: int = MAX_EXAMPLES,
) -> Tagger:
    """Train a tagger on short texts labelled with ``spans`` (kind, start, end), given as character offsets.

    At most ``max_examples`` rows are used, sampled by hash. Null ``spans`` are treated as empty, spans with a null
    field are ignored, and empty input produces a tagger that detects nothing.
    """
    valid_spans_expr = "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end) AS spans"
    rows = (
        examples.selectExpr("text", valid_spans_expr)
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    texts = pa.array([row.text for row in rows], pa.string())
    return Tagger.train(texts, [row.spans or [] for row in rows], cue_groups)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add columns for the ``spans`` of personal data found in ``text`` and for the ``redacted`` text.

    A span is (kind, start, end, by_pattern), with character offsets and an exclusive end. Spans are sorted by
    start, then by kind in ``PATTERNS`` order, with tagger spans last. Matches of the same pattern never overlap,
    but matches of different patterns may. Tagger spans are included unless they are contained in a pattern match.
    Redaction replaces each group of overlapping spans with a placeholder such as ``[EMAIL]``.

    Null and empty texts have no spans and are left unchanged. Long texts are scanned in full, in linear time. Rows
    are not deduplicated. Existing ``spans`` and ``redacted`` columns are overwritten, and all others pass through.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "spans": result["spans"],
            "redacted": F.coalesce(result["redacted"], "text"),
        }

    return with_derived_columns(
        docs, _detect_personal_data(tagger), build_output_columns
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace ``text`` with its redacted form (see ``find_personal_data``), keeping all rows and columns."""
    return replace_text(
        docs, F.coalesce(_detect_personal_data(tagger)["redacted"], "text")
    )


def _detect_personal_data(tagger: Tagger) -> Column:
    return per_text(lambda texts: _search_shard(texts, tagger), _RESULT_SCHEMA)


def _search_shard(texts: pa.Array, tagger: Tagger) -> pa.Array:
    """Return each text's spans and its redacted form, which is null if there are no spans."""
    matches_by_text = defaultdict(list)
    for rank, kind in enumerate(PATTERNS):
        for text_idx, start, end in _find_pattern_matches(texts, kind):
            matches_by_text[text_idx].append((start, rank, end, kind))
    for text_idx, start, end, kind in tagger.tag(texts):
        matches_by_text[text_idx].append((start, len(PATTERNS), end, kind))

    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for text_idx, matches in matches_by_text.items():
        spans[text_idx] = list(_drop_redundant_spans(sorted(matches)))
        replacements = (
            (start, end, f"[{kind.upper()}]") for kind, start, end, _ in spans[text_idx]
        )
        redacted[text_idx] = replace_spans(texts[text_idx].as_py(), replacements)
    return make_struct_array(
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        redacted=pa.array(redacted, pa.string()),
    )


def _find_pattern_matches(texts: pa.Array, kind: str) -> Iterator[tuple[int, int, int]]:
    prefilter, pattern, is_valid = PATTERNS[kind]
    for text_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        for match in filter(is_valid, re.finditer(pattern, texts[text_idx].as_py())):
            yield text_idx, *match.span()


def _drop_redundant_spans(
    sorted_spans: list[tuple[int, int, int, str]],
) -> Iterator[tuple[str, int, int, bool]]:
    """Drop tagger spans that are contained in a pattern match."""
    max_pattern_end = 0
    for start, rank, end, kind in sorted_spans:
        by_pattern = rank < len(PATTERNS)
        if by_pattern or end > max_pattern_end:
            yield kind, start, end, by_pattern
        if by_pattern:
            max_pattern_end = max(max_pattern_end, end)

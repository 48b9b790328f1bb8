"""Detect license notices using conditional compression.

The text around a cue keyword such as "license" is a candidate block. It is compressed once per template, using the
template as a raw zstandard dictionary. If the block contains the template, the output shrinks by about the
template's size. The templates with the largest savings are then diffed against the block word by word, because
compression cannot distinguish "version 2" from "version 3" or detect a negation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from yescast.llm.corpus import with_derived_columns
from yescast.llm.license_templates import (
    CUE_PATTERN,
    NEUTRAL_WORDS,
    TEMPLATES,
    TERMS,
    Template,
)
from yescast.llm.shards import per_text

# A template is diffed if its savings reach this fraction of its savings on its own text, and reported if the block
# contains this fraction of its words.
MIN_COMPRESSION_GAIN = 0.2
MIN_WORD_OVERLAP = 0.7

_NOTICES_SCHEMA = """array<struct<license string, terms string, verdict string, start bigint, end bigint,
    saved_bytes bigint, missing array<string>, added array<string>>>"""
_WORD_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++)*+|[^\W\d_]++")
_NEGATION_WORDS = frozenset({"not", "never", "longer"})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Scan ``text`` and add columns for the detected ``notices``, the confirmed ``licenses`` and their ``terms``.

    Each notice has its license, character offsets, the bytes saved by its template, and the words ``missing``
    from and ``added`` to the template. Case, punctuation and line breaks are ignored. The verdict is 'exact',
    'reworded' if only neutral words differ, or otherwise 'altered', which confirms no license and has unknown terms.
    ``terms`` is the most restrictive value across notices, but any license overrides a bare "all rights reserved".

    Texts without a notice, including null and empty ones, get empty arrays and null terms. Long texts are scanned
    in full, in blocks of bounded size. Ties are broken by template order. Rows are not deduplicated. Existing
    columns with the three output names are overwritten, and all others pass through.
    """
    if invalid_terms := {template.terms for template in templates} - set(TERMS):
        raise ValueError(f"Unknown terms {sorted(invalid_terms)}")
    notices_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def scan_shard(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(templates, cue_pattern)
        notices = [[]] * len(texts)
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
        ).to_pylist():
            notices[text_idx] = scanner.scan(texts[text_idx].as_py())
        return pa.array(notices, notices_type)

    def build_output_columns(notices: Column) -> dict[str, Column]:
        confirmed_licenses = F.filter(
            notices, lambda notice: notice["verdict"] != "altered"
        )["license"]
        strictest_terms = F.try_element_at(
            F.array_intersect(F.lit(list(TERMS[:-1])), notices["terms"]), F.lit(-1)
        )
        return {
            "notices": notices,
            "licenses": F.sort_array(F.array_distinct(confirmed_licenses)),
            "terms": F.coalesce(strictest_terms, F.get(notices["terms"], 0)),
        }

    return with_derived_columns(
        docs,
        per_text(scan_shard, _NOTICES_SCHEMA, shard_bytes=64 * 2**20),
        build_output_columns,
    )


class _Match(NamedTuple):
    """A template match in a span of words. Sorts best first: confirmed, then most shared words, then fewest changes."""

    is_altered: bool
    minus_shared: int
    n_changes: int
    minus_saved: int
    template_no: int
    first: int
    end: int
    missing: list[str]
    added: list[str]


class _Scanner:
    def __init__(self, templates: Sequence[Template], cue_pattern: str):
        self.templates = templates
        self.cues = re.compile(cue_pattern, re.IGNORECASE)
        self.wordings = [
            _normalize_words(_WORD_PATTERN.findall(template.text))
            for template in templates
        ]
        # Scale the block radius to the template length: in a long block, noise masks a short template's savings.
        self.reaches = [
            1 << (len(template.text) + 16).bit_length() for template in templates
        ]

        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            window_log=14,
            hash_log=12,
            chain_log=12,
            search_log=4,
            min_match=4,
        )
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [
            zstandard.ZstdCompressionDict(_encode_words(words).ljust(8), dict_type)
            for words in self.wordings
        ]
        self.alone = zstandard.ZstdCompressor(compression_params=params)
        self.given = [
            zstandard.ZstdCompressor(compression_params=params, dict_data=zdict)
            for zdict in dictionaries
        ]
        self.full_savings = [
            self._savings(words, self.reaches[idx])[idx]
            for idx, words in enumerate(self.wordings)
        ]
        # Cache results so that repeated boilerplate is only matched once.
        self.matches_in = lru_cache(1024)(self._matches_in)

    def scan(self, text: str) -> list[tuple]:
        """Return the best non-overlapping matches as notices, sorted by start offset."""
        candidates = []
        for radius, words in self._blocks(text):
            for match in self.matches_in(
                _normalize_words(word[0] for word in words), radius
            ):
                candidates.append(
                    match._replace(
                        first=words[match.first].start(), end=words[match.end - 1].end()
                    )
                )

        covered, notices = bytearray(len(text)), []
        for match in sorted(candidates):
            if not any(covered[match.first : match.end]):
                covered[match.first : match.end] = b"\1" * (match.end - match.first)
                name, terms, _ = self.templates[match.template_no]
                verdict = (
                    "altered"
                    if match.is_altered
                    else "reworded" if match.n_changes else "exact"
                )
                terms = "unknown" if match.is_altered else terms
                notices.append(
                    (
                        name,
                        terms,
                        verdict,
                        match.first,
                        match.end,
                        -match.minus_saved,
                        *match[-2:],
                    )
                )
        return sorted(notices, key=lambda notice: notice[3])

    def _blocks(self, text: str) -> Iterator[tuple[int, list[re.Match]]]:
        """Yield (radius, words) blocks. For every radius, each cue is in a block extending that far on both sides."""
        cues = list(self.cues.finditer(text))
        for radius in set(self.reaches):
            covered_end = 0
            for cue in cues:
                if cue.end() > covered_end:
                    covered_end = cue.end() + radius // 2
                    yield radius, list(
                        _WORD_PATTERN.finditer(
                            text, max(0, cue.start() - radius), covered_end + radius
                        )
                    )

    def _savings(self, words: Sequence[str], radius: int) -> dict[int, int]:
        """Return the bytes saved on ``words`` by each template with the given radius, keyed by template index."""
        block = _encode_words(words)
        baseline_size = len(self.alone.compress(block))
        indices = range(len(self.templates))
        return {
            idx: baseline_size - len(self.given[idx].compress(block))
            for idx in indices
            if self.reaches[idx] == radius
        }

    def _matches_in(self, words: tuple[str, ...], radius: int) -> list[_Match]:
        """Find the best match among templates with enough compression gain, then recurse on both sides of it."""
        if not self.cues.search(" ".join(words)):
            return []
        ranked = sorted(self._savings(words, radius).items(), key=lambda pair: -pair[1])
        candidates = [
            (idx, savings)
            for idx, savings in ranked
            if savings >= MIN_COMPRESSION_GAIN * self.full_savings[idx]
        ]
        best = min(
            filter(
                None, (self._compare(words, *candidate) for candidate in candidates)
            ),
            default=None,
        )
        if not best:
            return []
        right_matches = self.matches_in(words[best.end :], radius)
        right_matches = [
            match._replace(first=match.first + best.end, end=match.end + best.end)
            for match in right_matches
        ]
        return [*self.matches_in(words[: best.first], radius), best, *right_matches]

    def _compare(
        self, words: tuple[str, ...], template_idx: int, savings: int
    ) -> _Match | None:
        """Diff a template against the words around their longest common run. Return None if the overlap is too low."""
        template_words = self.wordings[template_idx]
        longest = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).find_longest_match()
        margin = 2 + len(template_words) // 5
        offset = max(0, longest.b - longest.a - margin)
        window = words[offset : longest.b - longest.a + len(template_words) + margin]
        *runs, _ = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()
        alignment = {
            run.a + i: offset + run.b + i for run in runs for i in range(run.size)
        }
        if not alignment or len(alignment) < MIN_WORD_OVERLAP * len(template_words):
            return None

        matched_positions = set(alignment.values())
        start, end = min(matched_positions), max(matched_positions) + 1
        prefix_positions = range(max(0, start - min(alignment) - 1), start)
        start = next(
            (pos for pos in prefix_positions if words[pos] in _NEGATION_WORDS), start
        )
        missing = [
            word for pos, word in enumerate(template_words) if pos not in alignment
        ]
        added = [
            words[pos] for pos in range(start, end) if pos not in matched_positions
        ]
        is_altered = not NEUTRAL_WORDS.issuperset(missing + added)
        return _Match(
            is_altered,
            -len(alignment),
            len(missing + added),
            -savings,
            template_idx,
            start,
            end,
            missing,
            added,
        )


def _normalize_words(words) -> tuple[str, ...]:
    return tuple(word.lower().replace("licence", "license") for word in words)


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words for compression. Without the padding, zstandard would not extend a match to the last word."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))

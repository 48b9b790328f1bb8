"""The array structures inside tasks, each against a plain Python equivalent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import ascii_lower, split_words
from yescast.llm.bits import BitVector, EliasFano, PackedInts
from yescast.llm.fm_index import FmIndex, suffix_array
from yescast.llm.shards import TokenizedShard, slice_by_size, replace_spans

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)
symbol_lists = st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=150)


@examples
@given(st.lists(st.none() | st.text("aAbÉ😀\x00 \n\x0b\x1c", max_size=40), max_size=8))
def test_words_their_numbers_and_their_hashes(texts):
    words = TokenizedShard.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(ascii_lower(text)) for text in texts]
    vocabulary, numbers = words.numbered()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(numbers).to_pylist() == sum(expected, [])
    assert (
        len(set(zip(numbers, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_long_words_that_differ_anywhere_hash_differently():
    variants = ["a" * place + "b" + "a" * (99 - place) for place in range(100)] + [
        "a" * n for n in range(1, 101)
    ]
    assert len(set(TokenizedShard.of(pa.array(variants)).hashes())) == 200


def test_slices_stay_within_their_limit_unless_one_item_exceeds_it():
    slices = slice_by_size(np.array([3, 3, 0, 9, 1, 5, 1]), 6)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_overlapping_spans_share_a_mark():
    assert (
        replace_spans("abcdefgh", [(1, 4, "X"), (2, 3, "Y"), (3, 5, "Z"), (5, 6, "W")])
        == "aXWgh"
    )


@examples
@given(st.lists(st.booleans(), max_size=300))
def test_rank_and_select(bits):
    bits = np.array(bits, bool)
    vector = BitVector.of(bits)
    assert vector[np.arange(len(bits))].tolist() == bits.tolist()
    assert vector.rank(np.arange(len(bits) + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (0, 1):
        places = np.flatnonzero(bits == bit)
        assert vector.select(np.arange(len(places)), bit).tolist() == places.tolist()


def test_packed_integers_of_every_width():
    for width in range(58):
        values = np.random.default_rng(width).integers(0, 1 << width, 131)
        assert PackedInts.of(values, width)[np.arange(131)].tolist() == values.tolist()


@examples
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=200))
def test_elias_fano_access_and_successor(values):
    values = np.sort(values)
    sequence = EliasFano.of(values)
    targets = np.concatenate([[0], values - 1, values, values + 1]).clip(0, values[-1])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


@examples
@given(symbol_lists, st.integers(1, 4))
def test_suffix_array(symbols, n_repeats):
    symbols = symbols * n_repeats + [0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@examples
@given(symbol_lists.filter(len), st.data())
def test_the_index_locates_every_occurrence(symbols, data):
    phrase = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FmIndex(np.array(symbols))
    length = np.array([len(phrase)])
    (first_row,), (end_row,) = index.search(np.array(phrase), length, length)
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, end_row))) == expected

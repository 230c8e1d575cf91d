"""The algorithms that run inside tasks, against brute force."""

import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm import arrays
from staylake.llm.alignment import banded_distance
from staylake.llm.lexicon import NO_TERM, LexiconTrie
from staylake.llm.suffixes import SuffixArray
from staylake.llm.text import (
    ALPHANUMERIC,
    Words,
    byte_ngrams,
    chunk_slices,
    filled,
    lowercase_ascii,
)
from tests.llm.corpora import ascii_lower, split_words

thorough_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
texts = st.lists(
    st.none() | st.text("aB é\n\t\x00😀.", max_size=40), min_size=1, max_size=6
)


def edit_distance(left: tuple | str, right: tuple | str, swaps: bool = False) -> int:
    @cache
    def between(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        costs = [
            between(i - 1, j) + 1,
            between(i, j - 1) + 1,
            between(i - 1, j - 1) + (left[i - 1] != right[j - 1]),
        ]
        if swaps and min(i, j) > 1 and left[i - 2 : i] == right[j - 2 : j][::-1]:
            costs.append(between(i - 2, j - 2) + 1)
        return min(costs)

    return between(len(left), len(right))


@thorough_settings
@given(texts)
def test_words_and_their_hashes(values):
    column = pa.array(["skipped", *values], pa.string())[1:]
    words = Words.of(filled(column))
    expected = [split_words(value) for value in values]
    flat = sum(expected, [])
    assert (words.strings().to_pylist(), words.counts.tolist()) == (
        flat,
        list(map(len, expected)),
    )
    assert words.joined("<", ">").to_pylist() == [
        f"<{' '.join(own)}>" for own in expected
    ]
    assert (
        len(set(zip(flat, words.hashes())))
        == len(set(flat))
        == len(set(words.hashes()))
    )
    alphanumeric = [
        word for value in values for word in re.findall("[abé😀]+", ascii_lower(value))
    ]
    assert (
        Words.of(lowercase_ascii(column), ALPHANUMERIC).strings().to_pylist()
        == alphanumeric
    )


@thorough_settings
@given(texts, st.integers(1, 7))
def test_byte_grams_stay_within_their_text(values, size):
    grams, bounds = byte_ngrams(filled(pa.array(values, pa.string())), size)
    for value, own in zip(values, np.split(grams, bounds[1:-1])):
        data = (value or "").encode()
        assert own.tolist() == [
            int.from_bytes(data[at : at + size], "little")
            for at in range(len(data) - size + 1)
        ]


def test_a_long_text_is_a_chunk_of_its_own():
    column = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert list(chunk_slices(column, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_tallies_add_up_however_often_they_are_flushed(monkeypatch):
    monkeypatch.setattr(arrays, "TALLY_KEYS", 5)
    keys = np.random.default_rng(0).integers(0, 9, (20, 4))
    totals = sum(
        (
            Counter(dict(zip(*batch.to_pydict().values())))
            for batch in arrays.tallies(keys)
        ),
        Counter(),
    )
    assert totals == Counter(keys.ravel().tolist())


@thorough_settings
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
)
def test_suffixes_are_sorted_and_found(body, pattern):
    tokens = [*body, -1]
    index = SuffixArray.of(np.array(tokens), len(tokens))
    assert index.order.tolist() == sorted(
        range(len(tokens)), key=lambda at: tokens[at:]
    )
    shallow = SuffixArray.of(np.array(tokens), len(pattern))
    steps = shallow.search(
        np.array(pattern), np.arange(len(pattern)), np.full(len(pattern), len(pattern))
    )
    found = {
        (n, s, at)
        for n, *rest in steps
        for s, low, high in zip(*rest)
        for at in shallow.order[low:high]
    }
    assert found == {
        (n, s, at)
        for s in range(len(pattern))
        for n in range(1, len(pattern) - s + 1)
        for at in range(len(tokens))
        if tokens[at : at + n] == pattern[s : s + n]
    }


@settings(thorough_settings, max_examples=1000)
@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 15),
)
def test_banded_distance_is_exact_within_its_band(left, right, band):
    distance = edit_distance(tuple(left), tuple(right))
    assert banded_distance(np.array(left), np.array(right), band) == (
        distance if distance <= band else None
    )


@thorough_settings
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéz😀", min_size=1, max_size=7), min_size=1, max_size=12),
)
def test_the_trie_finds_the_nearest_term_within_its_tolerance(tolerances, words):
    def nearest(word: str) -> tuple[int, int]:
        distances = [
            (edit_distance(word, term, swaps=True), number, term)
            for number, term in enumerate(tolerances)
        ]
        return min(
            ((edits, n) for edits, n, term in distances if edits <= tolerances[term]),
            default=(0, NO_TERM),
        )

    terms, edits = LexiconTrie(list(tolerances), list(tolerances.values())).match(
        pa.array(words)
    )
    assert list(zip(edits, terms)) == list(map(nearest, words))

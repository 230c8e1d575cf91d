"""Vectorized fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from staylake.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges, mix64
from staylake.llm.text import to_utf8_bytes

WORD_BATCH_SIZE = 4096
# The sorted terms are split into this many sections, so a set of sections fits in one integer bitmask.
NUM_SECTIONS = 64
ALL_SECTIONS_MASK = np.uint64(2**NUM_SECTIONS - 1)
# Number of leading characters used to find a word's candidate sections. Does not affect the results.
PREFIX_LENGTH = 12
NO_NODE = NO_TERM = -1
OTHER_CHARACTER = 0
MASK_CHAR = "*"
# Wide enough for any Unicode code point.
SYMBOL_BITS = 21


class _States(NamedTuple):
    """States of the product automaton, each pairing a word's unread range (`at` to `end`) with a trie `node`.

    `sections` is a bitmask of candidate sections, which include every term the word matches.
    """

    at: np.ndarray
    end: np.ndarray
    node: np.ndarray
    sections: np.ndarray

    def where(self, mask: np.ndarray) -> "_States":
        return self.take(np.flatnonzero(mask))

    def take(self, indices: np.ndarray) -> "_States":
        return _States(*(field.take(indices) for field in self))


class _DeletionIndex:
    """Symmetric deletion index that maps words to candidate sections, for terms with the same `tolerance`.

    Two words within k edits become equal after deleting at most k characters from each, so they share one of
    their `_deletion_hashes`. Lookup time is independent of the number of terms.
    """

    def __init__(
        self,
        prefixes: np.ndarray,
        lengths: np.ndarray,
        sections: np.ndarray,
        tolerance: int,
    ):
        self._tolerance = tolerance
        self._shortest = lengths.min() - tolerance
        self._longest = lengths.max() + tolerance
        hashes = _deletion_hashes(prefixes, tolerance)
        hash_ids, unique_hashes = pd.factorize(hashes.ravel())
        self._known = pd.Index(unique_hashes)
        self._sections = np.zeros(len(unique_hashes), np.uint64)
        np.bitwise_or.at(self._sections, hash_ids, np.tile(sections, len(hashes)))
        # A prefilter on the leading bits rejects most hashes faster than an index lookup.
        self._shift = 32 - min(len(unique_hashes).bit_length() + 3, 24)
        self._leads = np.zeros(2 ** (32 - self._shift), bool)
        self._leads[unique_hashes >> self._shift] = True

    def sections(self, prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask of candidate sections per word, with possible false positives but no false negatives."""
        word_indices = np.flatnonzero(
            (lengths >= self._shortest) & (lengths <= self._longest)
        )
        hashes = _deletion_hashes(
            prefixes.take(word_indices, axis=1), self._tolerance
        ).ravel()
        candidates = np.flatnonzero(self._leads.take(hashes >> self._shift))
        hash_ids = self._known.get_indexer(hashes[candidates])
        sections = np.zeros(len(lengths), np.uint64)
        np.bitwise_or.at(
            sections,
            word_indices[candidates[hash_ids >= 0] % len(word_indices)],
            self._sections[hash_ids[hash_ids >= 0]],
        )
        return sections


class LexiconTrie:
    """A trie of terms, each with its own maximum edit distance.

    A word's Levenshtein automaton has states of the form (characters read, edits used). `match` traverses its
    product with the trie, visiting only reachable branches. An edit is an insertion, deletion, substitution or
    adjacent transposition. A `MASK_CHAR` in a word is a wildcard that matches any character at no cost.

    Near the root of a large trie, almost every branch is within one or two edits. The search is therefore pruned
    to branches that lead to one of the word's candidate sections from the `_DeletionIndex`.
    """

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        alphabet = sorted(
            {character for term in terms for character in term} | {MASK_CHAR}
        )
        char_to_symbol = {
            character: symbol for symbol, character in enumerate(alphabet, 1)
        }
        self._symbol_of = np.full(
            ord(max(alphabet, default="\0")) + 2, OTHER_CHARACTER, np.int32
        )
        self._symbol_of[[ord(character) for character in alphabet]] = list(
            char_to_symbol.values()
        )

        # Level order keeps each node's children contiguous.
        prefixes = sorted(
            {term[:length] for term in terms for length in range(len(term) + 1)} | {""},
            key=_level_order_key,
        )
        prefix_to_node = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        # Index nodes by incoming edge. A dense node-by-symbol table would be too large with many Unicode scripts.
        edges = [
            prefix_to_node[prefix[:-1]] << SYMBOL_BITS | char_to_symbol[prefix[-1]]
            for prefix in prefixes[1:]
        ]
        self._edges = pd.Index([NO_NODE, *edges])
        self._children = np.bincount(
            self._edges.to_numpy()[1:] >> SYMBOL_BITS, minlength=len(prefixes)
        )
        self._first_child = lengths_to_offsets(self._children)[:-1] + 1

        # For the terms in each node's subtree, track the maximum tolerance and the min and max remaining length.
        self._tolerance, self._longest = np.full((2, len(prefixes)), -1)
        self._shortest = np.full(len(prefixes), np.iinfo(np.int32).max)
        self._term = np.full(len(prefixes), NO_TERM)
        self._tolerances = np.array(tolerances, np.int64)
        ranks = np.argsort(sorted(range(len(terms)), key=terms.__getitem__))
        sections = 1 << (ranks * NUM_SECTIONS // max(len(terms), 1)).astype(np.uint64)
        self._sections = np.zeros(len(prefixes), np.uint64)
        for term_id, term in enumerate(terms):
            path = [prefix_to_node[term[:length]] for length in range(len(term) + 1)]
            remaining = np.arange(len(term), -1, -1)
            self._term[path[-1]] = term_id
            self._sections[path] |= sections[term_id]
            self._tolerance[path] = np.maximum(
                self._tolerance[path], tolerances[term_id]
            )
            self._longest[path] = np.maximum(self._longest[path], remaining)
            self._shortest[path] = np.minimum(self._shortest[path], remaining)

        symbols, offsets = self._spelled(pa.array(terms, pa.string()))
        term_prefixes = _word_prefixes(symbols, offsets)
        lengths = np.diff(offsets)
        self._signposts = []
        for tolerance in sorted(set(tolerances)):
            term_mask = self._tolerances == tolerance
            self._signposts.append(
                _DeletionIndex(
                    term_prefixes[:, term_mask],
                    lengths[term_mask],
                    sections[term_mask],
                    tolerance,
                )
            )

    def match(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty word's closest term index (or `NO_TERM`) and edit distance. Earlier terms win ties."""
        best_terms = np.full(len(words), NO_TERM)
        best_distances = np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORD_BATCH_SIZE):
            word_ids, term_ids, distances = self._accepted(
                words[start : start + WORD_BATCH_SIZE]
            )
            order = np.lexsort([term_ids, distances, word_ids])
            best = order[run_start_mask(word_ids[order])]
            (
                best_terms[start + word_ids[best]],
                best_distances[start + word_ids[best]],
            ) = (term_ids[best], distances[best])
        return best_terms, best_distances

    def _accepted(self, words: pa.StringArray) -> tuple[np.ndarray, ...]:
        """Return word indices, term indices and edit distances for all matches at each word's minimum distance."""
        symbols, offsets = self._spelled(words)
        states = _States(
            offsets[:-1],
            offsets[1:],
            np.zeros(len(words), np.int32),
            self._within_reach(symbols, offsets),
        )
        states = states.where(states.sections != 0)
        matches = []
        for num_edits in range(max(self._tolerance[0], 0) + 1):
            states = self._read_on(
                self._edited(states, symbols, num_edits) if num_edits else states,
                symbols,
            )
            accepted = states.where(
                (states.at == states.end) & (self._term[states.node] != NO_TERM)
            )
            accepted = accepted.where(
                self._tolerances[self._term[accepted.node]] >= num_edits
            )
            matches.append(
                (
                    np.searchsorted(offsets, accepted.end) - 1,
                    self._term[accepted.node],
                    np.full(len(accepted.at), num_edits),
                )
            )
            states = states.where(~np.isin(states.end, accepted.end))
        return tuple(map(np.concatenate, zip(*matches)))

    def _spelled(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a flat symbol array and per-word offsets."""
        code_points = np.frombuffer(
            to_utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy()).astype(np.int32)
        return self._symbol_of.take(code_points, mode="clip"), offsets

    def _within_reach(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a bitmask of candidate sections per word. Words with a wildcard get all sections."""
        has_wildcard = np.logical_or.reduceat(
            symbols == self._symbol_of[ord(MASK_CHAR)], offsets[:-1]
        )
        prefixes = _word_prefixes(symbols, offsets)
        sections = has_wildcard * ALL_SECTIONS_MASK
        for deletion_index in self._signposts:
            sections |= deletion_index.sections(prefixes, np.diff(offsets))
        return sections

    def _next(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the given symbol, or `NO_NODE`."""
        return self._edges.get_indexer(
            nodes.astype(np.int64) << SYMBOL_BITS | symbols
        ).astype(np.int32)

    def _descended(self, states: _States, symbols: np.ndarray) -> _States:
        """Advance each state to the child node for its symbol. A wildcard expands to every child."""
        is_wildcard = symbols == self._symbol_of[ord(MASK_CHAR)]
        children = self._next(states.node, symbols)
        literal_states = states._replace(node=children).where(
            (children != NO_NODE) & ~is_wildcard
        )
        return (
            _concat_states([literal_states, self._fanned(states.where(is_wildcard))])
            if is_wildcard.any()
            else literal_states
        )

    def _fanned(self, states: _States) -> _States:
        """Expand each state to every child node that leads to one of its candidate sections."""
        child_counts = self._children[states.node]
        children = concat_ranges(self._first_child[states.node], child_counts).astype(
            np.int32
        )
        parents = np.repeat(np.arange(len(child_counts)), child_counts)
        candidates = np.flatnonzero(self._sections[children] & states.sections[parents])
        return states.take(parents[candidates])._replace(node=children[candidates])

    def _read_on(self, states: _States, symbols: np.ndarray) -> _States:
        """Return the given states and all states reachable from them without an edit."""
        reachable = [states]
        while len(states.at):
            states = states.where(states.at < states.end)
            states = self._descended(
                states._replace(at=states.at + 1), symbols[states.at]
            )
            reachable.append(states)
        return _concat_states(reachable)

    def _edited(self, states: _States, symbols: np.ndarray, num_edits: int) -> _States:
        """Apply one more edit, for a total of `num_edits`, and prune states that cannot match any term's length."""
        states = self._fitting(states, num_edits - 1)
        children = self._fanned(states)

        transposed = states.where(states.at + 1 < states.end)
        for offset in (1, 0):
            transposed = self._descended(transposed, symbols[transposed.at + offset])
        transitions = [
            children,
            children._replace(at=children.at + 1),
            states._replace(at=states.at + 1),
            transposed._replace(at=transposed.at + 2),
        ]
        # A transition past the end of the word yields a dead state that neither consumes input nor accepts.
        return self._fitting(_concat_states(transitions), num_edits)

    def _fitting(self, states: _States, num_edits: int) -> _States:
        """Keep the states that can reach some term's length within the remaining edit budget."""
        chars_left = states.end - states.at
        edits_left = self._tolerance[states.node] - num_edits
        is_feasible = (chars_left + edits_left >= self._shortest[states.node]) & (
            chars_left - edits_left <= self._longest[states.node]
        )
        return states.where(is_feasible & (edits_left >= 0))


def _word_prefixes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with one column per word, holding its first `PREFIX_LENGTH` symbols, zero-padded."""
    positions = offsets[:-1] + np.arange(PREFIX_LENGTH)[:, None]
    return (
        np.append(symbols, 0).take(positions, mode="clip") * (positions < offsets[1:])
    ).astype(np.uint32)


def _deletion_hashes(prefixes: np.ndarray, num_deletions: int) -> np.ndarray:
    """Return 32-bit hashes of the deletion variants of `_word_prefixes`, one row per set of deleted positions.

    The hash weights each symbol by its position, and each deletion shifts all later symbols one position left.
    """
    num_deletions, weights = (
        min(num_deletions, PREFIX_LENGTH),
        mix64(np.arange(PREFIX_LENGTH)).astype(np.uint32)[:, None],
    )
    weighted = [
        prefixes * np.roll(weights, shift) for shift in range(num_deletions + 1)
    ]
    cumsums = [np.cumsum(values, axis=0, dtype=np.uint32) for values in weighted]
    hashes = cumsums[-1][-1:]
    for shift, positions in enumerate(
        zip(*combinations(range(PREFIX_LENGTH), num_deletions))
    ):
        hashes = (
            hashes
            + (cumsums[shift] - weighted[shift] - cumsums[shift + 1])[list(positions)]
        )
    return hashes


def _concat_states(states: Sequence[_States]) -> _States:
    return _States(*map(np.concatenate, zip(*states)))


def _level_order_key(prefix: str) -> tuple[int, str]:
    return len(prefix), prefix

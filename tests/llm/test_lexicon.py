"""Tests for fuzzy matching against large lexicons. All terms and words are synthetic."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa

from staylake.llm.lexicon import NO_TERM, LexiconTrie
from tests.llm.test_building_blocks import edit_distance


class CountingTrie(LexiconTrie):
    steps = 0

    def _next(self, nodes, symbols):
        self.steps += len(nodes)
        return super()._next(nodes, symbols)


def test_large_trie_lookup_visits_few_nodes_per_word():
    rng = Random(1)
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(6000)]
    terms = vocabulary[:5000]
    unknown_words = vocabulary[5000:]
    words = [*(f"-{term[1:-1]}-" for term in terms[:100]), *unknown_words]
    trie = CountingTrie(terms, [2] * len(terms))
    assert trie.match(pa.array(words))[0].tolist() == [
        *range(100),
        *[NO_TERM] * len(unknown_words),
    ]
    assert trie.steps < 50 * len(words)


def test_matches_edits_at_any_position_and_term_length():
    rng = Random(2)
    terms = list(
        dict.fromkeys(
            "".join(rng.choices("abcé", k=rng.randint(4, 17))) for _ in range(70)
        )
    )
    max_edits = [rng.randint(0, 3) for _ in terms]

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(word))
            pair = word[pos : pos + 2]
            letter = rng.choice("abx")
            word = (
                word[:pos]
                + rng.choice([pair[1:], pair[::-1], letter + pair, letter + pair[1:]])
                + word[pos + 2 :]
            )
        return word

    def find_nearest_term(word: str) -> tuple[int, int]:
        candidates = (
            i
            for i, term in enumerate(terms)
            if abs(len(term) - len(word)) <= max_edits[i]
        )
        distances = ((edit_distance(word, terms[i], swaps=True), i) for i in candidates)
        return min(
            ((edits, i) for edits, i in distances if edits <= max_edits[i]),
            default=(0, NO_TERM),
        )

    words = [add_typos(term) for term in terms * 6]
    term_ids, edits = LexiconTrie(terms, max_edits).match(pa.array(words))
    assert list(zip(edits, term_ids)) == list(map(find_nearest_term, words))

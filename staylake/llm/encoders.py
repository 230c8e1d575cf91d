"""Text tokenization with a given vocabulary, tracking the character offsets of each token."""

import base64
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import AddedToken, Tokenizer, processors

# Standard pre-tokenization pattern for byte-level BPE. Whitespace matches are capped at 4,096 characters, since an
# unbounded run overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,4096}(?!\S)|\s"""


class Tokens(NamedTuple):
    """Token ids and their code point offsets. A character split across tokens is included in each token's span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


Encoder = Callable[[str], Tokens]


def load_encoder(path: str, special_tokens: Sequence[str]) -> Encoder:
    """Load an encoder from a `.tiktoken` rank file or a `tokenizers` file. The latter is several times slower.

    Each of the `special_tokens` is encoded as a single token and never merges with adjacent text. Those missing
    from the vocabulary are assigned the next available ids, in order.
    """
    return (
        _load_tiktoken_encoder(path, special_tokens)
        if path.endswith(".tiktoken")
        else _load_tokenizers_encoder(path, special_tokens)
    )


def _load_tiktoken_encoder(path: str, special_tokens: Sequence[str]) -> Encoder:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_ids = {
        token: token_id
        for token_id, token in enumerate(special_tokens, max(ranks.values()) + 1)
    }
    encoding = tiktoken.Encoding(
        Path(path).stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_ids,
    )
    byte_lengths = np.zeros(encoding.n_vocab, np.int32)
    byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
    byte_lengths[list(special_ids.values())] = [
        len(token.encode()) for token in special_ids
    ]

    def encode(text: str) -> Tokens:
        ids = encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        # Tokens cover the text's bytes contiguously, and every UTF-8 non-continuation byte starts a new character.
        cum_char_counts = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10, dtype=np.int32
        )
        lengths = byte_lengths[ids]
        byte_ends = np.cumsum(lengths)
        return Tokens(
            ids,
            cum_char_counts[byte_ends - lengths] - 1,
            cum_char_counts[byte_ends - 1],
        )

    return encode


def _load_tokenizers_encoder(path: str, special_tokens: Sequence[str]) -> Encoder:
    tokenizer = Tokenizer.from_file(path)
    builtin_tokens = {
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    }
    if unreserved := builtin_tokens - set(special_tokens):
        raise ValueError(
            f"The template must reserve the tokenizer's special tokens {sorted(unreserved)}."
        )
    tokenizer.add_special_tokens(
        [AddedToken(token, normalized=False) for token in special_tokens]
    )
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> Tokens:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        return Tokens(
            np.array(encoding.ids, np.int32),
            *np.array(encoding.offsets, np.int32).reshape(-1, 2).T,
        )

    return encode

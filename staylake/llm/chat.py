"""Render conversations for fine-tuning, with a loss mask aligned by character offsets.

Each conversation is rendered in full and tokenized once, so its tokens match what a model sees at inference time.
Tokenizing turn by turn can produce different tokens. The character spans of the turns to train on are then mapped
to tokens by binary search.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staylake.llm.arrays import to_list_array, lengths_to_offsets, coverage_mask
from staylake.llm.encoders import Encoder, load_encoder
from staylake.operators.joins import lookup
from staylake.operators.running import total, with_running_aggregates
from staylake.operators.sizing import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
BATCH_CHARS = 2**18
# For splitting conversations into sections: turn numbers per running-total block, and text prefix length to break ties.
TURNS_PER_BLOCK = 4096
PREFIX_CHARS = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders `<s>`, followed by `[INST]role[/INST]text</s>` for each turn.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    marker or `reserved` string. This prevents text from injecting a turn, and `unescape` restores it exactly.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<|endoftext|>",)
    learned_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> list[str]:
        """The control strings, each encoded as a single special token."""
        return [
            *self.reserved,
            self.begin,
            self.role_start,
            self.role_end,
            self.turn_end,
        ]

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in the text."""
        control_pattern = "|".join(map(re.escape, self.controls))
        return re.sub(
            f"(?s)(?={control_pattern}).", r"\g<0>\\", text.replace("\\", "\\\\")
        )

    def unescape(self, text: str) -> str:
        """Restore text escaped by `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one (role, text) pair per turn."""
        turns = (
            turn.removesuffix(self.turn_end)
            for turn in formatted.split(self.role_start)[1:]
        )
        return [tuple(map(self.unescape, turn.split(self.role_end))) for turn in turns]


class _RenderedPart(NamedTuple):
    conv_id: object
    section: int | None
    part: int
    text: str
    learned_spans: list[tuple[int, int]]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    max_chars: int = 2**20,
    section_bytes: int = 2**24,
) -> DataFrame:
    """Render and tokenize `turns` (columns `conv_id`, `turn`, `role` and `text`) into one row per conversation.

    Returns `conv_id`, `section`, `part`, the `formatted` text, its `token_ids`, each token's character offsets in
    `token_starts` and `token_ends`, and a `loss_mask` that is true only for the text of the template's `learned_roles`.

    To bound memory, a conversation longer than `max_chars` is split between turns into rows numbered by `part`. One
    larger than `section_bytes` is also distributed across tasks in sections of about that size; otherwise `section`
    is null. A section's parts are consecutive within one partition. Every split falls between two special tokens, so
    concatenating the rows in `section` and `part` order gives exactly the tokens of the full conversation.

    Turns are ordered by `turn` (nulls last), then by role and text; duplicates are kept. A null role or text is treated
    as empty, and rows with a null `conv_id` form one conversation. `tokenizer_file` is read by `load_encoder` on the
    submitting machine, and defaults to a byte-level tokenizer in the `TOKENIZER_DIR` directory.
    """
    path = tokenizer_file or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encode = load_encoder(path, template.controls)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for rendered_parts in _batch_parts(_render_turns(rows, template, max_chars)):
            yield _encode_batch(rendered_parts, encode, id_type)

    df = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    id_type = to_arrow_type(df.schema["conv_id"].dataType)
    partitioned = _with_sections(df, template, section_bytes).repartition(
        "conv_id", "section"
    )
    ordered = partitioned.sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    )
    return ordered.select("conv_id", "section", "role", "text").mapInArrow(
        format_partition,
        f"conv_id {dict(df.dtypes)['conv_id']}, section long, part int, formatted string, token_ids array<int>, "
        "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>",
    )


def masked_texts(
    formatted: str,
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    loss_mask: np.ndarray,
) -> list[str]:
    """Return the text, still escaped, covered by each run of true values in the loss mask."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return [
        formatted[start:end]
        for start, end in zip(token_starts[run_starts], token_ends[run_ends - 1])
    ]


def _with_sections(
    df: DataFrame, template: ChatTemplate, section_bytes: int
) -> DataFrame:
    """Add each turn's `section`, based on the cumulative size of earlier turns. Computing it shuffles only sizes."""
    marker_size = len(template.role_start + template.role_end + template.turn_end)
    size = F.sum(F.octet_length("role") + F.octet_length("text") + marker_size).alias(
        "size"
    )
    # Wrap the join key in a struct to make the joins null-safe.
    keyed = df.withColumn("key", F.struct("conv_id"))
    oversized_keys = materialize(
        keyed.groupBy("key")
        .agg(size)
        .where(F.col("size") > section_bytes)
        .select("key")
    )
    null_section = F.lit(None).cast("long").alias("section")
    if oversized_keys.isEmpty():
        return df.select("*", null_section)

    order = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        "role",
        F.left("text", F.lit(PREFIX_CHARS)).alias("text"),
    )
    oversized_df = lookup(keyed, oversized_keys, "key", "left_semi").withColumn(
        "place", order
    )
    block = F.struct("place.last", F.floor(F.col("place.turn") / TURNS_PER_BLOCK))
    sizes = materialize(oversized_df.groupBy("key", "place").agg(size))
    cumulative = with_running_aggregates(
        sizes, ["key"], "place", block, before=total("size")
    )
    sections = materialize(
        cumulative.select(
            "key", "place", F.floor(F.col("before") / section_bytes).alias("section")
        )
    )
    sectioned_df = lookup(oversized_df, sections, ["key", "place"], "inner").select(
        *df.columns, "section"
    )
    return (
        lookup(keyed, oversized_keys, "key", "left_anti")
        .select(*df.columns, null_section)
        .union(sectioned_df)
    )


def _render_turns(
    rows: Iterable[tuple], template: ChatTemplate, max_chars: int
) -> Iterator[_RenderedPart]:
    for (conv_id, section), turns in groupby(rows, itemgetter(0, 1)):
        prefix = "" if section else template.begin
        part = 0
        buffer = [prefix]
        num_chars = len(prefix)
        spans = []
        for index, (_, _, role, text) in enumerate(turns):
            header = template.role_start + template.escape(role) + template.role_end
            body = template.escape(text)
            turn = header + body + template.turn_end
            if index and num_chars + len(turn) > max_chars:
                yield _RenderedPart(conv_id, section, part, "".join(buffer), spans)
                part = part + 1
                buffer = []
                num_chars = 0
                spans = []
            if role in template.learned_roles:
                spans.append(
                    (num_chars + len(header), num_chars + len(header) + len(body))
                )
            buffer.append(turn)
            num_chars += len(turn)
        yield _RenderedPart(conv_id, section, part, "".join(buffer), spans)


def _batch_parts(
    rendered_parts: Iterable[_RenderedPart],
) -> Iterator[list[_RenderedPart]]:
    batch, num_chars = [], 0
    for rendered_part in rendered_parts:
        batch.append(rendered_part)
        num_chars += len(rendered_part.text)
        if num_chars >= BATCH_CHARS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _encode_batch(
    rendered_parts: list[_RenderedPart], encode: Encoder, id_type: pa.DataType
) -> pa.RecordBatch:
    encodings = []
    for rendered_part in rendered_parts:
        ids, starts, ends = encode(rendered_part.text)
        span_starts, span_ends = (
            np.array(rendered_part.learned_spans, np.int64).reshape(-1, 2).T
        )
        mask = coverage_mask(
            np.searchsorted(ends, span_starts, "right"),
            np.searchsorted(starts, span_ends),
            len(starts),
        )
        encodings.append((ids, starts, ends, mask))
    conv_ids, sections, parts, texts, _ = zip(*rendered_parts)
    offsets = lengths_to_offsets(np.array([len(ids) for ids, *_ in encodings]))
    return pa.record_batch(
        [
            pa.array(conv_ids, id_type),
            pa.array(sections, pa.int64()),
            pa.array(parts, pa.int32()),
            pa.array(texts),
            *(
                to_list_array(np.concatenate(column), offsets)
                for column in zip(*encodings)
            ),
        ],
        [
            "conv_id",
            "section",
            "part",
            "formatted",
            "token_ids",
            "token_starts",
            "token_ends",
            "loss_mask",
        ],
    )

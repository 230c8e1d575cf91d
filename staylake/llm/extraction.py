"""Extract the main text of web pages using a suffix array per host.

A site repeats its template on every page. The token streams of a host's pages are concatenated, their suffixes
are sorted, and each run (a token n-gram) is assigned its document frequency: the number of distinct pages that
contain it. A run is boilerplate if it appears on nearly all pages, or if it appears on several and lies in a
template slot whose text is mostly repeated, such as a rotating advert. A passage shared by a few articles meets
neither condition and is kept.

A host too large for one task is partitioned, with one suffix array per partition. Partial counts are aggregated
per host before classification, so the output does not depend on the partitioning. Most runs occur only once.
Partitions prune those by exchanging tags (truncated hashes), and shuffle full hashes and counts only for the rest.

Boilerplate that repetition cannot detect, such as reader comments or the menu of a single-page host, is then
removed using markup heuristics.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    coverage_mask,
    run_start_mask,
    offsets_to_segment_ids,
    delta_compress,
    segment_sums,
    mix64,
    delta_decompress,
)
from staylake.llm.markup import Zone, extract_text_blocks
from staylake.llm.suffixes import SuffixArray
from staylake.llm.text import Words, chunk_batches, filled
from staylake.operators.joins import lookup
from staylake.operators.sizing import materialize

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"
# The fields of a `Block`, excluding its text.
BLOCK_METADATA_DTYPE = np.dtype(
    [
        ("slot", "<u4"),
        ("zone", "u1"),
        ("links", "<f2"),
        ("is_title", "?"),
        ("kinship", "<i4"),
    ]
)
# Identifies a partition of a host. All duplicates of an article share a family. Only single-article families are
# salted into several pieces, so distinct page counts are summed across families and counted once within each.
PARTITION_KEY = ["host", "family", "piece"]
PARTITION_SCHEMA = "host string, family long, piece long"
RUN_SCHEMA = "runs array<long>, holders array<int>"
SLOT_SCHEMA = "slot long, pages long, words long, repeated long"
# Sentinel slot ID for whole-page totals.
ANY_SLOT = -1
# Number of bits of a run's hash used as its tag. Tag collisions are resolved by the full hash.
TAG_BITS = 24


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for boilerplate detection.

    A run is `run_words` words long, rounded up to a power of two, or is an entire shorter block. It is site-wide
    if it appears on `site_share` of the host's pages. A slot belongs to the template if `slot_share` of its words
    are in repeated runs. Inside article markup, both checks use `site_share` and require `article_pages` pages.

    Each task processes about `shard_pages` pages or `shard_bytes` of a host's HTML at a time, whichever is less.
    Neither setting affects the result.
    """

    run_words: int = 8
    site_share: float = 0.8
    slot_share: float = 0.6
    article_pages: int = 5
    use_markup: bool = True
    shard_pages: int = 400
    shard_bytes: int = 4 * 2**20


def extract_main_text(
    pages: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Extract the main text of each row of `pages`, which must have `page_id`, `url` and `html` columns.

    Returns `page_id`, `url`, `text` (one line per block), `n_chars`, and the removed word counts `repeated_words`
    and `marked_words`. Null HTML yields empty text, and pages without a host are not compared with other pages.
    Duplicate rows and other copies of an article count as one page, so their content is not treated as boilerplate.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    with_host = pages.select(
        "page_id", "url", host.alias("host"), F.col("html").alias("text")
    )
    host_sizes = with_host.groupBy("host").agg(
        _num_partitions(F.octet_length("text"), rule).alias("parts"),
        F.count("*").alias("rows"),
    )
    large_hosts = materialize(host_sizes.where("parts > 1"))
    with_sizes = lookup(with_host, large_hosts, "host")
    is_split = F.col("parts").isNotNull() & (F.col("host") != "")

    id_schema = pages.select("page_id", "url").schema.toDDL()
    output_schema = f"{id_schema}, text string, n_chars long, repeated_words long, marked_words long"
    partition_id = F.pmod(
        F.xxhash64("page_id", "url", "text"), F.coalesce("parts", F.lit(1))
    )
    small_host_pages = _parse_pages(
        with_sizes.where(~is_split).select(
            *with_host.columns, partition_id.alias("part")
        )
    )
    texts = small_host_pages.groupBy("host", "part").applyInArrow(
        lambda partition: _extract_host_texts(partition, rule), output_schema
    )
    if large_hosts.where(is_split).isEmpty():
        return texts
    return texts.unionByName(
        _extract_large_host_texts(
            _assign_partitions(_parse_pages(with_sizes.where(is_split)), rule),
            output_schema,
            rule,
        )
    )


def _num_partitions(size_bytes: Column, rule: BoilerplateRule) -> Column:
    """Return an aggregate expression for the number of partitions a group of pages needs."""
    return F.least(
        F.count("*"),
        F.ceil(
            F.greatest(
                F.count("*") / rule.shard_pages, F.sum(size_bytes) / rule.shard_bytes
            )
        ),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the HTML with block text (`lines`), block metadata (`notes`) and the page's `_fingerprints`.

    `lines` is zlib-compressed because the shuffle codec compresses prose poorly. `size` is the uncompressed size
    of `lines` plus `notes`.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            blocks = [
                extract_text_blocks(page) for page in filled(chunk["text"]).to_pylist()
            ]
            lines = pa.array(
                ["".join([block.text + "\n" for block in page]) for page in blocks]
            )
            metadata = pa.array(
                [
                    np.array(
                        [block[1:] for block in page], BLOCK_METADATA_DTYPE
                    ).tobytes()
                    for page in blocks
                ]
            )
            content_columns = {
                "lines": pa.array(
                    [
                        zlib.compress(page, 4)
                        for page in lines.cast(pa.binary()).to_pylist()
                    ]
                ),
                "notes": metadata,
                "size": pc.add(pc.binary_length(lines), pc.binary_length(metadata)),
            }
            passthrough_columns = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            yield pa.record_batch(
                passthrough_columns
                | content_columns
                | _fingerprints(_Blocks.of_lines(lines, metadata))
            )

    added_schema = "lines binary, notes binary, size int, title long, by_title long, by_blocks long"
    return pages.mapInArrow(
        parse_batches, f"{pages.drop('text').schema.toDDL()}, {added_schema}"
    )


def _assign_partitions(parsed_pages: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Add the `PARTITION_KEY` and an `article` ID (see `_assign_article_ids`) to the pages of large hosts."""
    # Parsing twice avoids materializing the text in addition to shuffling it.
    fingerprints = materialize(
        parsed_pages.select("host", "rows", "title", "by_title", "by_blocks", "size")
    )
    title_counts = fingerprints.groupBy(
        "host", "rows", F.col("title").alias("site_title")
    ).agg(F.count("*").alias("uses"))
    site_titles = materialize(
        title_counts.where("2 * uses > rows AND rows > 3").select("host", "site_title")
    )
    is_untitled = (F.col("title") == 0) | (F.col("title") == F.col("site_title"))
    article_id = F.when(is_untitled, F.col("by_blocks")).otherwise(F.col("by_title"))

    articles = lookup(fingerprints, site_titles, "host").withColumn(
        "article", article_id
    )
    piece_counts = articles.groupBy("host", "article").agg(
        _num_partitions(F.col("size"), rule).alias("pieces")
    )
    pages = lookup(
        parsed_pages, site_titles, "host", keys_like=fingerprints
    ).withColumn("article", article_id)
    pages = lookup(
        pages,
        materialize(piece_counts.where("pieces > 1")),
        ["host", "article"],
        keys_like=articles,
    )
    # A skewed article, with too many duplicates for one partition, gets its own family with a negative ID.
    family = F.when(F.isnull("pieces"), F.pmod("article", "parts")).otherwise(
        F.col("article").bitwiseOR(-(2**63))
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "lines"), F.coalesce("pieces", F.lit(1)))
    partitioned_pages = pages.withColumns({"family": family, "piece": salt})
    return partitioned_pages.select(
        *PARTITION_KEY, "parts", "article", "page_id", "url", "lines", "notes"
    )


def _extract_large_host_texts(
    partitioned_pages: DataFrame, output_schema: str, rule: BoilerplateRule
) -> DataFrame:
    """Extract text from partitioned hosts using host-level totals of pages per run and repeated words per slot.

    The four passes form a single query so that they reuse one shuffle of the text.
    """
    tag_schema = f"{PARTITION_SCHEMA}, bucket long, tags binary"
    tags = _group_by_partition(partitioned_pages).applyInArrow(
        lambda partition: _run_tags(partition, rule), tag_schema
    )
    shared_tags = tags.groupBy("host", "bucket").applyInArrow(_shared_tags, tag_schema)
    with_tags = _group_by_partition(partitioned_pages).cogroup(
        _group_by_partition(shared_tags)
    )
    run_counts = with_tags.applyInArrow(
        lambda partition, shared: _run_counts(partition, shared, rule),
        f"{PARTITION_SCHEMA}, bucket long, {RUN_SCHEMA}",
    )
    run_totals = run_counts.groupBy("host", "bucket").applyInArrow(
        _run_totals, f"{PARTITION_SCHEMA}, {RUN_SCHEMA}"
    )
    with_runs = _group_by_partition(partitioned_pages).cogroup(
        _group_by_partition(run_totals)
    )
    slot_counts = with_runs.applyInArrow(
        lambda partition, totals: _partition_slot_counts(partition, totals, rule),
        f"{PARTITION_SCHEMA}, {SLOT_SCHEMA}",
    )
    host_totals = run_totals.unionByName(
        _slot_totals(slot_counts), allowMissingColumns=True
    )
    with_totals = _group_by_partition(partitioned_pages).cogroup(
        _group_by_partition(host_totals)
    )
    return with_totals.applyInArrow(
        lambda partition, totals: _extract_partition_texts(partition, totals, rule),
        output_schema,
    )


def _group_by_partition(df: DataFrame) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup share lineage.
    return df.toDF(*df.columns).groupBy(*PARTITION_KEY)


def _slot_totals(slot_counts: DataFrame) -> DataFrame:
    """Replace each partition's slot counts with host-level totals. A window has at most one row per partition."""
    slot_window = Window.partitionBy("host", "slot")
    is_first_in_family = (
        ~F.lag("family").over(slot_window.orderBy("family")).eqNullSafe(F.col("family"))
    )
    deduplicated = slot_counts.withColumn(
        "pages", F.when(is_first_in_family, F.col("pages"))
    )
    return deduplicated.withColumns(
        {name: F.sum(name).over(slot_window) for name in ("pages", "words", "repeated")}
    )


@dataclass(frozen=True)
class _Blocks:
    """Per-block `words` and metadata (`notes`) of parsed pages. Page i spans blocks `pages[i]:pages[i + 1]`."""

    words: Words
    notes: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, partition: pa.Table) -> Self:
        texts = pa.array(
            [zlib.decompress(page) for page in partition["lines"].to_pylist()],
            pa.binary(),
        )
        return cls.of_lines(texts, partition["notes"])

    @classmethod
    def of_lines(
        cls, texts: pa.Array, page_metadata: pa.Array | pa.ChunkedArray
    ) -> Self:
        lines = pc.list_flatten(pc.split_pattern(filled(texts), "\n"))
        words = Words.of(lines.filter(pc.not_equal(lines, "")))
        metadata = np.frombuffer(
            b"".join(page_metadata.to_pylist()), BLOCK_METADATA_DTYPE
        )
        return cls(
            words,
            metadata,
            lengths_to_offsets(
                pc.binary_length(page_metadata).to_numpy()
                // BLOCK_METADATA_DTYPE.itemsize
            ),
        )

    def page_numbers(self, article_ids: np.ndarray) -> np.ndarray:
        """Return a dense page ID for each block. Pages of the same article share an ID."""
        return pd.factorize(article_ids[offsets_to_segment_ids(self.pages)])[0]


@dataclass(frozen=True)
class _Runs:
    """The token n-grams of blocks. Each spans the words from `starts` to `ends`, and `depth` tokens from `places`."""

    tokens: np.ndarray
    depth: int
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    blocks: np.ndarray
    n_words: int

    @classmethod
    def of(cls, words: Words, run_words: int) -> Self:
        depth = 1 << (run_words - 1).bit_length()
        block_ids = offsets_to_segment_ids(words.bounds)
        word_counts = words.counts
        # Pad short blocks to the run length so that they only match in full.
        padded_bounds = lengths_to_offsets(np.maximum(word_counts, depth))
        offsets = np.arange(len(block_ids)) - words.bounds[block_ids]
        positions = padded_bounds[block_ids] + offsets
        tokens = np.zeros(padded_bounds[-1], np.uint64)
        tokens[positions] = words.hashes()
        starts = np.flatnonzero(
            offsets <= np.maximum(word_counts - depth, 0)[block_ids]
        )
        ends = starts + np.minimum(word_counts, depth)[block_ids[starts]]
        return cls(
            tokens,
            depth,
            positions[starts],
            starts,
            ends,
            block_ids[starts],
            len(block_ids),
        )

    def holders(self, page_ids: np.ndarray) -> np.ndarray:
        """Return each run's document frequency within these pages."""
        # Suffixes that start with the same run are adjacent in the suffix array and share a rank.
        return _distinct_counts(
            SuffixArray.of(self.tokens, self.depth).ranks[self.places],
            page_ids[self.blocks],
        )

    def holders_in(self, totals: pa.Table) -> np.ndarray:
        """Look up each run's host-level document frequency in its partition's `_run_totals`."""
        repeated_hashes, doc_freqs = (
            pc.list_flatten(totals[name]).to_numpy() for name in ("runs", "holders")
        )
        return (
            pd.Series(doc_freqs, repeated_hashes)
            .reindex(self.hashes(), fill_value=1)
            .to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each run. Unlike ranks, hashes are stable across partitions."""
        hashes, span = self.tokens, 1
        while span < self.depth:
            hashes = mix64(mix64(hashes[:-span]) + hashes[span:])
            span = 2 * span
        return hashes[self.places].view(np.int64)

    def covering(self, run_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the selected runs."""
        return coverage_mask(self.starts[run_mask], self.ends[run_mask], self.n_words)


def _extract_host_texts(partition: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Extract text from a host that fits in one partition, or from pages without a host."""
    blocks = _Blocks.of(partition)
    is_boilerplate = np.zeros(len(blocks.words.starts), bool)
    if partition["host"][0].as_py() and len(partition) > 1 and len(blocks.notes):
        runs = _Runs.of(blocks.words, rule.run_words)
        page_ids = blocks.page_numbers(_assign_article_ids(partition))
        doc_freqs = runs.holders(page_ids)
        slot_counts = _slot_counts(blocks, page_ids, runs.covering(doc_freqs > 1))
        is_boilerplate = _boilerplate_mask(blocks, runs, doc_freqs, slot_counts, rule)
    return _build_text_table(partition, blocks, ~is_boilerplate, rule)


def _bucket_and_tag(hashes: np.ndarray, partition: pa.Table) -> np.ndarray:
    """Pack each run's bucket and `TAG_BITS`-bit tag into one integer. A host has one bucket per partition."""
    return (hashes >> TAG_BITS) % partition["parts"][
        0
    ].as_py() << TAG_BITS | hashes % 2**TAG_BITS


def _run_tags(partition: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Return a partition's distinct run `tags`, delta-compressed into one row per `bucket`."""
    tag_keys = np.sort(
        _bucket_and_tag(
            _Runs.of(_Blocks.of(partition).words, rule.run_words).hashes(), partition
        )
    )
    tag_keys = tag_keys[run_start_mask(tag_keys)]
    bucket_starts = np.flatnonzero(run_start_mask(tag_keys >> TAG_BITS))
    compressed_tags = [
        delta_compress(bucket)
        for bucket in np.split(tag_keys % 2**TAG_BITS, bucket_starts)[1:]
    ]
    return _with_partition_key(
        partition,
        {
            "bucket": tag_keys[bucket_starts] >> TAG_BITS,
            "tags": pa.array(compressed_tags, pa.binary()),
        },
    )


def _shared_tags(bucket: pa.Table) -> pa.Table:
    """Filter one bucket of `_run_tags` to each partition's tags that also occur in another partition."""
    partition_tags = [delta_decompress(tags) for tags in bucket["tags"].to_pylist()]
    all_tags = np.sort(np.concatenate(partition_tags))
    is_shared = np.zeros(2**TAG_BITS, bool)
    is_shared[all_tags[~run_start_mask(all_tags)]] = True
    shared_tags = [tags[is_shared[tags]] for tags in partition_tags]
    compressed_tags = pa.array(
        [delta_compress(tags) if len(tags) else None for tags in shared_tags],
        pa.binary(),
    )
    return (
        bucket.drop_columns("tags").append_column("tags", compressed_tags).drop_null()
    )


def _run_counts(
    partition: pa.Table, shared_tags: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Return a partition's distinct `runs` and their local document frequencies (`holders`), one row per `bucket`.

    A single-page run is pruned unless its tag is in the partition's `_shared_tags`, as no other page can contain it.
    """
    blocks = _Blocks.of(partition)
    runs = _Runs.of(blocks.words, rule.run_words)
    hashes, first_indices = np.unique(runs.hashes(), return_index=True)
    doc_freqs = runs.holders(blocks.page_numbers(partition["article"].to_numpy()))[
        first_indices
    ]
    shared_keys = [
        row["bucket"] << TAG_BITS | delta_decompress(row["tags"])
        for row in shared_tags.to_pylist()
    ]
    may_repeat = (doc_freqs > 1) | pd.Index(_bucket_and_tag(hashes, partition)).isin(
        np.concatenate([hashes[:0], *shared_keys])
    )
    hashes = hashes[may_repeat]
    doc_freqs = doc_freqs[may_repeat]
    bucket_ids = _bucket_and_tag(hashes, partition) >> TAG_BITS
    order = np.argsort(bucket_ids)
    buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    return _with_partition_key(
        partition,
        {
            "bucket": buckets,
            **_run_lists(hashes[order], doc_freqs[order], bucket_sizes),
        },
    )


def _run_totals(counts: pa.Table) -> pa.Table:
    """Aggregate one bucket of `_run_counts` into each partition's repeated runs and their host-level frequencies."""
    hashes, doc_freqs = (
        pc.list_flatten(counts[name]).to_numpy() for name in ("runs", "holders")
    )
    offsets = lengths_to_offsets(pc.list_value_length(counts["runs"]).to_numpy())
    run_ids = pd.factorize(hashes)[0]
    family_ids = pd.factorize(counts["family"].to_numpy())[0][
        offsets_to_segment_ids(offsets)
    ]
    is_first_in_family = ~pd.Index(run_ids << 32 | family_ids).duplicated()
    totals = np.bincount(run_ids, doc_freqs * is_first_in_family)[run_ids]
    is_repeated = totals > 1
    lengths = segment_sums(is_repeated, offsets)
    run_columns = _run_lists(hashes[is_repeated], totals[is_repeated], lengths)
    return pa.table(
        {name: counts[name] for name in PARTITION_KEY} | run_columns
    ).filter(lengths > 0)


def _partition_slot_counts(
    partition: pa.Table, totals: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Compute a partition's `_slot_counts`, treating a run as repeated if any other page of the host contains it."""
    blocks = _Blocks.of(partition)
    runs = _Runs.of(blocks.words, rule.run_words)
    page_ids = blocks.page_numbers(partition["article"].to_numpy())
    return _with_partition_key(
        partition,
        _slot_counts(blocks, page_ids, runs.covering(runs.holders_in(totals) > 1)),
    )


def _extract_partition_texts(
    partition: pa.Table, totals: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Extract text from one partition using the host-level `totals` for its runs and slots."""
    blocks = _Blocks.of(partition)
    slot_rows = totals.drop_columns([*PARTITION_KEY, "runs", "holders"]).drop_null()
    runs = _Runs.of(blocks.words, rule.run_words)
    slot_counts = {name: slot_rows[name].to_numpy() for name in slot_rows.column_names}
    return _build_text_table(
        partition,
        blocks,
        ~_boilerplate_mask(blocks, runs, runs.holders_in(totals), slot_counts, rule),
        rule,
    )


def _run_lists(
    hashes: np.ndarray, doc_freqs: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.ListArray]:
    return {
        "runs": to_list_array(hashes, lengths_to_offsets(lengths)),
        "holders": to_list_array(
            doc_freqs.astype(np.int32), lengths_to_offsets(lengths)
        ),
    }


def _with_partition_key(
    partition: pa.Table, columns: dict[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Build a table from `columns`, prepending the partition's `PARTITION_KEY` to every row."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(partition[name][0], num_rows) for name in PARTITION_KEY}
        | columns
    )


def _build_text_table(
    partition: pa.Table,
    blocks: _Blocks,
    content_mask: np.ndarray,
    rule: BoilerplateRule,
) -> pa.Table:
    words, page_offsets = blocks.words, blocks.pages
    keep_mask = content_mask
    if rule.use_markup:
        keep_mask = content_mask & np.repeat(
            _article_mask(
                blocks.notes, page_offsets, segment_sums(content_mask, words.bounds)
            ),
            words.counts,
        )

    word_counts = segment_sums(keep_mask, words.bounds)
    lines = pc.binary_join(
        to_list_array(
            words.strings().filter(keep_mask),
            lengths_to_offsets(word_counts[word_counts > 0]),
        ),
        " ",
    )
    texts = pc.binary_join(
        to_list_array(
            lines, lengths_to_offsets(segment_sums(word_counts > 0, page_offsets))
        ),
        "\n",
    )
    return pa.table(
        {
            "page_id": partition["page_id"],
            "url": partition["url"],
            "text": texts,
            "n_chars": pc.utf8_length(texts).cast(pa.int64()),
            "repeated_words": segment_sums(~content_mask, words.bounds[page_offsets]),
            "marked_words": segment_sums(
                content_mask & ~keep_mask, words.bounds[page_offsets]
            ),
        }
    )


def _slot_counts(
    blocks: _Blocks, page_ids: np.ndarray, is_repeated: np.ndarray
) -> dict[str, np.ndarray]:
    """Count distinct `pages`, total `words` and `repeated` words for each `slot`, including `ANY_SLOT`."""
    slot_ids = np.concatenate([blocks.notes["slot"], np.full(len(page_ids), ANY_SLOT)])
    slots, first_indices, slot_indices = np.unique(
        slot_ids, return_index=True, return_inverse=True
    )
    word_counts = {
        "words": blocks.words.counts,
        "repeated": segment_sums(is_repeated, blocks.words.bounds),
    }
    sums = {
        name: np.bincount(slot_indices, np.tile(values, 2)).astype(np.int64)
        for name, values in word_counts.items()
    }
    return {
        "slot": slots,
        "pages": _distinct_counts(slot_indices, np.tile(page_ids, 2))[first_indices],
        **sums,
    }


def _boilerplate_mask(
    blocks: _Blocks,
    runs: _Runs,
    doc_freqs: np.ndarray,
    slot_counts: dict[str, np.ndarray],
    rule: BoilerplateRule,
) -> np.ndarray:
    """Return a mask of boilerplate words. `doc_freqs` and `slot_counts` must be host-level totals."""
    words = blocks.words
    metadata = blocks.notes
    block_ids = offsets_to_segment_ids(blocks.words.bounds)
    in_article = np.isin(metadata["zone"], [Zone.MAIN, Zone.ARTICLE]) & rule.use_markup
    min_pages = np.where(in_article, rule.article_pages, 2)
    host_pages = slot_counts["pages"][slot_counts["slot"] == ANY_SLOT].max(initial=0)
    is_repeated = runs.covering(doc_freqs > 1)
    is_site_wide = runs.covering(
        doc_freqs >= np.maximum(min_pages, rule.site_share * host_pages)[runs.blocks]
    )

    slot_indices = pd.Index(slot_counts["slot"]).get_indexer(
        metadata["slot"].astype(np.int64)
    )
    repeated_words = segment_sums(is_repeated, words.bounds)
    repeat_ratio = (
        slot_counts["repeated"][slot_indices] / slot_counts["words"][slot_indices]
    )
    in_template = (
        repeat_ratio >= np.where(in_article, rule.site_share, rule.slot_share)
    ) & (slot_counts["pages"][slot_indices] >= min_pages)
    # Drop mostly repeated template blocks entirely, including short variable content such as dates.
    is_boilerplate_block = (
        in_template
        & (2 * repeated_words >= words.counts)
        & (words.counts - repeated_words < rule.run_words)
    )
    return (
        is_site_wide
        | is_repeated & in_template[block_ids]
        | is_boilerplate_block[block_ids]
    )


def _distinct_counts(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the distinct values in each element's group. Both arrays must hold small non-negative integers."""
    pairs = np.sort(groups.astype(np.int64) << 32 | values)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32)[groups]


def _fingerprints(blocks: _Blocks) -> dict[str, np.ndarray]:
    """Hash each page's title (`title`), title and longest block (`by_title`), and all blocks (`by_blocks`)."""
    words = blocks.words
    page_offsets = blocks.pages
    is_title = blocks.notes["is_title"]
    block_hashes = segment_sums(words.hashes().view(np.int64), words.bounds)
    page_ids = offsets_to_segment_ids(page_offsets)
    max_block_words = np.zeros(len(page_offsets) - 1, np.int64)
    np.maximum.at(max_block_words, page_ids, words.counts)
    mixed_hashes = mix64(block_hashes).view(np.int64)
    return {
        "title": segment_sums(block_hashes * is_title, page_offsets),
        "by_title": segment_sums(
            mixed_hashes * (is_title | (words.counts == max_block_words[page_ids])),
            page_offsets,
        ),
        "by_blocks": segment_sums(mixed_hashes, page_offsets),
    }


def _assign_article_ids(host_pages: pa.Table) -> np.ndarray:
    """Return an article ID for each page of a host. Pages with the same title and longest block share an ID.

    Untitled pages share an ID only if all their blocks match.
    """
    titles = host_pages["title"].to_numpy()
    # A title used by most pages is the site name, so treat those pages as untitled.
    title_ids, _ = pd.factorize(titles)
    is_untitled = (titles == 0) | (
        (2 * np.bincount(title_ids) > len(titles))[title_ids] & (len(titles) > 3)
    )
    return np.where(
        is_untitled,
        host_pages["by_blocks"].to_numpy(),
        host_pages["by_title"].to_numpy(),
    )


def _article_mask(
    metadata: np.ndarray, page_offsets: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks that may belong to their page's article, based on markup.

    If a page has an article zone, or failing that a main zone, blocks outside it are excluded. To rule out teasers,
    the zone must contain the title or over a quarter of the words. Without an article zone, the article is located
    around the title. Link-heavy blocks outside an article zone are treated as menus.
    """
    page_ids = offsets_to_segment_ids(page_offsets)
    zones = metadata["zone"]
    is_menu = (
        (metadata["links"] > 0.6) & (zones != Zone.ARTICLE) & ~metadata["is_title"]
    )
    is_candidate = (zones != Zone.FURNITURE) & ~is_menu
    for zone in (Zone.MAIN, Zone.ARTICLE):
        in_zone = is_candidate & (zones >= zone)
        has_title = segment_sums(in_zone & metadata["is_title"], page_offsets) > 0
        has_valid_zone = has_title | (
            4 * segment_sums(word_counts * in_zone, page_offsets)
            > segment_sums(word_counts * is_candidate, page_offsets)
        )
        is_candidate &= in_zone | ~has_valid_zone[page_ids]
    for page in np.flatnonzero(~has_valid_zone):
        page_slice = slice(page_offsets[page], page_offsets[page + 1])
        is_candidate[page_slice] &= _title_container_mask(
            metadata[page_slice], word_counts[page_slice] * is_candidate[page_slice]
        )
    return is_candidate


def _title_container_mask(metadata: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Select blocks in the smallest element with the title and most body words, plus blocks in the same slots."""
    title_indices = np.flatnonzero(metadata["is_title"] & (word_counts > 0))
    body_counts = word_counts * ~metadata["is_title"]
    if not len(title_indices) or not body_counts.any():
        return np.ones(len(metadata), bool)
    before, after = np.split(metadata["kinship"][1:], title_indices[:1])
    ancestor_depths = np.concatenate(
        [
            np.minimum.accumulate(before[::-1])[::-1],
            [np.inf],
            np.minimum.accumulate(after),
        ]
    )
    nearest_first = np.argsort(-ancestor_depths)
    cutoff_block = nearest_first[
        np.searchsorted(
            np.cumsum(body_counts[nearest_first]), body_counts.sum() / 2, "right"
        )
    ]
    return np.isin(
        metadata["slot"],
        metadata["slot"][ancestor_depths >= ancestor_depths[cutoff_block]],
    )

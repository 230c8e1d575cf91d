"""Group exact and near duplicates using Order MinHash buckets, banded alignment and connected components.

Identical texts are deduplicated first. Texts that share a signature form a bucket. To avoid an all-pairs
comparison, each text is aligned only with the bucket's most central text, its pivot. This resolves a bucket of
near duplicates with one alignment per text.

Buckets that still contain several groups are not truncated. Their texts, which often just share a passage, are
rebucketed by their rarest k-mers, at least one of which similar texts must share (prefix filtering; Xiao et al.,
2008). These buckets are processed with a growing number of pivots until each contains one group. Two similar texts
with a common signature therefore always end up in the same group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    Counts,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    merged,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from staylake.llm.blocks import ShardedLookup, apply_lookups
from staylake.llm.frames import wrap_with_key, hint_shuffle_hash
from staylake.llm.order_minhash import OrderMinHash, hash_kmer_occurrences
from staylake.llm.text import chunk_slices, make_text_udf
from staylake.operators.components import find_connected_components
from staylake.operators.joins import lookup
from staylake.operators.sizing import (
    materialize,
    materialize_coalesced,
    allocate_scratch_path,
    scratch_space,
)
from staylake.operators.skew import Salting

PIVOT_GROWTH = 64


def find_duplicate_groups(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest ID in its duplicate group) and `class_size` for each input row.

    Groups are connected components of similar texts; see `OrderMinHash`. Texts with no words, including nulls, are
    duplicates of one another, as are repeated rows. `class_id` is null only if every ID in the group is null.
    """
    members, groups = _build_groups(docs, method)
    return lookup(members, groups, "group", "inner").select(
        "doc_id", F.col("keeper.doc_id").alias("class_id"), "class_size"
    )


def deduplicate(docs: DataFrame, method: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Keep exactly one unchanged row per `find_duplicate_groups` group, choosing the smallest `doc_id` (nulls last)."""
    canonical_keys = _build_groups(docs, method)[1].select(
        F.struct("keeper.doc_id", "keeper.node").alias("key")
    )
    distinct_rows = wrap_with_key(
        docs, F.struct("doc_id", _text_node_id())
    ).dropDuplicates(["key"])
    return distinct_rows.join(hint_shuffle_hash(canonical_keys), "key").select("row.*")


def _text_node_id() -> Column:
    """Return the content hash used as the graph node ID. Exact duplicates share a node."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node")


def _build_groups(docs: DataFrame, method: OrderMinHash) -> tuple[DataFrame, DataFrame]:
    """Return each document's `group`, and each group's canonical document (`keeper`) and `class_size`."""
    spark = docs.sparkSession
    path = allocate_scratch_path(docs.sparkSession)
    with scratch_space(spark):
        _assign_groups(docs, method).write.parquet(path)
    members = spark.read.parquet(path)
    canonical = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "node")
    ).alias("keeper")
    return members, materialize_coalesced(
        members.groupBy("group").agg(canonical, F.count("*").alias("class_size"))
    )


def _assign_groups(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    signatures = make_text_udf(method.sketch, "array<long>", max_bytes=2**18)("text")
    sketches = materialize(
        docs.select("doc_id", _text_node_id(), signatures.alias("signatures"))
    )
    entries = (
        sketches.select("node", "signatures")
        .distinct()
        .select("node", F.explode("signatures").alias("bucket"))
    )
    shared_buckets = materialize_coalesced(
        entries.groupBy("bucket").count().where("count > 1")
    )
    # Centrality is the total size of a text's buckets. It is highest for the text the others were copied from.
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    buckets = materialize_coalesced(
        entries.join(shared_buckets, "bucket").select("bucket", "node", centrality)
    )
    distinct_texts = docs.select(
        _text_node_id(), F.coalesce("text", F.lit("")).alias("text")
    ).dropDuplicates(["node"])
    texts = materialize(
        distinct_texts.join(
            hint_shuffle_hash(buckets.select("node").distinct()), "node"
        )
    )
    roots = _find_component_roots(buckets, texts, method)
    return _with_group(lookup(sketches.select("doc_id", "node"), roots, "node"))


def _with_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", F.coalesce("root", "node")).drop("root")


def _find_component_roots(
    buckets: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the component `root` of every `node` that is connected to a smaller node ID."""
    pivots = buckets.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    candidates = materialize_coalesced(
        lookup(buckets, pivots, "bucket").where("node != pivot")
    )
    roots = find_connected_components(
        _verify_candidate_pairs(candidates, texts, method), "node", "pivot"
    )

    unresolved = _unresolved_buckets(
        _reassign_groups(candidates.select("bucket", "node"), roots)
    )
    if not unresolved.isEmpty():
        texts = materialize(
            texts.join(
                hint_shuffle_hash(unresolved.select("node", "group").distinct()), "node"
            )
        )
        rare_kmers = apply_lookups(texts, _RareKmerBucketer(method)).select(
            "node", "group", "length", F.inline("rare")
        )
        unresolved = _unresolved_buckets(rare_kmers)
        texts = texts.drop("group")
    num_pivots = 1
    while max_minority_count := unresolved.agg(F.max("outsiders")).first()[0]:
        num_pivots *= PIVOT_GROWTH
        # Sample with the same hash in every bucket, so buckets pick the same pivots and many pairs deduplicate.
        sample_hash = (
            F.pmod(F.xxhash64("node", F.lit(num_pivots)), F.lit(2**40)) / 2**40
        )
        is_pivot = F.col("outsider") & (sample_hash * F.col("outsiders") < num_pivots)
        edges = materialize(
            _verify_candidate_pairs(
                _with_pivots(unresolved, is_pivot, method), texts, method
            )
        )
        if not edges.isEmpty():
            roots = find_connected_components(edges.union(roots), "node", "pivot")
        if max_minority_count <= num_pivots:
            break
        unresolved = _unresolved_buckets(
            _reassign_groups(
                unresolved.where(~is_pivot).drop("outsider", "outsiders"), roots
            )
        )
    return roots


def _with_pivots(
    entries: DataFrame, is_pivot: Column, method: OrderMinHash
) -> DataFrame:
    """Pair each `node` with its bucket's pivots from other groups, if enough k-mers remain to meet the threshold."""
    pivots = entries.where(is_pivot).select(
        "bucket", F.struct("node", "group", "length", "remaining").alias("other")
    )
    min_overlap = method.threshold * F.greatest("length", "other.length")
    return (
        Salting.measure(entries, ["bucket"])
        .join(entries, pivots, "inner")
        .where(
            (F.col("group") != F.col("other.group"))
            & (F.least("remaining", "other.remaining") > min_overlap - 1e-6)
        )
        .select("node", F.col("other.node").alias("pivot"))
    )


def _reassign_groups(entries: DataFrame, roots: DataFrame) -> DataFrame:
    return _with_group(entries.join(roots, "node", "left"))


def _unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets with several groups. `outsider` flags those not in their bucket's largest group."""
    entries = materialize_coalesced(entries)
    unresolved = (
        entries.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where("outsiders > 0")
    )
    is_minority = (F.col("group") != F.col("largest.group")).alias("outsider")
    return materialize_coalesced(
        lookup(entries, unresolved, "bucket", "inner")
        .select("*", is_minority)
        .drop("largest")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the distinct (`node`, `pivot`) pairs whose texts meet the similarity threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            combined = pc.binary_join_element_wise(
                batch["text"], batch["pivot_text"], pa.scalar("", batch["text"].type)
            )
            for rows in chunk_slices(combined):
                is_similar = method.similar(
                    batch["text"][rows], batch["pivot_text"][rows]
                )
                yield batch[rows].select(["node", "pivot"]).filter(is_similar)

    distinct_pairs = materialize_coalesced(pairs.select("node", "pivot").distinct())
    with_node_text = texts.join(hint_shuffle_hash(distinct_pairs), "node")
    text_pairs = lookup(
        with_node_text,
        texts.toDF("pivot", "pivot_text"),
        "pivot",
        "inner",
        keys_like=distinct_pairs,
    )
    return text_pairs.mapInArrow(filter_similar, "node binary, pivot binary")


@dataclass(frozen=True)
class _RareKmerBucketer(ShardedLookup):
    """Assigns a text to a bucket for each of its `band + 1` rarest k-mers that also occurs in another text."""

    method: OrderMinHash

    columns = "length long, rare array<struct<bucket: long, remaining: long>>"

    def ask(self, block: Iterator[pa.RecordBatch]) -> Counts:
        return merged(
            np.unique(self._keys(chunk)[0], return_counts=True) for chunk in block
        )

    def finish(
        self, chunk: pa.RecordBatch, lookup_values: Callable[[np.ndarray], np.ndarray]
    ) -> dict:
        keys, offsets = self._keys(chunk)
        counts = lookup_values(keys)
        lengths = np.diff(offsets)
        text_ids = offsets_to_segment_ids(offsets)
        order = np.lexsort([keys, counts, text_ids])
        ranks = concat_ranges(np.zeros_like(lengths), lengths)
        mask = (ranks <= self.method.band(lengths)[text_ids]) & (counts[order] > 1)
        rare_kmers = to_struct_array(
            bucket=keys[order][mask], remaining=(lengths[text_ids] - ranks)[mask]
        )
        return {
            "length": lengths,
            "rare": to_list_array(
                rare_kmers, lengths_to_offsets(segment_sums(mask, offsets))
            ),
        }

    def _keys(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        kmers, offsets = self.method.kmers(chunk["text"])
        return hash_kmer_occurrences(kmers, offsets).view(np.int64), offsets

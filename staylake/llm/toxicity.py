"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

The lexicon is learned from labelled documents in any language and can be extended manually. Every word is matched
against it using `LexiconTrie`. Each hit is weighted by the observed reliability of the term or its misspellings,
and by context: quoted, reported or negated terms are down-weighted, while terms aimed at someone get full weight.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    segment_sums,
    mix64,
)
from staylake.llm.frames import collect_at_most, sample_at_most
from staylake.llm.lexicon import MASK_CHAR, NO_TERM, LexiconTrie
from staylake.llm.logistic import LinearModel, to_feature_matrix, probability
from staylake.llm.text import (
    ALPHABETIC,
    Words,
    byte_class,
    chunk_batches,
    filled,
    normalize_text,
    make_text_udf,
    to_utf8_bytes,
)
from staylake.operators.sizing import materialize

# Term skeletons (see `_to_skeletons`) and the original term lengths.
Skeletons = tuple[pa.StringArray, np.ndarray]

# Use large chunks, since each distinct word is matched only once per chunk.
CHUNK_BYTES = 6 * 2**20
MAX_TERM_CHARACTERS = 40
# Between two letters, a single one of these symbols masks a letter (e.g. "id!ot"), as does each asterisk in a run.
MASKING_BYTES = byte_class(rb"[!#$*@]")
WORD_BYTES = byte_class(rb"[*0-9_a-z\x80-\xff]")
# Byte translation table from leetspeak digits to letters, e.g. "1d10t".
LOOKALIKES = np.frombuffer(bytes.maketrans(b"01345789", b"oieastbg"), np.uint8)
QUOTATION_MARKS = "[“”„«»‹›「」]"

# Cue words in English, German, French and Spanish: markers of reported speech or negation, and markers of direct
# address.
DISTANCING_WORDS = (
    "called insult never not quote quoted said says slur term word wrote "
    "beleidigung kein keine nannte nicht sagte schrieb wort zitat "
    "appelé citation dit écrit insulte jamais mot terme "
    "cita dijo escribió insulto llamó nunca palabra término"
).split()
SECOND_PERSON_WORDS = "you your yourself dein deine dich dir euch toi tu vous eres tú usted ustedes".split()
# Base weight of a hit, followed by the multiplier for each context type.
PLAIN = 0.8
IF_QUOTED = 0.15
IF_DISTANCED = 0.4
IF_ADDRESSED = 1.25

# Default weights without labels: a single plain hit on a reliable term is toxic, while a single quoted hit is not.
PRIOR = LinearModel(np.array([5.0, 2.0, 1.0, 0.0]), -3.5)


@dataclass(frozen=True)
class ToxicityConfig:
    """Configuration for lexicon learning and matching.

    A word becomes a term if at least `min_precision` of its occurrences are in toxic documents, with a log-likelihood
    ratio score of at least `min_evidence` nats. All qualifying words are kept; exceeding `max_terms` raises an error,
    since every task holds the lexicon in memory. A term allows one edit per `edit_lengths` threshold its length meets.
    At any length, masked letters cost no edits, and repeated letters or leetspeak digits alone count as one edit.
    Cue words apply within `window` words, and a quotation can span up to `quote_words` words.

    The lexicon is fitted on up to `max_lexicon_labels` labelled documents, sampled by ID hash. Their labels are
    broadcast (about 100 MB at the default) to avoid shuffling text. The final step, a regression on four
    features, is fitted on up to `max_labelled` of those documents.
    """

    min_precision: float = 0.7
    min_evidence: float = 7.0
    max_terms: int = 200_000
    edit_lengths: Sequence[int] = (5, 9)
    window: int = 4
    quote_words: int = 40
    max_lexicon_labels: int = 2_000_000
    max_labelled: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon classifier. `reliability[t, e]` is the probability that term t with e edits indicates toxicity."""

    terms: Sequence[str]
    reliability: np.ndarray
    linear: LinearModel = PRIOR
    options: ToxicityConfig = ToxicityConfig()

    def hits(self, text: Column | str) -> Column:
        """Return a struct of `hits` (`word` index, `term` index, `edits`, `abuse` weight) and `n_words`."""
        edit_lengths = self.options.edit_lengths
        trie = LexiconTrie(
            self.terms,
            [
                sum(len(term) >= length for length in edit_lengths)
                for term in self.terms
            ],
        )
        term_array = pa.array(self.terms, pa.string())
        skeletons = _to_skeletons(term_array), pc.utf8_length(term_array).to_numpy()
        schema = "hits array<struct<word: long, term: long, edits: long, abuse: double>>, n_words long"
        return make_text_udf(
            lambda texts: _find_hits(texts, trie, skeletons, self.options),
            schema,
            CHUNK_BYTES,
        )(text)

    def features(self, matches: Column) -> Column:
        """Build features from `hits`: max weight, total evidence, evidence per 100 words, max weight x log length."""
        reliability = F.from_json(
            F.lit(json.dumps(self.reliability.tolist())), "array<array<double>>"
        )
        weights = F.transform(
            matches["hits"],
            lambda hit: reliability[hit["term"]][hit["edits"]] * hit["abuse"],
        )
        max_weight = F.zeroifnull(F.array_max(weights))
        evidence = F.aggregate(
            weights, F.lit(0.0), lambda acc, weight: acc + weight * weight
        )
        length_norm = (matches["n_words"] + 100) / 100
        return F.array(
            max_weight,
            F.log1p(evidence),
            F.sqrt(evidence / length_norm),
            max_weight * F.log(length_norm),
        )


def from_lexicon(
    terms: Sequence[str], options: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Build a model from `terms` without labels. Reliability starts at 1 and decays by 10% per edit."""
    terms = list(dict.fromkeys(term.lower() for term in terms if term))
    edit_decay = 0.9 ** np.arange(len(options.edit_lengths) + 1)
    return ToxicityModel(terms, np.tile(edit_decay, (len(terms), 1)), PRIOR, options)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = (),
    options: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Fit a model on documents labelled `toxic` 1 or 0, within the `ToxicityConfig` limits, seeded with `terms`.

    Null labels are ignored and conflicting labels resolve to the maximum. Equivalent to `from_lexicon` without labels.
    """
    labelled_docs = _sample_labelled_docs(
        docs.select("doc_id", "text"), labels, options.max_lexicon_labels
    )
    word_stats = materialize(_word_statistics(labelled_docs))
    toxic_count, total_count = word_stats.agg(F.sum("toxic"), F.sum("uses")).first()
    base_rate = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    model = from_lexicon(
        [*terms, *_learn_terms(word_stats, base_rate, options)], options
    )

    matches = materialize(
        labelled_docs.select("doc_id", "toxic", model.hits("text").alias("found"))
    )
    model = replace(
        model, reliability=_estimate_reliability(matches, model.reliability, base_rate)
    )
    examples = matches.select(
        "doc_id", "toxic", model.features(F.col("found")).alias("features")
    )
    sample = sample_at_most(examples, options.max_labelled).toArrow()
    features = to_feature_matrix(sample["features"], len(PRIOR.weights))
    return replace(
        model, linear=LinearModel.fit(features, sample["toxic"].to_numpy(), prior=PRIOR)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `score` in [0, 1], `predicted` (1 if score >= 0.5) and `hits`.

    The score depends only on `text`, which is never truncated. Null or empty text scores like any text without hits.
    """
    terms = F.from_json(F.lit(json.dumps(model.terms)), "array<string>")
    matches = docs.select("doc_id", model.hits("text").alias("found"))
    scored = matches.withColumn(
        "score", probability(model.linear.odds_column(model.features(F.col("found"))))
    )
    hits = F.transform(
        "found.hits", lambda hit: hit.withField("term", terms[hit["term"]])
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        hits.alias("hits"),
    )


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample the documents of up to `limit` labelled IDs. Labels with no matching document do not count toward it."""
    deduped_labels = (
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).dropna()
    )
    matched_labels = materialize(
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return docs.join(
        F.broadcast(materialize(sample_at_most(matched_labels, limit))), "doc_id"
    )


def _normalize_for_matching(texts: pa.Array) -> pa.StringArray:
    """Normalize text and quotes, replacing masked letters with `MASK_CHAR` and other masking symbols with spaces."""
    ascii_quoted = pc.replace_substring_regex(filled(texts), QUOTATION_MARKS, '"')
    normalized = normalize_text(ascii_quoted)
    (data, offsets), symbols = to_utf8_bytes(normalized), Words.of(
        normalized, MASKING_BYTES
    )
    lengths = symbols.ends - symbols.starts
    is_mask = (lengths == 1) | (
        segment_sums(
            data[symbols.inside] == ord(MASK_CHAR), lengths_to_offsets(lengths)
        )
        == lengths
    )
    for edge, neighbour in (
        (symbols.starts, symbols.starts - 1),
        (symbols.ends, symbols.ends),
    ):
        is_mask &= ALPHABETIC[data.take(neighbour, mode="clip")] & ~np.isin(
            edge, offsets
        )
    data = data.copy()
    data[symbols.inside] = np.repeat(
        np.where(is_mask, ord(MASK_CHAR), ord(" ")), lengths
    )
    return _to_string_array(data, offsets)


def _to_skeletons(words: pa.StringArray) -> pa.StringArray:
    """Translate `LOOKALIKES` to letters and collapse consecutive repeated characters in each word."""
    data, offsets = to_utf8_bytes(words)
    code_points = np.frombuffer(
        LOOKALIKES[data].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_to_char = np.cumsum(data & 0xC0 != 0x80) - 1
    is_run_start = run_start_mask(code_points)
    is_run_start[byte_to_char[offsets[:-1]]] = True
    keep_mask = is_run_start[byte_to_char]
    return _to_string_array(
        LOOKALIKES[data[keep_mask]],
        lengths_to_offsets(segment_sums(keep_mask, offsets)),
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _match_terms(
    words: pa.StringArray,
    trie: LexiconTrie,
    skeletons: Skeletons,
    options: ToxicityConfig,
) -> tuple[np.ndarray, ...]:
    """Match words with `LexiconTrie.match`, also counting non-numeric obfuscations of a term as one edit."""
    terms, edits = trie.match(words)
    if options.edit_lengths:
        term_skeletons, term_lengths = skeletons
        skeleton_matches = (
            pc.index_in(_to_skeletons(words), term_skeletons)
            .fill_null(NO_TERM)
            .to_numpy()
        )
        is_number = pc.utf8_is_digit(words).to_numpy(zero_copy_only=False)
        indices = np.flatnonzero(
            (skeleton_matches != NO_TERM)
            & ~is_number
            & ((terms == NO_TERM) | (edits > 1))
        )
        indices = indices[
            pc.utf8_length(words).to_numpy()[indices]
            >= term_lengths[skeleton_matches[indices]]
        ]
        terms[indices], edits[indices] = skeleton_matches[indices], 1
    return terms, edits


def _find_hits(
    texts: pa.StringArray,
    trie: LexiconTrie,
    skeletons: Skeletons,
    options: ToxicityConfig,
) -> pa.StructArray:
    normalized = _normalize_for_matching(texts)
    words = Words.of(normalized, WORD_BYTES)
    encoded = words.strings().dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    terms, edits = _match_terms(encoded.dictionary, trie, skeletons, options)
    positions = np.flatnonzero((terms != NO_TERM)[vocab_ids])
    hit_offsets = np.searchsorted(positions, words.bounds)
    text_ids = offsets_to_segment_ids(hit_offsets)
    starts = words.bounds[text_ids]
    ends = words.bounds[text_ids + 1]

    def has_cue(cues: Sequence[str], words_after: int) -> np.ndarray:
        is_cue = pc.is_in(encoded.dictionary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        window = np.maximum(positions - options.window, starts), np.minimum(
            positions + words_after + 1, ends
        )
        return (
            np.diff(np.searchsorted(np.flatnonzero(is_cue[vocab_ids]), window), axis=0)[
                0
            ]
            > 0
        )

    weights = (
        PLAIN
        * np.where(
            _is_quoted(
                words,
                positions,
                to_utf8_bytes(normalized)[1],
                text_ids,
                options.quote_words,
            ),
            IF_QUOTED,
            1,
        )
        * np.where(has_cue(DISTANCING_WORDS, 0), IF_DISTANCED, 1)
        * np.where(has_cue(SECOND_PERSON_WORDS, options.window), IF_ADDRESSED, 1)
    )
    hits = to_struct_array(
        word=positions - starts,
        term=terms[vocab_ids[positions]],
        edits=edits[vocab_ids[positions]],
        abuse=weights,
    )
    return to_struct_array(hits=to_list_array(hits, hit_offsets), n_words=words.counts)


def _is_quoted(
    words: Words,
    positions: np.ndarray,
    text_offsets: np.ndarray,
    text_ids: np.ndarray,
    max_words: int,
) -> np.ndarray:
    """Return whether each word at `positions` is inside a closed quotation of at most `max_words` words."""
    quotes = np.append(np.flatnonzero(words.data == ord('"')), len(words.data))
    closing = np.searchsorted(quotes, words.starts[positions])
    is_open = (closing - np.searchsorted(quotes, text_offsets[text_ids])) % 2 == 1
    quote_lengths = np.searchsorted(words.starts, quotes[closing]) - np.searchsorted(
        words.starts, quotes[closing - 1]
    )
    return (
        is_open
        & (quotes[closing] < text_offsets[text_ids + 1])
        & (quote_lengths <= max_words)
    )


def _word_statistics(labelled_docs: DataFrame) -> DataFrame:
    """Count the occurrences of each `word`, overall (`uses`) and in toxic documents (`toxic`).

    Toxic occurrences are deduplicated by their previous and next word. Otherwise every word of a heavily
    duplicated toxic document would become a term.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            words = Words.of(_normalize_for_matching(chunk["text"]), WORD_BYTES)
            toxic = np.repeat(chunk["toxic"].to_numpy(), words.counts)
            hashes = words.hashes()
            prev_hashes = np.roll(hashes, 1)
            next_hashes = np.roll(hashes, -1)
            prev_hashes[words.bounds[:-1][words.counts > 0]] = next_hashes[
                words.bounds[1:][words.counts > 0] - 1
            ] = 0
            context_hashes = (
                (mix64(prev_hashes) + next_hashes) % (2**31 - 1) + 1
            ).astype(np.int32) * toxic
            occurrences = pa.table({"word": words.strings(), "setting": context_hashes})
            yield from occurrences.group_by(
                ["word", "setting"], use_threads=False
            ).aggregate([([], "count_all")]).to_batches()

    partial_counts = labelled_docs.select("text", "toxic").mapInArrow(
        count_partition, "word string, setting int, count_all long"
    )
    context_counts = partial_counts.groupBy("word", "setting").agg(
        F.sum("count_all").alias("uses")
    )
    is_toxic = F.col("setting") != 0
    return context_counts.groupBy("word").agg(
        F.sum(F.when(is_toxic, 1).otherwise(F.col("uses"))).alias("uses"),
        F.count_if(is_toxic).alias("toxic"),
    )


def _learn_terms(
    word_stats: DataFrame, base_rate: float, options: ToxicityConfig
) -> list[str]:
    """Select words whose toxic rate significantly exceeds `base_rate` by likelihood ratio, strongest first."""
    rate = F.col("toxic") / F.col("uses")
    divergence = rate * F.log(rate / base_rate) + F.zeroifnull(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    candidates = word_stats.where(
        (rate >= max(options.min_precision, base_rate))
        & (F.length("word") <= MAX_TERM_CHARACTERS)
    )
    scored = candidates.select("word", (F.col("toxic") * divergence).alias("evidence"))
    selected = scored.where(F.col("evidence") >= options.min_evidence).orderBy(
        F.desc("evidence"), "word"
    )
    return [
        row.word
        for row in collect_at_most(
            selected, options.max_terms, "words that qualify as terms"
        )
    ]


def _estimate_reliability(
    matches: DataFrame, prior: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate the excess toxic rate over `base_rate` per term and edit count, with `prior` as one pseudo-count."""
    hits = matches.select("toxic", F.inline("found.hits"))
    reliability = prior.copy()
    for term, edits, n_hits, n_toxic in (
        hits.groupBy("term", "edits").agg(F.count("*"), F.sum("toxic")).collect()
    ):
        excess_toxic = max(n_toxic - base_rate * n_hits, 0) / (1 - base_rate)
        reliability[term, edits] = (excess_toxic + prior[term, edits]) / (n_hits + 1)
    return reliability

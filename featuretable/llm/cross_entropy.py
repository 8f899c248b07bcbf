"""Score documents by how much better a target language model predicts them than a background model does.

This is the cross-entropy difference of Moore and Lewis, "Intelligent selection of language model training data", 2010.
The two bigram models are comparable: they share the same vocabulary and smoothing, and the background counts, which
come from all documents, are scaled to the size of the target corpus.

Bigram counts are sharded and never collected. Each block of documents sends its distinct bigrams and their local
counts to the shards that own them, and each shard responds with the global totals. A block sends each bigram only once,
however frequent it is. Fan-in per shard is bounded: above the limit, relays pre-aggregate the requests of many blocks.
The vocabulary is also distributed: the most frequent words (the head) are broadcast, and a join looks up the rest.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_slices,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    pack,
    pack_varints,
    run_length_encode,
    unpack,
    unpack_varints,
)
from featuretable.llm.tasks import SLICE_BYTES, Batches, map_batches, sanitize_text
from featuretable.llm.words import Words
from featuretable.runtime import materialize_table

BROADCAST_WORDS = 500_000
MIN_WORD_COUNT = 2
BLOCK_TOKENS = 2**19
MAX_SENDERS = 2**14

# SMOOTHING is the pseudo-count of the unigram model in each bigram context (a Dirichlet prior). Predictions are also
# interpolated with the unigram model, which limits the penalty for a bigram that the smaller corpus lacks by chance.
SMOOTHING = 100.0
UNIGRAM_WEIGHT = 0.5

# The boundary token marks both the start and end of a document. The unknown token covers all out-of-vocabulary words.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2

_WORD_COUNT_BYTES = 2**22
_MESSAGE_SCHEMA = "block long, shard long, message binary"


@dataclass(frozen=True)
class Vocabulary:
    """A subset of a vocabulary, with word ``hashes`` and token ``counts`` for the target and background corpora.

    ``size`` is the number of tokens in the full vocabulary, and ``model_sizes`` holds each corpus's total token count.
    """

    hashes: np.ndarray
    counts: np.ndarray
    size: int
    model_sizes: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    @property
    def n_ids(self) -> int:
        """The number of token ids in this subset."""
        return self.counts.shape[1]

    @property
    def is_whole(self) -> bool:
        """Whether this subset covers the full vocabulary."""
        return self.n_ids == self.size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the token ids, the text offsets, and the hashes of each text's words that are pending lookup.

        Each text ends with the boundary token. Frequent words have small ids. A pending word is encoded as the unknown
        token until it is looked up.
        """
        words = Words.normalized(texts)
        indices = self._index.get_indexer(words.hashes.view(np.int64))
        ids = np.where(indices < 0, _UNKNOWN, indices + _FIRST_WORD)
        pending_positions = np.flatnonzero((indices < 0) & (not self.is_whole))
        pending = pack(
            words.hashes[pending_positions],
            np.searchsorted(pending_positions, words.offsets),
        )
        return (
            np.insert(ids, words.offsets[1:], _BOUNDARY),
            sizes_to_offsets(words.counts + 1),
            pending,
        )

    def with_words(self, words: pa.Table) -> "Vocabulary":
        """Return a copy extended with the given rows of ``word``, ``target`` and ``background``."""
        hashes = np.append(self.hashes, words["word"].to_numpy())
        counts = np.hstack(
            [self.counts, [words["target"].to_numpy(), words["background"].to_numpy()]]
        )
        return replace(self, hashes=hashes, counts=counts)


def _count_by_key(
    keys: np.ndarray, target_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and a row of target and background counts for each."""
    distinct_keys, background_counts = run_length_encode(np.sort(keys))
    target_keys, target_counts = run_length_encode(np.sort(keys[target_mask]))
    counts = np.column_stack([np.zeros_like(background_counts), background_counts])
    counts[np.searchsorted(distinct_keys, target_keys), 0] = target_counts
    return distinct_keys, counts


def _count_words(batches: Batches) -> Batches:
    """Yield partial counts by word hash. Hashes 0 and 1 are reserved for the document total and the word total."""
    for batch in batches:
        for rows in iter_byte_slices(batch["text"], _WORD_COUNT_BYTES):
            words = Words.normalized(batch["text"][rows])
            is_target = batch["is_target"][rows].to_numpy(False)
            hashes, counts = _count_by_key(
                words.hashes.view(np.int64), np.repeat(is_target, words.counts)
            )
            totals = [[is_target.sum(), len(is_target)], counts.sum(axis=0)]
            hashes, (target, background) = (
                np.append([_BOUNDARY, _UNKNOWN], hashes),
                np.vstack([totals, counts]).T,
            )
            yield pa.record_batch(
                {"word": hashes, "target": target, "background": background}
            )


def _fit_vocabulary(
    docs: DataFrame, head_size: int, min_count: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary head (the most frequent words) and a DataFrame of all vocabulary words."""
    partial_counts = map_batches(
        docs.drop("doc_id"), _count_words, "word long, target long, background long"
    )
    sums = F.sum("target").alias("target"), F.sum("background").alias("background")
    is_total = F.col("word").isin(_BOUNDARY, _UNKNOWN)
    word_counts = materialize_table(
        partial_counts.groupBy("word")
        .agg(*sums)
        .where(is_total | (F.col("target") >= min_count))
    )

    totals = np.zeros((3, 3), np.int64)
    category_col = F.when(is_total, F.col("word")).otherwise(_FIRST_WORD)
    for category, *stats in (
        word_counts.groupBy(category_col).agg(*sums, F.count("*")).collect()
    ):
        totals[category] = stats
    (n_docs, n_words, n_known_words), size = (
        totals[:, :2],
        int(totals[_FIRST_WORD, 2]) + _FIRST_WORD,
    )
    counts = np.column_stack([n_docs, n_words - n_known_words])

    vocabulary_df = word_counts.where(~is_total)
    top_words = (
        vocabulary_df.orderBy(F.desc("target"), F.desc("background"), "word")
        .limit(head_size)
        .toArrow()
    )
    return (
        Vocabulary(np.empty(0, np.int64), counts, size, n_docs + n_words).with_words(
            top_words
        ),
        vocabulary_df,
    )


def _encode_blocks(
    batches: Batches, vocabulary: Vocabulary, block_tokens: int
) -> Batches:
    """Replace texts with token ``ids``. Blocks are assigned by position, so repeated keys or texts cause no skew."""
    first_block_id = TaskContext.get().partitionId() << 32
    token_offset = 0
    for batch in batches:
        for rows in iter_byte_slices(batch["text"], SLICE_BYTES):
            ids, offsets, pending = vocabulary.encode(batch["text"][rows])
            block_ids = pa.array(
                first_block_id + (token_offset + offsets[:-1]) // block_tokens
            )
            token_offset += len(ids)
            with_block_ids = (
                batch[rows].drop_columns("text").append_column("block", block_ids)
            )
            yield with_block_ids.append_column(
                "ids", pack_varints(ids, offsets)
            ).append_column("pending", pending)


def _get_lookup_words(block: pa.Table) -> pa.Table:
    """Return the distinct words that a block needs to look up."""
    words, _ = run_length_encode(np.sort(unpack(block["pending"], np.int64)[0]))
    return pa.table({"block": pa.repeat(block["block"][0], len(words)), "word": words})


def _extract_bigrams(
    block: pa.Table, tail_words: pa.Table, head: Vocabulary
) -> tuple[np.ndarray, np.ndarray, Vocabulary]:
    """Return the bigram ending at each token of a block, the token count per document, and the block's vocabulary.

    That vocabulary is the head plus the ``tail_words`` looked up for this block, whose ids are local to the block.
    """
    ids, offsets = unpack_varints(block["ids"])
    vocabulary = head
    if len(tail_words):
        indices = pd.Index(tail_words["word"].to_numpy()).get_indexer(
            unpack(block["pending"], np.int64)[0]
        )
        ids[ids == _UNKNOWN] = np.where(indices < 0, _UNKNOWN, indices + head.n_ids)
        vocabulary = head.with_words(tail_words)
    return np.roll(ids, 1) * vocabulary.n_ids + ids, np.diff(offsets), vocabulary


def _compute_global_keys(
    bigrams: np.ndarray, vocabulary: Vocabulary, head: Vocabulary
) -> np.ndarray:
    """Map block-local bigrams to global keys: a compact id if both tokens are in the head, else a combined hash."""
    context, token = np.divmod(bigrams, vocabulary.n_ids)
    keys = context * head.n_ids + token
    tail_indices = np.flatnonzero(np.maximum(context, token) >= head.n_ids)
    hashes = np.append([_BOUNDARY, _UNKNOWN], vocabulary.hashes).view(np.uint64)
    keys[tail_indices] = (
        mix64(
            hashes[context[tail_indices]] * GOLDEN_RATIO_64
            + hashes[token[tail_indices]]
        )
        >> 1
    )
    return keys


def _assign_shards(bigrams: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition distinct bigrams. Return the indices that sort them by shard, and the shard ids in that order."""
    shard_ids = (mix64(bigrams.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order].astype(np.int64)


def _build_requests(
    block: pa.Table, tail_words: pa.Table, n_shards: int, head: Vocabulary
) -> pa.Table:
    """Build one request per shard, with three integers per bigram: its delta-encoded key and its two counts."""
    bigrams, doc_lengths, vocabulary = _extract_bigrams(block, tail_words, head)
    keys = _compute_global_keys(bigrams, vocabulary, head)
    distinct_keys, counts = _count_by_key(
        keys, np.repeat(block["is_target"].to_numpy(), doc_lengths)
    )
    order, key_shards = _assign_shards(distinct_keys, n_shards)
    shard_ids, keys_per_shard = run_length_encode(key_shards)
    offsets = sizes_to_offsets(keys_per_shard)
    deltas = np.diff(distinct_keys[order], prepend=0)
    deltas[offsets[:-1]] = distinct_keys[order[offsets[:-1]]]
    message = pack_varints(
        np.column_stack([deltas, counts.take(order, axis=0)]).ravel(), 3 * offsets
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "message": message,
        }
    )


def _decode_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Decode requests into concatenated bigram keys, their target and background counts, and the request offsets."""
    values, offsets = unpack_varints(questions["message"])
    (deltas, *counts), offsets = values.reshape(-1, 3).T, offsets // 3
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        counts,
        offsets,
    )


def _sum_counts(group_ids: np.ndarray, counts: list[np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, model_counts) for model_counts in counts]
    ).astype(np.int64)


def _build_responses(
    questions: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return questions.select(["block", "shard"]).append_column(
        "message", pack_varints(totals.ravel(), 2 * offsets)
    )


def _answer(questions: pa.Table) -> pa.Table:
    """Respond to each request for a shard with the target and background totals of its bigrams."""
    bigrams, counts, offsets = _decode_requests(questions)
    group_ids, _ = pd.factorize(bigrams)
    return _build_responses(
        questions, _sum_counts(group_ids, counts).take(group_ids, axis=0), offsets
    )


def _pool(questions: pa.Table) -> pa.Table:
    """Merge a relay's requests for one shard into a single request, using the relay id as its block id."""
    bigrams, counts, _ = _decode_requests(questions)
    distinct_keys, group_ids = np.unique(bigrams, return_inverse=True)
    values = np.column_stack(
        [np.diff(distinct_keys, prepend=0), _sum_counts(group_ids, counts)]
    ).ravel()
    message = pack_varints(values, np.array([0, len(values)]))
    return pa.table(
        {
            "block": questions["relay"][:1],
            "shard": questions["shard"][:1],
            "message": message,
        }
    )


def _split_pooled_response(questions: pa.Table, answer: pa.Table) -> pa.Table:
    """Split the response to a pooled request into one response per original request."""
    bigrams, _, offsets = _decode_requests(questions)
    totals = unpack_varints(answer["message"])[0].reshape(-1, 2)
    return _build_responses(
        questions,
        totals.take(np.unique(bigrams, return_inverse=True)[1], axis=0),
        offsets,
    )


def _exchange_counts(questions: DataFrame, senders: int) -> DataFrame:
    """Respond to all requests in groups of at most about ``MAX_SENDERS``, even if every sender has the same bigram."""
    if senders <= MAX_SENDERS:
        return questions.groupBy("shard").applyInArrow(_answer, _MESSAGE_SCHEMA)
    n_relays = math.ceil(senders / MAX_SENDERS)
    relayed = materialize_table(
        questions.withColumn("relay", F.pmod(F.xxhash64("block"), F.lit(n_relays)))
    )
    groups = relayed.groupBy("relay", "shard")
    responses = _exchange_counts(groups.applyInArrow(_pool, _MESSAGE_SCHEMA), n_relays)
    return groups.cogroup(responses.groupBy("block", "shard")).applyInArrow(
        _split_pooled_response, _MESSAGE_SCHEMA
    )


def _score_block(
    block: pa.Table,
    lookups: pa.Table,
    n_shards: int,
    head: Vocabulary,
    smoothing: float,
) -> pa.Table:
    tail_words, responses = (
        lookups.filter(lookups[name].is_valid()) for name in ("word", "shard")
    )
    bigrams, doc_lengths, vocabulary = _extract_bigrams(block, tail_words, head)
    distinct_bigrams, _ = run_length_encode(np.sort(bigrams))
    keys = _compute_global_keys(distinct_bigrams, vocabulary, head)
    requested_keys, _ = run_length_encode(np.sort(keys))
    totals = unpack_varints(responses.sort_by("shard")["message"])[0].reshape(-1, 2)

    # For each distinct (document, bigram) pair, count the bigram and both of its tokens within that document.
    pair_keys, doc_bigram_counts = run_length_encode(
        np.sort(
            sizes_to_row_indices(doc_lengths) * len(distinct_bigrams)
            + pd.Index(distinct_bigrams).get_indexer(bigrams)
        )
    )
    doc_index, bigram_index = np.divmod(pair_keys, len(distinct_bigrams))
    context, token = np.divmod(distinct_bigrams[bigram_index], vocabulary.n_ids)
    response_index = pd.Index(
        requested_keys[_assign_shards(requested_keys, n_shards)[0]]
    ).get_indexer(keys)[bigram_index]
    doc_unigram_keys, run_lengths = run_length_encode(
        doc_index * vocabulary.n_ids + context
    )
    doc_unigram_counts = np.add.reduceat(
        doc_bigram_counts, sizes_to_offsets(run_lengths)[:-1]
    )
    doc_context_counts = np.repeat(doc_unigram_counts, run_lengths)
    doc_token_counts = doc_unigram_counts[
        np.searchsorted(doc_unigram_keys, doc_index * vocabulary.n_ids + token)
    ]

    model_sizes = vocabulary.model_sizes

    def bits_per_token(model: int, in_corpus: np.ndarray | bool) -> np.ndarray:
        def leave_one_out(counts: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
            return (counts - in_corpus * doc_counts) * (
                model_sizes[0] / max(model_sizes[model], 1)
            )

        unigram_counts = vocabulary.counts[model]
        prior = (leave_one_out(unigram_counts[token], doc_token_counts) + 1) / (
            leave_one_out(model_sizes[model], doc_lengths[doc_index]) + vocabulary.size
        )
        bigram_counts = leave_one_out(totals[response_index, model], doc_bigram_counts)
        context_counts = leave_one_out(unigram_counts[context], doc_context_counts)
        bigram_prob = (bigram_counts + smoothing * prior) / (context_counts + smoothing)
        return (
            np.bincount(
                doc_index,
                -doc_bigram_counts
                * np.log2(bigram_prob + UNIGRAM_WEIGHT * (prior - bigram_prob)),
            )
            / doc_lengths
        )

    target = bits_per_token(0, block["is_target"].to_numpy()[doc_index])
    background = bits_per_token(1, True)
    scores = {
        "n_tokens": doc_lengths,
        "target_bits": target,
        "background_bits": background,
        "score": target - background,
    }
    return pa.table(
        {"doc_id": block["doc_id"], "is_target": block["is_target"], **scores}
    )


def score_cross_entropy(
    docs: DataFrame,
    is_target: Column,
    broadcast_words: int = BROADCAST_WORDS,
    min_word_count: int = MIN_WORD_COUNT,
    smoothing: float = SMOOTHING,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Score each full ``text`` against the documents where ``is_target`` is true. Lower scores mean more similar.

    Returns one row per input row, even if its id is null or duplicated: ``doc_id``, ``is_target``, ``n_tokens`` (words
    plus the end token), the per-token cross-entropies ``target_bits`` and ``background_bits``, and their difference
    ``score``. Each document's own counts are excluded from both models (leave-one-out), so being in the target does not
    improve its score. To score against a separate corpus, append that corpus as target rows.

    The vocabulary contains every word seen at least ``min_word_count`` times in the target; all other words map to one
    unknown token. A null or empty text is scored on its end token alone. If there are no target rows, all scores are 0.
    Other columns are ignored, and ``broadcast_words`` and ``block_tokens`` only affect performance.
    """
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    input_df = docs.select(
        F.col("doc_id").cast("long"), target_flag, sanitize_text("text").alias("text")
    )
    head, vocabulary_df = _fit_vocabulary(input_df, broadcast_words, min_word_count)
    head_broadcast = docs.sparkSession.sparkContext.broadcast(head)
    n_shards = int(head.model_sizes[1]) // block_tokens + 1

    def encode(batches: Batches) -> Batches:
        return _encode_blocks(batches, head_broadcast.value, block_tokens)

    def request_counts(block: pa.Table, tail_words: pa.Table) -> pa.Table:
        return _build_requests(block, tail_words, n_shards, head_broadcast.value)

    def score(block: pa.Table, lookups: pa.Table) -> pa.Table:
        return _score_block(block, lookups, n_shards, head_broadcast.value, smoothing)

    encoded_schema = (
        "doc_id long, is_target boolean, block long, ids binary, pending binary"
    )
    encoded = materialize_table(map_batches(input_df, encode, encoded_schema))
    pending = (
        encoded.select("block", "pending")
        .groupBy("block")
        .applyInArrow(_get_lookup_words, "block long, word long")
    )
    matched_words = pending.join(vocabulary_df.hint("merge"), "word")
    tail_words = (
        matched_words.limit(0) if head.is_whole else materialize_table(matched_words)
    )

    blocks = encoded.groupBy("block")
    requests = blocks.cogroup(tail_words.groupBy("block")).applyInArrow(
        request_counts, _MESSAGE_SCHEMA
    )
    responses = _exchange_counts(
        requests, senders=encoded.select("block").distinct().count()
    )
    lookups = responses.unionByName(tail_words, allowMissingColumns=True)
    score_schema = "doc_id long, is_target boolean, n_tokens long, target_bits double, background_bits double, score double"
    return blocks.cogroup(lookups.groupBy("block")).applyInArrow(score, score_schema)

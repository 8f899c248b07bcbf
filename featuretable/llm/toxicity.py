"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and bigrams", 2012. Discriminative n-grams are scaled up, so
regularization penalizes them less. Character n-grams need no language-specific tokenizer, and also match inflected
and concatenated words. A text's score is the maximum over its sliding windows, so surrounding benign text cannot
dilute a toxic passage.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretable.llm.arrays import (
    iter_byte_slices,
    count_per_row,
    split_passages,
    make_list_array,
    sizes_to_row_indices,
    run_length_encode,
    make_struct_array,
)
from featuretable.llm.char_grams import FEATURE_BITS, extract_char_ngrams
from featuretable.llm.near_duplicates import SimilarityConfig
from featuretable.llm.probminhash import Shingles, probability_jaccard
from featuretable.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    sanitize_text,
)
from featuretable.runtime import broadcast_if_small, materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
PENALTY = 3.0

# Windows overlap by 50%.
WINDOW_BYTES = 2048

# An n-gram is selected if a G-test shows that it depends on the label at the 0.1% significance level.
_MIN_G_STATISTIC = 10.83

# N-gram counts are normalized to a rate per 1,000 characters, smoothed by adding 500 to each text's length.
_RATE_CHARACTERS, _PADDING_CHARACTERS = 1000, 500

_EXAMPLES_PER_TASK = 1000
_FEATURE_MASK = 2**FEATURE_BITS - 1

# N-gram extraction takes over 100 bytes per character, so it runs on smaller slices than count aggregation does.
_LISTING_BYTES, _COUNTING_BYTES = 2**16, 2**20


def _count_ngrams(
    texts: pa.Array, feature_lookup: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text and return (rows, features, counts). Long texts are processed passage by passage.

    If ``feature_lookup`` is given, only n-grams with a nonzero entry are counted, each identified by its entry minus 1.
    """
    passages, passage_offsets = split_passages(texts, SLICE_BYTES)
    text_indices = sizes_to_row_indices(np.diff(passage_offsets))
    keys = None
    counts = None
    for rows in iter_byte_slices(passages, SLICE_BYTES):
        (offsets, ngrams), key_arrays = extract_char_ngrams(passages[rows]), []
        for starts, features in ngrams:
            if feature_lookup is not None:
                positions = feature_lookup.take(features)
                selected = np.flatnonzero(positions)
                starts = starts[selected]
                features = positions[selected] - 1
            key_arrays.append(
                np.repeat(text_indices[rows], count_per_row(starts, offsets))
                << FEATURE_BITS
                | features
            )
        new_keys, new_counts = run_length_encode(np.sort(np.concatenate(key_arrays)))
        if keys is not None:
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    return keys >> FEATURE_BITS, keys & _FEATURE_MASK, counts


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed n-grams, with their log-count ratios and regression weights."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    window_bytes: int = WINDOW_BYTES

    @cached_property
    def _places(self) -> np.ndarray:
        """Lookup table from n-gram hash to its 1-based index in ``features``, or 0 if it is not selected."""
        lookup = np.zeros(2**FEATURE_BITS, np.min_scalar_type(len(self.features)))
        lookup[self.features] = np.arange(1, len(self.features) + 1)
        return lookup

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled features as a sparse matrix in COO format: (rows, columns, values)."""
        rows, columns, counts = _count_ngrams(texts, self._places)
        rates = (
            counts
            * _RATE_CHARACTERS
            / (pc.utf8_length(texts).to_numpy()[rows] + _PADDING_CHARACTERS)
        )
        return rows, columns, np.sqrt(rates) * self.ratios[columns]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text's highest-scoring window."""
        half_windows, half_offsets = split_passages(texts, self.window_bytes // 2)
        text_indices = sizes_to_row_indices(np.diff(half_offsets))
        has_next = np.append(text_indices[1:] == text_indices[:-1], False)
        is_window_start = has_next | (np.diff(half_offsets) == 1)[text_indices]
        max_scores = np.full(len(texts), -np.inf)
        for chunk in iter_byte_slices(half_windows, _LISTING_BYTES):
            if not len(starts := chunk.start + np.flatnonzero(is_window_start[chunk])):
                continue
            second_halves = half_windows.take(
                pa.array(starts + 1, mask=~has_next[starts])
            ).fill_null("")
            rows, columns, values = self.vectors(
                pc.binary_join_element_wise(
                    half_windows.take(starts), second_halves, ""
                )
            )
            np.maximum.at(
                max_scores,
                text_indices[starts],
                np.bincount(rows, values * self.weights[columns], len(starts)),
            )
        return pa.array(np.exp(-np.logaddexp(0, -max_scores - self.intercept)))

    def score(self, text: str = "text") -> Column:
        """Return the toxicity probability of each full text in a column, using bounded memory for any text length.

        A null or empty text gets the intercept-only probability, like any text with no matching features.
        """
        return map_texts(text, self.probabilities, "double")


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    passages, passage_offsets = split_passages(texts, SLICE_BYTES)
    shingles = (
        Shingles.of(passages[rows], SimilarityConfig.shingle_words)
        for rows in iter_byte_slices(passages, SLICE_BYTES)
    )
    min_hashes = np.concatenate([hashes[offsets[:-1]] for hashes, offsets in shingles])
    return pa.array(
        np.minimum.reduceat(min_hashes, passage_offsets[:-1]).view(np.int64)
    )


def _drop_near_duplicates(batches: Batches) -> Batches:
    """Yield ``label`` and ``text`` for rows where ``other`` is null or ``text`` is not a near-duplicate of it."""

    def is_near_duplicate(text: pa.Scalar, other: pa.Scalar) -> bool:
        hashes, offsets = Shingles.of(
            pa.array([text, other]), SimilarityConfig.shingle_words
        )
        return (
            probability_jaccard(
                *(hashes[start:end] for start, end in pairwise(offsets))
            )
            >= SimilarityConfig.threshold
        )

    for batch in batches:
        keep_mask = [
            not (other.is_valid and is_near_duplicate(text, other))
            for text, other in zip(batch["text"], batch["other"])
        ]
        yield batch.select(["label", "text"]).filter(keep_mask)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, dropping exact and most near-duplicates so their n-grams don't appear significant."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    sampled_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample_size = sampled_labels.count()
    labelled_df = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast_if_small(sampled_labels, 64 * sample_size), "doc_id"
    )
    distinct_df = labelled_df.select("label", "text").distinct()
    bucketed_df = materialize(
        distinct_df.withColumn("family", map_texts("text", _min_shingle_hash, "long"))
    )
    representatives = bucketed_df.groupBy("family", "label").agg(
        F.min("text").alias("first"), F.count("*").alias("size")
    )
    joined_df = bucketed_df.join(
        representatives.filter("size > 1"), ["family", "label"], "left"
    )
    candidate_pairs = joined_df.selectExpr(
        "label", "text", "nullif(first, text) AS other"
    )
    repartitioned_df = candidate_pairs.repartition(
        sample_size // _EXAMPLES_PER_TASK + 1
    )
    return materialize(
        map_batches(repartitioned_df, _drop_near_duplicates, "label int, text string")
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield partial document frequencies of each hashed n-gram, per label."""

    def build_ngram_label_keys(examples: pa.RecordBatch) -> np.ndarray:
        text_indices, features, _ = _count_ngrams(examples["text"])
        return (features << 1 | examples["label"].to_numpy()[text_indices]).astype(
            np.int32
        )

    for batch in batches:
        for chunk in (
            batch[rows] for rows in iter_byte_slices(batch["text"], _COUNTING_BYTES)
        ):
            key_arrays = [
                build_ngram_label_keys(chunk[rows])
                for rows in iter_byte_slices(chunk["text"], _LISTING_BYTES)
            ]
            keys, doc_counts = run_length_encode(np.sort(np.concatenate(key_arrays)))
            yield pa.record_batch(
                {
                    "feature": keys >> 1,
                    "toxic": doc_counts * (keys & 1),
                    "clean": doc_counts * (~keys & 1),
                }
            )


def _log_count_ratios(examples: DataFrame, num_toxic: int, num_clean: int) -> pa.Table:
    """Collect ``feature`` and ``ratio`` for all n-grams that pass the G-test. The hash space bounds the result size."""
    partial_counts = map_batches(
        examples, _count_document_frequencies, "feature int, toxic long, clean long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    prior = num_toxic / (num_toxic + num_clean)

    def deviance(positives: Column, negatives: Column) -> Column:
        cells = (
            (positives, prior * (positives + negatives)),
            (negatives, (1 - prior) * (positives + negatives)),
        )
        return 2 * sum(
            F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
            for observed, expected in cells
        )

    g_statistic = deviance(toxic_freq, clean_freq) + deviance(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    ratio = F.log((toxic_freq + prior) / num_toxic) - F.log(
        (clean_freq + 1 - prior) / num_clean
    )
    return (
        totals.filter(g_statistic >= _MIN_G_STATISTIC)
        .select("feature", ratio.alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )


def _fit_weights(
    model: ToxicityModel, examples: DataFrame, reg_param: float
) -> ToxicityModel:
    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_byte_slices(batch["text"], SLICE_BYTES):
                labels, (row_indices, columns, values) = batch["label"][
                    rows
                ], model.vectors(batch["text"][rows])
                offsets = np.searchsorted(row_indices, np.arange(len(labels) + 1))
                sparse_vectors = make_struct_array(
                    type=np.zeros(len(labels), np.int8),
                    size=np.full(len(labels), len(model.features), np.int32),
                    indices=make_list_array(columns.astype(np.int32), offsets),
                    values=make_list_array(values, offsets),
                )
                yield pa.record_batch({"label": labels, "features": sparse_vectors})

    train_df = map_batches(
        examples,
        vectorize,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )
    # Use fewer partitions: the vectors are much smaller than the texts, and each solver step runs a job over them all.
    train_df = materialize(
        train_df.repartition(train_df.rdd.getNumPartitions() // 10 + 1)
    )
    lr_model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-5
    ).fit(train_df)
    return replace(
        model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash. Null labels and ids are ignored, and an id with both
    labels is treated as toxic. A sampled text is dropped only if it is an exact duplicate or verified near-duplicate
    of an example with the same label. All n-grams that pass the G-test are used as features. If a class is missing or
    no n-gram passes, every text scores approximately the fraction of toxic examples, which is near 0 if there are
    none. Other columns are ignored.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    num_toxic, num_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    model = ToxicityModel(
        np.empty(0, np.int32),
        np.empty(0),
        np.empty(0),
        math.log((num_toxic + 0.01) / (num_clean + 1)),
    )
    if (
        not num_toxic
        or not num_clean
        or not len(selected := _log_count_ratios(examples, num_toxic, num_clean))
    ):
        return model
    model = replace(
        model,
        features=selected["feature"].to_numpy(),
        ratios=selected["ratio"].to_numpy(),
    )
    return _fit_weights(model, examples, penalty / (num_toxic + num_clean))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns. Rows are scored independently."""
    return docs.filter(model.score() < threshold)

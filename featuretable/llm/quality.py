"""Quality rules with adaptive thresholds per language and source.

Baselines vary: German has long words, and a programming forum has many symbols. Each metric is therefore summarized in
a quantile sketch per language and source, and a document is rejected if it lies far outside its group's quartiles. The
margin is also fitted, from the group's spread and the sampling error of its shorter texts, which has its own sketch.
Unlike a percentile cutoff, this rejects nothing from a group that is entirely clean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.llm import sketches
from featuretable.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    count_per_row,
    make_struct_array,
)
from featuretable.llm.tasks import (
    map_texts,
    sanitize_text,
    make_temp_column_name,
    with_struct_fields,
)
from featuretable.llm.words import Words, make_byte_class, byte_class_mask, span_hashes
from featuretable.runtime import broadcast_if_small, materialize, materialize_table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

FENCE_FACTOR = 3.0
MIN_GROUP_DOCUMENTS = 50

# A group's noise tolerance is this quantile of its texts' sampling errors.
ERROR_QUANTILE = 0.9

# Ratios are noisy for texts with fewer words than this, so they are shrunk toward the median.
RELIABLE_WORDS = 50

_WORD_CHARACTER = make_byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = make_byte_class(rb"[#*$%&|<>]")
_CAPITAL = make_byte_class(rb"[A-Z]")

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRule:
    """Outlier check on the ratio of two count columns. Flags high values, and also low values if ``two_sided``."""

    name: str
    part: str
    whole: str
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, which is null for a text without words."""
        return F.try_divide(self.part, self.whole)

    @property
    def error(self) -> Column:
        """The ratio's standard error, treating the numerator as a Poisson count. Positive even for a count of 0."""
        return F.try_divide(F.sqrt(F.col(self.part) + 1), self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_words"),
)


def _count_bytes(words: Words, byte_class: bytes) -> np.ndarray:
    counts = np.zeros(len(words.counts), np.int64)
    for chunk in iter_chunks(len(words.data)):
        bounds = words.text_offsets.clip(chunk.start, chunk.stop) - chunk.start
        text_idx = np.flatnonzero(np.diff(bounds))
        counts[text_idx] += np.add.reduceat(
            byte_class_mask(words.data[chunk], byte_class),
            bounds[text_idx],
            dtype=np.int64,
        )
    return counts


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = count_per_row(words.starts, bounds) > 0
    starts = bounds[:-1][has_word]
    ends = bounds[1:][has_word]
    text_ids = np.searchsorted(words.text_offsets, starts, "right").astype(np.uint64)
    _, unique_idx = np.unique(
        span_hashes(words.data, starts, ends) + text_ids * GOLDEN_RATIO_64,
        return_index=True,
    )
    line_counts = count_per_row(starts, words.text_offsets)
    return line_counts, line_counts - count_per_row(
        np.sort(starts[unique_idx]), words.text_offsets
    )


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys that occur more than once, in ascending order. Sorts ``keys`` in place."""
    keys.sort()
    is_duplicate = np.append(False, keys[1:] == keys[:-1])
    return keys[1:][is_duplicate[1:] > is_duplicate[:-1]]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    is_ngram_start = words.begins_gram(REPEAT_WINDOW)
    keys = words.gram_hashes(REPEAT_WINDOW)
    keys += np.repeat(
        np.arange(len(words.counts), dtype=np.uint64) * GOLDEN_RATIO_64, words.counts
    )
    duplicate_keys = _find_duplicate_keys(keys[is_ngram_start])
    is_covered = np.zeros(len(keys), bool)
    # Prefiltering on the top 16 bits rules out nearly all keys and is much faster than a binary search for each.
    prefilter = np.zeros(2**16, bool)
    prefilter[duplicate_keys >> 48] = True
    for chunk in iter_chunks(len(keys)):
        starts = chunk.start + np.flatnonzero(
            is_ngram_start[chunk] & prefilter[keys[chunk] >> 48]
        )
        starts = starts[
            duplicate_keys.take(
                np.searchsorted(duplicate_keys, keys[starts]), mode="clip"
            )
            == keys[starts]
        ]
        is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return count_per_row(np.flatnonzero(is_covered), words.offsets)


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    line_counts, duplicate_line_counts = _count_lines(words)
    return make_struct_array(
        n_words=words.counts,
        word_chars=_count_bytes(words, _WORD_CHARACTER),
        n_symbols=_count_bytes(words, _SYMBOL),
        n_dup_lines=duplicate_line_counts,
        n_repeat_words=_count_repeated_words(words),
        n_lines=line_counts,
        n_capitals=_count_bytes(words, _CAPITAL),
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS``, computed over each full ``text``. Counts are 0 for null and empty texts.

    Words are delimited by ASCII whitespace, and ``word_chars`` is in code points. Symbols are ``#*$%&|<>`` and
    capitals are A-Z. Blank lines are not counted. Repetition is detected across the whole text, so a task needs
    memory for a copy of its longest text plus 40 bytes per word of that text.
    """
    return with_struct_fields(
        docs,
        map_texts(
            "text", _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        ),
    )


def _group_key() -> Column:
    """Return a null-safe composite key of language and source."""
    return F.struct(
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
    )


def build_quality_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build two quantile sketches over all documents for each ``group`` and ``rule``: one of values and one of errors.

    Sketches from multiple ingestion batches can be unioned.
    """
    observations = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(is_error).alias("is_error"),
            value.alias("value"),
        )
        for rule in rules
        for is_error, value in ((False, rule.value), (True, rule.error))
    )
    values = metrics.select(
        _group_key().alias("group"), F.inline(F.array(*observations))
    )
    return sketches.build_sketch(values, ["group", "rule", "is_error"], "value")


def fit_thresholds(
    quality_sketches: DataFrame,
    fence_factor: float = FENCE_FACTOR,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``group``, whose ``limits`` map each rule to its ``low``, ``median`` and ``high``.

    Thresholds lie beyond the quartiles by ``fence_factor`` times the sum of the interquartile range and the noise
    tolerance. A group with fewer than ``min_documents`` falls back to the merged sketches of its language, or of the
    whole corpus if the language also has too few documents.
    """
    scopes = F.expr(
        "array(array(group.lang, group.source), array(group.lang), array())"
    )
    scoped = materialize(quality_sketches).withColumn("scope", F.explode(scopes))
    group_cols = ["scope", "rule"]
    merged = sketches.merge(scoped, [*group_cols, "is_error"])
    quantiles = sketches.estimate_quantiles(
        merged,
        [*group_cols, "is_error"],
        lower=0.25,
        median=0.5,
        upper=0.75,
        chance=ERROR_QUANTILE,
    )
    value_aggs = (
        F.min_by(name, "is_error").alias(name)
        for name in ("count", "lower", "median", "upper")
    )
    summaries = quantiles.groupBy(group_cols).agg(
        *value_aggs, F.max_by("chance", "is_error").alias("chance")
    )
    eligible = summaries.filter(
        (F.col("count") >= min_documents) | (F.size("scope") == 0)
    )

    margin = fence_factor * (F.col("upper") - F.col("lower") + F.col("chance"))
    limits = F.struct(
        (F.col("lower") - margin).alias("low"),
        "median",
        (F.col("upper") + margin).alias("high"),
    )
    candidates = (
        scoped.select("group", *group_cols).distinct().join(eligible, group_cols)
    )
    most_specific = candidates.groupBy("group", "rule").agg(
        F.max_by(limits, F.size("scope")).alias("limits")
    )
    return most_specific.groupBy("group").agg(
        F.expr("map_from_entries(collect_list((rule, limits))) AS limits")
    )


def _violates_rule(rule: QualityRule, limits: Column) -> Column:
    reliability = F.sqrt(F.least(F.col("n_words") / RELIABLE_WORDS, F.lit(1.0)))
    adjusted_value = limits["median"] + (rule.value - limits["median"]) * reliability
    return (adjusted_value > limits["high"]) | (
        F.lit(rule.two_sided) & (adjusted_value < limits["low"])
    )


def apply_quality_rules(
    metrics: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Join the output of :func:`measure_quality` to each group's thresholds and add the rule results.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or with more than 20% of
    their words in repeated n-grams. ``broken_rules`` lists the violated rules; a value equal to a threshold passes.
    ``kept`` is true if neither applies. Existing columns with these three names are replaced, and no rows are dropped.

    If ``thresholds`` is omitted, they are fitted on ``metrics``, which is then scanned twice. Duplicate rows are all
    counted, and a null ``lang`` or ``source`` is a regular group value. A group without thresholds violates no rules.
    """
    if thresholds is None:
        thresholds = fit_thresholds(build_quality_sketches(metrics, rules))
    group_col, limits_col = (
        f"{make_temp_column_name(metrics)}{name}" for name in ("group", "limits")
    )
    lookup = broadcast_if_small(
        thresholds.select(
            F.col("group").alias(group_col), F.col("limits").alias(limits_col)
        )
    )
    joined = metrics.join(lookup, _group_key() == F.col(group_col), "left")

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    violations = F.array_compact(
        F.array(
            *(
                F.when(_violates_rule(rule, F.col(limits_col)[rule.name]), rule.name)
                for rule in rules
            )
        )
    )
    passed = ~base_failed & (F.size(violations) == 0)
    result = F.struct(
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        violations.alias("broken_rules"),
    )
    return with_struct_fields(joined, result).drop(group_col, limits_col)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, preserving the input columns regardless of their names.

    Metrics are computed once per row. Only the counts are materialized, keyed by a 64-bit hash of text, language and source.
    """
    content_hash = F.xxhash64(sanitize_text("text"), F.to_json(_group_key()))
    hash_col = make_temp_column_name(docs)
    metrics = measure_quality(
        docs.select("text", "lang", "source", content_hash.alias(hash_col))
    ).drop("text")
    rejected = (
        apply_quality_rules(materialize_table(metrics), rules=rules)
        .filter("NOT kept")
        .select(hash_col)
        .distinct()
    )
    return docs.join(
        broadcast_if_small(rejected), content_hash == F.col(hash_col), "anti"
    )

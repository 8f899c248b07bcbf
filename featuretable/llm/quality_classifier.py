"""An interpretable quality classifier: an additive model over document-level text signals.

Signals are computed on the executors, and only a bounded sample of them is collected to fit the model. The model is a
few hundred kilobytes of lookup tables, so scoring takes one pass over the corpus and no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.functions.expressions import column
from featuretable.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
    logistic,
)
from featuretable.llm.arrays import make_list_array, pack, make_struct_array, unpack
from featuretable.llm.tasks import map_texts, with_struct_fields
from featuretable.llm.text_signals import SIGNALS, compute_text_signals
from featuretable.runtime import broadcast_if_small, materialize
from featuretable.sources.filesystem import read_text, write_text

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model that uses ``SIGNALS``, in order, as its features."""

    model: AdditiveModel

    @property
    def term_names(self) -> list[str]:
        """The name of the signal, or signal pair, for each of the model's lookup tables."""
        signal_names = list(SIGNALS)
        return [
            " x ".join(signal_names[feature] for feature in term)
            for term in self.model.tables
        ]

    def _assess(self, texts: pa.Array) -> pa.Array:
        contributions = self.model.contributions(compute_text_signals(texts))
        weakest_indices = pa.array(
            contributions.argmin(axis=1), mask=contributions.min(axis=1) >= 0
        )
        scores = logistic(self.model.intercept + contributions.sum(axis=1))
        return make_struct_array(
            score=scores, weakest_term=pa.array(self.term_names).take(weakest_indices)
        )

    def assess(self, text_col: str = "text") -> Column:
        """Return each text's ``score`` (probability of good quality) and the ``weakest_term``, which lowers it most."""
        return map_texts(text_col, self._assess, "score double, weakest_term string")

    def _explain(self, texts: pa.Array) -> pa.Array:
        contributions = self.model.contributions(compute_text_signals(texts))
        effects = make_list_array(
            contributions.ravel(), len(self.model.tables) * np.arange(len(texts) + 1)
        )
        return make_struct_array(
            score=logistic(self.model.intercept + contributions.sum(axis=1)),
            effects=effects,
        )

    def explain(self, text_col: str = "text") -> Column:
        """Return each text's ``score`` and ``effects``, the log-odds contributions in ``term_names`` order."""
        return map_texts(text_col, self._explain, "score double, effects array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bin edges and lookup tables to a new JSON file, for review or to score later data consistently."""
        payload = {
            "intercept": self.model.intercept,
            "edges": {
                name: edges.tolist() for name, edges in zip(SIGNALS, self.model.edges)
            },
            "tables": {
                name: table.tolist()
                for name, table in zip(self.term_names, self.model.tables.values())
            },
        }
        write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by :meth:`save`."""
        payload = json.loads(read_text(spark, path))
        signal_names = list(SIGNALS)
        if list(payload["edges"]) != signal_names:
            raise ValueError(
                f"{path} was fitted on other signals; fit the classifier again."
            )
        terms = (
            tuple(map(signal_names.index, name.split(" x ")))
            for name in payload["tables"]
        )
        tables = dict(zip(terms, map(np.array, payload["tables"].values())))
        return cls(
            AdditiveModel(
                list(map(np.array, payload["edges"].values())),
                tables,
                payload["intercept"],
            )
        )


def _compute_packed_signals(texts: pa.Array) -> pa.Array:
    return pack(
        compute_text_signals(texts).ravel(), len(SIGNALS) * np.arange(len(texts) + 1)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> pa.Table:
    """Collect the ``signals`` and ``label`` of a sample whose rows and order are independent of partitioning."""
    valid_labels = labels.filter(
        "doc_id IS NOT NULL AND try_cast(quality AS DOUBLE) IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("double")).alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, 64 * max_examples), "doc_id"
    )
    examples = texts.select(
        "doc_id",
        "label",
        map_texts("text", _compute_packed_signals, "binary").alias("signals"),
    )
    return (
        materialize(examples.distinct())
        .orderBy(F.xxhash64("doc_id", "signals"))
        .limit(max_examples)
        .toArrow()
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> QualityClassifier:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by hash. Null labels and ids are ignored, an id with
    conflicting labels is treated as 0, and duplicate rows count once. With a single class, every text scores close to
    that class's label; with no examples, every text scores 0.5. Other columns are ignored.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    features = unpack(examples["signals"], np.float64)[0].reshape(-1, len(SIGNALS))
    return QualityClassifier(
        fit_additive_model(features, examples["label"].to_numpy(), params)
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score`` and ``weakest_term`` for each row's full ``text``, replacing existing columns with those names.

    Rows are scored independently, using only their text. Null text is treated as empty, and very long text is
    processed in passages of bounded size. ``weakest_term`` is null if no term lowers the score.
    """
    return with_struct_fields(docs, classifier.assess())


def filter_by_quality_score(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, with the schema unchanged."""
    return docs.filter(classifier.assess()["score"] >= threshold)


def explain_dropped_documents(
    docs: DataFrame,
    classifier: QualityClassifier,
    group_cols: Sequence[str] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Report how many documents :func:`filter_by_quality_score` would drop per group (e.g. language), and why.

    Returns one row per ``group`` (a struct of the ``group_cols``, if any) and ``term``. ``n_kept`` and ``n_dropped``
    are the group's document counts. ``kept_effect`` and ``dropped_effect`` are the term's mean log-odds contribution
    for each outcome, or null if no document has that outcome. Null keys form their own group, duplicate rows are all
    counted, and empty input returns no rows. Each task shuffles one row per group, regardless of group size.
    """
    group_key = (
        F.struct(*map(column, group_cols)) if group_cols else F.lit(None).cast("string")
    )
    explained = docs.select(
        group_key.alias("group"), classifier.explain().alias("text")
    ).select("group", "text.*")
    outcomes = {
        "kept": F.col("score") >= threshold,
        "dropped": F.col("score") < threshold,
    }
    terms = classifier.term_names

    def mean_effects(index: int, term: str) -> Column:
        effect = F.col("effects")[index]
        averages = (
            F.avg(F.when(cond, effect)).alias(f"{outcome}_effect")
            for outcome, cond in outcomes.items()
        )
        return F.struct(F.lit(term).alias("term"), *averages)

    counts = (
        F.count_if(cond).alias(f"n_{outcome}") for outcome, cond in outcomes.items()
    )
    summary = explained.groupBy("group").agg(
        *counts, F.array(*starmap(mean_effects, enumerate(terms))).alias("terms")
    )
    return summary.select("group", "n_kept", "n_dropped", F.inline("terms"))

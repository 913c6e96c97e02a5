"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation confirms some toxic texts but rarely verifies clean ones, so no text is treated as a
known negative: the classifier minimises the non-negative PU risk. No word list is required.
Features are the character n-grams that are significantly denser in confirmed toxic texts than in
the overall corpus, which generalises to inflected forms and to any language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskmill.llm.batches import (
    ChunkFunction,
    from_lists,
    list_view,
    to_utf8_text,
    with_computed_columns,
)
from riskmill.llm.ngrams import NGRAM_CHUNK_BYTES, CharacterNgrams, SparseRows
from riskmill.llm.pu_learning import NonNegativePu, sigmoid
from riskmill.llm.sampling import SampleLimits, draw_stratified_sample, with_text_keys
from riskmill.runtime import run_concurrently, stage

NGRAMS = CharacterNgrams(sizes=(4, 5, 6, 7), bits=22)
SAMPLE_LIMITS = SampleLimits(texts=16_000, text_bytes=64 << 20)
MAX_FEATURES = 2048

_MIN_CONFIRMED_TEXTS = 2
# About two standard deviations from chance.
_MIN_DEVIANCE = 4.0
# Minimum lift in P(toxic) given an n-gram, scaled from the prior (0) to certainty (1).
_MIN_PURITY = 0.3
_NGRAMS_PER_PARAGRAPH = 2000
# Densities are summed as integer multiples of this unit, so totals are order-independent.
_DENSITY_UNIT = 2.0**-16


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over selected n-gram ``features``, with the class ``prior`` used to fit it."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        prior: float | None = None,
        sample: SampleLimits = SAMPLE_LIMITS,
        learner: NonNegativePu = NonNegativePu(),
        key: str = "doc_id",
        label: str = "toxic",
        text: str = "text",
    ) -> "ToxicityModel":
        """Fit using ``docs`` marked 1 in ``labels`` as positives and all ``docs`` as unlabelled.

        Exact and near duplicates count once. ``prior`` is the fraction of toxic texts in the
        corpus. By default it is estimated from the reviewed texts, which assumes they were sampled
        at random; label 0 is used only for this estimate. ``sample`` limits the training set size.
        Null keys and labels count as unreviewed, and conflicting labels resolve to 1. With fewer
        than two positives, the model scores every text with the prior.
        """
        if prior is not None and not 0 < prior < 1:
            raise ValueError("The prior must lie strictly between 0 and 1")
        texts = docs.select(col(key).alias("key"), to_utf8_text(text).alias("text"))
        toxic_flags = labels.select(key, col(label).cast("int") == 1).toDF(
            "key", "toxic"
        )
        keys = stage(
            with_text_keys(texts)
            .join(
                toxic_flags.groupBy("key").agg(F.max("toxic").alias("toxic")),
                "key",
                "left",
            )
            .groupBy("draw", "digest", "size")
            .agg(F.max("toxic").alias("toxic"))
        )
        if prior is None:
            rates = keys.groupBy("draw").agg(expr("avg(int(toxic)) AS toxic"))
            prior = rates.selectExpr(
                "(nvl(sum(toxic), 0) + 1) / (count(toxic) + 3)"
            ).first()[0]
        pu_labels = expr("explode(IF(toxic, array(true, false), array(false)))")
        sampled = stage(
            draw_stratified_sample(
                texts, keys.withColumn("label", pu_labels), 2, sample
            )
        )
        features = _select_features(sampled, prior)
        if not len(features):
            return cls(features, np.zeros(0), float(np.log(prior / (1 - prior))), prior)
        rows, is_positive = _build_training_data(sampled, features)
        return cls(
            features, *learner.fit(rows, is_positive, prior, len(features)), prior
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score`` is at least 0.5).

        Scores depend only on the full text, so identical texts get identical scores. A null or
        empty text scores like a text with no selected n-grams. Empty input returns no rows.
        """

        def make_scorer() -> ChunkFunction:
            feature_index = NGRAMS.numbering(self.features)
            return lambda texts: [self._scores(_extract_features(texts, feature_index))]

        schema = pa.schema({"score": pa.float64()})
        scored = with_computed_columns(
            docs, to_utf8_text(text), schema, make_scorer, NGRAM_CHUNK_BYTES
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _scores(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(
            rows.row_sums(self.weights[rows.columns] * rows.values) + self.bias
        )


def _select_features(sample: DataFrame, prior: float) -> np.ndarray:
    """Select n-grams that are significantly and substantially denser in positive texts.

    Uses density rather than presence, since long texts contain most short n-grams by chance.
    """

    def sum_densities(texts: DataFrame) -> np.ndarray:
        return _DENSITY_UNIT * NGRAMS.totals(
            texts,
            lambda counts: np.rint(
                _compute_densities(counts, counts) / _DENSITY_UNIT
            ).astype(int),
        )

    (
        (n_positive, n_unlabelled),
        positive_doc_freq,
        positive_density,
        unlabelled_density,
    ) = run_concurrently(
        sample.sparkSession,
        sample.selectExpr("count_if(label)", "count_if(NOT label)").first,
        lambda: NGRAMS.text_frequencies(sample.filter("label")),
        lambda: sum_densities(sample.filter("label")),
        lambda: sum_densities(sample.filter("NOT label")),
    )
    candidates = np.flatnonzero(
        (positive_doc_freq >= _MIN_CONFIRMED_TEXTS) & (positive_density > 0)
    )
    observed = positive_density[candidates]
    # Even an n-gram exclusive to toxic texts is expected in unlabelled data, in proportion to the prior.
    expected = np.maximum(
        unlabelled_density[candidates] * n_positive / n_unlabelled, prior * observed
    )
    deviance = 2 * (observed * np.log(observed / expected) - observed + expected)
    purity = (prior * observed / expected - prior) / (1 - prior)
    informative = np.flatnonzero((deviance >= _MIN_DEVIANCE) & (purity >= _MIN_PURITY))
    return np.sort(
        candidates[
            informative[
                np.argsort(-deviance[informative], kind="stable")[:MAX_FEATURES]
            ]
        ]
    )


def _extract_features(texts: pa.Array, feature_index: np.ndarray) -> SparseRows:
    """Return the density of each selected n-gram in each text."""
    counts = NGRAMS.counts(texts)
    selected = counts.renumbered(feature_index)
    return selected._replace(values=_compute_densities(selected, counts))


def _compute_densities(selected: SparseRows, counts: SparseRows) -> np.ndarray:
    """Return log-scaled ``selected`` counts per paragraph, discounting chance hits in long texts."""
    lengths = counts.row_sums(counts.values) + _NGRAMS_PER_PARAGRAPH / 2
    return np.log1p(
        selected.values * _NGRAMS_PER_PARAGRAPH / selected.per_entry(lengths)
    )


def _build_training_data(
    sample: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's feature matrix and labels in an order independent of partitioning."""

    def make_featurizer() -> ChunkFunction:
        feature_index = NGRAMS.numbering(features)

        def featurize(texts: pa.Array) -> list[pa.Array]:
            offsets, columns, values = _extract_features(texts, feature_index)
            return [from_lists(columns, offsets), from_lists(values, offsets)]

        return featurize

    schema = pa.schema(
        {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
    )
    encoded = with_computed_columns(
        sample, col("text"), schema, make_featurizer, NGRAM_CHUNK_BYTES
    )
    table = (
        encoded.drop("text")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    columns, offsets = list_view(table["columns"].combine_chunks())
    values, _ = list_view(table["values"].combine_chunks())
    return SparseRows(offsets, columns, values), table["label"].to_numpy()

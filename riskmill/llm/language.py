"""Language identification using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. Weights are trained with
follow-the-regularised-leader (FTRL) on a bounded sample, with 20% held out for temperature
calibration. The L1 penalty keeps most weights at zero. Prediction is a single pass with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from riskmill.llm.batches import ChunkFunction, to_utf8_text, with_computed_columns
from riskmill.llm.ftrl import Ftrl, fit_temperature, softmax
from riskmill.llm.ngrams import NGRAM_CHUNK_BYTES, CharacterNgrams, SparseRows
from riskmill.llm.sampling import SampleLimits, draw_stratified_sample, with_text_keys
from riskmill.runtime import run_concurrently, stage

UNDETERMINED = "und"
NGRAMS = CharacterNgrams(sizes=(1, 2, 3), bits=17)
SAMPLE_LIMITS = SampleLimits(texts=8000, text_bytes=32 << 20)
MAX_LANGUAGES = 256
MIN_SCORE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: n-gram ``features`` seen in training, IDF and per-language weights."""

    languages: tuple[str, ...]
    features: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_limits: SampleLimits = SAMPLE_LIMITS,
        learner: Ftrl = Ftrl(),
        label_col: str = "lang",
        text_col: str = "text",
    ) -> "LanguageModel":
        """Train on the rows that have both a text and a label; other columns are ignored.

        ``sample_limits`` caps the size of the training sample, which bounds memory usage.
        """
        labelled = docs.select(
            col(label_col).cast("string").alias("label"),
            to_utf8_text(text_col).alias("text"),
        ).filter("label IS NOT NULL AND text != ''")
        keys, frequencies = run_concurrently(
            docs.sparkSession,
            lambda: stage(with_text_keys(labelled)),
            lambda: NGRAMS.text_frequencies(labelled),
        )
        n_texts, n_languages = keys.agg(count("*"), count_distinct("label")).first()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
        sample = draw_stratified_sample(
            labelled, keys, max(n_languages, 1), sample_limits
        ).toArrow()
        features = np.flatnonzero(frequencies)
        idf = 1 + np.log((1 + n_texts) / (1 + frequencies[features]), dtype=np.float32)
        untrained = cls((), features, idf, np.zeros((len(features), 0)))
        return untrained._trained_on(sample, learner) if sample else untrained

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and its calibrated probability ``score`` for each full text.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties are broken by language sort order. Identical texts get
        identical predictions, and empty input returns an empty result.
        """

        def make_predictor() -> ChunkFunction:
            feature_index = NGRAMS.numbering(self.features)
            return lambda texts: self._predict_chunk(texts, feature_index)

        schema = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
        return with_computed_columns(
            docs, to_utf8_text(text_col), schema, make_predictor, NGRAM_CHUNK_BYTES
        )

    def _predict_chunk(self, texts: pa.Array, feature_index: np.ndarray) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        logits = self._logits(
            self._tf_idf(NGRAMS.counts(texts).renumbered(feature_index))
        )
        probabilities = softmax(logits / self.temperature)
        top_language = pa.array(self.languages).take(probabilities.argmax(axis=1))
        has_letters = pc.match_substring_regex(texts, r"\pL")
        return [
            pc.if_else(has_letters, top_language, UNDETERMINED),
            pc.if_else(has_letters, probabilities.max(axis=1), 0.0),
        ]

    def _trained_on(self, sample: pa.Table, learner: Ftrl) -> "LanguageModel":
        sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
        encoded = sample["label"].combine_chunks().dictionary_encode()
        labels = encoded.indices.to_numpy()
        languages = tuple(encoded.dictionary.to_pylist())
        feature_index = NGRAMS.numbering(self.features)
        chunks = [
            self._tf_idf(counts.renumbered(feature_index))
            for counts in NGRAMS.in_chunks(sample["text"].combine_chunks())
        ]
        is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
        shape = len(self.features), len(languages)
        weights = learner.fit(
            SparseRows.stacked(chunks), labels, np.flatnonzero(~is_holdout), shape
        )
        model = replace(self, languages=languages, weights=weights.astype(np.float32))
        logits = np.vstack([model._logits(chunk) for chunk in chunks])
        return replace(
            model, temperature=fit_temperature(logits[is_holdout], labels[is_holdout])
        )

    def _tf_idf(self, counts: SparseRows) -> SparseRows:
        """Compute L2-normalised TF-IDF vectors with log-scaled term frequencies."""
        values = (1 + np.log(counts.values)) * self.idf[counts.columns]
        norms = np.sqrt(counts.row_sums(values**2), dtype=np.float32)
        return counts._replace(values=values / counts.per_entry(norms))

    def _logits(self, rows: SparseRows) -> np.ndarray:
        return rows.row_sums(
            self.weights.take(rows.columns, axis=0) * rows.values[:, None]
        )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, unmodified.

    If the model has no languages, only texts that contain no letters are dropped.
    """
    if not model.languages:
        return docs.filter(to_utf8_text(text_col).rlike(r"\p{L}"))
    predictions = model.predict(docs.select(struct("*"), text_col).toDF("row", "text"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_identified).select("row.*")

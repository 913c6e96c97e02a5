"""Quality filtering with two fixed rules and outlier detection per language and source.

Fixed thresholds do not transfer across languages. Instead, each text is described by a few ratios,
transformed to be roughly normal, and is rejected if its Mahalanobis distance from the robust center
of its group is too large. Length is deliberately not a feature, since it does not imply low quality.

The model is fitted on deduplicated texts, so a heavily duplicated page counts only once.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from riskmill.llm.batches import (
    byte_view,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_utf8_text,
    with_computed_columns,
)
from riskmill.llm.families import compute_family_hashes
from riskmill.llm.outliers import (
    MIN_GROUP_ROWS,
    Feature,
    RobustModel,
    chi_squared_quantile,
)
from riskmill.llm.words import (
    Words,
    byte_lookup_table,
    factorize,
    factorize_pairs,
    split_words,
)

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
OUTLIER_QUANTILE = 0.9999

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Variance-stabilizing transforms: log for sizes, sqrt for rates and arcsine sqrt for proportions.
FEATURES = {
    "word_length": Feature("ln((word_chars + 1) / (n_words + 1))", 0.06),
    "symbol_rate": Feature("sqrt(n_symbols / (n_words + 1))", 0.06),
    "mark_share": Feature("asin(sqrt(n_marks / (word_chars + 1)))", 0.06),
    "duplicate_line_share": Feature("asin(sqrt(n_dup_lines / (n_lines + 1)))", 0.15),
    "repeated_word_share": Feature("asin(sqrt(n_repeat_words / (n_words + 1)))", 0.15),
}

_IS_SYMBOL = byte_lookup_table("#*$%&|<>")
_IS_MARK = byte_lookup_table(string.punctuation + string.digits)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the full-text ``STATISTICS`` columns, ``family`` and ``base_failed``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Symbols
    are ``#*$%&|<>``, and marks are all ASCII digits and punctuation. Only non-blank lines are
    counted, and a line is a duplicate if it equals an earlier one. A word is repeated if it is part
    of a trigram that occurs more than once. All counts are 0 for null or empty text. ``family`` is
    a hash shared by all exact duplicates of a text and most of its near-duplicates.

    A text fails the base rules if it has fewer than 50 words or more than half are repeated.
    """
    schema = pa.schema(dict.fromkeys([*STATISTICS, "family"], pa.int64()))
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats_df = with_computed_columns(
        docs, to_utf8_text(text_col), schema, lambda: _compute_statistics, 1 << 18
    )
    return stats_df.withColumn("base_failed", expr(failed_sql))


def fit_quality_model(
    stats_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> RobustModel:
    """Fit a per-group outlier model on all texts that pass the base rules.

    Each family of duplicates counts as one row, including towards ``min_group_rows``.
    """
    valid_df = stats_df.filter("NOT base_failed")
    return RobustModel.fit(
        valid_df, FEATURES, group_cols, min_group_rows, family="family"
    )


def with_quality_flags(
    stats_df: DataFrame, model: RobustModel, quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Add or replace ``distance`` and ``kept``.

    A text is kept if it passes the base rules and its distance is within the given ``quantile`` for
    normally distributed features. A null language or source forms its own group, and duplicates
    within a group get the same result. If there were too few distinct texts for any estimate, the
    distance is null and only the base rules apply. Empty input produces empty output.
    """
    is_inlier = col("distance") <= chi_squared_quantile(quantile, len(model.features))
    is_kept = ~col("base_failed") & coalesce(is_inlier, lit(True))
    return model.with_distances(stats_df).withColumn("kept", is_kept)


def drop_low_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, text_col: str = "text"
) -> DataFrame:
    """Return the passing rows unchanged. Texts are scanned twice to avoid shuffling them."""
    group_aliases = [f"group_{i}" for i in range(len(group_cols))]
    wrapped = docs.select(struct("*"), text_col, *group_cols).toDF(
        "row", "text", *group_aliases
    )
    model = fit_quality_model(with_statistics(wrapped.drop("row")), group_aliases)
    return (
        with_quality_flags(with_statistics(wrapped), model)
        .filter("kept")
        .select("row.*")
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, text_offsets = byte_view(texts)
    words = split_words(texts)
    mark_positions = np.flatnonzero(_IS_MARK[data])
    return [
        np.diff(words.offsets),
        np.diff(
            lengths_to_offsets(pc.utf8_length(words.values).to_numpy())[words.offsets]
        ),
        np.diff(
            np.searchsorted(
                mark_positions[_IS_SYMBOL[data[mark_positions]]], text_offsets
            )
        ),
        np.diff(np.searchsorted(mark_positions, text_offsets)),
        *_count_lines(texts),
        _count_repeated_words(words),
        compute_family_hashes(words),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = (
        pc.list_parent_indices(lines).filter(non_blank).to_numpy().astype(np.int64)
    )
    distinct_keys = np.unique(
        text_indices << 32 | factorize(lines.flatten().filter(non_blank))
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = offsets_to_parent_indices(words.offsets)
    codes = factorize(words.values)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for shift in range(3):
        ngram_ids = factorize_pairs(ngram_ids, codes[starts + shift])
        # A trigram whose prefix is unique within its text cannot repeat.
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[covered], minlength=len(words.offsets) - 1)

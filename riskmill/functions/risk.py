"""Lending policy that maps a probability of default to a class, risk band and recommendation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, try_element_at, when


class Band(NamedTuple):
    """A risk band from ``floor`` (inclusive) to the next band's floor (exclusive)."""

    order: int
    floor: float
    category: str
    recommendation: str

    @property
    def column_name(self) -> str:
        """The category as a snake_case report column name."""
        return self.category.lower().replace(" ", "_")


# Thresholds and labels defined by the lending policy.
LOW = Band(1, 0.0, "Low Risk", "AUTO-APPROVE")
MEDIUM = Band(2, 0.3, "Medium Risk", "MANUAL REVIEW")
HIGH = Band(3, 0.5, "High Risk", "HIGH RISK - CAREFUL")
VERY_HIGH = Band(4, 0.7, "Very High Risk", "AUTO-REJECT")
BANDS = (LOW, MEDIUM, HIGH, VERY_HIGH)
BAND_ORDERS = range(LOW.order, VERY_HIGH.order + 1)

DEFAULT_THRESHOLD = 0.5


def is_probability(prob: Column) -> Column:
    """Check that ``prob`` is valid for statistics: non-null and between 0 and 1."""
    return prob.between(0.0, 1.0)


def predicted_default(prob: Column) -> Column:
    """Return 1 above the threshold, 0 at or below it, and null if ``prob`` is null or NaN."""
    return (nanvl(prob, lit(None)) > DEFAULT_THRESHOLD).cast("int")


def band_order(prob: Column) -> Column:
    """Return the band number. Missing values get the riskiest band, so they are never approved."""
    band = lit(BANDS[-1].order)
    for upper_band in reversed(BANDS[1:]):
        band = when(prob < upper_band.floor, upper_band.order - 1).otherwise(band)
    return band


def risk_category(band: Column) -> Column:
    """Return the risk category for a band number, or null if ``band`` is null."""
    return try_element_at(lit([entry.category for entry in BANDS]), band)


def recommendation(band: Column) -> Column:
    """Return the lending recommendation for a band number."""
    return try_element_at(lit([entry.recommendation for entry in BANDS]), band)

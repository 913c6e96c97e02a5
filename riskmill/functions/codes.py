"""Lookups that map category aliases to canonical names."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at

from riskmill.functions.text import normalize_text
from riskmill.schema import literal


@dataclass(frozen=True)
class Lookup:
    """Standardizes ``column``. ``classes`` maps each canonical name to its known aliases.

    Aliases match exactly, or after trimming and lowercasing if ``normalize`` is set. Unmapped
    values, including null, become ``fallback``, or are left unchanged if ``keep_unknown`` is set.
    """

    column: str
    classes: Mapping[str, tuple[str, ...]]
    fallback: str | None = None
    keep_unknown: bool = False
    normalize: bool = False

    def known_class(self) -> Column:
        """Return the canonical name, or null for an unmapped value."""
        entries = ", ".join(
            f"{literal(alias)}, {literal(canonical)}"
            for canonical, aliases in self.classes.items()
            for alias in aliases
        )
        value = normalize_text(self.column) if self.normalize else col(self.column)
        return try_element_at(expr(f"map({entries})"), value)

    def standardized(self) -> Column:
        """Return the canonical name, or the configured default for an unmapped value."""
        default = col(self.column) if self.keep_unknown else lit(self.fallback)
        return coalesce(self.known_class(), default)


UNKNOWN = "Unknown"

# Employment aliases for the customer master. Unlike the analyst lookup, omits "Part-time" and "PT".
EMPLOYMENT = Lookup(
    "employment_type",
    {
        "Full-time": ("Full-time", "FULL_TIME", "FT", "Fulltime", "Full Time"),
        "Part-time": ("Part Time", "PART_TIME"),
        "Self-employed": (
            "Self Employed",
            "Self Emp",
            "SELF_EMPLOYED",
            "Self-employed",
        ),
        "Contract": ("Contractor", "Contract", "CONTRACT"),
    },
    fallback=UNKNOWN,
)

# Employment aliases used by the analysts.
ANALYST_EMPLOYMENT = Lookup(
    "employment_type",
    {
        "Full-time": ("Full-time", "FULL_TIME", "Full Time", "Fulltime", "FT"),
        "Part-time": ("Part-time", "PART_TIME", "Part Time", "PT"),
        "Self Employed": (
            "Self Employed",
            "Self Emp",
            "Self-employed",
            "SELF_EMPLOYED",
        ),
        "Contract": ("Contractor", "Contract", "CONTRACT"),
    },
    keep_unknown=True,
)

# Aliases for the three loan products.
LOAN_TYPE = Lookup(
    "loan_type",
    {
        "Personal": ("personal", "personal loan"),
        "Mortgage": ("mortgage", "home loan"),
        "Credit Card": ("credit card", "cc"),
    },
    fallback=UNKNOWN,
    normalize=True,
)
ANALYST_LOAN_TYPE = replace(LOAN_TYPE, fallback=None)

# Account status codes from the application system.
ACCOUNT_STATUS = Lookup(
    "account_status_code",
    {
        "Active1": ("ACT-1",),
        "Active2": ("ACT-2",),
        "Active3": ("ACT-3",),
        "Active": ("ACTIVE",),
        "A01": ("A01", "a01"),
    },
)

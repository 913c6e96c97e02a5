"""Rules for parsing formatted currency strings into numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.text import (
    transform_values_sql,
    number_sql,
    reading_sql,
    text_sql,
)
from riskmill.schema import literal


@dataclass(frozen=True)
class MoneyRule:
    """Removes the ``ignored`` characters and parses the result as a decimal number."""

    name: str
    ignored: str
    null_is_zero: bool = False

    def readings_sql(self, col_names: Sequence[str]) -> str:
        """Build SQL for an array of parsed amounts: null if missing, infinite if unparseable."""
        return transform_values_sql(
            [self.bare_sql(name) for name in col_names], reading_sql
        )

    def amount(self, col_name: str) -> Column:
        """Parse the amount in ``col_name``, returning null if it is missing or unparseable."""
        return F.expr(number_sql(reading_sql(self.bare_sql(col_name))))

    def bare_sql(self, col_name: str) -> str:
        """Build SQL that removes the ignored characters from ``col_name``."""
        expr = (
            f"coalesce({text_sql(col_name)}, '0')"
            if self.null_is_zero
            else text_sql(col_name)
        )
        for character in self.ignored:
            expr = f"replace({expr}, {literal(character)})"
        return expr


# Self-reported income, which is often quoted. Unparseable values are treated as missing.
LENIENT = MoneyRule("lenient", ignored='$,"')
# Amounts from the lender's own systems. Rows with unparseable values are quarantined.
STRICT = MoneyRule("strict", ignored="$,")
# Amounts from the loan table in the analysts' database.
ZERO_FILL = MoneyRule("zero_fill", ignored="$", null_is_zero=True)

MONEY_RULES = (LENIENT, STRICT, ZERO_FILL)

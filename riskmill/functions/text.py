"""Trimming and number parsing.

The ``*_sql`` helpers compose SQL strings so that Spark receives a whole expression in one call.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskmill.schema import quoted

# All characters with the Unicode White_Space property. By default, Spark trims only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Stricter than a cast, which also accepts "12d", "0x1p3" and "Infinity".
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PADDING = r"\p{IsWhite_Space}*+"
_MAX_INLINE_VALUES = 2


def trimmed_sql(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def is_blank_sql(text: str) -> str:
    """Check whether ``text`` is empty or all whitespace. Unlike a trim, this can short-circuit."""
    return _matches_sql(text, "")


def transform_values_sql(values: Sequence[str], func: Callable[[str], str]) -> str:
    """Build an array by applying ``func`` to each of ``values``.

    Inlining the expression for many columns generates a method too large for the JVM to optimize,
    which runs several times slower than a loop.
    """
    if len(values) <= _MAX_INLINE_VALUES:
        return f"array({', '.join(map(func, values))})"
    return f"transform(array({', '.join(values)}), item -> {func('item')})"


def text_sql(col_name: str) -> str:
    """Cast column ``col_name`` to string."""
    return f"string({quoted(col_name)})"


def cast_matching_sql(text: str, pattern: str, data_type: str) -> str:
    """Cast trimmed ``text`` to ``data_type`` if it fully matches ``pattern``, else return null."""
    # Casts already handle ASCII padding, so the slow Unicode trim is rarely evaluated.
    casts = (
        f"try_cast({text} AS {data_type}), try_cast({trimmed_sql(text)} AS {data_type})"
    )
    return f"IF({_matches_sql(text, pattern)}, coalesce({casts}), NULL)"


def reading_sql(text: str) -> str:
    """Parse ``text`` as a decimal number.

    The result is null if the text is null or "nan" (case-insensitive). Infinity is the sentinel
    for text that is unparseable or overflows.
    """
    number = cast_matching_sql(text, DECIMAL_NUMBER, "double")
    return f"coalesce({number}, IF(NOT {_matches_sql(text, '(?i)nan')}, double('inf'), NULL))"


def figure_reading_sql(text: str) -> str:
    """Parse like ``reading_sql``, but treat only null and the exact string "NaN" as missing."""
    number = cast_matching_sql(text, DECIMAL_NUMBER, "double")
    return f"coalesce({number}, IF({text} != 'NaN', double('inf'), NULL))"


def is_unreadable_sql(parsed_value: str) -> str:
    """Check whether a parsed value is the infinity sentinel for unparseable text."""
    return f"(abs({parsed_value}) <=> double('inf'))"


def number_sql(parsed_value: str) -> str:
    """Return the parsed number, or null if the source text was missing or unparseable."""
    return f"nullif(nullif({parsed_value}, double('inf')), double('-inf'))"


def normalize_text(col_name: str) -> Column:
    """Return column ``col_name`` as a trimmed, lowercase string."""
    return expr(f"lower({trimmed_sql(text_sql(col_name))})")


def _matches_sql(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A{_PADDING}(?:{pattern}){_PADDING}\z')"

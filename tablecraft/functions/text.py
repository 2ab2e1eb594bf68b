"""Text column functions, all JVM-side so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_case(col: Column | str) -> Column:
    """Full Unicode lower case."""
    return F.lower(_c(col))


def title_case(col: Column | str) -> Column:
    """First letter of every word upper case, the rest lower case.

    A word starts after any character that is not a letter, so
    ``o'neil-smith`` becomes ``O'Neil-Smith`` (``initcap`` would only start
    words after spaces). The text is lower-cased, then every letter that
    follows a non-letter (or the start) is upper-cased, by splitting the
    text into runs of letters and non-letters.
    """
    lowered = F.lower(_c(col))
    pieces = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(capitalised, "")
    )


def remove_chars(col: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_c(col), chars, "")


def first_initial(col: Column | str) -> Column:
    """First character of the text; empty text gives empty text."""
    return F.substring(_c(col), 1, 1)


def parse_currency(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """``'$1,234.50'`` to ``Decimal(precision, scale)``.

    Every ``$`` and ``,`` is removed; text that then does not read as a
    number (empty, malformed, too large) gives null instead of failing.
    """
    stripped = F.regexp_replace(_c(col), r"[$,]", "")
    return stripped.try_cast(f"decimal({precision},{scale})")


def format_currency(col: Column | str, places: int = 2) -> Column:
    """A number to ``'$1,234.50'`` text."""
    return F.concat(F.lit("$"), F.format_number(_c(col), places))


def whole_number(col: Column | str) -> Column:
    """Read text as a whole number the way a number parser would.

    Surrounding spaces and leading zeros are accepted; anything that is not
    plain digits (with an optional sign) gives null instead of failing.
    """
    trimmed = F.trim(_c(col))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))

"""Made-up values for shareable tables, each one a column worked out from a row's number.

A value depends on the number, the purpose it is drawn for and the seed only,
so a table comes out the same on any cluster layout. Texts are read off one
digest per value, two hexadecimal digits or fewer to a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.keyed import keyed_uniform

# The fifty US states, alphabetically.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware",
    "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi",
    "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey", "New Mexico",
    "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania",
    "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]

# One syllable for each hexadecimal digit.
SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "zu", "da", "fe", "gi", "ho", "ju", "ba"]
WORD_SYLLABLES = 3


def _seeded(number: str, purpose: str) -> Column:
    return F.concat(F.lit(f"{purpose}:"), F.col(number).cast("string"))


def share(number: str, purpose: str, seed: int) -> Column:
    """A uniform value in [0, 1)."""
    return keyed_uniform(_seeded(number, purpose), seed)


def whole_between(draw: Column, low: int, high: int) -> Column:
    """Turns a uniform draw into a whole number from ``low`` to ``high``, both included."""
    return F.floor(draw * F.lit(high - low + 1)) + F.lit(low)


def one_of(draw: Column, options: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, options)), whole_between(draw, 0, len(options) - 1).cast("int"))


def pronounceable(number: str, purpose: str, seed: int, words: int) -> Column:
    """An array of up to 21 pronounceable lower-case words."""
    if not 0 < words * WORD_SYLLABLES <= 64:
        raise ValueError("a digest holds 1 to 21 words")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), _seeded(number, purpose)), 256)
    syllables = F.array(*map(F.lit, SYLLABLES))
    heard = [F.get(syllables, F.conv(F.substring(digest, at + 1, 1), 16, 10).cast("int")) for at in range(words * WORD_SYLLABLES)]
    return F.array(*(F.concat(*heard[at : at + WORD_SYLLABLES]) for at in range(0, len(heard), WORD_SYLLABLES)))


def badge_code(number: str, purpose: str, seed: int, shortest: int, longest: int) -> Column:
    """Letters and digits, from ``shortest`` to ``longest`` (at most 32) of them."""
    if not 0 < shortest <= longest <= 32:
        raise ValueError("codes have 1 to 32 characters")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), _seeded(number, purpose)), 512)
    characters = F.translate(F.base64(F.unhex(digest)), "+/=\r\n", "")
    return F.substring(characters, F.lit(1), whole_between(share(number, f"{purpose} length", seed), shortest, longest).cast("int"))


def delivered_again(rows: DataFrame, number: str, seed: int, repeated: float) -> DataFrame:
    """``rows`` with about a share ``repeated`` of them present twice, in one pass over the input."""
    copies = F.when(share(number, "delivered again", seed) < F.lit(repeated), F.lit(2)).otherwise(F.lit(1))
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies))).drop("__copy")

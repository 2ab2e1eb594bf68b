"""Positions of regular-expression matches, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters before a match that come with it.
CONTEXT = 30


def bound(column: Column, use: Callable[[Column], Column]) -> Column:
    """``use(column)`` with the column worked out once: an array of one item gives it a name."""
    return F.get(F.transform(F.array(column), use), F.lit(0))


def scan(items: Column, start: Column, state_type: str, value_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The values that ``step(state, item)``, which returns the next state and a value, gives for the items of an array in order.

    Each step of an aggregate copies all that it has collected. So items are
    taken in stretches of about the square root of their number: values are
    appended to their stretch, and stretches to the result, which keeps texts
    with very many matches cheap. Small values, such as numbers, cost least.
    """

    def typed(column: Column, kind: str) -> Column:
        # Exactly this type, nullable throughout, as the steps of an aggregate must agree.
        return F.when(F.lit(True), column.cast(kind))

    def one(acc: Column, item: Column) -> Column:
        state, value = step(acc["state"], item)
        return F.struct(typed(state, state_type).alias("state"), F.concat(acc["values"], F.array(typed(value, value_type))).alias("values"))

    def stretch(acc: Column, part: Column) -> Column:
        begin = F.struct(acc["state"].alias("state"), typed(F.array(), f"array<{value_type}>").alias("values"))
        return bound(F.aggregate(part, begin, one), lambda end: F.struct(end["state"].alias("state"), F.concat(acc["lists"], F.array(end["values"])).alias("lists")))

    def whole(all_items: Column) -> Column:
        width = F.greatest(F.lit(32), F.ceil(F.sqrt(F.size(all_items))).cast("int"))
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_items) / width).cast("int")), lambda at: F.slice(all_items, at * width + 1, width))
        begin = F.struct(typed(start, state_type).alias("state"), typed(F.array(), f"array<array<{value_type}>>").alias("lists"))
        return F.aggregate(parts, begin, stretch, lambda end: F.flatten(end["lists"]))

    return bound(items, whole)


def all_matches(text: Column, pattern: Column | str, size: Callable[[Column], Column] = F.length, context: bool = False) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``: array of (start, end, value), end exclusive.

    Positions are in code points, or in whatever ``size`` counts. With
    ``context``, two more fields tell the surroundings: ``before`` holds up to 30 characters before the match, at most back to the end of the
    last match but one, and ``after`` the character that follows.

    Each search takes the skipped text and the match together, starting where
    the last one ended, so sizes add up to positions and a text without a
    match is read once. ``pattern`` may have no capturing groups.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    search = F.concat(F.lit(r"\G(?s)(.*?)("), pattern, F.lit(")(?=(.?))" if context else ")"))
    names = {"gap": 1, "value": 2} | ({"after": 3} if context else {})
    found = F.arrays_zip(*(F.regexp_extract_all(text, search, F.lit(group)).alias(name) for name, group in names.items()))

    def positions(pieces: Column) -> Column:
        starts = scan(pieces, F.lit(0), "int", "int", lambda at, piece: (at + size(piece["gap"]) + size(piece["value"]), at + size(piece["gap"])))

        def span(start: Column, index: Column) -> Column:
            piece, last = F.get(pieces, index), F.get(pieces, index - 1)
            place = [start.alias("start"), (start + size(piece["value"])).alias("end"), piece["value"].alias("value")]
            if not context:
                return F.struct(*place)
            before = F.substring(F.concat_ws("", last["gap"], last["value"], piece["gap"]), -CONTEXT, CONTEXT)
            return F.struct(*place, before.alias("before"), piece["after"].alias("after"))

        return F.transform(starts, span)

    return bound(found, positions)

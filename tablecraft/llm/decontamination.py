"""Finding benchmark items in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Windows of five template words are matched by hash, and so are
windows of plain lower-case words in which only numbers are placeholders, as
names can't be told in texts of other letter case. Along one alignment of a text with an item, each value of the item must always meet the
same value of the text; alignments where it doesn't are dropped. A window that
holds nothing but placeholders would fit anywhere, so it must match value by
value. Everything is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.sieve import sieve
from tablecraft.workspace import table_path

WINDOW = 5
COVERED = 0.8
#: So many words of an item in a row are a leak, whatever share of the item they are; half a question of 30 words is none.
RUN = 16
#: Marks put before names and units; like digits, they sort before letters.
NAME, UNIT = "\x02", "\x03"
UNITS = "kg|mg|lbs?|oz|km|cm|mm|miles?|mph|kmh|meters?|metres?|feet|foot|inch(?:es)?|liters?|litres?|gallons?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?"


def _template_words(text: Column) -> Column:
    """Lower-case words; capitalised words and units after numbers carry their mark, a number is one word."""
    clean = F.translate(text, NAME + UNIT, "  ")
    whole = F.regexp_replace(clean, r",(?<=[0-9],)(?=[0-9]{3}(?![0-9]))", "")
    whole = F.regexp_replace(whole, r"\.(?<=[0-9]\.)(?=[0-9])", "·")
    named = F.regexp_replace(whole, r"(\p{Lu})(?<![\p{L}0-9]\p{Lu})(?=\p{Ll})", f"{NAME}$1")
    united = F.regexp_replace(named, rf"([0-9]) ?((?i:{UNITS}))(?![\p{{L}}0-9])", f"$1 {UNIT}$2")
    return F.split(F.trim(F.regexp_replace(F.lower(united), r"[\x00\x01\x04-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " ")


def _is_slot(word: Column) -> Column:
    return word < ":"


def _unmarked(word: Column) -> Column:
    return F.when(word < "0", F.substring(word, 2, 1 << 30)).otherwise(word)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _windows(text: Column, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Array of (hash, values, at, slice) over the template's windows whose hash is ``wanted``.

    ``slice`` keeps the words; ``values`` is their hash where all are placeholders, else 0.
    """

    def typed(word: Column) -> Column:
        return F.when(_is_slot(word), F.when(word < "0", F.substring(word, 1, 1)).otherwise("0")).otherwise(word)

    def plain(word: Column) -> Column:
        return F.when(_is_slot(word), F.when(word < "0", _unmarked(word)).otherwise("0")).otherwise(word)

    def hashed(types: Column) -> Column:
        starts = F.when(F.size(types) >= WINDOW, F.sequence(F.lit(0), F.size(types) - WINDOW))
        hashes = F.transform(starts, lambda at: F.struct(F.xxhash64(*(F.get(types, at + i) for i in range(WINDOW))).alias("hash"), (at + 1).alias("at")))
        return hashes if wanted is None else F.filter(hashes, lambda w: wanted(w["hash"]))

    def is_number(word: Column) -> Column:
        return _is_slot(word) & (word >= "0")

    def with_values(words: Column) -> Column:
        def found(template: Callable[[Column], Column], is_placeholder: Callable[[Column], Column]) -> Column:
            def whole(w: Column) -> Column:
                def described(own: Column) -> Column:
                    values = F.when(F.forall(own, is_placeholder), F.xxhash64(F.transform(own, _unmarked))).otherwise(F.lit(0))
                    return F.struct(w["hash"].alias("hash"), values.alias("values"), w["at"].alias("at"), own.alias("slice"))

                return _let(F.slice(words, w["at"], WINDOW), described)

            return F.transform(_let(F.transform(words, lambda word: F.xxhash64(template(word))), hashed), whole)

        return F.concat(found(typed, _is_slot), found(plain, is_number))

    return _let(_template_words(text), with_values)


def _longest_enough(places: Column) -> Column:
    """Whether windows at ``places`` cover ``RUN`` words in a row."""
    more = RUN - WINDOW
    return _let(F.array_sort(places), lambda p: F.exists(F.transform(p, lambda at, i: F.get(p, i + more) == at + more), lambda full: F.coalesce(full, F.lit(False))))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", covered: float = COVERED) -> DataFrame:
    """Pairs of ``key`` and ``item_id`` where the text holds at least ``covered`` of the item's windows, or ``RUN`` of its words in a row.

    ``coverage`` is the share of windows and ``changed`` tells whether numbers, names or
    units differ. Null and empty texts, and texts and items under five words,
    match nothing; repeated rows give one pair; other columns are left out.
    """
    of_items = items.select("item_id", _windows(F.col("text")).alias("windows"))
    each = of_items.select("item_id", F.size(F.array_distinct("windows.at")).alias("n_windows"), F.explode_outer("windows").alias("w")).where(F.col("w").isNotNull())
    known = each.select("item_id", "n_windows", F.col("w.hash").alias("hash"), F.col("w.values").alias("values"), F.col("w.at").alias("item_at"), F.col("w.slice").alias("item_slice")).distinct()
    may_match = sieve(known.select("hash"))
    doc = F.struct(F.col(key).alias("id"), F.xxhash64("text").alias("text")).alias("doc")
    # The outer form: a plain explode adds a filter that would work out all windows a second time.
    hits = docs.select(doc, F.explode_outer(_windows(F.col("text"), may_match)).alias("w")).where(F.col("w").isNotNull()).select("doc", "w.*")

    slots = F.filter(F.arrays_zip(F.col("item_slice").alias("item"), F.col("slice").alias("text")), lambda p: _is_slot(p["item"]))
    pairs = F.transform(slots, lambda p: F.struct(_unmarked(p["item"]).alias("item"), _unmarked(p["text"]).alias("text")))
    matched = hits.join(known, ["hash", "values"]).withColumn("values", pairs)
    aligned = matched.groupBy("doc", "item_id", "n_windows", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    consistent = F.size(F.array_distinct(F.transform("values", lambda v: v["item"]))) == F.size("values")
    differs = F.exists("values", lambda v: v["item"] != v["text"])
    # Where most words are values that were changed, as in a table of numbers, a run tells nothing.
    telling = 2 * F.size(F.filter("values", lambda v: v["item"] != v["text"])) <= RUN
    per_text = aligned.where(consistent).groupBy("doc", "item_id", "n_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.bool_or(differs).alias("changed"), F.bool_or(telling & _longest_enough(F.col("places"))).alias("run")
    )
    per_text = per_text.withColumn("coverage", F.col("places") / F.col("n_windows")).where((F.col("coverage") >= covered) | F.col("run"))
    return per_text.groupBy(F.col("doc.id").alias(key), "item_id").agg(F.max("coverage").alias("coverage"), F.min("changed").alias("changed"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))

r"""Audits how the sources of each language differ in the terms they use.

Inside a task, pointers to the starts of all terms are built over the Arrow
text buffer and sorted like strings, eight bytes at a time, within the slice
of each language and source. Runs of equal terms then give occurrences and
document frequency at once, so only distinct terms leave a task. From their
totals, relative frequencies are scaled to whole numbers, and all comparisons
are exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.words import text_slices
from tablecraft.workspace import run_folder, table_path

#: Bytes of terms: letters, with A-Z lower-cased, and everything that is not ASCII; other bytes become 0.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
#: Bytes compared at a time, and from where on the rest of a term is compared whole.
STEP, DEEP = 8, 64
#: For 0 to 8 bytes left of a term, the bits of a big-endian number that belong to it.
LEFT = np.array([0, *((1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9))], np.uint64)
#: Frequencies are counted in parts of this whole.
WHOLE = 1_000_000_000
#: Rows of terms, and entries of the table of source pairs, that one task holds, about.
PART_ROWS, PART_PAIRS = 200_000, 4_000_000


def sort_pointers(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers sorted by slice, then term, and where runs of equal terms begin in that order; ties keep their order.

    ``letters`` needs eight more bytes than its last term. Only runs that may
    still fall apart are looked at again, eight bytes further on.
    """
    eights = np.ndarray(len(letters) - STEP + 1, "<u8", letters, strides=(1,))
    order = np.argsort(slices, kind="stable")
    opens = np.diff(slices[order], prepend=-1) != 0
    at, depth = np.arange(len(order)), 0
    while len(at):
        pointers = order[at]
        if depth < DEEP:
            left = np.clip(sizes[pointers] - depth, 0, STEP)
            keys = eights[np.where(left > 0, starts[pointers] + depth, 0)].byteswap() & LEFT[left]
        else:
            rests = [letters[start:end].tobytes() for start, end in zip((starts + depth)[pointers].tolist(), (starts + sizes)[pointers].tolist(), strict=True)]
            keys = pd.factorize(np.array(rests, object))[0]
        sorting = np.lexsort((keys, np.cumsum(opens[at])))
        order[at], keys = pointers[sorting], keys[sorting]
        opens[at[1:]] |= keys[1:] != keys[:-1]
        if depth >= DEEP:
            break
        depth += STEP
        firsts = np.flatnonzero(opens[at])
        members = np.diff(firsts, append=len(at))
        open_still = (members > 1) & (np.maximum.reduceat(sizes[order[at]], firsts) > depth)
        at = at[np.repeat(open_still, members)]
    return order, np.flatnonzero(opens)


def term_counts(texts: pa.Array, slices: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Slice, term, occurrences and number of texts of every distinct term of each slice of a large string array."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letters = np.concatenate([LETTERS[raw], np.zeros(STEP, np.uint8)])
    # Where a byte of a term follows none, or the other way round; texts also part terms without any byte between them.
    inside = letters[: len(raw)] > 0
    edge_of_text = np.zeros(len(raw) + 1, bool)
    edge_of_text[offsets] = True
    starts = np.flatnonzero(inside & (edge_of_text[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge_of_text[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    if not len(starts):
        return np.empty(0, np.int64), pa.array([], pa.large_string()), np.empty(0, np.int64), np.empty(0, np.int64)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    order, firsts = sort_pointers(letters, starts, ends - starts, slices[owner])
    sorted_owner = owner[order]
    new_text = np.diff(sorted_owner, prepend=-1) != 0
    new_text[firsts] = True
    # Terms and the gaps between them, in turn, over the same bytes: taking every other one copies the terms only.
    bounds = np.stack([starts, ends], axis=1).reshape(-1).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return slices[sorted_owner[firsts]], pieces.take(pa.array(2 * order[firsts])), np.diff(firsts, append=len(order)), np.add.reduceat(new_text.astype(np.int64), firsts)


def counted_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``n_docs`` of every (lang, source, term)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            langs, sources = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            n_sources = len(sources.dictionary)
            slices = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
            found, terms, n, n_docs = term_counts(part.column("text"), slices)
            columns = [langs.dictionary.take(pa.array(found // n_sources)), sources.dictionary.take(pa.array(found % n_sources)), terms.cast(pa.string()), pa.array(n), pa.array(n_docs)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])

    counted = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _frequency(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed relative frequency in parts of ``WHOLE``, at least 1; a decimal product, as 64 bits may be too few."""
    whole = F.lit(WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", whole * (n + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between sources summed over some terms: from the sources marked ``own`` to all others."""
    names, absent = sources.column("source"), sources.column("absent").to_numpy()
    own = np.flatnonzero(sources.column("own").to_numpy())
    rows, _ = pd.factorize(terms.column("term").to_numpy())
    columns = pd.Index(names.to_numpy()).get_indexer(terms.column("source").to_numpy())
    order = np.argsort(rows, kind="stable")
    rows, columns, values = rows[order], columns[order], terms.column("p").to_numpy()[order]
    sums = np.zeros((len(own), len(absent)), np.int64)
    block = max(1, PART_ROWS // len(absent))
    for low in range(0, int(rows[-1]) + 1 if len(rows) else 0, block):
        start, end = np.searchsorted(rows, [low, low + block])
        p = np.tile(absent, (min(block, int(rows[-1]) + 1 - low), 1))
        p[rows[start:end] - low, columns[start:end]] = values[start:end]
        for at, source in enumerate(own):
            apart = p[:, source, None] - p
            sums[at] += (apart * apart // p).sum(axis=0)
    left, right = np.repeat(own, len(absent)), np.tile(np.arange(len(absent)), len(own))
    other = left != right
    lang = sources.column("lang").take(pa.array(left[other]))
    return pa.table([lang, names.take(pa.array(left[other])), names.take(pa.array(right[other])), pa.array(sums.reshape(-1)[other])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How far the sources of a language lie apart, and the terms that set each source apart from its language.

    Rows are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` ranks all other sources by the chi-squared distance of their
    term frequencies; part ``term`` ranks up to ``top`` terms that the source
    uses more often than its language does. Terms in fewer than ``least_docs``
    documents of a language are left out. Nulls in text, lang and source count
    as empty text; sources without terms are compared like all others;
    repeated rows count as often as they occur; an empty table gives an empty
    result.

    No task holds more than a block of terms with a block of the source pairs,
    and the result itself has a row for each such pair.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "divergence")
    known = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    counted_terms(known).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= least_docs)
    counts.drop("n_docs").join(of_lang.drop("n_docs"), ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    groups = known.select("lang", "source").distinct()
    per_source = groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    vocabulary = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(vocabulary, "lang", "left").fillna(0)
    per_source.join(sizes, "lang").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    located = kept.join(sources, ["lang", "source"]).withColumn("p", _frequency(F.col("n"), F.col("total"), F.col("terms")))

    q = _frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    distinctive = located.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    parts = F.lit(kept.count() // PART_ROWS + 1)
    blocks = F.ceil(F.col("sources") * F.col("sources") / PART_PAIRS)
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")
    absent = F.when(F.col("terms") > 0, _frequency(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(F.lit(1)).cast("long")
    ends = sources.select("lang", "source", absent.alias("absent"), blocks.alias("blocks"), every_block)
    ends = ends.select("lang", "source", "absent", "block", (F.pmod(F.xxhash64("source"), "blocks") == F.col("block")).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    terms = located.select("lang", "source", "term", "p", every_block, F.pmod(F.xxhash64("term"), parts).cast("int").alias("part"))
    grouped = [df.groupBy("lang", "block", "part") for df in (terms, ends)]
    partial = grouped[0].cogroup(grouped[1]).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).union(ranked(distinctive).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between all sources of each language of the documents, and the 200 most distinctive terms of each."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))


#: The same figures as ``document_source_divergence``, from the documents table.
SOURCE_DIVERGENCE_SQL = r"""
WITH known AS (SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
terms AS (
  SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM known),
vocabulary AS (SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT id) >= 3),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS total FROM vocabulary GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM known),
counts AS (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL),
filled AS (
  SELECT g.lang, g.source, v.term, coalesce(c.n, 0) AS n, v.n AS lang_n, sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
  FROM groups g JOIN vocabulary v USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = v.term),
shares AS (
  SELECT f.lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 1)) // (f.total + v)::HUGEINT AS p,
    1 + (1000000000::HUGEINT * (lang_n + 1)) // (s.total + v)::HUGEINT AS q
  FROM filled f JOIN sizes s ON s.lang = f.lang),
distances AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank FROM found QUALIFY part = 'pair' OR rank <= 200
"""

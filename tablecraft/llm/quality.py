"""Quality rules run as a short-circuit cascade.

Each rule rejects texts by one measure. Its cost and its rejection rate are
estimated on a keyed sample, the rules are ordered by rejections per unit of
cost, and each later rule looks only at the texts that all earlier ones let
through. The verdict does not depend on the order, only the work does.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.words import Words, coded, mix, split_words, text_slices, window_hashes
from tablecraft.workspace import table_path

SYMBOLS = "[#*$%&|<>]"


class Measures:
    """Per-text measures of one batch, each computed when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._kept: dict[str, np.ndarray | Words] = {}

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._kept:
            self._kept[name] = getattr(self, f"_{name}")()
        return self._kept[name]

    def copy(self) -> Measures:
        """The same measures, to which others can be added apart."""
        same = Measures(self.texts)
        same._kept = dict(self._kept)
        return same

    def take(self, rows: np.ndarray) -> Measures:
        """The same measures for some of the texts, reusing what is already known."""
        part = Measures(self.texts.take(pa.array(rows)))
        part._kept = {k: v[rows] for k, v in self._kept.items() if isinstance(v, np.ndarray)}
        return part

    def _sums(self, per_word: pa.Array) -> np.ndarray:
        values = per_word.to_numpy(zero_copy_only=False).astype(np.int64)[self.words.codes]
        before = np.concatenate([[0], np.cumsum(values)])
        ends = self.words.ends
        return before[ends] - before[np.concatenate([[0], ends[:-1]])]

    def _words(self) -> Words:
        return split_words(self.texts)

    def _n_words(self) -> np.ndarray:
        return self.words.counts

    def _word_chars(self) -> np.ndarray:
        return self._sums(pc.utf8_length(self.words.vocabulary))

    def _n_symbols(self) -> np.ndarray:
        return self._sums(pc.count_substring_regex(self.words.vocabulary, pattern=SYMBOLS))

    def _n_upper(self) -> np.ndarray:
        return self._sums(pc.count_substring_regex(self.words.vocabulary, pattern=r"\p{Lu}"))

    def _n_letters(self) -> np.ndarray:
        return self._sums(pc.count_substring_regex(self.words.vocabulary, pattern=r"\p{L}"))

    def _n_lines(self) -> np.ndarray:
        lines, worded = self._worded_lines()
        return np.bincount(lines.owner[worded], minlength=len(self.texts))

    def _worded_lines(self) -> tuple[Words, np.ndarray]:
        lines = coded(pc.split_pattern(self.texts, "\n"))
        has_word = pc.match_substring_regex(lines.vocabulary, pattern=r"[^\x20\x09-\x0D]")
        return lines, has_word.to_numpy(zero_copy_only=False).astype(bool)[lines.codes]

    def _n_dup_lines(self) -> np.ndarray:
        lines, worded = self._worded_lines()
        owner = lines.owner[worded]
        first = np.unique(owner * (len(lines.vocabulary) + 1) + lines.codes[worded]) // (len(lines.vocabulary) + 1)
        n = len(self.texts)
        return np.bincount(owner, minlength=n) - np.bincount(first, minlength=n)

    def _n_twins(self) -> np.ndarray:
        """Words equal to the word just before them."""
        codes, owner = self.words.codes, self.words.owner
        same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
        return np.bincount(owner[1:][same], minlength=len(self.texts))

    def _n_repeat_words(self) -> np.ndarray:
        """Words inside five-word windows that occur at least twice in their text."""
        words, width = self.words, 5
        hashes, starts = window_hashes(words.codes, words.ends, width)
        owner = words.owner
        keys = mix(hashes ^ mix(owner[starts]))
        order = np.argsort(keys)
        ranked = keys[order]
        twin = np.zeros(len(ranked), bool)
        if len(ranked) > 1:
            equal = ranked[1:] == ranked[:-1]
            twin[1:] |= equal
            twin[:-1] |= equal
        edges = np.zeros(len(words.codes) + 1, np.int64)
        repeated = starts[order[twin]]
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + width, -1)
        covered = np.cumsum(edges)[:-1] > 0
        return np.bincount(owner[covered], minlength=len(self.texts))


@dataclass(frozen=True)
class Rule:
    """A named test that returns True for the texts to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


RULES = (
    Rule("too_short", lambda m: m.n_words < 10),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("shouting", lambda m: 2 * m.n_upper > m.n_letters),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 30 * m.n_lines),
    Rule("stutter", lambda m: 5 * m.n_twins > m.n_words),
    Rule("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 25 * m.n_words)),
)
BASE_RULES = ("too_short", "repeated_windows")


def cascade_order(docs: DataFrame, key: str = "doc_id", sample_rows: int = 2000, rules: Sequence[Rule] = RULES, reported: Sequence[str] = ()) -> list[Rule]:
    """Order rules by rejections per second, estimated on about ``sample_rows`` texts chosen by a hash of ``key``.

    Measures that are ``reported`` anyway cost a rule nothing. Only one row per rule and task returns to the driver. An empty table keeps the given order.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 62)) < int(share * (1 << 62))).select("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            known = Measures(part.column("text"))
            for name in ("words", *reported):
                getattr(known, name)
            for at, rule in enumerate(rules):
                fresh = known.copy()
                began = time.perf_counter()
                rejected = int(rule.rejects(fresh).sum())
                yield pa.RecordBatch.from_pydict({"rule": [at], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    found = sample.mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected"), F.sum("seconds"))
    gain = {at: rejected / max(seconds, 1e-9) for at, rejected, seconds in found.collect()}
    return [rules[at] for at in sorted(range(len(rules)), key=lambda at: -gain.get(at, 0.0))]


def verdicts(measures: Measures, rules: Sequence[Rule]) -> np.ndarray:
    """True for texts that pass every rule; each rule sees only the survivors of those before it."""
    alive = np.arange(len(measures.texts))
    seen = measures
    for rule in rules:
        if not len(alive):
            break
        passed = ~rule.rejects(seen)
        if not passed.all():
            alive = alive[passed]
            seen = seen.take(np.flatnonzero(passed))
    kept = np.zeros(len(measures.texts), bool)
    kept[alive] = True
    return kept


def quality_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, reported: Sequence[str] = (), key: str = "doc_id") -> DataFrame:
    """``key``, the ``reported`` measures (see ``Measures``) and ``kept``: whether a text passes all rules.

    Null and empty texts have no words. Repeated rows each get a row; other columns are left out.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            measures = Measures(part.column("text"))
            columns = [part.column(key), *(pa.array(getattr(measures, name), pa.int64()) for name in reported)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(verdicts(measures, rules))], [key, *reported, "kept"])

    schema = ", ".join([f"`{key}` {key_type}", *(f"{name} long" for name in reported), "kept boolean"])
    return docs.select(key, "text").mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality cascade."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_cascade(docs, cascade_order(docs, reported=measures), measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")

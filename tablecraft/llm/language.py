"""Language identification of whole texts, with mixed-language texts split into spans.

Each distinct word is scored once per language from its character trigrams.
The script of its letters narrows the languages that may claim it. A Viterbi
pass over the words, with a penalty for switching language, then labels runs
of words, and the language of most labelled words is the text's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.words import Words, mix, split_words, text_slices
from tablecraft.workspace import table_path

UNDETERMINED = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: First code point and name of scripts; a range runs to the next entry.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0E00, "thai"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1E00, "latin"), (0x1F00, "greek"), (0x3040, "kana"),
    (0x3400, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
SCRIPT_NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))


def word_scripts(vocabulary: pa.Array) -> np.ndarray:
    """Index into ``SCRIPT_NAMES`` of each word's first letter; -1 for words without letters."""
    first = pc.struct_field(pc.extract_regex(vocabulary, pattern=r"(?P<letter>\p{L})"), "letter").dictionary_encode()
    names = [name for _, name in SCRIPTS]
    points = np.array([ord(letter) for letter in first.dictionary.to_pylist()] or [0])
    ranges = np.searchsorted([start for start, _ in SCRIPTS], points, side="right") - 1
    scripts = np.array([SCRIPT_NAMES.index(names[r]) for r in ranges])
    return np.where(pc.is_valid(first.indices), scripts[pc.fill_null(first.indices, 0)], -1)


def trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams of the lower-cased words, edges included, and each word's first position."""
    n = len(vocabulary)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lowered = pc.utf8_lower(vocabulary)
    text = b"  " + "  ".join(lowered.to_pylist()).encode() + b"  "
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    buckets = (mix((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) >> np.uint64(48)).astype(np.int64)
    sizes = pc.binary_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    return buckets, np.cumsum(sizes) - sizes


@dataclass
class LanguageModel:
    """Per language, log probabilities of trigram buckets and the scripts it is written in."""

    languages: list[str]
    scores: np.ndarray  # language x bucket
    written: np.ndarray  # script x language

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each distinct word per language, and whether the word has letters."""
        scripts = word_scripts(words.vocabulary)
        buckets, starts = trigrams(words.vocabulary)
        scores = np.stack([np.add.reduceat(table[buckets], starts) if len(starts) else np.empty(0) for table in self.scores], axis=1)
        scores = np.where(self.written[scripts], scores, scores.min(axis=1, initial=0, keepdims=True) - SWITCH_PENALTY)
        scores[scripts < 0] = 0
        return scores.astype(np.float32), scripts >= 0


def counted_trigrams(docs: DataFrame) -> DataFrame:
    """Counts of (lang, kind, slot): kind 0 are trigram buckets, kind 1 words per script. Rows need text and lang."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=4 << 20):
            langs = part.column("lang").dictionary_encode()
            for at, lang in enumerate(langs.dictionary.to_pylist()):
                words = split_words(part.column("text").filter(pc.equal(langs.indices, at)))
                times = np.bincount(words.codes, minlength=len(words.vocabulary))
                scripts = word_scripts(words.vocabulary)
                buckets, starts = trigrams(words.vocabulary)
                sizes = np.diff(np.concatenate([starts, [len(buckets)]]))
                lettered = np.where(scripts >= 0, times, 0)
                for kind, found in enumerate((np.bincount(buckets, np.repeat(lettered, sizes)), np.bincount(scripts + 1, times))):
                    slots = np.flatnonzero(found)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(slots), "kind": [kind] * len(slots), "slot": slots, "n": found[slots].astype(np.int64)})

    return docs.select("text", "lang").mapInArrow(count, "lang string, kind long, slot long, n long").groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, sample_rows: int = 20_000, key: str = "doc_id") -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_rows`` labelled rows, chosen by a hash of ``key``.

    What returns to the driver is bounded by the number of languages times the buckets.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) < int(np.ceil(share * (1 << 20))))
    found = counted_trigrams(sample).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    script_words = np.zeros((len(SCRIPT_NAMES) + 1, len(languages)))
    for at, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        grams, scripts = own[own["kind"] == 0], own[own["kind"] == 1]
        counts[at, grams["slot"]] = grams["n"]
        script_words[scripts["slot"], at] = scripts["n"]
    totals = counts.sum(axis=1, keepdims=True)
    scores = np.log((counts + 0.5) / (totals + 0.5 * BUCKETS))
    written = script_words >= 0.01 * np.maximum(script_words.sum(axis=0), 1)
    written[~written.any(axis=1)] = True  # a script that was never seen rules nothing out
    return LanguageModel(languages, scores.astype(np.float32), np.roll(written, -1, axis=0))


def label_words(scores: np.ndarray, ends: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The most likely language of each word, all texts of a batch advancing together one word at a time."""
    n_words, n_langs = scores.shape
    sizes = np.diff(ends, prepend=0)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (ends - np.diff(ends, prepend=0))[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more than t words
    number = np.min_scalar_type(n_langs)
    came_from = np.empty((n_words, n_langs), number)
    own = np.arange(n_langs, dtype=number)
    value = np.zeros((len(sizes), n_langs), np.float32)
    for t in range(longest):
        n = active[t]
        at, now = starts[:n] + t, value[:n]
        best = now.argmax(axis=1)
        jump = now[np.arange(n), best][:, None] - penalty
        switched = now < jump
        came_from[at] = np.where(switched, best[:, None], own)
        now = np.where(switched, jump, now)
        now += scores[at]
        now -= now.max(axis=1, keepdims=True)
        value[:n] = now
    labels = np.empty(n_words, number)
    state = value.argmax(axis=1).astype(number)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", spans: bool = True) -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and, if asked for, ``spans`` of every text.

    ``score`` is the share of lettered words labelled ``lang_pred``. ``spans``
    lists the runs of words as (lang, first word, end word). Texts that are
    null or hold no letter are ``und`` with score 0 and no spans. Repeated
    rows each get a row; other columns are left out.
    """
    key_type = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, UNDETERMINED])
        n_langs = len(known.languages)
        # Every word takes a score for each language, many times the size of its text; so slices are small.
        for part in text_slices(batches, max_bytes=2 << 20):
            n = part.num_rows
            words = split_words(part.column("text"))
            if n_langs and len(words.codes):
                scores, lettered = known.word_scores(words)
                labels, counted = label_words(scores[words.codes], words.ends), lettered[words.codes]
                votes = np.bincount((words.owner * n_langs + labels)[counted], minlength=n * n_langs).reshape(n, n_langs)
                total, top = votes.sum(axis=1), votes.argmax(axis=1)
            else:
                labels, total, top, votes = np.empty(0, np.uint8), np.zeros(n, int), np.zeros(n, int), np.zeros((n, 1), int)
            known_text = total > 0
            score = np.where(known_text, votes[np.arange(n), top] / np.maximum(total, 1), 0.0)
            columns = [part.column(key), names.take(pa.array(np.where(known_text, top, n_langs))), pa.array(score)]
            if spans:
                owner = words.owner[: len(labels)]
                opens = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])])) if len(labels) else np.empty(0, int)
                opens = opens[known_text[owner[opens]]]
                at = owner[opens]
                until = np.minimum(np.concatenate([opens[1:], [len(labels)]]), words.ends[at]) if len(opens) else opens
                base = (words.ends - words.counts)[at]
                runs = pa.StructArray.from_arrays([names.take(pa.array(labels[opens])), pa.array(opens - base), pa.array(until - base)], fields=list(span.value_type))
                offsets = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n))]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), runs))
            yield pa.RecordBatch.from_arrays(columns, [key, "lang_pred", "score", *(["spans"] if spans else [])])

    schema = f"`{key}` {key_type}, lang_pred string, score double" + ", spans array<struct<lang: string, first: long, end: long>>" * spans
    return docs.select(key, "text").mapInArrow(predict, schema)


def held_out(key: str = "doc_id") -> F.Column:
    """Rows kept out of training: a quarter of all keys, by checksum."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on the documents that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify_languages(docs, fit_languages(docs.where(~F.coalesce(held_out(), F.lit(False)))), spans=False)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")

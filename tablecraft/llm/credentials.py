r"""Finds secrets: passwords and keys in known forms, and other strings that look random.

Known forms are plain patterns. Every other long string without spaces first
has its encoding inferred from its characters. Three tests (chi-squared
uniformity over the encoding's alphabet, runs above and below the alphabet's
middle, serial correlation) then rule out strings that are not random. What
passes is compared with ordinary writing of the same length: how often its
letters repeat, given how often the corpus uses each letter, and how often
letters, capitals and digits take turns. Short strings tell little, so the
final threshold is set per encoding and length, such that only a small share
of the strings reported there are expected to be ordinary.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.words import text_slices
from tablecraft.workspace import run_folder, table_path

#: Kind, pattern, the group whose length counts, and its least length.
KNOWN = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 1, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
RANDOM = "random"
LONG_STRING = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
#: What a text must hold for a kind to be searched at all.
NEEDS = {"assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""", "access": "AKIA", "hex": "[0-9a-f]{24}", RANDOM: "[A-Za-z0-9+/_-]{20}"}
#: Alphabets in the order in which symbols count; a string has the first one that holds all its characters.
ENCODINGS = {
    "decimal": digits, "hex": digits + "abcdef", "hex-upper": digits + "ABCDEF", "base32": ascii_uppercase + "234567", "base36": digits + ascii_lowercase,
    "base36-upper": digits + ascii_uppercase, "base62": digits + ascii_uppercase + ascii_lowercase, "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
#: Numbers are as random as keys; they are never reported.
UNTOLD = "decimal"
#: Standard deviations from which on a test says that a string is not random.
REJECTED = 3.0
#: Share of steps in ordinary names, paths and codes at which letters, capitals, digits and signs take turns;
#: a small letter after a capital or a sign is no turn, as words begin like that.
TURNS = 0.2
#: Strings that array code compares at a time, and steps of evidence (tenths of a power of ten).
BLOCK, MOST_EVIDENCE = 4096, 300

_SYMBOLS = np.full((len(ENCODINGS), 128), -1, np.int64)
for _at, _alphabet in enumerate(ENCODINGS.values()):
    _SYMBOLS[_at, [ord(c) for c in _alphabet]] = range(len(_alphabet))
_SIZES = np.array([len(a) for a in ENCODINGS.values()])
_SMALL, _DIGIT = 2, 3
_CLASSES = np.array([_SMALL if chr(c) in ascii_lowercase else 1 if chr(c) in ascii_uppercase else _DIGIT if chr(c) in digits else 0 for c in range(128)])
_LOWER = np.array([ord(chr(c).lower()) for c in range(128)])


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often all texts together use each ASCII character, capitals counted as small letters."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for part in text_slices(batches):
            text = part.column("text")
            bounds = np.frombuffer(text.buffers()[1], np.int64)[[text.offset, text.offset + len(text)]]
            counts += np.bincount(np.frombuffer(text.buffers()[2] or b"", np.uint8)[slice(*bounds)], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(128)), pa.array(counts[:128])], ["letter", "n"])

    totals = np.zeros(128, np.int64)
    for letter, n in docs.select("text").mapInArrow(count, "letter long, n long").groupBy("letter").agg(F.sum("n")).collect():
        totals[_LOWER[letter]] += n
    return totals


def _evidence_block(codes: np.ndarray, sizes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    firsts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    fits = np.logical_and.reduceat(_SYMBOLS[:, codes] >= 0, firsts, axis=1)
    encoding = np.where(fits.any(axis=0), fits.argmax(axis=0), -1)
    k, pairs = _SIZES[encoding].astype(float), sizes * (sizes - 1) / 2

    def repeats(symbols: np.ndarray) -> np.ndarray:
        """Pairs of equal characters in each string; the chi-squared statistic is a linear function of them."""
        counts = np.bincount(owner * 128 + symbols, minlength=128 * len(sizes)).reshape(-1, 128)
        return (counts * (counts - 1) // 2).sum(axis=1)

    uniformity = (repeats(codes) - pairs / k) / np.sqrt(pairs / k * (1 - 1 / k))
    value = _SYMBOLS[encoding[owner], codes] - (k[owner] - 1) / 2
    inner = np.flatnonzero(np.diff(owner) == 0)
    above = value > 0
    n_above = np.bincount(owner, above, len(sizes))
    runs = 1 + np.bincount(owner[inner], above[inner] != above[inner + 1], len(sizes))
    expected = 1 + 2 * n_above * (sizes - n_above) / sizes
    turns_of_middle = (runs - expected) / np.sqrt(np.maximum((expected - 1) * (expected - 2) / (sizes - 1), 1e-9))
    serial = np.bincount(owner[inner], value[inner] * value[inner + 1], len(sizes)) / np.maximum(np.bincount(owner, value * value, len(sizes)), 1e-9) * np.sqrt(sizes)
    random = (uniformity < REJECTED) & (np.abs(turns_of_middle) < REJECTED) & (np.abs(serial) < REJECTED)

    # Ordinary writing with the corpus's letters: mean and spread of the repeats among so many characters.
    squares, cubes = np.zeros(len(ENCODINGS)), np.zeros(len(ENCODINGS))
    for at, alphabet in enumerate(ENCODINGS.values()):
        used = letters[sorted({ord(c.lower()) for c in alphabet})] + 1.0
        squares[at], cubes[at] = (((used / used.sum()) ** power).sum() for power in (2, 3))
    s2, s3 = squares[encoding], cubes[encoding]
    spread = np.sqrt(pairs * (s2 - s2**2) + sizes * (sizes - 1.0) * (sizes - 2.0) * np.maximum(s3 - s2**2, 0))
    fewer_repeats = (pairs * s2 - repeats(_LOWER[codes])) / spread
    before, after = _CLASSES[codes[inner]], _CLASSES[codes[inner + 1]]
    turns = np.bincount(owner[inner], (before != after) & ((after != _SMALL) | (before == _DIGIT)), len(sizes))
    more_turns = (turns - TURNS * (sizes - 1)) / np.sqrt(TURNS * (1 - TURNS) * (sizes - 1))
    chance = np.array([math.erfc(z / 2) / 2 for z in (fewer_repeats + more_turns).tolist()])
    level = np.minimum(-10 * np.log10(np.maximum(chance, 1e-300)), MOST_EVIDENCE).astype(np.int64)
    told = (encoding >= 0) & (encoding != list(ENCODINGS).index(UNTOLD))
    return np.where(told, encoding * 64 + np.frexp(sizes)[1], -1), np.where(random, level, 0)


def evidence(strings: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string its class (encoding and doubling of length, -1 for none) and the evidence that it is no ordinary writing.

    Evidence counts tenths of powers of ten of the chance that ordinary
    writing looks as random; it is 0 where one of the tests rules randomness out.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(strings), BLOCK):
        block = strings[start : start + BLOCK]
        found.append(_evidence_block(np.frombuffer("".join(block).encode(), np.uint8).astype(np.int64), np.array([len(s) for s in block]), letters))
    kinds, levels = zip(*found, strict=True)
    return np.concatenate(kinds), np.concatenate(levels)


def least_evidence(counts: dict[int, int], false_share: float) -> int | None:
    """The lowest level of evidence from which on at most ``false_share`` of the strings are expected to be ordinary (Benjamini-Hochberg)."""
    total, reported, least = sum(counts.values()), 0, None
    for level in sorted(counts, reverse=True):
        reported += counts[level]
        if total * 10 ** (-level / 10) <= false_share * reported:
            least = level
    return least


def known_spans(text: str, searched: list[bool]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all spans in known forms, in order; ``searched`` tells which kinds may occur."""
    return sorted((m.start(), at, m.end()) for at, (_, pattern, group, least) in enumerate(KNOWN) if searched[at] for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def free_strings(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of the long strings that touch no span of a known form."""
    found = [m.span() for m in LONG_STRING.finditer(text)]
    if not found or not taken:
        return found
    starts, ends = np.array([s for s, _, _ in taken]), np.maximum.accumulate([e for _, _, e in taken])
    before = np.searchsorted(starts, [end for _, end in found])
    return [span for span, n in zip(found, before.tolist(), strict=True) if not n or ends[n - 1] <= span[0]]


def find_secrets(docs: DataFrame, key: str = "doc_id", false_share: float = 0.01) -> DataFrame:
    """``key`` and ``spans`` of every text: array of (start, kind_no, end, kind) in that order.

    Kinds are those of ``KNOWN`` and ``random``. Positions are code points, end
    exclusive. Null and empty texts have no spans; repeated rows each get a
    row; an empty table gives an empty result; other columns are left out.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType.simpleString()
    letters = letter_counts(docs)
    kinds = pa.array([kind for kind, *_ in KNOWN])

    def listed(counts: list[int], columns: dict[str, pa.Array]) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), list(columns)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            holds = np.stack([pc.match_substring_regex(texts, NEEDS[kind]).to_numpy(zero_copy_only=False) for kind in NEEDS], axis=1)
            known, free, strings = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))], []
            for row in np.flatnonzero(holds.any(axis=1)).tolist():
                text, searched = texts[row].as_py(), holds[row].tolist()
                known[row] = known_spans(text, searched)
                free[row] = free_strings(text, known[row]) if searched[-1] else []
                strings += [text[start:end] for start, end in free[row]]
            spans = np.array([span for each in known for span in each], np.int64).reshape(-1, 3)
            tested = np.array([span for each in free for span in each], np.int64).reshape(-1, 2)
            classes, levels = evidence(strings, letters)
            columns = [
                part.column(key),
                listed([*map(len, known)], {"start": pa.array(spans[:, 0]), "kind_no": pa.array(spans[:, 1]), "end": pa.array(spans[:, 2]), "kind": kinds.take(pa.array(spans[:, 1]))}),
                listed([*map(len, free)], {"start": pa.array(tested[:, 0]), "end": pa.array(tested[:, 1]), "class": pa.array(classes), "level": pa.array(levels)}),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "known", "tested"])

    span = "start: long, kind_no: long, end: long, kind: string"
    schema = f"`{key}` {key_type}, known array<struct<{span}>>, tested array<struct<start: long, end: long, class: long, level: long>>"
    folder = run_folder(spark, "secrets") + "/searched"
    docs.select(key, "text").mapInArrow(search, schema).write.parquet(folder)
    searched = spark.read.parquet(folder)

    # One row for each encoding, doubling of length and level of evidence.
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for kind, level, n in searched.select(F.explode("tested").alias("s")).where("s.class >= 0").groupBy("s.class", "s.level").count().collect():
        counts[kind][level] = n
    least = {kind: least_evidence(levels, false_share) for kind, levels in counts.items()}
    limits = F.create_map(*(F.lit(x).cast("long") for kind, level in least.items() if level for x in (kind, level))).cast("map<bigint,bigint>")

    def random_span(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(len(KNOWN)).cast("long").alias("kind_no"), s["end"].alias("end"), F.lit(RANDOM).alias("kind"))

    random = F.transform(F.filter("tested", lambda s: F.coalesce(s["level"] >= F.try_element_at(limits, s["class"]), F.lit(False))), random_span)
    return searched.select(key, F.array_sort(F.concat("known", random)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the secrets in known forms in every document, and all spans found."""
    found = find_secrets(spark.read.parquet(table_path(data_dir, "documents")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind_no"] < len(KNOWN))
    counts = [F.size(F.filter("spans", lambda s: s["kind_no"] == at)).cast("long").alias(f"n_{kind}") for at, (kind, *_) in enumerate(KNOWN)]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from llm.rows import documents, empty, prose
from pyspark.sql import functions as F

from tablecraft.llm.lmscore import _by_part, _total_counts, _unpacked, distinct_pairs, score_texts
from tablecraft.llm.words import mix


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_word_scores_match_a_plain_count_and_pairs_help(spark):
    docs = documents(spark, [prose(7, 300)] * 3)
    rows = docs.collect()
    seen = Counter(t for r in rows if r.doc_id is not None and r.doc_id % 3 for t in tokens(r.text))
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter()
    for r in rows:
        own = tokens(r.text)
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        expected[r.doc_id, len(own), sum(seen[t] > 0 for t in own), total, round(base, 4)] += 1
    found = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    long = [r for r in found if r.n_tokens > 100]
    assert sum(r.score for r in long) > sum(r.base_score for r in long)


def test_pair_scores_match_a_plain_count(spark):
    docs = documents(spark, [prose(7, 300)] * 3)
    rows = docs.collect()
    trained = [[None, *tokens(r.text)] for r in rows if r.doc_id is not None and r.doc_id % 3]
    seen, pairs = Counter(t for own in trained for t in own[1:]), Counter(p for own in trained for p in pairwise(own))
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter()
    for r in rows:
        alone = {t: (seen[t] + 0.1) / (total + 0.1 * (distinct + 1)) for t in tokens(r.text)}
        score = sum(math.log10((pairs[a, b] + 4 * alone[b]) / (seen[a] + 4)) for a, b in pairwise([None, *tokens(r.text)]))
        expected[r.doc_id, round(score, 4)] += 1
    assert Counter((r.doc_id, round(r.score, 4)) for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()) == expected


def test_no_pair_is_lost_however_many_there_are():
    """More distinct pairs than one range should hold: each keeps its own count, down to 1."""
    pairs = np.concatenate([mix(np.arange(3_000_000, dtype=np.uint64)), mix(np.arange(0, 3_000_000, 10, dtype=np.uint64))])
    keys, places = distinct_pairs(pairs, 16)
    assert len(keys) == 3_000_000 and (keys[places] == pairs).all() and (np.diff((keys >> np.uint64(60)).astype(int)) >= 0).all()
    rows = [pa.Table.from_batches([_by_part(chunk, keys, np.bincount(places), 16)]) for chunk in "ab"]
    for part in range(16):
        found = _total_counts(pa.concat_tables([r.slice(part, 1) for r in rows]))
        own = keys[keys >> np.uint64(60) == part]
        totals = _unpacked(found.column("totals")[1].as_py(), len(own))
        assert (totals == 2 * np.bincount(places)[keys >> np.uint64(60) == part]).all() and found.column("distinct")[0].as_py() == len(own)


def test_empty_table(spark):
    assert score_texts(empty(spark), F.lit(True)).collect() == []

import random
import re

import numpy as np
from llm.rows import WORDS, documents, empty, prose

from tablecraft.llm.components import connected_components
from tablecraft.llm.neardup import _confirmed, near_duplicates, outline_bits, parities, sketch_size


def brute_groups(rows, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            smallest[root(i)] = min(key, smallest.get(root(i), key))
    return sorted((str(key), len(sets[i]), str(smallest.get(root(i)) if sets[i] else key)) for i, (key, _) in enumerate(rows))


def varied(text, edits, seed):
    rng = random.Random(seed)
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
    return " ".join(words)


def compare(spark, docs, percent=85):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_duplicates(docs, threshold=percent / 100).collect())
    assert found == brute_groups(rows, percent)


def test_groups_match_a_comparison_of_all_pairs(spark):
    star, passage = prose(1000, 160), prose(2000, 60)
    texts = [star, *(varied(star, 1 + i % 4, i) for i in range(60))]
    texts += [varied(prose(i, n), e, i) for i, n in enumerate((6, 8, 12, 30, 60, 200) * 3) for e in (0, 0, 1, 2)]
    texts += [prose(3000 + i, 50) + " " + passage + " " + prose(4000 + i, 50) for i in range(40)]
    compare(spark, documents(spark, texts))


def test_a_lower_threshold_links_all_its_pairs(spark):
    texts = [varied(prose(i, n), e, i) for i, n in enumerate((30, 60, 120, 200, 300) * 8) for e in (0, n // 55 + 1, n // 50 + 1)]
    compare(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), percent=80)


def test_sketches_and_outlines_grow_as_the_threshold_falls():
    assert outline_bits(0.85) == 36 < outline_bits(0.8)
    assert sketch_size(0.85) == 48 < sketch_size(0.8)


def test_a_list_too_large_for_all_pairs_is_worked_off_by_hubs(spark):
    star = prose(1000, 150)
    docs = spark.createDataFrame([(i, varied(star, i % 5, i)) for i in range(300)], "doc_id long, text string").repartition(4)
    compare(spark, docs)


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links, str(tmp_path)).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_empty_table(spark):
    assert near_duplicates(empty(spark)).collect() == []


def test_full_sets_are_compared_without_handing_them_to_python(spark):
    # 8 of 10 values are shared by a and b, 7 of 10 by a and c.
    sets = spark.createDataFrame([(b"a", list(range(9))), (b"b", [*range(8), 9]), (b"c", [*range(7), 9])], "set_id binary, hashes array<long>")
    pairs = spark.createDataFrame([(b"a", b"b"), (b"a", b"c")], "a binary, b binary")
    links = _confirmed(pairs, sets, 0.8)
    assert [(bytes(r.a), bytes(r.b)) for r in links.collect()] == [(b"a", b"b")]
    assert "InArrow" not in links._jdf.queryExecution().toString()


def test_sets_differ_in_no_more_parities_than_members():
    rng = np.random.default_rng(5)
    for size, changed in ((3, 0), (40, 2), (150, 20), (5000, 300)):
        a = rng.integers(0, 2**63, size, np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 2**63, changed, np.uint64)])
        apart = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert apart <= 2 * changed
        assert changed > 20 or apart >= changed

import random

from llm.rows import documents, empty, prose

from tablecraft.llm.decontamination import find_leaks

QUESTION = "A train leaves at 7 with 30 crates for old Marta and returns after 45 minutes, how many crates does Marta have if each weighs 12 kg and 7 are empty?"
ITEMS = [(1, QUESTION), (2, prose(500, 30)), (3, "too short"), (4, None), (1, QUESTION)]


def leaks(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    return {(r.doc_id, r.item_id): r for r in find_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()}


def test_exact_changed_and_inconsistent_questions(spark):
    changed = QUESTION.replace("Marta", "Ivan").replace("7", "9").replace("30", "82").replace("kg", "lb")
    inconsistent = QUESTION.replace("for old Marta", "for old Ivan").replace("at 7", "at 8")
    half = " ".join(QUESTION.split()[:15])
    found = leaks(spark, [prose(1, 40) + " " + QUESTION + " " + prose(2, 40), changed, inconsistent, half, QUESTION.upper(), ITEMS[1][1] * 1 + " and more", prose(3, 3000), None, ""])
    assert {k for k in found} >= {(0, 1), (1, 1), (5, 2)}
    assert not {(2, 1), (3, 1)} & set(found)
    assert found[1, 1].changed and not found[0, 1].changed and not found[5, 2].changed
    assert not [k for k in found if k[0] in (6, 7, 8)]


def test_odd_texts_and_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, [ITEMS[1][1]])
    assert [(r.item_id, r.coverage) for r in find_leaks(docs, items).collect()] == [(2, 1.0)]
    assert find_leaks(empty(spark), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_long_verbatim_part_of_an_item(spark):
    part = " ".join(QUESTION.split()[:23])
    numbers = " ".join(map(str, range(100, 140)))
    items = spark.createDataFrame([(1, QUESTION), (2, numbers + " " + prose(9, 60))], "item_id long, text string")
    docs = spark.createDataFrame([(0, prose(1, 40) + " " + part + " " + prose(2, 40)), (1, " ".join(map(str, range(500, 540))))], "doc_id long, text string")
    found = find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in found] == [(0, 1, False)] and 0.5 < found[0].coverage < 0.8


def test_other_letter_case_sentence_starts_and_separators(spark):
    names = "Marta has 12 apples. Marta gives 3 away. Peter buys 950 pears. Peter eats 4 of them, how many are left?"
    short = "A farm sells 950 eggs a day, how many a week?"
    items = spark.createDataFrame([(1, QUESTION), (2, names), (3, short)], "item_id long, text string")
    texts = [QUESTION.lower(), QUESTION.upper(), names.replace("Marta", "Ivan").replace("Peter", "Zoe"), short.replace("950", "1,200"), short.replace("950", "9.5"), QUESTION.lower().replace("30", "82")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.changed) for r in find_leaks(docs, items).collect()}
    assert found == {(0, 1): (1.0, False), (1, 1): (1.0, False), (2, 2): (1.0, True), (3, 3): (1.0, True), (4, 3): (1.0, True), (5, 1): (1.0, True)}


def test_windows_of_placeholders_alone_match_value_by_value(spark):
    numbers = " ".join(map(str, range(1000, 1200)))
    people = "Anna Berta Clara Dora Emma Frida Greta Hanna Ida Julia"
    items = spark.createDataFrame([(1, numbers), (2, people)], "item_id long, text string")
    texts = [" ".join(map(str, range(5000, 6000))), f"See {numbers} there", "Karl Ludwig Martin Norbert Otto Paul Quentin Rudolf Stefan Thomas", f"with {people} too", people.upper()]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1, 1, 1.0), (3, 2, 1.0), (4, 2, 1.0)}


def plain_leaks(texts, items):
    """Coverage by comparing every window of every text with every window of every item, for lower-case words only."""
    found = {}
    for doc, text in enumerate(texts):
        own = text.split()
        for item, wanted in enumerate(w.split() for w in items):
            hits = {(i, j - i) for i in range(len(wanted) - 4) for j in range(len(own) - 4) if wanted[i : i + 5] == own[j : j + 5]}
            run = any(all((i + step, shift) in hits for step in range(12)) for i, shift in hits)
            coverage = len({i for i, _ in hits}) / max(len(wanted) - 4, 1)
            if coverage >= 0.8 or run:
                found[doc, item] = round(coverage, 9)
    return found


def test_matches_a_comparison_of_all_windows(spark):
    rng = random.Random(8)
    words = [prose(seed, 40).replace(",", "").replace(".", "") for seed in range(700, 706)]
    texts = []
    for _ in range(60):
        item = rng.choice(words).split()
        start, length = rng.randrange(20), rng.randrange(5, 41)
        texts.append(" ".join([*rng.choice(words).split()[: rng.randrange(12)], *item[start : start + length], *item[: rng.choice([0, 0, start])]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(words)), "item_id long, text string")).collect()
    expected = plain_leaks(texts, words)
    assert {(r.doc_id, r.item_id): round(r.coverage, 9) for r in found} == expected and 10 < len(expected) < 60

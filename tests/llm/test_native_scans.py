import hashlib
import re
from collections import Counter

from llm.rows import documents, empty, prose
from pyspark.sql import functions as F

from tablecraft.llm.licenses import PHRASES, detect_licenses, document_licenses, keyword_gate, signature_rules
from tablecraft.llm.personal import classify_cells, document_personal_data, find_personal_data, redacted

# License lines and personal data made up for the tests.
LICENSED = [
    "Released under the MIT License. CC-BY cc by! Apache\nLicense, MIT license mit license",
    "x" + " gnu General public License" * 3 + " version 3",
    "this is cc", "by-cc by", "Licensed under CC BY-NC 4.0.", "éMIT license and MIT licenseé 1mit license",
    "SPDX-License-Identifier: MPL 2.0", "permission is not a license",
]
PRIVATE = [
    "mail a.b@c.d@e.fg and _x@y-z.co.uk, foo@bar baz@q.r.", "ip 1.2.3.4.5.6.7.8 and 300.1.1.1 or 010.0.0.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 12345678901234567890123", "call +1 (389) 555-5010 or +49 30 1234 or +12 3",
    "東京 +44 20 7946 0958 𝔘 user1@mail1.example.com", "1.2.3", "a" * 3000 + "@" + "b" * 3000, "a@" + "b." * 4000 + "c", "9" * 4000,
    'token = "fa2504d2b9b3efef9e1f9a50bff13599ffd9a9ec" here',
]


def plain_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in hits}))


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal(text):
    text = text or ""
    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    spans = [(kind, m.start(), m.end()) for kind, pattern, valid in checks for m in re.finditer(pattern, text) if valid(m[0])]
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind, _, _ in checks), hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def written(docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_phrases_match_a_plain_search(spark, tmp_path):
    docs = documents(spark, LICENSED)
    expected = Counter((r.doc_id, *plain_licenses(r.text)) for r in docs.collect())
    found = document_licenses(spark, written(docs, tmp_path)).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert len(signature_rules()) > 200


def test_words_are_counted_without_taking_them_out(spark):
    # License lines made up for the test.
    texts = [None, "", " \n", "...", "one", " two words\t", "a.b--c", "é über\u00a0x 東京 İ", "\x00MIT\x00license\x00", "the (MIT) LICENSE", "submit licensemit"]
    docs = spark.createDataFrame([(i // 2 or None, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    found = detect_licenses(docs)
    rows = Counter((r.doc_id, r.n_words, tuple(p.places for p in r.phrases), len(r.detections)) for r in found.collect())
    expected = Counter((i // 2 or None, plain_licenses(t)[0], (1,) * k, k) for i, t in enumerate(texts) for k in [int(i in (8, 9))] for _ in range(2))
    assert rows == expected
    assert "regexp_extract_all" not in found.select("n_words")._jdf.queryExecution().optimizedPlan().toString()


def test_better_rules_hide_what_they_contain(spark):
    texts = ["licensed under the GNU General Public License version 3 only", "Licensed under CC BY-NC 4.0.", "a gpl mention", prose(1, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [d.label for d in r.detections] for r in detect_licenses(docs).collect()}
    assert found[0][0] == "gpl-3.0" and found[1].count("cc-by-nc-4.0") == 1 and found[2] == ["gpl"] and found[3] == []
    assert detect_licenses(empty(spark)).collect() == []


def test_short_names_are_found(spark):
    expected = {
        "SPDX-License-Identifier: MIT": {"mit"}, "// SPDX-License-Identifier: Apache-2.0\nimport x": {"apache-2.0"}, "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"}, "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"}, "SPDX-License-Identifier: Apache-2.0 OR MIT": {"apache-2.0", "mit"},
        "Licensed under Apache 2.0": {"apache-2.0"}, "Released under the MIT.": {"mit"}, "Released under BSD 3-Clause.": {"bsd-3-clause"},
        "(c) 2020 Foo Inc. All rights reserved.": {"all-rights-reserved"}, "under the Expat License": {"mit"}, "er kam mit dem Zug": set(),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: {d.label for d in r.detections} for r in detect_licenses(docs).collect()}
    assert {text: found[i] for i, text in enumerate(expected)} == expected


def test_every_rule_passes_its_keyword_and_the_gate():
    def example(pattern, last):
        plain = re.sub(r"\(\?[!=][^()]*\)", "", pattern).replace("[cs]", "s").replace("v?", "").replace(" ?", " ")
        while "(" in plain:
            plain = re.sub(r"\(\?:[^()]*\)\?", "", plain)
            plain = re.sub(r"\(\?:([^()]*)\)(?!\?)", lambda m: m[1].split("|")[-last], plain)
        return plain

    for _, _, keyword, pattern in signature_rules():
        if "the mit" in keyword or "of mit" in keyword:
            continue  # other ways to write what "under mit" finds
        for last in (0, 1):
            text = example(pattern.replace("artistic(?= [12])", "artistic"), last)
            assert keyword.replace("licence", "license") in text.replace("licence", "license") and re.search(keyword_gate(), text), (keyword, text)


def test_spans_match_a_plain_search(spark, tmp_path):
    docs = documents(spark, PRIVATE)
    expected = Counter((r.doc_id, *plain_personal(r.text)) for r in docs.collect())
    found = document_personal_data(spark, written(docs, tmp_path)).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected


def test_secrets_are_added_and_redaction_replaces_spans(spark):
    texts = [*(f'{prose(i, 9)} token = "{hashlib.sha1(bytes([i])).hexdigest()}" {prose(i, 5)}' for i in range(40)), prose(1, 80), None, "to a@b.cd or +1 (389) 555-5010!"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_personal_data(docs, ["doc_id", "text"]).withColumn("shown", redacted(F.col("text"), F.col("spans"))).collect()
    found = {r.doc_id: r for r in rows}
    assert all([s.kind for s in found[i].spans] == ["secret"] and 'token = "<secret>"' in found[i].shown for i in range(40))
    assert found[40].shown == texts[40] and found[41].shown is None
    assert found[42].shown == "to <email> or <phone>!"
    assert find_personal_data(empty(spark), ["doc_id"]).collect() == []


def test_no_part_of_overlapping_spans_stays(spark):
    # Addresses and card numbers made up for the test.
    texts = ["at 10.0.0.0 4111 1111 1111 1111 now", "from 10.0.0.1, 4111 1111 1111 1111."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shown = find_personal_data(docs, ["doc_id", "text"]).select("doc_id", redacted(F.col("text"), F.col("spans")).alias("shown")).collect()
    assert {r.doc_id: r.shown for r in shown} == {0: "at <ip> now", 1: "from <ip>, <card>."}


def test_reliable_votes_win():
    scores = classify_cells({"yyy-53": 300, "y---21": 40, "nnnn10": 500, "n--n10": 200})
    assert scores["yyy-53"] > 0.9 and scores["nnnn10"] < 0.1


def test_texts_full_of_matches_are_read_in_seconds(spark):
    # Addresses, keys and licenses made up for the test.
    key = hashlib.sha1(b"made up").hexdigest()
    private = "10.0.0.1 " * 50_000 + f"token={key} a@b.cd " * 2_000
    spans = find_personal_data(spark.createDataFrame([(1, private)], "doc_id long, text string"), ["doc_id"]).first().spans
    assert sum(s.kind == "ip" for s in spans) == 50_000 and max(s.end for s in spans if s.kind == "ip") == 9 * 50_000 - 1 and sum(s.kind == "email" for s in spans) == 2_000
    found = detect_licenses(spark.createDataFrame([(1, "mit license, " * 50_000)], "doc_id long, text string")).first()
    assert len(found.detections) == 50_000 and found.phrases[0].last == 99_998


def test_spans_beside_strict_ones_stay(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f"token = {key} at 10.0.0.1, token = {key}" for _ in range(30)] + [f"token = {key}@mail.example.com"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"]).collect()
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in rows}
    assert found[0] == [("ip", 52), ("secret", 8), ("secret", 70)] and found[30] == [("email", 8)]

r"""Personal data found by labelers whose votes are weighed by their estimated reliability.

Patterns propose spans. For each span four labelers vote yes, no or nothing:
the strict form, a gazetteer of known prefixes and endings, the words before
it, and its surroundings. Only counts of vote combinations leave the tables;
their number is bounded by the labelers, so expectation-maximisation over them
runs on the driver. The resulting posteriors then train a classifier that also
looks at the length of a span and its share of digits. Finding, voting and
classifying are built-in column expressions.

Spans of the strict kinds (email, ip, card, phone in international form) are
always kept; the classifier decides on the others (secret, national phone).
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.matching import all_matches, bound, scan
from tablecraft.workspace import run_folder, table_path

#: Kind, and a pattern for its spans. A search may only start a run of characters at its beginning, so long runs cost no more than others.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
    "national_phone": r"(?<![0-9+)] ?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
KINDS = (*STRICT, *PROPOSED)
#: What a text must contain for a kind to be searched at all.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "secret": r"[A-Za-z0-9_/+-]{20}", "national_phone": r"[0-9][ .-][0-9]{4}"}
#: Known endings and prefixes: mail domains, card issuers, calling codes, key formats, area codes in brackets.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(?:10|127|172|192|[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:sk|pk|ghp|gho|xox[bp]|AKIA|AIza|eyJ)|^[0-9a-f]{32}$|^[0-9a-f]{40}$|^[0-9a-f]{64}$",
    "national_phone": r"^\([2-9]|^[2-9][0-9]{2}-",
}
#: Words that announce a kind when they stand within 30 characters before a span.
CONTEXT = {
    "email": r"(?i)mail|contact|write|address",
    "ip": r"(?i)\bip\b|address|server|host|login",
    "card": r"(?i)card|visa|credit|payment|account",
    "phone": r"(?i)phone|call|tel|mobile|fax|contact",
    "secret": r"(?i)(?:token|secret|password|passwd|api[ _-]?key|credential)s?\W{0,5}$",
    "national_phone": r"(?i)phone|call|tel|mobile|fax|contact",
}
YES, NO, SILENT = "y", "n", "-"


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, F.lit(YES)).when(no, F.lit(NO)).otherwise(F.lit(SILENT))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def proposed_spans(text: Column, kind: str) -> Column:
    """Valid spans of one kind: array of (kind, start, end, cell); ``cell`` holds the votes, length and digit share."""
    matches = F.filter(all_matches(text, (STRICT | PROPOSED)[kind], context=True), lambda m: _valid(kind, m["value"]))

    def describe(m: Column) -> Column:
        value, start, before = m["value"], m["start"], m["before"]
        around = F.concat(F.substring(before, -1, 1), m["after"])
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        form = _vote(value.rlike(r"^[A-Za-z0-9+(]") & value.rlike(r"[A-Za-z0-9]$"), F.lit(True)) if kind != "secret" else _vote(value.rlike("[0-9].*[A-Za-z].*[0-9]"), value.rlike("^[A-Za-z_/-]+[0-9]{0,4}$"))
        votes = F.concat(form, _vote(value.rlike(GAZETTEER[kind]), F.lit(False)), _vote(before.rlike(CONTEXT[kind]), F.lit(False)), _vote(F.lit(False), around.rlike(r"[\p{L}\p{N}_/=]")) if kind != "secret" else _vote(around.rlike("[\"'=:]"), F.lit(True)))
        shape = F.concat(F.least(F.length(value) / 8, F.lit(9)).cast("int").cast("string"), F.least(4 * digits / F.length(value), F.lit(3)).cast("int").cast("string"))
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), m["end"].alias("end"), F.concat(votes, shape).alias("cell"))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,cell:string>>")
    return F.when(text.rlike(NEEDS[kind]), F.transform(matches, describe)).otherwise(empty)


def vote_posteriors(cells: dict[str, int], steps: int = 50) -> dict[str, float]:
    """Probability that a span is personal data for each cell of one kind, by expectation-maximisation.

    Labelers are taken as independent given the truth. They start out as right
    four times in five; counts are smoothed, so no labeler becomes certain.
    """
    labelers = range(4)
    total = sum(cells.values())
    share, says = 0.5, {(k, truth, vote): p for k in labelers for truth, votes in ((1, (0.6, 0.1)), (0, (0.1, 0.6))) for vote, p in zip((YES, NO, SILENT), (*votes, 0.3), strict=True)}
    posterior: dict[str, float] = {}
    for _ in range(steps):
        for cell in cells:
            odds = math.log(share / (1 - share)) + sum(math.log(says[k, 1, cell[k]] / says[k, 0, cell[k]]) for k in labelers)
            posterior[cell] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        weights = {truth: sum(n * (posterior[c] if truth else 1 - posterior[c]) for c, n in cells.items()) for truth in (0, 1)}
        share = (weights[1] + 1) / (total + 2)
        for k in labelers:
            for truth in (0, 1):
                for vote, prior in ((YES, 6 if truth else 1), (NO, 1 if truth else 6), (SILENT, 3)):
                    seen = sum(n * (posterior[c] if truth else 1 - posterior[c]) for c, n in cells.items() if c[k] == vote)
                    says[k, truth, vote] = (seen + prior) / (weights[truth] + 10)
    return posterior


def classify_cells(cells: dict[str, int]) -> dict[str, float]:
    """Final classifier of one kind: votes and shape together, trained on the posteriors as soft labels."""
    posterior = vote_posteriors(cells)
    sums: dict[tuple[int, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
    for cell, n in cells.items():
        for at in (4, 5):
            sums[at, cell[at]][0] += n * (1 - posterior[cell])
            sums[at, cell[at]][1] += n * posterior[cell]
    no, yes = (sum(n * abs(truth - 1 + posterior[c]) for c, n in cells.items()) + 2 for truth in (0, 1))
    scores = {}
    for cell in cells:
        odds = math.log(max(posterior[cell], 1e-9) / max(1 - posterior[cell], 1e-9))
        odds += sum(math.log((sums[at, cell[at]][1] / yes) / (sums[at, cell[at]][0] / no)) for at in (4, 5))
        scores[cell] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return scores


def free_spans(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that overlap none of ``taken``, by kind, then start.

    All spans are gone through by their starts, once forwards with the furthest
    end of a taken one so far, and once backwards with the nearest start.
    """

    def sortable(items: Column, is_taken: bool) -> Column:
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), F.lit(not is_taken).alias("open"), s["end"].alias("end"), s["kind"].alias("kind"), s["cell"].alias("cell")))

    def after_taken(reach: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["open"], reach).otherwise(F.greatest(reach, s["end"])), s["open"] & (reach <= s["start"])

    def before_taken(nearest: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["open"], nearest).otherwise(s["start"]), s["open"] & (nearest >= s["end"])

    def untouched(ordered: Column) -> Column:
        forwards = scan(ordered, F.lit(0), "int", "boolean", after_taken)
        backwards = F.reverse(scan(F.reverse(ordered), F.lit((1 << 31) - 1), "int", "boolean", before_taken))
        judged = F.arrays_zip(ordered.alias("span"), forwards.alias("forwards"), backwards.alias("backwards"))
        kept = F.filter(judged, lambda j: j["forwards"] & j["backwards"])
        return F.transform(kept, lambda j: F.struct(j["span"]["kind"].alias("kind"), j["span"]["start"].alias("start"), j["span"]["end"].alias("end"), j["span"]["cell"].alias("cell")))

    free = bound(F.array_sort(F.concat(sortable(taken, True), sortable(spans, False))), untouched)
    return F.flatten(F.array(*(F.filter(free, lambda s: s["kind"] == kind) for kind in PROPOSED)))


def find_personal_data(docs: DataFrame, carried: list[str], threshold: float = 0.5) -> DataFrame:
    """The ``carried`` columns and ``spans`` of every text: array of (kind, start, end) by kind, then start.

    Positions are code points, end exclusive. Null and empty texts have no
    spans; repeated rows each get a row; an empty table gives an empty result.
    Proposed spans that overlap one of a strict kind are left out.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    folder = run_folder(spark, "personal-data") + "/proposed"
    docs.select(F.struct(*carried).alias("row"), F.flatten(F.array(*(proposed_spans(text, kind) for kind in KINDS))).alias("proposed")).write.parquet(folder)
    proposed = spark.read.parquet(folder)
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    spans = proposed.select(F.explode("proposed").alias("span")).where(F.col("span.kind").isin(*PROPOSED))
    for kind, cell, n in spans.groupBy("span.kind", "span.cell").count().collect():
        counts[kind][cell] = n
    accepted = [f"{kind} {cell}" for kind, cells in counts.items() for cell, p in classify_cells(cells).items() if p >= threshold]
    strict = F.filter("proposed", lambda s: s["kind"].isin(*STRICT))
    passed = F.array(*map(F.lit, accepted)).cast("array<string>")

    likely = F.filter("proposed", lambda s: s["kind"].isin(*PROPOSED) & F.array_contains(passed, F.concat(s["kind"], F.lit(" "), s["cell"])))
    added = F.when(F.size(likely) > 0, free_spans(likely, strict)).otherwise(likely)
    plain = F.transform(F.concat(strict, added), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return proposed.select("row.*", plain.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans, the first one gives the kind and all of them go."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, s: Column) -> Column:
        kept = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        further = F.struct(F.greatest(state["at"], -s["end"]).alias("at"), state["text"].alias("text"))
        return F.when(s["start"] >= state["at"], F.struct((-s["end"]).alias("at"), kept.alias("text"))).otherwise(further)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = F.aggregate(ordered, start, replace, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of e-mail and IP addresses, card and phone numbers in every document, and all spans found."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")), ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in STRICT]
    strict = F.filter("spans", lambda s: s["kind"].isin(*STRICT))
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

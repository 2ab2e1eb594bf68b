"""License detection with ordered signature rules.

A text is reduced to words parted by single spaces, which count its words, and
searched for the rules' keywords. Only texts that hold one meet the rules, and
of those only the rules whose own keyword occurs. Rules have a priority: a
detection that lies inside one of a better rule is dropped. Everything is
built-in column expressions.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.matching import all_matches, scan
from tablecraft.workspace import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters between words; everything else, so also any non-ASCII character, belongs to a word.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Phrases that are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: label, keyword, name as it is written in plain lower-case words, versions, SPDX short name.
#: What a pattern matches always holds its keyword, at the beginning of a word.
LICENSES = (
    ("gpl", "general public", "gnu general public licen[cs]e", ("1", "2", "3"), ""),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3"), "gpl"),
    ("lgpl", "general public", "gnu (?:lesser|library) general public licen[cs]e", ("2", "2 1", "3"), ""),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3"), "lgpl"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ("1", "3"), ""),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1", "3"), "agpl"),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e", ("1 1", "1 2", "1 3"), "gfdl"),
    ("apache", "apache", "apache(?: software)? licen[cs]e", ("1 0", "1 1", "2 0"), "apache"),
    ("mit", "licen", "(?:mit|expat|x11) licen[cs]e", (), "mit"),
    ("bsd", "bsd", "(?:new |modified |simplified )?bsd(?: style)? licen[cs]e", (), "bsd(?! [234] clause)"),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: licen[cs]e)?", (), "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause(?: licen[cs]e)?", (), "bsd 3 clause"),
    ("isc", "isc", "isc licen[cs]e", (), "isc"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", (), "zlib"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ("1 0", "1 1", "2 0"), "mpl"),
    ("epl", "eclipse public", "eclipse public licen[cs]e", ("1 0", "2 0"), "epl"),
    ("eupl", "european union public", "european union public licen[cs]e", ("1 0", "1 1", "1 2"), "eupl"),
    ("cddl", "common development", "common development and distribution licen[cs]e", ("1 0", "1 1"), "cddl"),
    ("cpl", "common public", "common public licen[cs]e", ("1 0",), "cpl"),
    ("artistic", "artistic", "artistic licen[cs]e", ("1 0", "2 0"), "artistic(?= [12])"),
    ("bsl", "boost software", "boost software licen[cs]e", ("1 0",), "bsl"),
    ("busl", "business source", "business source licen[cs]e", ("1 0", "1 1"), "busl"),
    ("osl", "open software", "open software licen[cs]e", ("1 0", "2 0", "2 1", "3 0"), "osl"),
    ("afl", "academic free", "academic free licen[cs]e", ("1 1", "1 2", "2 0", "2 1", "3 0"), "afl"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", ("1 0", "1 1"), "ofl"),
    ("odbl", "open database", "open database licen[cs]e", ("1 0",), "odbl"),
    ("odc-by", "open data commons attribution", "open data commons attribution licen[cs]e", ("1 0",), "odc by"),
    ("sspl", "server side public", "server side public licen[cs]e", ("1",), "sspl"),
    ("python", "python software foundation", "python software foundation licen[cs]e", ("2",), "psf"),
    ("wtfpl", "wtfpl", "wtfpl", ("1", "2"), "wtfpl"),
    ("unlicense", "unlicense", "(?:the )?unlicense", (), "unlicense"),
    ("cc0", "cc0", "cc0", ("1 0",), "cc0"),
    ("cc-by", "cc by", "cc by", ("1 0", "2 0", "2 5", "3 0", "4 0"), "cc by"),
    ("cc-by-sa", "cc by sa", "cc by sa", ("1 0", "2 0", "2 5", "3 0", "4 0"), "cc by sa"),
    ("cc-by-nc", "cc by nc", "cc by nc", ("1 0", "2 0", "2 5", "3 0", "4 0"), "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd", ("1 0", "2 0", "2 5", "3 0", "4 0"), "cc by nd"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", ("1 0", "2 0", "2 5", "3 0", "4 0"), "cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", ("1 0", "2 0", "2 5", "3 0", "4 0"), "cc by nc nd"),
    ("cc-by", "creative commons", "creative commons attribution(?: international| generic| unported)?(?: public)? licen[cs]e", (), ""),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike(?: licen[cs]e)?", ("2 0", "3 0", "4 0"), ""),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: licen[cs]e)?", ("2 0", "3 0", "4 0"), ""),
)
#: Sentences that occur only in the text or header of one license: label, keyword, pattern.
SENTENCES = (
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse or promote", "may be used to endorse or promote products derived from this software"),
    ("apache-2.0", "in compliance with", "you may not use this file except in compliance with the licen[cs]e"),
    ("gpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "provided as is", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("python-2.0", "spdx", "spdx licen[cs]e identifier python 2 0"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
)
#: Priorities that can hide a worse one.
BETTER = (1, 2, 3)
GRANT = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"


#: Before a short name; it may come after others, as in "Apache-2.0 OR MIT".
SPDX = "spdx licen[cs]e identifier (?:(?:[^ ]+ ){1,6}?(?:or|and) )?"


def signature_rules() -> list[tuple[int, str, str, str]]:
    """All rules as (priority, label, keyword, pattern over plain words); priority 1 is the best."""
    rules = [(1, label, keyword, pattern) for label, keyword, pattern in SENTENCES]
    for label, keyword, name, versions, short in LICENSES:
        # "mit" alone is a common word in other languages.
        granted = ("under mit", "of mit", "the mit") if short == "mit" else (short.split("(")[0],)
        if not short or re.fullmatch(name, short):
            granted = ()  # the name's own rules find it
        for version in versions:
            exact = f"{label}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"
            number = version if " " in version else f"{version}(?: 0)?"
            if f"{version} 1" in versions:
                number += "(?! 1 )"
            rules.append((2, exact, keyword, f"{name} (?:version |v )?v?{number}"))
            if short:
                rules.append((1, exact, "spdx", f"{SPDX}{short} {number}(?: only| or later)?"))
                rules += [(2, exact, key, f"{GRANT}{short} (?:version |v )?v?{number}") for key in granted]
        if short:
            rules.append((2 if versions else 1, label, "spdx", SPDX + short))
            rules += [(3, label, key, GRANT + short) for key in granted]
        rules.append((3, label, keyword, GRANT + name))
        rules.append((4, label, keyword, name))
    return list(dict.fromkeys(rules))


def keyword_gate() -> str:
    """A pattern for the keyword of any rule in words that single spaces part, by first letters, so that most words are passed over at once."""
    by_letter: dict[str, set[str]] = {}
    for _, _, keyword, _ in signature_rules():
        by_letter.setdefault(keyword[0], set()).add(keyword[1:])
    return "(?i:" + "|".join(f"{letter}(?:{'|'.join(sorted(rest))})" for letter, rest in sorted(by_letter.items())) + ")"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detect_licenses(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: ``n_words``, the detections that stand, and where the always-reported phrases occur.

    ``detections`` is an array of (priority, label, start, end) in words;
    ``phrases`` one of (label, places, first, last) for each phrase present.
    Null, empty and wordless texts have neither. Repeated rows each get a row;
    other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # One space before every word and one after the last, so words are counted by their spaces.
    spaced = docs.select(key, F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), rf"[{BETWEEN}]+", " ").alias("words"))
    gated = spaced.select(key, (_spaces(F.col("words")) - 1).cast("long").alias("n_words"), F.when(F.col("words").rlike(" " + keyword_gate()), F.translate("words", UPPER, LOWER)).alias("plain"))
    by_keyword: dict[str, list[dict]] = {}
    for priority, label, keyword, pattern in signature_rules():
        by_keyword.setdefault(keyword, []).append({"priority": priority, "label": label, "pattern": f" {pattern}(?= )"})
    keywords = F.from_json(
        F.lit(json.dumps([{"keyword": keyword, "rules": rules} for keyword, rules in by_keyword.items()])),
        "array<struct<keyword:string,rules:array<struct<priority:int,label:string,pattern:string>>>>",
    )

    def phrase(words: str, label: str) -> Column:
        parts = F.regexp_extract_all("plain", F.lit(rf"\G(?s)(.*?) {words}(?= )"), F.lit(0))
        size = len(words.split())
        places = F.struct(
            F.lit(label).alias("label"), F.size(parts).cast("long").alias("places"),
            (_spaces(F.get(parts, F.lit(0))) - size).cast("long").alias("first"), (_spaces(F.array_join(parts, "")) - size).cast("long").alias("last"),
        )
        return F.when(F.contains("plain", F.lit(f" {words} ")), places)

    def detections(rule: Column) -> Column:
        # Containers come before what they contain, and of equal places the better rule.
        def sortable(span: Column) -> Column:
            return F.struct(span["start"].alias("start"), (-span["end"]).alias("until"), rule["priority"].alias("priority"), rule["label"].alias("label"))

        return F.transform(all_matches(F.col("plain"), rule["pattern"], _spaces), sortable)

    # A keyword is looked for once for all its rules. To see that a rule has no match costs far less than to place its matches.
    named = F.filter(keywords, lambda k: F.contains(F.col("plain"), k["keyword"]))
    applicable = F.filter(F.flatten(named["rules"]), lambda rule: F.rlike(F.col("plain"), rule["pattern"]))
    found = gated.select(
        key, "n_words",
        F.when(F.col("plain").isNotNull(), F.array_sort(F.flatten(F.transform(applicable, detections)))).alias("all"),
        F.when(F.col("plain").isNotNull(), F.array_compact(F.array(*(phrase(*p) for p in PHRASES.items())))).alias("phrases"),
    )

    def judge(seen: Column, hit: Column) -> tuple[Column, Column]:
        """Compare a detection with the one before it and with the furthest end so far of each better priority."""
        end = -hit["until"]
        reached = [F.when((hit["priority"] == p) & (end > seen[f"end_{p}"]), end).otherwise(seen[f"end_{p}"]).alias(f"end_{p}") for p in BETTER]
        inside = F.greatest(*(F.when(hit["priority"] > p, seen[f"end_{p}"]).otherwise(F.lit(-1)) for p in BETTER)) >= end
        return F.struct(*reached, hit.alias("last")), ~inside & ~F.coalesce(seen["last"] == hit, F.lit(False))

    hit_type = "struct<start:int,until:int,priority:int,label:string>"
    start = F.struct(*(F.lit(-1).alias(f"end_{p}") for p in BETTER), F.lit(None).cast(hit_type).alias("last"))
    stands = scan(F.col("all"), start, f"struct<{','.join(f'end_{p}:int' for p in BETTER)},last:{hit_type}>", "boolean", judge)
    judged = F.filter(F.arrays_zip(F.col("all").alias("hit"), stands.alias("stands")), lambda j: j["stands"])
    standing = F.array_sort(F.transform(judged, lambda j: F.struct(*(j["hit"][name].alias(name) for name in ("priority", "label", "start")), (-j["hit"]["until"]).alias("end"))))
    return found.select(key, "n_words", F.coalesce(standing, F.array()).alias("detections"), F.coalesce("phrases", F.array()).alias("phrases"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document: label lists, phrase counts and places, and how strong the best evidence is."""
    found = detect_licenses(spark.read.parquet(table_path(data_dir, "documents")))
    base, more = F.transform("phrases", lambda p: p["label"]), F.transform("detections", lambda d: d["label"])
    best = F.array_min(F.transform("detections", lambda d: d["priority"]))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda total, p: total + p["places"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(best.isNotNull(), 1.1 - 0.1 * best).when(F.size("phrases") > 0, F.lit(0.7)).otherwise(F.lit(0.0)).cast("double").alias("score"),
    )

"""Finding licence notices with a positional index of rare words.

A notice is a short template of words with a key phrase that must stand in the text
word for word.  Over all documents the words of the templates are counted first; in
each key phrase the rarest one becomes its entry in the index, with its place in the
notice.  A document is then only looked up at the few places where such a rare word
stands: the place gives the start the notice would have, the key phrase is compared
there, and the notice's other words, weighted by rarity, say how well all of it fits.

Passages of whole licence texts are longer and vary.  Several rare words of each are
in the index; a passage is found where words of at least ``LEAST_FIT`` of its weight
stand at their places and its short mandatory phrases occur.

Only built-in functions are used.  Null and empty texts have no words and no
labels.  What is gathered on the driver is one count per template word.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.batches import table
from emporia.operators.lineage import materialize

# What stands between words once the text is in lower case: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, notice, key phrase inside the notice)
NOTICES = [
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0 1 0", "under cc0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
# Occurrences of these labels' key phrases above are counted and located.
COUNTED = ("mit", "apache-2", "cc-by-nc")

# (label, phrase): other names of licences, and the identifiers of source files.
NAMES = [
    ("mit", "the mit license mit"),
    ("mit", "mit license copyright"),
    ("epl", "eclipse public license"),
    ("isc", "under the isc license"),
    ("lgpl", "gnu library general public license"),
    ("cc0", "cc0 1 0 universal"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
] + [
    (label, f"spdx license identifier {name}")
    for label, name in [
        ("mit", "mit"), ("apache-2", "apache 2 0"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("lgpl", "lgpl"), ("agpl-3", "agpl 3 0"), ("mpl-2", "mpl 2 0"),
        ("bsd", "bsd"), ("isc", "isc"), ("epl", "epl"), ("cc0", "cc0 1 0"), ("unlicense", "unlicense"), ("cc-by-nc", "cc by nc"), ("cc-by-sa", "cc by sa"),
    ]
]

GPL_HEADER = "under the terms of the gnu general public license as published by the free software foundation either version {} of the license or at your option any later version"
# (label, passage, phrases that must occur in it)
PASSAGES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "associated documentation files"),
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "provided that the above copyright notice"),
    ),
    *[(f"gpl-{n}", GPL_HEADER.format(n), ("gnu general public license as published", f"version {n} of the license")) for n in (2, 3)],
]
ANCHORS = 4
LEAST_FIT = 0.5


PHRASES = [(*notice, notice[0] in COUNTED) for notice in NOTICES] + [(label, phrase, phrase, False) for label, phrase in NAMES]
VOCABULARY = sorted({w for _, words, *_ in PHRASES + PASSAGES for w in words.split()})


def look_up_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, the template words ``present`` and, where these fill some notice's phrases, all ``words``."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), BETWEEN), "")
    split = docs.withColumn("words", words).withColumn("present", F.array_intersect("words", F.array(*map(F.lit, VOCABULARY))))
    has_all = lambda phrase: F.size(F.array_except(F.array(*map(F.lit, phrase.split())), "present")) == 0
    possible = functools.reduce(Column.__or__, [has_all(key) for _, _, key, _ in PHRASES] + [has_all(" ".join(must)) for _, _, must in PASSAGES])
    return split.withColumns({"n_words": F.size("words").cast("long"), "words": F.when(possible, F.col("words"))})


def rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word over all documents."""
    seen = documents.select(F.explode("present").alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in seen.collect()}
    most = max(counts.values(), default=0)
    return {w: math.log(1 + (1 + most) / (1 + counts.get(w, 0))) for w in VOCABULARY}


def notice_index(idf: dict[str, float]) -> list[dict]:
    """Per notice its rarest key word, that word's place, and the words with their weights."""
    entries = []
    for label, notice, key, counted in PHRASES:
        words, phrase = notice.split(), key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        rare = max(range(len(phrase)), key=lambda i: (idf[phrase[i]], -i))
        total = sum(idf[w] for w in words)
        entries.append({"label": label, "counted": counted, "word": phrase[rare], "place": rare, "key": phrase, "before": at, "notice": words, "weights": [idf[w] / total for w in words]})
    return entries


def find_notices(words: Column, places: Column, entry: dict) -> Column:
    """Array of (label, start of the key phrase, fit) for one notice, from the places of rare words."""
    starts = F.transform(F.filter(places, lambda i: F.get(words, i) == entry["word"]), lambda i: i - entry["place"])
    phrase = F.array(*map(F.lit, entry["key"]))
    exact = F.filter(starts, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(entry["key"])) == phrase))
    fit = lambda s: sum((F.when(F.get(words, s + i - entry["before"]) == w, weight).otherwise(0.0) for i, (w, weight) in enumerate(zip(entry["notice"], entry["weights"]))), F.lit(0.0))
    return F.transform(exact, lambda s: F.struct(F.lit(entry["label"]).alias("label"), s.alias("start"), fit(s).alias("fit"), F.lit(entry["counted"]).alias("counted")))


def anchors(passage: str, idf: dict[str, float]) -> list[tuple[str, int]]:
    """The rarest words of a passage among those that stand in it once, with their places."""
    words = passage.split()
    return sorted(((w, i) for i, w in enumerate(words) if words.count(w) == 1), key=lambda x: (-idf[x[0]], x[1]))[:ANCHORS]


def find_passages(words: Column, places: Column, label: str, passage: str, must: tuple[str, ...], idf: dict[str, float]) -> Column:
    """As ``find_notices`` for a passage, with the place where it begins."""
    expected = passage.split()
    total = sum(idf[w] for w in expected)
    template = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("at"), F.lit(idf[w] / total).alias("weight")) for i, w in enumerate(expected)])
    starts_by = lambda word, at: F.transform(F.filter(places, lambda i: F.get(words, i) == word), lambda i: i - at)
    starts = F.array_distinct(F.concat(*[starts_by(word, at) for word, at in anchors(passage, idf)]))
    fit = lambda s: F.aggregate(template, F.lit(0.0), lambda sum_, t: sum_ + F.when(F.get(words, s + t["at"]) == t["word"], t["weight"]).otherwise(0.0))
    # A few words may have been put in or left out.
    around = lambda s: F.concat(F.lit(" "), F.array_join(F.slice(words, F.greatest(s - 5, F.lit(0)) + 1, len(expected) + 10), " "), F.lit(" "))
    holds = lambda s: functools.reduce(Column.__and__, [F.contains(around(s), F.lit(f" {m} ")) for m in must])
    return F.filter(F.transform(F.filter(starts, holds), lambda s: F.struct(F.lit(label).alias("label"), F.greatest(s, F.lit(0)).alias("start"), fit(s).alias("fit"), F.lit(False).alias("counted"))), lambda n: n["fit"] >= LEAST_FIT)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``: label, first word of the phrase or passage (from 0), fit (0 to 1) and whether it is counted."""
    looked_up = materialize(look_up_words(docs))
    idf = rarity(looked_up)
    index = notice_index(idf)
    rare = F.array(*[F.lit(w) for w in sorted({e["word"] for e in index} | {w for _, passage, _ in PASSAGES for w, _ in anchors(passage, idf)})])
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(rare, F.get("words", i)))
    placed = looked_up.withColumn("places", F.when(F.col("words").isNotNull(), places))
    found = F.concat(*[find_notices(F.col("words"), F.col("places"), e) for e in index], *[find_passages(F.col("words"), F.col("places"), *p, idf) for p in PASSAGES])
    empty = F.array().cast("array<struct<label:string,start:int,fit:double,counted:boolean>>")
    return placed.withColumn("notices", F.coalesce(F.when(F.size("places") > 0, found), empty)).drop("words", "places", "present")


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document: words, places of the counted phrases, labels, and the best fit of a notice."""
    base = F.filter("notices", lambda n: n["counted"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    found = scan_licenses(table(spark, source, "documents").select("doc_id", "text")).withColumn("base", base)
    starts = F.transform("base", lambda n: n["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("notices", lambda n: n["fit"])), F.lit(0.0))).alias("score"),
    )

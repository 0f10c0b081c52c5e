"""Find licence statements in texts through a positional index of rare licence words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.text import plain_words

# Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, statement and the phrase that must stand in it word for word.
TEMPLATES = [
    ("apache", "licensed under the apache license version", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("mpl", "subject to the terms of the mozilla public license v", "mozilla public license"),
]
# Versions that are named in the label if they follow the phrase.
VERSIONS = {"apache": ["1.0", "1.1", "2.0"], "gpl": ["1.0", "2.0", "3.0"], "mpl": ["1.0", "1.1", "2.0"]}
# Highest-IDF words of a template that the index holds.
RARE_WORDS = 4
# Least share of a template's words at their places.
MIN_COVERAGE = 0.6


def licence_word_counts(documents: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each template word occurs, over all documents."""
    vocabulary = sorted({w for _, statement, _ in TEMPLATES for w in statement.split()})
    present = F.array_intersect(F.array(*map(F.lit, vocabulary)), plain_words(F.col(text)))
    rows = documents.select(F.explode(present).alias("word")).groupBy("word").count().collect()  # one per template word
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def _literal_templates() -> Column:
    def words(x):
        return F.array(*map(F.lit, x.split()))
    return F.array(*[F.struct(
        F.lit(label).alias("label"), words(statement).alias("words"), words(phrase).alias("phrase"),
        F.lit(f" {statement} ".split(f" {phrase} ")[0].count(" ")).alias("at")) for label, statement, phrase in TEMPLATES])


def _postings(counts: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Word -> (template, place) for the rarest words of each template."""
    index: dict[str, list[tuple[int, int]]] = {}
    for t, (_, statement, _) in enumerate(TEMPLATES):
        words = statement.split()
        for word in sorted(set(words), key=lambda w: (counts[w], w))[:RARE_WORDS]:
            index.setdefault(word, []).extend((t, p) for p, w in enumerate(words) if w == word)
    return index


def _base_places(words: Column) -> Column:
    """(place, label) wherever a base phrase's words stand consecutively."""
    def label_at(word, i):
        found = F.lit(None).cast("string")
        for phrase, label in BASE_PHRASES.items():
            first, *rest = phrase.split()
            same = word == first
            for k, other in enumerate(rest, 1):
                same &= F.get(words, i + k) == other
            found = F.when(same, F.lit(label)).otherwise(found)
        return F.struct(i.cast("long").alias("at"), found.alias("label"))
    return F.filter(F.transform(words, label_at), lambda x: x["label"].isNotNull())


def _with_version(label: Column, words: Column, at: Column) -> Column:
    """The label with the version that the words from ``at`` on give, if it is a known one."""
    known = F.array(*[F.lit(f"{name}-{v}") for name, versions in VERSIONS.items() for v in versions])
    after = F.concat_ws(" ", *[F.get(words, at + k) for k in range(4)])
    number = r"^(?:version |v )?v?(\d+)(?: (\d)\b)?(?![^ ])"
    minor = F.regexp_extract(after, number, 2)
    full = F.concat(label, F.lit("-"), F.regexp_extract(after, number, 1), F.lit("."), F.when(minor == "", "0").otherwise(minor))
    return F.when(F.array_contains(known, full), full).otherwise(label)


def _template_matches(words: Column, index: dict[str, list[tuple[int, int]]]) -> Column:
    """(label, start, coverage) of the templates that rare words agree on and whose key phrase stands in place."""
    rare = F.array(*map(F.lit, index))
    postings = F.create_map(*[x for word, places in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")) for t, p in places]))])
    seen = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                    lambda x: F.array_contains(rare, x["w"]))
    starts = F.sort_array(F.flatten(F.transform(seen, lambda x: F.transform(
        F.element_at(postings, x["w"]), lambda p: F.struct(p["t"].alias("t"), (x["i"] - p["p"]).alias("start"))))))
    agreed = F.get(F.transform(F.array(starts), lambda s: F.array_distinct(
        F.filter(s, lambda x, i: F.coalesce(x == F.get(s, i - 1), F.lit(False))))), F.lit(0))

    def checked(x):
        def compare(template):
            def in_place(part, offset):
                same = F.transform(part, lambda w, k: F.coalesce(F.get(words, x["start"] + offset + k) == w, F.lit(False)))
                return F.size(F.filter(same, lambda s: s)) / F.size(part)
            end = x["start"] + template["at"] + F.size(template["phrase"])
            return F.struct(_with_version(template["label"], words, end).alias("label"), x["start"].alias("start"),
                            in_place(template["words"], F.lit(0)).alias("coverage"),
                            in_place(template["phrase"], template["at"]).alias("phrase"))
        return F.get(F.transform(F.array(F.get(_literal_templates(), x["t"])), compare), F.lit(0))

    found = F.filter(F.transform(agreed, checked), lambda m: (m["phrase"] == 1) & (m["coverage"] >= MIN_COVERAGE))
    return F.when(F.arrays_overlap(words, rare), found).otherwise(F.filter(found, lambda m: F.lit(False)))


def scan_licences(documents: DataFrame, text: str = "text", result: str = "licences") -> DataFrame:
    """Add a struct with the licence statements in each document.

    Fields: ``n_words``; ``base``, the places (from word 0) and labels of the
    base phrases; ``matches``, the templates found with start and coverage.
    Words are compared with A-Z lower-cased.  Null and empty texts hold
    nothing; other columns pass unchanged; an existing column of that name is
    replaced.  Labels of versioned licences name the version only where the
    text does, right after the licence's name.  The index holds each template's rarest words over all
    documents; two of them must agree on where the statement starts.
    """
    index = _postings(licence_word_counts(documents, text))
    return documents.withColumn(result, F.get(F.transform(F.array(plain_words(F.col(text))), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _base_places(w).alias("base"),
        _template_matches(w, index).alias("matches"))), F.lit(0)))

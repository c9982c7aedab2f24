"""Licence scan by a positional index of rare licence words.

Every licence notice is a template: its words, and inside them the key phrase
that must stand there word for word. Words are weighed by how few documents of
the corpus hold them. A document is looked up by its rarest licence words only:
an occurrence of a template's rarest key word fixes where the template would
start, the key phrase is verified there, and the other template words found at
their relative positions give the score. Everything runs as column expressions
inside one scan; only the document frequencies (one row per template word) are
aggregated first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import free_name

# What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: label, words, and the key phrase that it must hold (base notices are always reported)."""

    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    base: bool = False

    @staticmethod
    def of(label: str, text: str, key: str, base: bool = False) -> Notice:
        return Notice(label, tuple(text.split()), tuple(key.split()), base)

    @property
    def key_at(self) -> int:
        n = len(self.key)
        return next(i for i in range(len(self.words) - n + 1) if self.words[i : i + n] == self.key)


NOTICES = (
    Notice.of("mit", "released under the mit license", "mit license", base=True),
    Notice.of("apache", "licensed under the apache license version 2 0", "apache license", base=True),
    Notice.of("gpl", "licensed under the gnu general public license version 3", "general public license", base=True),
    Notice.of("cc-by", "licensed under cc by 4 0", "licensed under cc by"),
    Notice.of("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice.of("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice.of("cc-by", "licensed under the creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice.of("bsd", "released under the bsd 3 clause license", "bsd 3 clause"),
    Notice.of("bsd", "released under the bsd license", "bsd license"),
    Notice.of("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice.of("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice.of("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _strings(words) -> Column:
    return F.array(*map(F.lit, words))


def word_weights(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency of every key-phrase word over all documents; one row a word reaches the driver."""
    vocabulary = sorted({w for n in notices for w in n.key})
    held = docs.select(F.explode(F.array_intersect(_words(F.col(text)), _strings(vocabulary))).alias("word"))
    found = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return {w: -math.log1p(found.get(w, 0)) for w in vocabulary}


def _verified(words: Column, hits: Column, notice: Notice, rarest: str) -> Column:
    """Places of one notice: where its key phrase stands, and the share of its words at their relative positions."""
    offset, key_at = notice.key.index(rarest), notice.key_at

    def place(hit: Column) -> Column:
        start = hit["at"] - offset
        at = lambda i: F.get(words, start - key_at + i)
        held = sum((F.when(at(i) == w, 1).otherwise(0) for i, w in enumerate(notice.words)), F.lit(0))
        return F.struct(F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"), start.cast("long").alias("start"),
                        (held / len(notice.words)).alias("score"))

    def stands(hit: Column) -> Column:
        start = hit["at"] - offset
        met = hit["word"] == rarest
        for i, w in enumerate(notice.key):
            met = met & F.coalesce(F.get(words, start + i) == w, F.lit(False))
        return met

    return F.transform(F.filter(hits, stands), place)


def scan_licenses(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES,
                  weights: dict[str, float] | None = None) -> DataFrame:
    """Every row with two more columns: ``n_words``, and ``licenses``, an array of (label, base, start, score).

    ``start`` is the place of the key phrase's first word, counted from 0; ``score`` is the share of the
    notice's words that stand around it as in the notice. A null text has no words. All places are
    returned, repeated ones too. An input column of either name is replaced. ``weights`` may
    hold the word weights of an earlier scan.
    """
    weights = weights or word_weights(docs, text, notices)
    rarest = {n: max(n.key, key=lambda w: (weights[w], w)) for n in notices}
    anchors = _strings(sorted(set(rarest.values())))
    docs = docs.drop("n_words", "licenses")
    words, hits = free_name(docs, "words"), free_name(docs, "hits")
    numbered = F.transform(words, lambda w, i: F.when(F.array_contains(anchors, w), F.struct(w.alias("word"), i.alias("at"))))
    found = F.when(F.arrays_overlap(words, anchors), F.filter(numbered, lambda h: h.isNotNull()))
    places = F.flatten(F.array(*(_verified(F.col(words), F.col(hits), n, rarest[n]) for n in notices)))
    nothing = F.array().cast("array<struct<label:string,base:boolean,start:bigint,score:double>>")
    return (docs.withColumn(words, _words(F.col(text)))
            .withColumn(hits, found)
            .withColumn("n_words", F.size(words).cast("long"))
            .withColumn("licenses", F.when(F.col(hits).isNull(), nothing).otherwise(places))
            .drop(words, hits))

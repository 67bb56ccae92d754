"""Licence notices in documents, found through the positions of their rarest words.

A licence is known by passages of its notices, each with key phrases that must stand at their places.
The two key words of a passage that are rarest in the corpus are its postings. Every occurrence of such
a word proposes where the passage would start; a start on which both words agree is looked at, and
counts if all key phrases stand there. Words between the key phrases may differ.

The scan is made of DataFrame functions and shuffles nothing but the counts of licence words.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.sources.tables import read_table

#: Phrases that each name a licence by themselves.
BASE = {"mit": ["mit license"], "apache": ["apache license"], "gpl": ["general public license"]}
#: Passages of licence notices, as words in lower case. Key phrases stand in brackets.
NOTICES = {
    "agpl-3.0": [
        "[gnu affero general public license version 3]",
        "[gnu affero general public license] as published by the free software foundation either [version 3]",
    ],
    "apache-2.0": ["[apache license version 2 0]"],
    "bsd": ["[redistribution and use in source and binary forms] with or without modification are [permitted provided that the following conditions] are met"],
    "cc-by-4.0": ["[cc by 4 0]", "[creative commons attribution 4 0]"],
    "cc-by-nc-4.0": ["[cc by nc 4 0]", "[creative commons attribution noncommercial 4 0]"],
    "cc-by-sa-4.0": ["[cc by sa 4 0]", "[creative commons attribution sharealike 4 0]"],
    "gpl-2.0": [
        "[gnu general public license version 2]",
        "[gnu general public license] as published by the free software foundation either [version 2]",
        "[version 2 of the gnu general public license]",
    ],
    "gpl-3.0": [
        "[gnu general public license version 3]",
        "[gnu general public license] as published by the free software foundation either [version 3]",
        "[version 3 of the gnu general public license]",
    ],
    "lgpl": ["[gnu lesser general public license]"],
    "mit-text": [
        "[permission is hereby granted free of charge] to any person obtaining a copy of this software"
        " and associated documentation files the software [to deal in the software without restriction]"
    ],
    "mpl-2.0": ["[mozilla public license version 2 0]", "[mozilla public license v 2 0]"],
    "proprietary": ["[all rights reserved]"],
    "unlicense": ["[this is free and unencumbered software] released into the public domain"],
}
#: A place is kept as one number: the passage's above these bits, its start, raised by the margin, below.
_START_BITS, _MARGIN = 32, 1 << 10


def _passage(label: str, text: str, base: bool) -> dict:
    """The words of a passage and the places of its bracketed key phrases."""
    keys, at = [], 0
    for part in re.findall(r"\[[^]]*\]|[^\[]+", text):
        words = part.strip("[] ").split()
        if part.startswith("["):
            keys.append({"at": at, "words": words})
        at += len(words)
    return {"label": label, "base": base, "words": re.findall(r"\w+", text), "keys": keys}


PASSAGES = [_passage(label, f"[{phrase}]", True) for label, phrases in BASE.items() for phrase in phrases]
PASSAGES += [_passage(label, text, False) for label, texts in NOTICES.items() for text in texts]
VOCABULARY = sorted({word for passage in PASSAGES for key in passage["keys"] for word in key["words"]})


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """The IDF of each licence word over all rows of ``documents`` with an array ``words``."""
    present = documents.select(F.array_intersect(F.array(*map(F.lit, VOCABULARY)), "words").alias("present"))
    counts = present.select(F.explode_outer("present").alias("word")).groupBy("word").count().collect()
    found = {row["word"]: row["count"] for row in counts}
    return {word: math.log((1 + sum(found.values())) / (1 + found.get(word, 0))) for word in VOCABULARY}


def _constant(value: object, schema: str) -> Column:
    """A nested constant as one literal, which keeps plans small."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _postings(rarity: dict[str, float]) -> tuple[dict[str, list[dict]], dict[str, list[dict]]]:
    """The passages by their rarest and by their second rarest key word, with that word's place."""
    postings: tuple[dict[str, list[dict]], dict[str, list[dict]]] = ({}, {})
    for number, passage in enumerate(PASSAGES):
        places: dict[str, int] = {}
        for key in passage["keys"]:
            for i, word in enumerate(key["words"]):
                places.setdefault(word, key["at"] + i)
        rarest = sorted(places, key=lambda word: (-rarity[word], word))
        for table, word in zip(postings, rarest * 2):
            table.setdefault(word, []).append({"passage": number, "offset": places[word]})
    return postings


def with_places(documents: DataFrame, rarity: dict[str, float]) -> DataFrame:
    """Add ``places`` (label, base, start, share): all passages in the column ``words``.

    ``share`` is the share of the passage's words that stand at their places.
    """
    rarest, second = _postings(rarity)
    names = lambda *tables: _constant(sorted(set().union(*tables)), "array<string>")
    passages = _constant(PASSAGES, "array<struct<label: string, base: boolean, words: array<string>, keys: array<struct<at: int, words: array<string>>>>>")
    listed = names(rarest, second)
    hits = F.transform("words", lambda word, at: F.when(F.array_contains(listed, word), F.struct(word.alias("word"), at.alias("at"))))

    def proposed(postings: dict[str, list[dict]]) -> Column:
        table = _constant(postings, "map<string, array<struct<passage: long, offset: int>>>")
        number = lambda hit: lambda p: F.shiftleft(p["passage"], _START_BITS) + hit["at"] - p["offset"] + _MARGIN
        return F.flatten(F.array_compact(F.transform("hits", lambda hit: F.transform(table[hit["word"]], number(hit)))))

    def place(number: Column) -> Column:
        start = (number.bitwiseAND(F.lit((1 << _START_BITS) - 1)) - _MARGIN).cast("int")
        return F.struct(passages[F.shiftright(number, _START_BITS).cast("int")].alias("passage"), start.alias("start"))

    def there(p: Column) -> Column:
        first = F.greatest(p["start"], F.lit(0)) + 1
        return (p["start"] >= 0) & F.forall(p["passage"]["keys"], lambda key: F.slice("words", first + key["at"], F.size(key["words"])) == key["words"])

    def described(p: Column) -> Column:
        expected = p["passage"]["words"]
        standing = F.filter(expected, lambda word, i: F.coalesce(F.get("words", p["start"] + i) == word, F.lit(False)))
        share = F.size(standing) / F.size(expected)
        return F.struct(p["passage"]["label"].alias("label"), p["passage"]["base"].alias("base"), p["start"].alias("start"), share.alias("share"))

    found = documents.withColumn("hits", F.when(F.arrays_overlap(names(rarest), "words"), F.array_compact(hits)))
    found = found.withColumn("agreed", F.array_intersect(proposed(rarest), proposed(second)))
    places = F.transform(F.filter(F.transform("agreed", place), there), described)
    return found.withColumn("places", F.coalesce(places, F.array().cast("array<struct<label: string, base: boolean, start: int, share: double>>"))).drop("hits", "agreed")


def scan(documents: DataFrame) -> DataFrame:
    """Find licences in every row of ``documents`` with doc_id and text.

    Returns doc_id, n_words, n_base, the number of places with a base phrase, first_word and
    last_word, the first and last of these places, base_labels, labels, and score, the greatest share
    of a found passage's words that stand at their places, 0 without one. Labels are sorted and joined
    by commas, empty if there are none. Null and empty texts have no words; repeated rows are scanned
    each.
    """
    split = documents.select("doc_id", words(F.col("text")).alias("words"))
    found = with_places(split, word_rarity(split)).select("doc_id", F.size("words").cast("long").alias("n_words"), "places")
    found = found.withColumn("base", F.filter("places", lambda p: p["base"]))
    labels = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every whole document for licence notices; null texts have no words."""
    return scan(read_table(spark, data_dir, "documents"))

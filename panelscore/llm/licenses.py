"""License scan: exact phrases, and text blocks similar to known notices.

Notices are found by an exact set-similarity join between the blocks of all texts and the
notices' word sets. Words are ordered by how many blocks of the corpus hold them, rarest
first. A block that holds the share ``threshold`` of a notice's n words must hold one of its
n - ceil(threshold * n) + 1 rarest (prefix filter) and have enough distinct words that stand in
notices at all (length filter). If the first word in common has place i in the notice and
place j in the block, both in that order, at most the words from there on can be shared
(positional filter). Only blocks that pass are counted in full.

Some notices differ by a word or two. Of such similar notices found at the same place, only the
best stays: that with the largest share, then with the most words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.wordhash import PLAIN_WORDS, hash_words, hashed_texts

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening or characteristic sentences of common license notices.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
}
THRESHOLD = 0.8
#: Words per block; blocks overlap by half, so no notice of up to half a block is cut.
BLOCK = 64


def _words(text: str) -> np.ndarray:
    return hash_words(text.encode(), PLAIN_WORDS)


def phrase_places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand in a row."""
    n = len(words) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    found = np.flatnonzero(words[:n] == phrase[0])
    for i, w in enumerate(phrase[1:], 1):
        found = found[words[found + i] == w]
    return found


class NoticeIndex:
    """The notices' words as ranks in the global order, rarest first, and the filters on them."""

    def __init__(self, notices: Sequence[str], frequency: Mapping[int, int], threshold: float):
        self.sets = [np.unique(_words(text)) for text in notices]
        self.vocabulary = np.unique(np.concatenate(self.sets)) if self.sets else np.zeros(0, np.uint64)
        order = np.lexsort((self.vocabulary, [frequency.get(int(w), 0) for w in self.vocabulary]))
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self.ranks = [np.sort(self.rank[np.searchsorted(self.vocabulary, s)]) for s in self.sets]
        self.needed = [math.ceil(threshold * len(s) - 1e-9) for s in self.sets]
        self.prefixes = [r[: len(r) - need + 1] for r, need in zip(self.ranks, self.needed, strict=True)]
        self.rare = np.unique(np.concatenate(self.prefixes)) if self.sets else np.zeros(0, np.int64)
        self.similar = [
            [2 * len(np.intersect1d(a, b)) >= min(len(a), len(b)) for b in self.sets] for a in self.sets
        ]

    def search(self, words: np.ndarray, block: int) -> Iterator[tuple[int, int, int, float]]:
        """``(notice, first word, end, share)`` for every block that reaches the threshold."""
        if not len(self.vocabulary) or not len(words):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        ranks = np.where(self.vocabulary[at] == words, self.rank[at], -1)
        hits = np.flatnonzero(np.isin(ranks, self.rare))
        half = block // 2
        last = max(0, -(-(len(words) - block) // half))
        starts = np.unique(np.concatenate([hits // half - 1, hits // half]))
        for k in np.unique(np.clip(starts, 0, last)):
            held = np.unique(ranks[k * half : k * half + block])
            held = held[held >= 0]
            for notice, (full, prefix, need) in enumerate(zip(self.ranks, self.prefixes, self.needed, strict=True)):
                if len(held) < need:
                    continue
                first = np.flatnonzero(np.isin(prefix, held, assume_unique=True))
                if not len(first):
                    continue
                i, j = first[0], np.searchsorted(held, prefix[first[0]])
                if min(len(full) - i, len(held) - j) < need:
                    continue
                both = len(np.intersect1d(full, held, assume_unique=True))
                if both >= need:
                    yield notice, int(k * half), int(min(len(words), k * half + block)), both / len(full)

    def best(self, found: Sequence[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
        """Without the blocks that a similar notice fits better at the same place."""
        fit = lambda x: (x[3], len(self.sets[x[0]]))
        return [
            x for x in found
            if not any(self.similar[x[0]][y[0]] and y[1] < x[2] and x[1] < y[2] and fit(y) > fit(x) for y in found)
        ]


def word_frequencies(docs: DataFrame, notices: Sequence[str], block: int = BLOCK) -> dict[int, int]:
    """In how many places of the corpus each word of the notices stands."""
    vocabulary = np.unique(np.concatenate([_words(n) for n in notices])) if notices else np.zeros(0, np.uint64)
    if not len(vocabulary):
        return {}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for pdf in batches:
            for words in hashed_texts(pdf["text"], PLAIN_WORDS):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        yield pd.DataFrame({"place": np.arange(len(vocabulary)), "n": total})

    rows = docs.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[r.place]): r.n for r in rows}


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    threshold: float = THRESHOLD,
    block: int = BLOCK,
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``; ``phrases``, an array of label and
    ``start`` (in words, from 0) for each place of a phrase; and ``notices``, an array of label,
    ``start``, ``end`` and the ``share`` of the notice's words that this block holds. Where similar
    notices overlap, the best one is named.

    Words are runs of ASCII letters, digits and other characters beyond ASCII, in lower case.
    Null and empty texts have no words and no findings. Repeated rows each get a row.
    """
    index = NoticeIndex(list(notices), word_frequencies(docs, list(notices)), threshold)
    names = list(notices.values())
    wanted = [(_words(p), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for words in hashed_texts(pdf["text"], PLAIN_WORDS):
                places = [{"label": label, "start": int(i)} for p, label in wanted for i in phrase_places(words, p)]
                blocks = [
                    {"label": names[k], "start": a, "end": b, "share": share} for k, a, b, share in index.best(list(index.search(words, block)))
                ]
                out.append((len(words), places, blocks))
            found = pd.DataFrame(out, columns=["n_words", "phrases", "notices"])
            yield found.assign(doc_id=pdf["doc_id"].astype("Int64").array)[["doc_id", "n_words", "phrases", "notices"]]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        scan,
        "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
        "notices array<struct<label:string,start:long,end:long,share:double>>",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of every document. ``score`` is 1 where a phrase names a license, else
    the largest share of a notice that one block holds, else 0."""
    labels = lambda c: F.concat_ws(",", F.array_sort(F.array_distinct(c)))
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )

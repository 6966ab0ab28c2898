"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its character trigrams (over UTF-8 bytes, in
lower case, hashed into ``DIMENSIONS`` places). Every language has several centroids, found by
spherical k-means, so that one language's different kinds of text need not share a mean. The
nearest centroid by cosine names the language. A text that is farther from all centroids than
texts of its length ever are in training is rejected.

Document frequencies are counted over all training rows, in Spark. Centroids are fitted on
at most about ``SAMPLE`` rows per language, chosen by a hash of the text, in one task per
language; only centroids and cosines reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.tables import buckets, portions

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE = 1500
CHUNK = 256
UNKNOWN = "und"

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram stands in the text's words; runs of other characters
    count as one blank."""
    data = _LETTERS[np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), dtype=np.uint8)]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data = data[keep].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(DIMENSIONS, dtype=np.int64)
    code = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(20), minlength=DIMENSIONS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows."""
    rows = np.log1p(counts).astype(np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class LanguageModel(NamedTuple):
    """``floor[k]``: the least cosine accepted for texts with about 2^k distinct trigrams."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floor: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score (0 to 1) and whether it is rejected, for each text."""
        out = []
        for at in range(0, len(texts), CHUNK):
            part = [t if isinstance(t, str) else "" for t in texts[at : at + CHUNK]]
            counts = np.stack([trigram_counts(t) for t in part])
            near = _weighted(counts, self.idf) @ self.centroids.T if len(self.languages) else np.zeros((len(part), 0))
            level = _level(counts)
            for text, row, k in zip(part, near, level, strict=True):
                if not len(row) or not any(map(str.isalpha, text)):
                    out.append((UNKNOWN, 0.0, True))
                else:
                    best = int(np.argmax(row))
                    out.append((self.languages[best], float(min(1, max(0, row[best]))), bool(row[best] < self.floor[k])))
        return out


def _level(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def _cluster(rows: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means from well separated starts."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.integers(len(rows), size=1)]
    while len(centres) < min(k, len(rows)):
        far = 1 - (rows @ centres.T).max(axis=1).clip(0, 1)
        centres = np.vstack([centres, rows[rng.choice(len(rows), p=far / far.sum())] if far.sum() > 1e-6 else rows[0]])
    for _ in range(12):
        own = np.argmax(rows @ centres.T, axis=1)
        for j in set(own.tolist()):
            mean = rows[own == j].sum(axis=0)
            centres[j] = mean / max(np.linalg.norm(mean), 1e-9)
    return centres


def fit_languages(docs: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the rows of ``docs`` (``text``, ``lang``) with both values set. ``sample``
    bounds the rows per language that centroids are fitted on (in expectation)."""
    known = docs.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(DIMENSIONS, dtype=np.int64)
        rows: dict[str, int] = {}
        for pdf in batches:
            for text in pdf["text"]:
                seen += trigram_counts(text) > 0
            for lang, n in pdf["lang"].value_counts().items():
                rows[lang] = rows.get(lang, 0) + int(n)
        yield pd.DataFrame({
            "lang": np.array([None] * DIMENSIONS + list(rows), dtype=object),
            "place": np.append(np.arange(DIMENSIONS), [-1] * len(rows)),
            "n": np.append(seen, list(rows.values())).astype(np.int64),
        })

    totals = (
        known.mapInPandas(frequencies, "lang string, place int, n long")
        .repartition(max(1, min(8, buckets(docs.sparkSession))), "place", "lang").groupBy("lang", "place").agg(F.sum("n").alias("n")).collect()
    )
    sizes = {r.lang: r.n for r in totals if r.place < 0}
    frequency = np.zeros(DIMENSIONS)
    for r in totals:
        if r.place >= 0:
            frequency[r.place] = r.n
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)).astype(np.float32) + np.float32(0.1)

    place = (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)).cast("double")
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample / n)).otherwise(share)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in portions(batches):
            counts = [trigram_counts(t).clip(0, 65535).astype(np.uint16).tobytes() for t in pdf["text"]]
            yield pd.DataFrame({"lang": pdf["lang"], "counts": counts})

    def cluster(part: pd.DataFrame) -> pd.DataFrame:
        """One language's centroids, and level and best cosine of each row they were fitted on."""
        counts = np.stack([np.frombuffer(c, dtype=np.uint16) for c in part.sort_values("counts")["counts"]])
        rows = _weighted(counts, idf)
        found = _cluster(rows, centroids)
        near = np.column_stack([_level(counts), (rows @ found.T).max(axis=1)])
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "centres": [found.tobytes()], "near": [near.tobytes()]})

    chosen = known.where(place < share).mapInPandas(features, "lang string, counts binary")
    fitted = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centres binary, near binary").collect()
    centres, names, accepted = [], [], []
    for r in sorted(fitted, key=lambda r: r.lang):
        found = np.frombuffer(r.centres, dtype=np.float32).reshape(-1, DIMENSIONS)
        centres.append(found)
        names += [r.lang] * len(found)
        accepted.append(np.frombuffer(r.near, dtype=np.float64).reshape(-1, 2))
    if not centres:
        return LanguageModel(idf, np.zeros((0, DIMENSIONS), np.float32), (), np.zeros(14))
    seen = np.concatenate(accepted)
    floor = np.array([
        0.5 * np.quantile(near, 0.001) if len(near := seen[np.abs(seen[:, 0] - k) <= 1, 1]) >= 50 else 0.0
        for k in range(14)
    ])
    return LanguageModel(idf, np.vstack(centres), tuple(names), floor)


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = LanguageModel(*shared.value).predict(texts.tolist())
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return predict(F.col("text").cast("string"))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` added (replacing columns of these
    names). Only the text is looked at. A text that is null or has no letter is ``und``, scores
    0 and is rejected; so is every text if the model has learned no language."""
    found = docs.withColumn("_found", _prediction(docs, model))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "rejected")}).drop("_found")


def is_rejected(docs: DataFrame, model: LanguageModel) -> Column:
    """Whether the text of a row of ``docs`` is rejected."""
    return _prediction(docs, model)["rejected"]


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents that models don't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")

"""Benchmark decontamination by latent semantic retrieval.

Passages of the corpus are TF-IDF vectors over hashed words. A randomised singular value
decomposition, computed from one pass of partial sums over all passages, gives a latent space
in which every direction counts alike, so that what a passage shares with all others weighs
little. Passages near a benchmark item by cosine are candidates. A candidate is a leak if the
longest common subsequence of words covers most of the item, or a good part of it together
with the item's answer, its last sentence. This also finds items whose wording was edited.
Items of a few words say too little for that; they are found as whole phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.wordhash import PLAIN_WORDS, hash_words, hashed_texts, mix

PLACES_BITS = 12
RANK, EXTRA = 64, 16
#: Passages are windows of two cells; windows start at every cell.
CELL = 16
MIN_COSINE = 0.4
#: Words compared before and after the place where an item would stand.
SLACK = 2 * CELL
#: Least share of an item's words in a common subsequence; the second holds with the answer.
MIN_SHARE, MIN_SHARE_ANSWERED, MIN_ANSWER = 0.75, 0.6, 0.9
#: Items with fewer words must stand in a text as a whole phrase.
MIN_WORDS = 8
#: Items searched for at a time, and characters of these from which on no more are added.
ITEMS, ITEM_CHARS = 20_000, 10_000_000
#: Windows of texts, and windows of items, compared at a time.
_BLOCK = 4096
_SLICES = 16
_CHUNK = 200_000


def _places(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - PLACES_BITS)).astype(np.uint16)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    """Word hashes of the texts, some 200,000 words at a time."""
    held, size = [], 0
    for words in hashed_texts(texts, PLAIN_WORDS):
        held.append(words)
        size += len(words)
        if size > _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _cells(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First entries of consecutive cells of joined runs (``sizes``), and how many each run has."""
    counts = -(-sizes // width)
    begin = np.repeat(np.cumsum(sizes) - sizes, counts)
    return begin + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * width, counts


def _cell_sums(table: np.ndarray, index: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The sum of ``table[index]`` over each cell, entry by entry for all cells at once."""
    size, last = np.diff(np.append(first, len(index))), len(index) - 1
    padded = np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])
    total = np.zeros((len(first), table.shape[1]), table.dtype)
    for i in range(width):
        total += padded[np.where(i < size, index[np.minimum(first + i, last)], len(table))]
    return total


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start up to its end, and which range each belongs to."""
    counts = np.maximum(end - start, 0)
    row = np.repeat(np.arange(len(start)), counts)
    return row, np.arange(len(row)) + np.repeat(start - np.cumsum(counts) + counts, counts)


class LatentSpace(NamedTuple):
    """``project[place]``: what a word adds to its passage's latent vector."""

    project: np.ndarray

    def windows(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of all windows, their text and their first word."""
        words = np.concatenate(texts)
        if not len(words):
            return np.zeros((0, self.project.shape[1]), np.float32), np.zeros(0, int), np.zeros(0, int)
        first, counts = _cells(np.array([len(t) for t in texts]), CELL)
        cells = _cell_sums(self.project, _places(words), first, CELL)
        owner = np.repeat(np.arange(len(texts)), counts)
        pairs = owner[1:] == owner[:-1]
        cells[:-1][pairs] += cells[1:][pairs]
        last = np.append(~pairs, True)
        keep = ~last | np.repeat(counts == 1, counts)  # a text's last cell is part of a window already
        order = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        vectors = cells[keep]
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), owner[keep], order[keep] * CELL


def fit_latent_space(docs: DataFrame, rank: int = RANK, seed: int = 11) -> LatentSpace:
    """The leading ``rank`` directions of all passages of ``docs`` (``text``)."""
    places, width = 1 << PLACES_BITS, rank + EXTRA

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(places, dtype=np.int64)
        for pdf in batches:
            for words in hashed_texts(pdf["text"], PLAIN_WORDS):
                total += np.bincount(_places(words), minlength=places)
        yield pd.DataFrame({"place": np.arange(places), "n": total})

    frequency = np.zeros(places)
    for r in docs.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        frequency[r.place] = r.n
    idf = np.log((1 + frequency.sum()) / (1 + frequency)).astype(np.float32)
    probe = np.random.default_rng(seed).normal(size=(places, width)).astype(np.float32)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """This task's part of (passages' transpose) x passages x probe."""
        weighted, total = probe * idf[:, None], np.zeros((places, width))
        for pdf in batches:
            for texts in _chunks(pdf["text"]):
                place = _places(np.concatenate(texts))
                if not len(place):
                    continue
                first, _ = _cells(np.array([len(t) for t in texts]), 2 * CELL)
                passages = _cell_sums(weighted, place, first, 2 * CELL)
                owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(place))))
                order = np.argsort(place, kind="stable")
                held = place[order]
                heads = np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1])))
                cells, counts = _cells(np.diff(np.append(heads, len(held))), CELL)
                sums = _cell_sums(passages, owner[order], cells, CELL)
                total[held[heads]] += np.add.reduceat(sums, np.cumsum(counts) - counts)
        total *= idf[:, None]
        for k, part in enumerate(np.split(total.astype(np.float32), _SLICES)):
            yield pd.DataFrame({"slice": [k], "part": [part.tobytes()]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, dtype=np.float32) for x in pdf["part"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"slice": pdf["slice"].iloc[:1].to_numpy(), "part": [total.astype(np.float32).tobytes()]})

    parts = docs.select("text").mapInPandas(gather, "slice int, part binary")
    sums = parts.groupBy("slice").applyInPandas(add, "slice int, part binary").collect()
    summed = {r.slice: np.frombuffer(r.part, dtype=np.float32) for r in sums}
    if not summed:
        return LatentSpace(np.zeros((places, rank), np.float32))
    image = np.concatenate([summed[k] for k in range(_SLICES)]).reshape(places, width).astype(np.float64)
    # The passages' Gram matrix from its image of a random probe (Nystroem), then its directions.
    core = probe.T.astype(np.float64) @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    keep = values > max(values.max(), 0) * 1e-9
    half = image @ (vectors[:, keep] / np.sqrt(values[keep])) if keep.any() else np.zeros((places, 1))
    directions, strength, _ = np.linalg.svd(half, full_matrices=False)
    usable = strength[:rank] > max(strength[0], 1e-9) * 1e-6
    return LatentSpace((idf[:, None] * directions[:, :rank][:, usable] / strength[:rank][usable]).astype(np.float32))


def common_subsequence(a: Sequence[int], b: Iterable[int]) -> int:
    """Length of the longest common subsequence, by one addition per element of ``b``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        if hit := free & places.get(x, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


class Item(NamedTuple):
    item_id: int
    words: np.ndarray
    answer: np.ndarray


def benchmark_items(rows: Iterable[tuple[int, str | None]]) -> list[Item]:
    """Items with their words and their answer's; those without words are left out."""
    out = []
    for item_id, text in rows:
        words = hash_words((text or "").encode(), PLAIN_WORDS)
        if item_id is not None and len(words):
            last = [s for s in re.split(r"[.!?\n]+", text) if len(hash_words(s.encode(), PLAIN_WORDS))][-1]
            out.append(Item(int(item_id), words, hash_words(last.encode(), PLAIN_WORDS)))
    return out


class Leak(NamedTuple):
    item_id: int
    share: float
    answered: bool
    start: int


def _phrase_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    keys = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        keys = mix(keys + words[i : i + len(keys)])
    return keys


class PhraseFinder:
    """Finds items in texts where all their words stand one after the other."""

    def __init__(self, items: Iterable[Item]):
        self.items: dict[int, dict[int, list[int]]] = {}
        for item in items:
            size = len(item.words)
            self.items.setdefault(size, {}).setdefault(int(_phrase_keys(item.words, size)[0]), []).append(item.item_id)
        self.keys = {size: np.array(list(held), dtype=np.uint64) for size, held in self.items.items()}

    def find(self, words: np.ndarray) -> Iterator[Leak]:
        """Each item in the text, at its first place."""
        for size, wanted in self.keys.items():
            keys = _phrase_keys(words, size)
            at = np.flatnonzero(np.isin(keys, wanted))
            for key, first in zip(*np.unique(keys[at], return_index=True), strict=True):
                for item_id in self.items[size][int(key)]:
                    yield Leak(item_id, 1.0, True, int(at[first]))


class LeakFinder:
    """Finds leaked items in texts."""

    def __init__(self, space: LatentSpace, items: Sequence[Item]):
        self.space, self.phrases = space, PhraseFinder(i for i in items if len(i.words) < MIN_WORDS)
        self.items = items = [i for i in items if len(i.words) >= MIN_WORDS]
        if items:
            self.vectors, self.owner, self.offset = space.windows([i.words for i in items])
            self.sizes = np.array([len(i.words) for i in items])
            self.begin = np.append(0, np.cumsum(self.sizes))
            self.places = _places(np.concatenate([i.words for i in items]))

    def find(self, texts: Iterable[str | None]) -> Iterator[list[Leak]]:
        """The leaks of each text, best place per item."""
        for part in _chunks(texts):
            found = [{leak.item_id: leak for leak in self.phrases.find(words)} for words in part]
            if self.items:
                vectors, owner, first = self.space.windows(part)
                begin = np.cumsum([0, *map(len, part)])
                places = _places(np.concatenate(part))
                for at, to in product(range(0, len(vectors), _BLOCK), range(0, len(self.vectors), _BLOCK)):
                    w, v = np.nonzero(vectors[at : at + _BLOCK] @ self.vectors[to : to + _BLOCK].T >= MIN_COSINE)
                    w, v = w + at, v + to
                    tried = np.column_stack([owner[w], self.owner[v], first[w] - self.offset[v]])
                    for text, item, place in np.unique(self._promising(tried, begin, places), axis=0).tolist():
                        leak = self._compare(part[text], self.items[item], place)
                        if leak and leak.share > found[text].get(leak.item_id, leak._replace(share=0)).share:
                            found[text][leak.item_id] = leak
            yield from (sorted(x.values()) for x in found)

    def _promising(self, tried: np.ndarray, begin: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Those of the rows (text, item, place) where enough of the item's words stand around the
        place in any order; the others can't have a common subsequence of the least share."""
        keep = np.zeros(len(tried), dtype=bool)
        for at in range(0, len(tried), 256):
            text, item, place = tried[at : at + 256].T
            start, end = begin[text] + np.maximum(0, place - SLACK), begin[text] + place + self.sizes[item] + SLACK
            row, word = _ranges(start, np.minimum(end, begin[text + 1]))
            near = np.zeros((len(text), 1 << PLACES_BITS), dtype=bool)
            near[row, places[word]] = True
            row, word = _ranges(self.begin[item], self.begin[item + 1])
            held = np.bincount(row[near[row, self.places[word]]], minlength=len(text))
            keep[at : at + 256] = held >= MIN_SHARE_ANSWERED * self.sizes[item]
        return tried[keep]

    def _compare(self, words: np.ndarray, item: Item, place: int) -> Leak | None:
        """Compare the item with the words around where it would stand."""
        start = max(0, place - SLACK)
        around = words[start : place + len(item.words) + SLACK].tolist()
        share = common_subsequence(item.words.tolist(), around) / len(item.words)
        if share < MIN_SHARE_ANSWERED:
            return None
        answered = common_subsequence(item.answer.tolist(), around) >= MIN_ANSWER * len(item.answer)
        return Leak(item.item_id, share, answered, start) if share >= MIN_SHARE or answered else None


def _finders(docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None) -> Iterator:
    """One shared set of items and space after the other, each bounded by ``ITEMS`` and ``ITEM_CHARS``."""
    space = space or fit_latent_space(docs)
    held, size = [], 0
    for r in benchmark.select("item_id", "text").toLocalIterator():
        held.append((r.item_id, r.text))
        size += len(r.text or "")
        if len(held) == ITEMS or size >= ITEM_CHARS:
            yield docs.sparkSession.sparkContext.broadcast((space, benchmark_items(held)))
            held, size = [], 0
    yield docs.sparkSession.sparkContext.broadcast((space, benchmark_items(held)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None = None) -> DataFrame:
    """``doc_id, item_id, share, answered, start`` for each item of ``benchmark`` (``item_id``,
    ``text``) found in a row of ``docs`` (``doc_id``, ``text``); ``start`` is the word from which the
    text was compared. Null, empty and clean texts have no row. Items of fewer than ``MIN_WORDS``
    words are found as whole phrases, even a single common word, so leave out of ``benchmark`` what
    gives nothing away. Items without id or words are not searched for. Repeated rows each have theirs."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    results = []
    for shared in _finders(docs, benchmark, space):

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = LeakFinder(*shared.value)
            for pdf in batches:
                out = [(d, *leak) for d, leaks in zip(pdf["doc_id"].astype("Int64"), finder.find(pdf["text"]), strict=True) for leak in leaks]
                if out:
                    found = pd.DataFrame(out, columns=["doc_id", "item_id", "share", "answered", "start"])
                    yield found.assign(doc_id=found["doc_id"].astype("Int64"))

        results.append(rows.mapInPandas(search, "doc_id long, item_id long, share double, answered boolean, start long"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def _is_clean(shared):
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(*shared.value)
        for texts in batches:
            yield pd.Series([not leaks for leaks in finder.find(texts)], dtype=bool)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no item of ``benchmark``."""
    for shared in _finders(docs, benchmark, space):
        docs = docs.where(_is_clean(shared)(F.col("text").cast("string")))
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in ``documents``."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))

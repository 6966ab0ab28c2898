"""Removal of repeated passages, by a sparse distributed suffix array.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is removed. Sorting a
suffix for every byte would multiply the corpus a hundredfold, so suffixes start only at
anchors: in each string of ``LENGTH`` bytes, the place of the ``GRAM``-byte piece with the
smallest hash. Equal strings have equal anchors, so they meet under the same suffix. Each
anchor stands for a run of consecutive strings.

1. Anchors are exchanged by the hash of their piece, together with a hash of all bytes that
   their strings cover. If an earlier anchor has both, all its strings are repeats.
2. Pieces with several surroundings need their bytes. The suffixes from these anchors are
   range-partitioned by their leading bytes, with splitters that Spark samples; equal leading
   bytes share a bucket, so no run of equal suffixes crosses a boundary. Each bucket sorts its
   strings by place relative to the anchor and content, and all but the first of equal strings
   are repeats. A piece with very many surroundings has its strings sent one by one, with all
   their bytes as the leading ones, so that it spreads over buckets. Of equal ones among these,
   each block of documents sends only its first, so a common passage costs one row per block.
3. The found runs return to their documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.tables import portions, stored, text_buckets
from panelscore.llm.wordhash import PIECE, byte_sums, mix

LENGTH = 100
GRAM = 32
#: Surroundings of one piece from which on its strings are exchanged one by one.
SPREAD = 2000
#: A bucket is worked on in so many parts.
PARTS = 8
#: Suffixes compared at a time.
ROWS = 8000

_LAST = np.int64(2**63 - 1)
_RUN = np.dtype([("doc", "<i8"), ("text", "<u4"), ("start", "<u4"), ("end", "<u4"), ("anchor", "<u4"), ("kind", "u1")])
_REPEAT, _OPEN, _SPREAD = 0, 1, 2


def _row_key(doc: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(doc.astype(np.int64).view(np.uint64)) + text.astype(np.uint64)


def _block(runs: np.ndarray, n: int) -> np.ndarray:
    """The block of each run's document; ``remove_repeats`` deals documents in the same way."""
    return ((runs["doc"] % n + runs["text"].astype(np.int64) % n) % n).astype(np.int32)


def _anchors_of_piece(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    sums, down = byte_sums(data)
    grams = mix((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    window, count = length - gram + 1, len(data) - length + 1
    # The smallest hash with its place in the low bits: the first one wins a tie.
    low = np.uint64(0xFFFFFFFF)
    least, size = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[window - size : window - size + count])
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.append(first[1:], count) - 1
    at = at[first]
    around = mix((sums[last + length] - sums[first]) * down[first] + mix(((at - first) * 256 + last - first + 1).astype(np.uint64)))
    return grams[at], around, at, first, last


def anchors(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """For each anchor: the hash of its piece, the hash of all its strings' bytes, its offset,
    and the first and last start of its strings."""
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    parts = []
    for at in range(0, len(data) - length + 1, PIECE):  # pieces overlap: every string is in one
        found = _anchors_of_piece(data[at : at + PIECE + length - 1], length, gram)
        parts.append((*found[:2], *(x + at for x in found[2:])))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _bytes(text: object) -> bytes:
    return text.encode() if isinstance(text, str) else b""


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs of repeated strings, with those that touch or overlap made one."""
    runs = np.sort(runs, order=["doc", "text", "start"])
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["text"][1:] != runs["text"][:-1]) | (runs["start"][1:] > runs["end"][:-1])
    heads = np.flatnonzero(new)
    joined = runs[heads]
    joined["end"] = runs["end"][np.append(heads[1:], len(runs)) - 1]
    return joined


def _first_strings(strings: Iterator[tuple[bytes, tuple[int, int, int]]]) -> tuple[dict[bytes, tuple], list[tuple]]:
    """The first place (document, text, start) of each string, and all other places."""
    first, others = {}, []
    for string, place in strings:
        known = first.setdefault(string, place)
        if known is not place:
            first[string] = min(known, place)
            others.append(max(known, place))
    return first, others


def _found_runs(docs: DataFrame, n: int, length: int, gram: int, spread: int) -> DataFrame:
    """Runs of repeated strings, and the anchors whose bytes must be compared, packed by the
    block of their document."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in portions(batches):
            texts = list(map(_bytes, pdf["text"]))
            found = [anchors(np.frombuffer(t, dtype=np.uint8), length, gram) for t in texts]
            piece, around, at, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
            if not len(piece):
                continue
            who = np.repeat(np.arange(len(texts)), [len(x[0]) for x in found])
            ids, crc = pdf["id"].to_numpy(np.int64), np.array([zlib.crc32(t) for t in texts], dtype=np.uint32)
            # Anchors have small hashes; only the low bits are even.
            bucket = (piece & np.uint64(0xFFFFFFFF)) * np.uint64(n) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(n + 1))
            six = lambda x: (x << np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
            for k in np.flatnonzero(np.diff(cuts)):
                mine = order[cuts[k] : cuts[k + 1]]
                present, local = np.unique(who[mine], return_inverse=True)
                yield pd.DataFrame({
                    "bucket": [int(k)], "piece": [six(piece[mine])], "around": [six(around[mine])],
                    "local": [local.astype("<u4").tobytes()], "ids": [ids[present].tobytes()], "crc": [crc[present].tobytes()],
                    "first": [first[mine].astype("<u4").tobytes()],
                    "lead": [(at - first)[mine].astype(np.uint8).tobytes()], "more": [(last - first)[mine].astype(np.uint8).tobytes()],
                })

    def wide(x: bytes) -> np.ndarray:
        out = np.zeros((len(x) // 6, 8), dtype=np.uint8)
        out[:, :6] = np.frombuffer(x, dtype=np.uint8).reshape(-1, 6)
        return out.view(np.uint64).ravel()

    def pack(runs: np.ndarray) -> Iterator[pd.DataFrame]:
        if not len(runs):
            return
        block, is_open = _block(runs, n), bool(runs["kind"][0] != _REPEAT)
        order = np.lexsort((runs["start"], runs["doc"], block))
        cuts = np.searchsorted(block[order], np.arange(n + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            yield pd.DataFrame({"block": [int(k)], "open": [is_open], "runs": [runs[order[cuts[k] : cuts[k + 1]]].tobytes()]})

    def unpack(r, part: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys and runs of a parcel that fall in one part of the hash range."""
        piece = wide(r.piece)
        mine = np.flatnonzero((piece >> np.uint64(16)) % np.uint64(PARTS) == part)
        local, first = np.frombuffer(r.local, dtype="<u4")[mine], np.frombuffer(r.first, dtype="<u4")[mine]
        new = np.zeros(len(local), dtype=_RUN)
        new["doc"], new["text"] = np.frombuffer(r.ids, dtype=np.int64)[local], np.frombuffer(r.crc, dtype=np.uint32)[local]
        new["start"], new["anchor"] = first, first + np.frombuffer(r.lead, dtype=np.uint8)[mine]
        new["end"] = first + np.frombuffer(r.more, dtype=np.uint8)[mine] + length
        return np.stack([piece[mine], wide(r.around)[mine]]), new

    def firsts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first anchor of each piece and surroundings, and the repeats of these."""
        keys, runs = np.concatenate([k for k, _ in parts], axis=1), np.concatenate([r for _, r in parts])
        order = np.lexsort((runs["start"], runs["text"], runs["doc"], keys[1], keys[0]))
        keys, runs = keys[:, order], runs[order]
        same = np.zeros(len(runs), dtype=bool)
        same[1:] = (keys[:, 1:] == keys[:, :-1]).all(axis=0)
        # A row that comes twice is one document; it doesn't repeat itself.
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(runs))))
        twin = same & (runs["doc"] == runs["doc"][head]) & (runs["text"] == runs["text"][head]) & (runs["start"] == runs["start"][head])
        return keys[:, ~same], runs[~same], runs[same & ~twin]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Works on one part of the hash range at a time and keeps only first anchors, so
        memory is bounded by what is distinct in a bucket."""
        known = [[np.zeros((2, 0), np.uint64), np.zeros(0, _RUN)] for _ in range(PARTS)]
        waiting, held = [], 0

        def settle() -> Iterator[pd.DataFrame]:
            nonlocal waiting, held
            for part in range(PARTS):
                *known[part], repeats = firsts([known[part], *(unpack(r, part) for r in waiting)])
                yield from pack(repeats)
            waiting, held = [], 0

        for pdf in batches:
            for r in pdf.itertuples():
                waiting.append(r)
                held += len(r.lead)
                if held > 2_000_000 + sum(len(r) for _, r in known):
                    yield from settle()
        yield from settle()
        for keys, runs in known:
            if len(runs):
                first = np.flatnonzero(np.concatenate(([True], keys[0, 1:] != keys[0, :-1])))
                size = np.diff(np.append(first, len(runs)))
                runs["kind"] = np.repeat(np.where(size > spread, _SPREAD, _OPEN), size)
                yield from pack(runs[np.repeat(size > 1, size)])

    parcels = docs.select("id", "text").mapInPandas(
        send,
        "bucket int, piece binary, around binary, local binary, ids binary, crc binary, first binary, lead binary, more binary",
    )
    return parcels.repartition(n, "bucket").mapInPandas(compare, "block int, open boolean, runs binary")


class _Runs:
    """The runs of a block, found by document."""

    def __init__(self, parcels: pd.DataFrame):
        self.rows = np.concatenate([np.zeros(0, _RUN), *(np.frombuffer(x, dtype=_RUN) for x in parcels["runs"])])
        keys = _row_key(self.rows["doc"], self.rows["text"])
        order = np.argsort(keys, kind="stable")
        self.rows, self.keys = self.rows[order], keys[order]

    def of(self, doc: int, data: bytes) -> np.ndarray:
        key = _row_key(np.array([doc]), np.array([zlib.crc32(data)]))
        a, b = np.searchsorted(self.keys, key[0], "left"), np.searchsorted(self.keys, key[0], "right")
        return self.rows[a:b]


def _compared_suffixes(docs: DataFrame, runs: DataFrame, n: int, length: int, gram: int) -> DataFrame:
    """Repeats among the strings of pieces with several surroundings, packed like ``runs``."""

    def suffixes(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """The suffixes to sort, and a row without suffix for the repeats found on the way."""
        known, out, seen = _Runs(found), [], set()

        def single_strings() -> Iterator[tuple[bytes, tuple[int, int, int]]]:
            for doc, text in zip(texts["id"], texts["text"], strict=True):
                data = _bytes(text)
                if (key := (doc, data)) in seen:
                    continue
                crc = zlib.crc32(data)
                for r in (mine := known.of(doc, data)):
                    start, end, at = int(r["start"]), int(r["end"]), int(r["anchor"])
                    if r["kind"] == _OPEN:
                        out.append((data[at : at + gram], doc, crc, start, at - start, data[start:end]))
                    else:
                        yield from ((data[p : p + length], (doc, crc, p)) for p in range(start, end - length + 1))
                if len(mine):
                    seen.add(key)

        first, others = _first_strings(single_strings())
        out += [(string, *place, 0, string) for string, place in first.items()]
        if others:
            runs = np.zeros(len(others), dtype=_RUN)
            runs["doc"], runs["text"], runs["start"] = np.array(others, dtype=np.int64).T
            runs["end"] = runs["start"] + length
            out.append((None, 0, 0, 0, 0, _joined(runs).tobytes()))
        return pd.DataFrame(out, columns=["suffix", "doc", "text", "start", "lead", "bytes"]).assign(
            block=texts["block"].iloc[0] if len(texts) else 0
        )

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        whole = pd.concat(held, ignore_index=True)
        held.clear()
        group = pd.factorize(whole["suffix"])[0]
        part = ((np.cumsum(np.bincount(group)) - 1) // ROWS)[group]  # equal suffixes stay together
        for k in np.unique(part):
            yield from sort_part(whole[part == k])

    def sort_part(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        pdf = pdf.sort_values(["doc", "text", "start"], kind="stable", ignore_index=True)
        sizes = np.array([len(x) for x in pdf["bytes"]])
        begin = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pdf["bytes"]), dtype=np.uint8)
        sums, down = byte_sums(data)
        group = pd.factorize(pdf["suffix"])[0].astype(np.uint64)
        lead, start = pdf["lead"].to_numpy(), pdf["start"].to_numpy()
        hits = []
        for back in range(length - gram + 1):  # strings that start so many bytes before their anchor
            rows = np.flatnonzero((lead >= back) & (lead - back + length <= sizes))
            if not len(rows):
                continue
            p = begin[rows] + lead[rows] - back
            string = mix((sums[p + length] - sums[p]) * down[p] + mix(group[rows]))
            order = np.argsort(string, kind="stable")
            again = order[1:][string[order[1:]] == string[order[:-1]]]
            hits.append(np.column_stack([rows[again], start[rows[again]] + lead[rows[again]] - back]))
        if not hits or not len(found := np.concatenate(hits)):
            return
        out = np.zeros(len(found), dtype=_RUN)
        out["doc"], out["text"] = pdf["doc"].to_numpy()[found[:, 0]], pdf["text"].to_numpy()[found[:, 0]]
        out["start"], out["end"] = found[:, 1], found[:, 1] + length
        joined = _joined(out)
        block = _block(joined, n)
        for k in np.unique(block):
            yield pd.DataFrame({"block": [int(k)], "runs": [joined[block == k].tobytes()]})

    schema = "suffix binary, doc long, text long, start long, lead int, bytes binary, block int"
    open_runs = runs.where("open")
    rows = stored(
        docs.groupBy("block").cogroup(open_runs.groupBy("block")).applyInPandas(suffixes, schema), "suffixes"
    )
    compared = rows.where("suffix is not null").drop("block").repartitionByRange(n, "suffix")
    return compared.mapInPandas(sort, "block int, runs binary").union(
        rows.where("suffix is null").select("block", F.col("bytes").alias("runs"))
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, spread: int = SPREAD) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, how many bytes repeated strings cover
    (``n_removed``) in how many separate runs (``n_spans``), and ``kept``, the other bytes.

    A string of ``length`` bytes is a repeat if it also starts earlier: in a row with a smaller
    ``doc_id``, or earlier in the same text. Rows without ``doc_id`` come last. Rows that share a
    ``doc_id`` are ordered by a checksum of their texts; rows equal in both are one document,
    and each gets its result. Null and empty texts have no bytes.
    """
    n = text_buckets(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "id", F.coalesce("doc_id", F.lit(int(_LAST)))
    )

    found = stored(_found_runs(rows, n, length, gram, spread), "runs")
    crc = "crc32(cast(coalesce(text, '') as binary))"
    blocks = rows.withColumn("block", F.expr(f"cast((pmod(id, {n}) + {crc} % {n}) % {n} as int)"))
    repeats = found.where("not open").select("block", "runs").union(_compared_suffixes(blocks, found, n, length, gram))

    def cut(texts: pd.DataFrame, parcels: pd.DataFrame) -> pd.DataFrame:
        known, out = _Runs(parcels), []
        for doc, text in zip(texts["id"], texts["text"], strict=True):
            data = _bytes(text)
            mine = known.of(doc, data)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, mine["start"].astype(np.int64), 1)
            np.add.at(change, mine["end"].astype(np.int64), -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if spans else data
            out.append((len(data), int(gone.sum()), spans, kept))
        result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        result.insert(0, "doc_id", texts["doc_id"].astype("Int64").array)
        return result

    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 100 bytes or more."""
    return remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

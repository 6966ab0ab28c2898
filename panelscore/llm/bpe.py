"""Byte-level BPE encoding and decoding, each distinct word encoded once.

Texts are split into words as the tokenizer's split pattern asks. The words most frequent in
a bounded sample are encoded on the spot and sent to all tasks; this only saves work. All
other words of the corpus are shuffled by word, encoded once each, and return to the block
of documents they came from, where the ids are put together in the order of the text.
Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.tables import text_buckets

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of plain Latin characters, where the standard library's classes agree.
_LATIN_PATTERN = r""" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
_LATIN = re.compile("[\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*")

#: Frequent words sent to every task (each at most ``LONGEST`` characters), and the documents
#: they are counted in.
FREQUENT = 300_000
LONGEST = 32
SAMPLE = 20_000


def text_splitter() -> Callable[[str], list[str]]:
    """A function that splits a text into words; together they are the text."""
    full, latin = regex.compile(PATTERN).findall, re.compile(_LATIN_PATTERN).findall
    return lambda text: latin(text) if _LATIN.fullmatch(text) else full(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function that gives a word's ids as little-endian unsigned 32-bit integers."""
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda word: np.array(encode(word), dtype="<u4").tobytes()


def _frequent_words(docs: DataFrame) -> list[str]:
    total = docs.count()
    share = int(min(1.0, SAMPLE / max(total, 1)) * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, found = text_splitter(), Counter()
        for pdf in batches:
            for text in pdf["text"]:
                found.update(split(text))
        kept = [(w, n) for w, n in found.items() if len(w) <= LONGEST]
        yield pd.DataFrame({"word": np.array([w for w, _ in kept], dtype=object), "n": np.array([n for _, n in kept], dtype=np.int64)})

    chosen = docs.select("text").where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share))
    words = chosen.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in words.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").toLocalIterator()]


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], finish: Callable[[bytes], tuple], schema: str
) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``). ``finish`` turns a text's ids (packed
    as little-endian unsigned 32-bit integers) into the values of ``schema``; the result has
    ``doc_id`` and these. A null or empty text has no ids. Repeated rows each get a row."""
    spark: SparkSession = docs.sparkSession
    n = text_buckets(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "block", F.expr(f"cast(pmod(xxhash64(doc_id, substring(text, 1, 64)), {n}) as int)")
    )
    encode = word_encoder(ranks)
    known = spark.sparkContext.broadcast({w: encode(w) for w in _frequent_words(docs)})
    shared_ranks = spark.sparkContext.broadcast(ranks)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words to look up with the blocks that ask for them, packed by the word's bucket."""
        split, common = text_splitter(), known.value.keys()
        for pdf in batches:
            asked: dict[int, set[str]] = {}
            for block, text in zip(pdf["block"], pdf["text"], strict=True):
                asked.setdefault(block, set()).update(split(text))
            parcels: dict[int, list[tuple[bytes, int]]] = {}
            for block, words in asked.items():
                for word in map(str.encode, words - common):
                    parcels.setdefault(zlib.crc32(word) % n, []).append((word, block))
            for bucket, rows in parcels.items():
                blocks = np.array([b for _, b in rows], dtype=np.int32).tobytes()
                yield pd.DataFrame({"bucket": [bucket], "words": [_pack([w for w, _ in rows])], "blocks": [blocks]})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each distinct word of a bucket is encoded once; answers leave by block."""
        encode, done, answers, held = word_encoder(shared_ranks.value), {}, {}, 0

        def release() -> Iterator[pd.DataFrame]:
            for block, words in answers.items():
                ids = _pack([done[w] for w in words])
                yield pd.DataFrame({"block": [block], "kind": [0], "first": [_pack(list(words))], "second": [ids]})

        for pdf in batches:
            for packed, blocks in zip(pdf["words"], pdf["blocks"], strict=True):
                for word, block in zip(_unpack(packed), np.frombuffer(blocks, dtype=np.int32).tolist(), strict=True):
                    if word not in done:
                        done[word] = encode(word.decode())
                    answers.setdefault(block, {})[word] = None
                held += len(blocks) // 4
                if held > 1_000_000:
                    yield from release()
                    answers, held = {}, 0
        yield from release()

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The documents, packed by block. A null text is an empty one from here on."""
        for pdf in batches:
            for block, part in pdf.groupby("block"):
                ids = _pack([b"" if pd.isna(d) else str(int(d)).encode() for d in part["doc_id"].astype("Int64")])
                texts = _pack([t.encode() if isinstance(t, str) else b"" for t in part["text"]])
                yield pd.DataFrame({"block": [block], "kind": [1], "first": [ids], "second": [texts]})

    def assemble(block: pd.DataFrame) -> pd.DataFrame:
        split, common = text_splitter(), known.value
        words = block[block["kind"] == 0]
        own = {w.decode(): i for a, b in zip(words["first"], words["second"], strict=True) for w, i in zip(_unpack(a), _unpack(b), strict=True)}
        docs_, rows = [], []
        for ids, texts in block.loc[block["kind"] == 1, ["first", "second"]].itertuples(index=False):
            docs_ += [int(d) if d else None for d in _unpack(ids)]
            for text in _unpack(texts):
                rows.append(finish(b"".join([common[w] if w in common else own[w] for w in split(text.decode())])))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
        out.insert(0, "doc_id", pd.array(docs_, dtype="Int64"))
        return out

    parcel = "block int, kind int, first binary, second binary"
    asked = docs.where("text is not null").select("block", "text").mapInPandas(others, "bucket int, words binary, blocks binary")
    answers = asked.repartition(n, "bucket").mapInPandas(look_up, parcel)
    return docs.mapInPandas(send, parcel).union(answers).groupBy("block").applyInPandas(assemble, f"doc_id long, {schema}")


def _pack(items: list[bytes]) -> bytes:
    """Byte strings in one compressed parcel."""
    sizes = np.array([len(items), *map(len, items)], dtype="<u4").tobytes()
    return zstandard.compress(sizes + b"".join(items), 1)


def _unpack(parcel: bytes) -> Iterator[bytes]:
    data = zstandard.decompress(parcel)
    n = int.from_bytes(data[:4], "little")
    at = 4 * (n + 1)
    for size in np.frombuffer(data, dtype="<u4", count=n, offset=4).tolist():
        yield data[at : at + size]
        at += size


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(ids: bytes, table: list[bytes]) -> bytes:
    """The text's bytes from its packed ids."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def tokenized_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs``: how many tokens it has, digests of its ids and of the text decoded
    from them. ``folder`` holds the rank file (default: the variable TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    shared = docs.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    def digests(ids: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(ids, shared.value)).hexdigest()

    return encode_documents(docs, ranks, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests for the whole ``documents`` table."""
    return tokenized_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))

"""Exact Jaccard join of documents on their word shingles, by PartEnum signatures.

Two sets of sizes a and b whose Jaccard similarity reaches 3/4 differ in at most (a + b) / 7
elements. If the domain of shingles is cut into fixed parts, such sets therefore agree
exactly on all but that many parts. Each document emits one signature for every part it has
shingles in; the number of parts belongs to a band of set sizes, and sets near the top of a
band also emit the next band's signatures, so that any two similar sets meet under one
number of parts. The join then works on signatures:

1. Equal sets are one node from the start, whatever the number of copies.
2. Signatures shared by at most ``MAX_GROUP`` sets are paired up, and a pair goes on only if
   it shares as many signatures as similar sets must.
3. Signatures shared by more sets are only counted. A set still has to meet its partners
   under its rarer signatures unless too many of its signatures are common. Only the sets
   for which that fails are joined again, now on single shingles, where the same argument
   is sharper.
4. What is left are texts of which three quarters or more are shingles common among such
   texts: large families of near copies. They are compared in blocks, each returning only
   enough links to connect it.

Every pair that passes a filter is verified on the texts themselves. No step samples, caps
or drops rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.tables import buckets, components, portions, stored
from panelscore.llm.wordhash import hashed_texts, mix, shingles

WORDS = 5
MAX_GROUP = 32
BLOCK = 1024
#: Signatures that a part of the exchange holds, on average at most, and those that a task
#: gathers before it settles them.
PART, GATHERED = 1_000_000, 500_000


def _set_id(s: np.ndarray) -> int:
    return int(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))])).view(np.int64)[0])


def _bands(size: int) -> list[int]:
    """The size bands [4^k, 4^(k+1)) whose signatures a set of this size emits."""
    own = (size.bit_length() - 1) // 2
    return [own, own + 1] if 4 * size >= 3 * 4 ** (own + 1) else [own]


def part_signatures(s: np.ndarray, band: int) -> np.ndarray:
    """One hash per non-empty part of the domain: equal for sets that agree on the part.
    Sets are sorted, so a part (a range of shingle hashes) is a slice. In the lowest bands
    every shingle is a part of its own."""
    salt = np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    if band < 2:
        return mix(s + salt)
    parts = np.uint64(int(1.75 * 4**band))
    part = ((s >> np.uint64(32)) * parts) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    return mix(np.add.reduceat(mix(s), first) + part[first] * np.uint64(0xD6E8FEB86659FD93) + salt)


def _text_key() -> Column:
    return F.xxhash64("text")


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document its ``n_shingles``, a ``set_id`` that equal sets share (null for the empty
    set), its size ``band``, how many signatures it emits there and in the next band, and a
    hash of its text, ``text_key``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for w in hashed_texts(pdf["text"]):
                s = shingles(w, words)
                emitted = [len(part_signatures(s, b)) for b in _bands(len(s))] if len(s) else []
                rows.append((
                    len(s), _set_id(s) if len(s) else None, _bands(len(s))[0] if len(s) else None,
                    *emitted, *[None] * (2 - len(emitted)),
                ))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            names = ("n_shingles", "set_id", "band", "own_parts", "next_parts")
            found = {k: pd.array(v, dtype="Int64") for k, v in zip(names, columns, strict=True)}
            yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64"), "text_key": pdf["text_key"], **found})

    return docs.select(F.col("doc_id").cast("long"), "text", _text_key().alias("text_key")).mapInPandas(
        sets, "doc_id long, text_key long, n_shingles long, set_id long, band int, own_parts int, next_parts int"
    )


def _signature_parcels(docs: DataFrame, words: int, n_buckets: int) -> DataFrame:
    """The signatures of each distinct set that a task reads, packed per bucket."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for pdf in portions(batches):
            hashes, owner, stats = [], [], []
            for w in hashed_texts(pdf["text"]):
                s = shingles(w, words)
                if not len(s) or (own := _set_id(s)) in seen:
                    continue
                seen.add(own)
                for band in _bands(len(s)):
                    sig = part_signatures(s, band)
                    hashes.append(sig)
                    owner.append(np.full(len(sig), len(stats), dtype=np.int32))
                    stats.append((own, band))
            if not stats:
                continue
            sig, who = np.concatenate(hashes), np.concatenate(owner)
            ids = np.array([x[0] for x in stats], dtype=np.int64)
            bands = np.array([x[1] for x in stats], dtype=np.int8)
            bucket = (sig >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                mine = order[cuts[k] : cuts[k + 1]]
                present, local = np.unique(who[mine], return_inverse=True)
                yield pd.DataFrame({
                    "bucket": [int(k)],
                    "sigs": [(sig[mine] << np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()],
                    "local": [local.astype(np.uint16 if len(present) < 1 << 16 else np.uint32).tobytes()],
                    "ids": [ids[present].tobytes()],
                    "bands": [bands[present].tobytes()],
                })

    return docs.select("text").mapInPandas(
        pack, "bucket int, sigs binary, local binary, ids binary, bands binary"
    )


def _unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(row.sigs) // 6
    wide = np.zeros((n, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(row.sigs, dtype=np.uint8).reshape(n, 6)
    ids, bands = np.frombuffer(row.ids, dtype=np.int64), np.frombuffer(row.bands, dtype=np.int8)
    local = np.frombuffer(row.local, dtype=np.uint16 if len(ids) < 1 << 16 else np.uint32)
    return wide.view(np.uint64).ravel(), ids[local], bands[local]


def _tally(kind: str, *columns: np.ndarray) -> pd.DataFrame:
    """Equal rows of (a, b, band) counted."""
    frame = pd.DataFrame(dict(zip(("a", "b", "band"), columns, strict=True)))
    out = frame.groupby(["a", "b", "band"], sort=False).size().reset_index(name="n")
    return out.assign(kind=kind)[["kind", "a", "b", "band", "n"]]


def _meetings(parcels: DataFrame, n_buckets: int, max_group: int) -> DataFrame:
    """How many rare signatures two sets share (``kind`` pair), and how many of a set's
    signatures are common (``hot``). Memory is bounded by the number of distinct signatures
    in a partition, not by the size of a group: the members of a common signature leave as
    they come."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sig, own, band = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int8)
        common, waiting, held = np.zeros(0, np.uint64), [], 0

        def settle():
            """Sorted distinct rows; those of common signatures set apart."""
            nonlocal sig, own, band, common, waiting, held
            s, o, b = (np.concatenate(x) for x in zip((sig, own, band), *waiting, strict=True))
            order = np.lexsort((o, s))
            s, o, b = s[order], o[order], b[order]
            new = np.ones(len(s), dtype=bool)
            new[1:] = (s[1:] != s[:-1]) | (o[1:] != o[:-1])
            s, o, b = s[new], o[new], b[new]
            first = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if len(s) else np.zeros(0, int)
            size = np.diff(np.append(first, len(s)))
            hot = np.repeat((size > max_group) | np.isin(s[first], common), size)
            common = np.union1d(common, s[hot])
            sig, own, band, waiting, held = s[~hot], o[~hot], b[~hot], [], 0
            return s[hot], o[hot], b[hot]

        def hot_rows(_, o, b):
            return _tally("hot", o, np.zeros_like(o), b)

        for pdf in batches:
            for row in pdf.itertuples():
                waiting.append(_unpack(row))
                held += len(waiting[-1][0])
                if held > GATHERED + len(sig):
                    yield hot_rows(*settle())
        if not waiting and not len(sig):
            return
        yield hot_rows(*settle())
        near = np.zeros(len(sig), dtype=bool)
        near[1:] = sig[1:] == sig[:-1]
        near[:-1] |= near[1:]
        sig, own, band = sig[near], own[near], band[near]
        pairs = []
        for k in range(1, max_group):
            same = sig[k:] == sig[:-k]
            if not same.any():
                break
            pairs.append((own[:-k][same], own[k:][same], band[k:][same]))
        if pairs:
            yield _tally("pair", *(np.concatenate(x) for x in zip(*pairs, strict=True)))

    return parcels.repartition(n_buckets, "bucket").mapInPandas(
        meet, "kind string, a long, b long, band int, n long"
    )


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 4 * both >= 3 * (len(a) + len(b) - both)


def _verified(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            left = pdf["a"].to_numpy()
            new = np.concatenate(([True], left[1:] != left[:-1])) if len(left) else np.zeros(0, bool)
            hubs = hashed_texts(pdf["a_text"][new])
            keep, a = [], np.zeros(0, np.uint64)
            for fresh, w in zip(new, hashed_texts(pdf["b_text"]), strict=True):
                if fresh:
                    a = shingles(next(hubs), words)
                keep.append(_similar(a, shingles(w, words)))
            yield pdf.loc[keep, ["a", "b"]]

    side = lambda c: texts.select(F.col("set_id").alias(c), F.col("text").alias(f"{c}_text"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_text", "b_text").mapInPandas(
        compare, "a long, b long"
    )


def _rejoin(texts: DataFrame, words: int, max_group: int) -> tuple[DataFrame, DataFrame]:
    """Join sets with many common signatures on single shingles: candidate pairs
    ``(a, b)``, and ``(set_id, n, items)`` of the sets that may also have partners among
    which they share nothing but common shingles (``items``)."""

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in portions(batches):
            found = [shingles(w, words).view(np.int64) for w in hashed_texts(pdf["text"])]
            yield pd.DataFrame({"set_id": pdf["set_id"], "n": [len(s) for s in found], "items": found})

    sets = stored(texts.select("set_id", "text").mapInPandas(items, "set_id long, n long, items array<long>"), "sets")
    rows = sets.select("set_id", "n", F.explode("items").alias("item"))
    counts = rows.groupBy("item").agg(F.count("*").alias("f"))
    marked = stored(rows.join(counts.where("f > 1"), "item"), "items")
    common = marked.where(F.col("f") > max_group).groupBy("set_id").agg(F.collect_list("item").alias("items"))
    hot = common.select("set_id", F.size("items").alias("hot"))
    rare = marked.where(F.col("f") <= max_group).select("item", "set_id", "n")
    other = rare.select("item", F.col("set_id").alias("b"), F.col("n").alias("m"))
    shared = (
        rare.withColumnRenamed("set_id", "a").join(other, "item").where("a < b AND 4 * n >= 3 * m AND 4 * m >= 3 * n")
        .groupBy("a", "b", "n", "m").agg(F.count("*").alias("rare"))
    )
    pairs = (
        shared.join(hot.toDF("a", "hot_a"), "a", "left").join(hot.toDF("b", "hot_b"), "b", "left")
        .where("7 * (rare + coalesce(least(hot_a, hot_b), 0)) >= 3 * (n + m)")
        .select("a", "b")
    )
    left_over = common.join(sets.select("set_id", "n"), "set_id").where(4 * F.size("items") >= 3 * F.col("n"))
    return pairs, left_over


def _block_links(sets: DataFrame, block: int) -> DataFrame:
    """Links among sets that consist almost wholly of common shingles. Sets that can reach
    each other over common shingles form a family; in a family, sets of comparable size are
    dealt into blocks, and every two blocks are compared by one matrix product per slice of
    shingles. A pair of blocks returns at most one link per set."""
    rows = sets.select("set_id", F.explode("items").alias("item"))
    hubs = rows.groupBy("item").agg(F.min("set_id").alias("hub"))
    family = components(rows.join(hubs, "item").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(4 / 3)) + 1e-9).cast("int")
    placed = stored(
        sets.join(family.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("step", F.explode(F.array(step, step + 1)))
        .select("set_id", "n", "items", F.coalesce("component", "set_id").alias("family"), "step"),
        "families",
    )
    sizes = placed.groupBy("family", "step").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    dealt = (
        placed.join(sizes, ["family", "step"])
        .withColumn("own", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            "set_id", "n", "items", "family", "step",
            F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        )
    )

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("set_id")
        ids, n = pdf["set_id"].to_numpy(), pdf["n"].to_numpy(np.float32)
        who = np.repeat(np.arange(len(pdf)), [len(x) for x in pdf["items"]])
        item = np.concatenate([np.asarray(x) for x in pdf["items"]])
        names, column = np.unique(item, return_inverse=True)
        both = np.zeros((len(pdf), len(pdf)), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        who, column = who[order], column[order]
        for at in range(0, len(names), 4096):
            a, b = np.searchsorted(column, [at, at + 4096])
            has = np.zeros((len(pdf), min(4096, len(names) - at)), dtype=np.float32)
            has[who[a:b], column[a:b] - at] = 1
            both += has @ has.T
        similar = 7 * both >= 3 * (n[:, None] + n[None, :])
        np.fill_diagonal(similar, False)
        a, b, todo = [], [], np.ones(len(pdf), dtype=bool)
        while todo.any():  # spanning trees, breadth first
            front = [int(np.argmax(todo))]
            todo[front] = False
            while front:
                at = front.pop()
                new = np.flatnonzero(similar[at] & todo)
                todo[new] = False
                a += [ids[at]] * len(new)
                b += ids[new].tolist()
                front += new.tolist()
        return pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})

    return dealt.groupBy("family", "step", "i", "j").applyInPandas(link, "a long, b long")


def _similar_sets(docs: DataFrame, words: int, max_group: int, block: int) -> tuple[DataFrame, DataFrame]:
    """``shingle_sets`` of the documents, and for each distinct set its ``component`` and the smallest
    ``doc_id`` in it, ``component_id``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(shingle_sets(docs, words), "shingle_sets")
    total = sets.agg(F.sum(F.col("own_parts") + F.coalesce("next_parts", F.lit(0)))).first()[0] or 0
    n_buckets = max(buckets(docs.sparkSession), -(-total // PART))
    nodes = sets.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "band", "own_parts", "next_parts"))
    )
    met = stored(_meetings(_signature_parcels(docs.where("doc_id is not null"), words, n_buckets), n_buckets, max_group), "meetings")

    hot = met.where("kind = 'hot'").groupBy(F.col("a").alias("set_id"), F.col("band").alias("at")).agg(F.sum("n").alias("hot"))
    emitted = nodes.withColumn(
        "parts", F.explode(F.expr("filter(array(struct(band as at, own_parts as n), struct(band + 1 as at, next_parts as n)), x -> x.n is not null)"))
    ).select("set_id", "doc_id", F.col("n_shingles").alias("size"), "parts.at", "parts.n")
    state = stored(
        emitted.join(hot, ["set_id", "at"], "left").select("set_id", "doc_id", "size", "at", "n", F.coalesce("hot", F.lit(0)).alias("hot")), "set_state"
    )
    open_sets = state.where("3 * (n - hot) <= size").select("set_id").distinct()

    side = lambda x: state.select(
        F.col("set_id").alias(x), F.col("at").alias("band"), *(F.col(c).alias(f"{c}_{x}") for c in ("size", "n", "hot"))
    )
    near = stored(
        met.where("kind = 'pair'").groupBy("a", "b", "band").agg(F.sum("n").alias("shared"))
        .join(side("a"), ["a", "band"]).join(side("b"), ["b", "band"])
        .where("4 * size_a >= 3 * size_b AND 4 * size_b >= 3 * size_a")
        .where("shared + least(hot_a, hot_b) >= greatest(n_a, n_b) - floor((size_a + size_b) / 7)")
        .select("a", "b").distinct(),
        "near_pairs",
    )
    wanted = near.select(F.col("a").alias("set_id")).union(near.select("b")).union(open_sets).distinct()
    chosen = wanted.join(state.select("set_id", "doc_id").distinct(), "set_id")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Only texts that have the set: a doc_id may stand for several rows."""
        for pdf in batches:
            sets_ = [shingles(w, words) for w in hashed_texts(pdf["text"])]
            yield pdf[[len(s) > 0 and _set_id(s) == own for s, own in zip(sets_, pdf["set_id"], strict=True)]]

    texts = stored(
        docs.join(chosen, "doc_id").select("set_id", "text").mapInPandas(whole, "set_id long, text string")
        .groupBy("set_id").agg(F.min("text").alias("text")),
        "candidate_texts",
    )
    open_pairs, left_over = _rejoin(texts.join(open_sets, "set_id", "left_semi"), words, max_group)
    links = _verified(near.union(open_pairs).distinct(), texts, words).union(_block_links(left_over, block))
    groups = components(links)
    first = (
        nodes.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = first.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return sets, first.join(smallest, "component").select("set_id", "component", "component_id")


def similar_documents(
    docs: DataFrame, words: int = WORDS, max_group: int = MAX_GROUP, block: int = BLOCK
) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id`` per row of
    ``docs`` (``doc_id``, ``text``).

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles
    is at least 3/4; ``component_id`` is the smallest ``doc_id`` reachable over links. A text
    with fewer words is one shingle. Null, empty and blank texts have no shingles and link
    with nothing. Repeated rows each get a row. A row without ``doc_id`` gets its count and
    a null component, and takes no part in the join. ``max_group`` and ``block`` only steer
    the work; they don't change the result.
    """
    sets, named = _similar_sets(docs, words, max_group, block)
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the text of the smallest ``doc_id``, of
    several such texts that with the smallest hash. Rows are told apart by id and text, so
    different texts under one id are each judged on their own. Rows without ``doc_id`` and texts
    without words are no copies of anything; all stay."""
    sets, named = _similar_sets(docs, WORDS, MAX_GROUP, BLOCK)
    rows = stored(
        sets.where("doc_id is not null").join(named, "set_id").select("doc_id", "text_key", "component"), "groups"
    )
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    copies = rows.join(first, "component").where(F.struct("doc_id", "text_key") != F.col("first")).select("doc_id", "text_key")
    # Rows that are wholly the same as the one kept: only these are shuffled with their texts.
    repeated = rows.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")
    key = ["_doc", "_text"]
    keyed = docs.withColumns({"_doc": F.col("doc_id").cast("long"), "_text": _text_key()})
    kept = keyed.join(copies.distinct().toDF(*key), key, "left_anti")
    repeated = repeated.toDF(*key)
    return (
        kept.join(repeated, key, "left_anti").select(*docs.columns)
        .union(kept.join(repeated, key, "left_semi").dropDuplicates(key).select(*docs.columns))
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))

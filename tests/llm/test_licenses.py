import re

from panelscore.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    found = [
        (i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
    ]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_of_a_table(spark, sf001):
    got = {r.doc_id: r for r in licenses.document_licenses(spark, sf001).collect()}
    for d, t in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        r = got[d]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain(t)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices(spark):
    filler = " ".join(f"w{i}" for i in range(1000))
    notice = list(licenses.NOTICES)[3]
    rows = [(i, " ".join(filler.split()[:i]) + " " + notice.upper() + " " + filler, "bsd") for i in range(0, 70, 3)]
    rows += [(100, notice.replace("source", "x").replace("binary", "y"), "bsd"), (101, " ".join(notice.split()[:9]), "")]
    rows += [(102, None, ""), (103, "", ""), (104, "CC-BY, the MIT\nLicense!", "cc-by,mit"), (104, "ccé by", "")]
    df = spark.createDataFrame([(d, t, w, 1) for d, t, w in rows], "doc_id long, text string, labels string, n_words int")
    want = sorted((d, w) for d, _, w in rows)
    got = licenses.scan_licenses(df).collect()
    assert sorted((r.doc_id, ",".join(sorted({x.label for x in [*r.phrases, *r.notices]}))) for r in got) == want
    assert licenses.scan_licenses(df.limit(0)).count() == 0


def test_filters_lose_no_block():
    import numpy as np

    rng = np.random.default_rng(5)
    index = licenses.NoticeIndex(list(licenses.NOTICES), {}, 0.8)
    for _ in range(300):
        source = np.concatenate([rng.choice(index.sets[0], 18, replace=False), rng.integers(1, 99, 20).astype(np.uint64), rng.choice(index.sets[2], 12)])
        words = rng.permutation(source)
        want = {(k, len(np.intersect1d(s, words)) / len(s)) for k, s in enumerate(index.sets) if len(np.intersect1d(s, words)) >= index.needed[k]}
        assert {(k, share) for k, _, _, share in index.search(words, 64)} == want


def test_similar_notices_are_told_apart(spark):
    """Each notice gets its own label alone, also in the middle of a long text and a word or two off."""
    filler = " ".join(f"w{i}" for i in range(90))
    rows = [(i, f"{filler[: 40 * (i % 5)]} {notice} {filler}", label) for i, (notice, label) in enumerate(licenses.NOTICES.items())]
    rows.append((50, "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"))
    rows.append((51, list(licenses.NOTICES)[0] + " " + filler + " " + list(licenses.NOTICES)[3], "bsd,mit"))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string"), phrases={}).collect()
    assert {r.doc_id: ",".join(sorted({n.label for n in r.notices})) for r in got} == {i: label for i, _, label in rows}

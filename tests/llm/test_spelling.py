import random
import re
from collections import Counter, defaultdict

import pytest

from panelscore.llm import spelling


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(occurrences, length=5, count=3):
    n = {w: c for w, c in Counter(w for w in occurrences if w is not None).items() if len(w) >= length and c >= count}
    near = defaultdict(list)
    for a in n:
        for b in n:
            if _one_edit(a, b):
                near[a].append(b)
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("frequent", [1, 4, 50])
def test_equals_all_pairs(spark, frequent):
    """Made-up words over a small alphabet, so that many are near each other."""
    rng = random.Random(frequent)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    words += ["abcde" + "x" * i for i in range(12)] + ["motors", "motor", "moters", "mötors", "𝒳abcd", "𝒴abcd", None, ""]
    rows = [(w, 1) for w in words for _ in range(rng.choice([1, 2, 3, 4, 9, 30]))]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"), frequent=frequent).collect()
    assert {tuple(r) for r in got} == plain_variants([w for w, _ in rows]) and len(got) > 100


def test_words_of_documents(spark):
    texts = ["Éa ÀB-cd ABC’s x×y ÷ 12 ŒUVRE", None, "", "  ", "Straße" * 3]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    want = [(i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, spelling.document_words(docs).collect())) == sorted(want)
    empty = spelling.spelling_variants(spelling.document_words(docs.limit(0)))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_chain_of_forms(spark):
    rows = [(w,) for w, n in (("aaaaaaaa", 3), ("aaaaaaab", 6), ("aaaaaabb", 12), ("aaaaabbb", 24), ("aaaabbbb", 48)) for _ in range(n)]
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got["aaaaaaaa"] == ("aaaaaaab", "aaaabbbb") and got["aaaabbbb"] == (None, "aaaabbbb")

"""Spelling variants: group words that differ by one inserted, deleted or replaced character.

A variable-length gram index finds the near words without comparing all words:

1. The gram dictionary holds the frequent grams, those that begin (or end) more than
   ``FREQUENT`` distinct words. A frequent gram is always extended by a character.
2. Each word is decomposed from both ends: its head is the shortest gram at its start that is
   not frequent, its tail the shortest such gram at its end. A short common word may have none.
3. One edit affects the head only if it falls inside it, and the tail likewise. So two near words
   are in the list of the same head or tail, unless the edit lies where head and tail overlap.
   For the positions of that overlap alone, a word also enters the lists of the two
   frequent grams left and right of the position, and that of the whole word.
4. Words that meet in a list are verified by their edit distance.

A head or tail belongs to at most ``FREQUENT`` words, and the other lists are bounded by the
alphabet, so no list grows with the vocabulary. All steps are joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
FREQUENT = 50
LENGTH, COUNT = 5, 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, with A-Z in lower case.
    Null and empty texts have none."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.split(text, f"[^{LETTERS}]+")).alias("word")).where("word <> ''")


def _frequent_grams(words: DataFrame, frequent: int) -> DataFrame:
    """Per word, the lengths ``head`` and ``tail`` of its longest frequent grams at either end."""
    grams = words.select(
        "word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("size")
    ).select("word", "size", F.inline(F.array(
        F.struct(F.lit(True).alias("start"), F.expr("left(word, size)").alias("gram")),
        F.struct(F.lit(False).alias("start"), F.expr("right(word, size)").alias("gram")),
    )))
    dictionary = grams.groupBy("start", "gram").count().where(F.col("count") > frequent).select("start", "gram")
    return grams.join(dictionary, ["start", "gram"]).groupBy("word").agg(
        F.max(F.when(F.col("start"), F.col("size"))).alias("head"), F.max(F.when(~F.col("start"), F.col("size"))).alias("tail")
    )


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """All pairs ``(a, b)``, a before b, of the distinct words in column ``word`` that differ by exactly one
    inserted, deleted or replaced character. ``frequent`` steers the work, not the result."""
    size = F.length("word")
    cut = words.join(_frequent_grams(words, frequent), "word", "left").select(
        "word", (F.coalesce("head", F.lit(0)) + 1).alias("head"), (F.coalesce("tail", F.lit(0)) + 1).alias("tail")
    )
    # An edit of character e (from 0) affects both grams if size - tail <= e < head.
    first, last = F.greatest(size - F.col("tail"), F.lit(0)), F.least("head", size) - 1
    around = F.when(first <= last, F.transform(
        F.sequence(first, last),
        lambda e: F.concat(F.lit("="), F.substring("word", F.lit(1), e), F.substring("word", e + 2, size)),
    ))
    lists = F.concat(
        F.array(
            F.when(F.col("head") <= size, F.concat(F.lit("<"), F.expr("left(word, head)"))),
            F.when(F.col("tail") <= size, F.concat(F.lit(">"), F.expr("right(word, tail)"))),
            F.when(F.col("head") + F.col("tail") >= size, F.concat(F.lit("="), "word")),
        ),
        F.coalesce(around, F.array().cast("array<string>")),
    )
    index = stored(cut.select("word", F.explode(F.array_distinct(lists)).alias("list")).where("list is not null"), "gram_lists")
    a, b = (index.select("list", F.col("word").alias(x)) for x in "ab")
    return a.join(b, "list").where(
        (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    ).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached over ``form``. Each pass doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not further.where("moved").limit(1).count():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_variants(
    occurrences: DataFrame, length: int = LENGTH, count: int = COUNT, frequent: int = FREQUENT
) -> DataFrame:
    """Group the spellings among ``occurrences`` (one row per occurrence, column ``word``).

    Words are the distinct values of at least ``length`` characters that occur ``count`` times or
    more (``n``). Two words are near if they differ by exactly one inserted, deleted or replaced
    character; ``n_near`` counts a word's near words. Its ``form`` is the near word of the largest n,
    ties to the first in code-point order, if that n (``form_n``) is at least twice its own; else
    null. ``root`` is the last word reached by following forms, the word itself if it has none.
    Returns ``word, form, root, n, n_near, form_n``. Null words are left out.
    """
    words = stored(
        occurrences.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count),
        "words",
    )
    pairs = near_words(words, frequent)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"))
    )))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("m"))
    # The least (-n, word) is the most frequent near word, the first of equals.
    best = both.join(known, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "near")).alias("best")
    )
    chosen = -F.col("best.m") >= 2 * F.col("n")
    table = stored(words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.m")).alias("form_n"),
    ), "forms")
    return table.join(_roots(table.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

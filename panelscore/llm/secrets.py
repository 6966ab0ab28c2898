"""Secret scan: one automaton for all rules, one pass over the bytes.

The joint automaton tells where some rule's match is first complete. Only there, the rule's own two
small automata find the match's start, reading backwards, and its full length, reading on.
Texts are read with one byte per character (characters outside ASCII, which no rule uses,
are replaced), so offsets are code points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.automaton import Automaton, compile_rules, parse, reverse, shortest


class Rule(NamedTuple):
    """``tail``: the match must run on for so many characters, counted from the one that first
    completes the pattern; shorter matches are consumed and dropped. ``fold``: letters match
    in either case."""

    kind: str
    pattern: str
    tail: int = 1
    fold: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 12),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[opsur]_[A-Za-z0-9]+", 36),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 10),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 10),
)
#: The rules of general use; the others are particular to one issuer.
BASE_KINDS = ("assign", "access", "hex")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton], list[Automaton]]:
    trees = [parse(r.pattern, r.fold) for r in rules]
    return (
        compile_rules([shortest(t) for t in trees], True),
        [compile_rules([reverse(t)], False) for t in trees],
        [compile_rules([t], False) for t in trees],
    )


def _longest(machine: Automaton, data: bytes, places: range) -> int:
    """The length of the longest match that reads ``data`` at ``places`` in their order; -1 without one."""
    state, classes, best = machine.start, machine.classes, -1
    for length, at in enumerate(places, 1):
        state = machine.moves[state + classes[data[at]]]
        if state >= machine.accepting:
            best = length
        elif state == machine.dead:
            break
    return best


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[Span]:
    """All spans by start, then in the order of ``rules``; leftmost and non-overlapping per
    rule."""
    data = (text or "").encode("ascii", "replace")
    joint, before, after = _compiled(rules)
    moves, accepting, state = joint.moves, joint.accepting, joint.start
    done, found = [0] * len(rules), []
    for at, c in enumerate(data.translate(joint.classes)):
        state = moves[state + c]
        if state >= accepting:
            for k in joint.rules[state]:
                if at < done[k]:
                    continue
                length = _longest(before[k], data, range(at, done[k] - 1, -1))
                if length < 0:
                    continue
                start = at + 1 - length
                done[k] = start + _longest(after[k], data, range(start, len(data)))
                if done[k] - at >= rules[k].tail:
                    found.append((start, k, done[k]))
    return [Span(rules[k].kind, start, end) for start, k, end in sorted(found)]


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """``text`` with each found span replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if end > at:
            out += [text[at : max(at, start)], f"<{kind}>" if start >= at else ""]
            at = end
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (an array of kind, start and end) per row of ``docs``
    (``doc_id``, ``text``). Null and empty texts have no spans; repeated rows each get
    theirs."""
    rules = tuple(rules)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            spans = [[s._asdict() for s in find_secrets(t, rules)] for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64"), "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
    )


def masked_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its own columns, the secrets in ``text`` masked. Nothing else changes."""
    rules = tuple(rules)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_spans(t, find_secrets(t, rules)) if isinstance(t, str) else None)

    return docs.withColumn("text", masked(F.col("text")))


def _listed(spans: str) -> str:
    return f"concat_ws(',', transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)))"


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every secret in ``documents``: counts of the general kinds, a digest of their spans,
    and all spans as ``kind:start:end``."""
    found = scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda kind: F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}")
    base = "filter(spans, x -> x.kind in ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(F.expr(_listed(base)), 256).alias("base_sha256"), F.expr(_listed("spans")).alias("spans"),
    )

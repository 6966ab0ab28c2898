"""Hold every query vector against every block of a table's vectors.

The rows are dealt evenly into blocks of bounded size. One exchange brings each block and a
stream of all queries to the same task, the block's rows first: the task prepares its block
once, then answers the queries as they arrive. It keeps one block and one batch of queries
in memory, however many there are of either, and the number of tasks follows the rows alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.tables import stored

#: Numbers in a block: enough blocks to spread a small table, never more than a task can hold.
SMALLEST, LARGEST, BLOCKS = 1 << 19, 1 << 22, 64


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with a ``vec_id`` and a vector that has components, none null or non-finite."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.where(
        F.col("vec_id").isNotNull() & F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, fine)
    )


def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def scan_blocks(
    rows: DataFrame,
    queries: DataFrame,
    prepare: Callable[[pa.Table], Any],
    search: Callable[[Any, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    largest: int = LARGEST,
) -> DataFrame:
    """``search(prepare(block), some queries)`` for every block and all queries.

    Both tables have a ``vector`` column; vectors only meet others of their length. The rows are
    written once, so that a task that runs again deals them in the same way. ``largest``
    bounds the numbers in a block.
    """
    rows = stored(rows.withColumn("width", F.size("vector")), "vectors")
    numbers = rows.agg(F.sum("width")).first()[0] or 0
    size = min(largest, max(SMALLEST, numbers // BLOCKS))
    blocks = max(1, math.ceil(numbers / size))
    dealt = rows.withColumns({"block": F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"), "asks": F.lit(0)})
    asked = queries.withColumn("width", F.size("vector")).withColumns(
        {"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(1)}
    )
    place = ["width", "block"]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, block = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            marks = np.stack([table[c].to_numpy() for c in (*place, "asks")])
            cuts = np.flatnonzero(np.any(marks[:, 1:] != marks[:, :-1], axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, table.num_rows], strict=True):
                if a == b:
                    continue
                if own != (own := tuple(marks[:2, a])):
                    held, block = [], None
                part = table.slice(a, b - a)
                if not marks[2, a]:
                    held.append(part)
                elif held or block is not None:
                    if block is None:
                        block, held = prepare(pa.concat_tables(held)), []
                    yield from search(block, part)

    return (
        dealt.unionByName(asked, allowMissingColumns=True)
        .repartition(blocks, *place)
        .sortWithinPartitions(*place, "asks")
        .mapInArrow(answer, schema)
    )

"""Top-N search by scalar product, in blocks.

Finding each query's best items takes every pair's score, but not a table of the
pairs. Queries and items are dealt into blocks by the hash of their ids. Each pair of
blocks is one task's matrix product, of which only every query's best ``n`` are kept, so
memory and the rows that move are bounded whatever the number of queries and items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and items in a pair of blocks, and scores that are held at once.
QUERY_BLOCK, ITEM_BLOCK, AT_ONCE = 4096, 65_536, 1 << 22


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _best(n: int):
    def best(rows: pa.Table) -> pa.Table:
        asked, offered = (rows.filter(pc.equal(rows["asked"], side)) for side in (True, False))
        ids, query_ids = offered["id"].to_numpy(), asked["id"].to_numpy()
        found = [(query_ids[:0], ids[:0], np.zeros(0))]
        if len(ids) and len(query_ids):
            order = np.argsort(ids)
            ids, items, queries = ids[order], _matrix(offered["vector"])[order], _matrix(asked["vector"])
            left_out = asked["left_out"].combine_chunks()
            lengths = pc.fill_null(pc.list_value_length(left_out), 0).to_numpy()
            row, values = np.repeat(np.arange(len(queries)), lengths), left_out.flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(ids, values), len(ids) - 1)
            row, at = row[same := ids[at] == values], at[same]
            for start in range(0, len(queries), step := max(1, AT_ONCE // len(ids))):
                scores = queries[start : start + step] @ items.T
                mine = slice(*np.searchsorted(row, (start, start + step)))
                scores[row[mine] - start, at[mine]] = -np.inf
                top = np.argpartition(-scores, n - 1, 1)[:, :n] if n < len(ids) else np.tile(np.arange(len(ids)), (len(scores), 1))
                best_scores = np.take_along_axis(scores, top, 1)
                query, place = np.nonzero(best_scores > -np.inf)
                found.append((query_ids[start + query], ids[top[query, place]], best_scores[query, place]))
        return pa.table(dict(zip(("query", "item", "score"), map(np.concatenate, zip(*found)))))

    return best


def _dealt(blocks: int, own: bool) -> Column:
    """The block of a row, or every block of the other side."""
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int") if own else F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_products(
    queries: DataFrame, items: DataFrame, n: int, query_block: int = QUERY_BLOCK, item_block: int = ITEM_BLOCK
) -> DataFrame:
    """The ``n`` items with the highest scalar product for each query, as (query, rank, item, score).

    ``queries`` have the columns id, vector and left_out, an array of item ids that the
    query must not find (null for none); ``items`` have id and vector. Ids are unique
    whole numbers. Of equal scores at the last place any may stay. A query with fewer
    than ``n`` items gets all of them.
    """
    q, i = (max(1, -(-side.count() // size)) for side, size in ((queries, query_block), (items, item_block)))
    sides = [
        side.select(
            F.lit(asks).alias("asked"), F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"),
            left_out.cast("array<bigint>").alias("left_out"), _dealt(q, asks).alias("query_block"),
        ).withColumn("item_block", _dealt(i, not asks))
        for side, asks, left_out in ((queries, True, F.col("left_out")), (items, False, F.lit(None)))
    ]
    pairs = sides[0].unionByName(sides[1]).groupBy("query_block", "item_block")
    found = pairs.applyInArrow(_best(n), "query bigint, item bigint, score double")
    # At most n rows for each query and block of items.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select("query", "rank", "item", "score")

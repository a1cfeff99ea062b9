"""Exact top-k search by inner product, without random access.

Each component of the candidate vectors is a sorted list. The lists are read in step from the end
that helps a query, and what has been read gives every candidate a lower and an upper bound. A
query is done when no outsider's upper bound reaches the lower bound of its k-th candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Candidates whose lists are read together, queries that are sent to them together, and queries whose bounds are held at once.
BLOCK_ROWS, SENT_QUERIES, BLOCK_QUERIES = 8192, 1024, 128
#: Shares of the lists read after each round. Even vectors settle late: their components hold no few that decide.
DEPTHS = (0.5, 0.9, 0.95, 1.0)


def best(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the positions of its ``k`` best rows, ties to the smaller id, leaving out the row whose id is ``own``."""
    n = len(rows)
    order = np.argsort(ids, kind="stable")
    exact, ids = rows[order].astype(np.int64), ids[order]
    rows = exact.astype(float)
    lists = np.sort(rows, axis=0)  # ascending; queries read them from either end
    done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    for start in range(0, len(queries), BLOCK_QUERIES):
        settle(queries, rows, exact, lists, ids, own, k, np.arange(start, min(start + BLOCK_QUERIES, len(queries))), done)
    return [order[found] if len(found) else found for found in done]


def settle(
    queries: np.ndarray, rows: np.ndarray, exact: np.ndarray, lists: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, active: np.ndarray, done: list[np.ndarray]
) -> None:
    """Read the sorted ``lists`` in step until each ``active`` query has its ``k`` best rows, and enter these in ``done``."""
    n = len(rows)
    low, high = lists[0], lists[-1]
    asked = queries.astype(float)
    # Bounds are floating-point sums: allow for their rounding, so that no row is lost to it.
    slack = np.abs(asked) @ np.maximum(np.abs(low), np.abs(high)) * (8 + asked.shape[1]) * np.finfo(float).eps
    for depth in DEPTHS:
        read = min(n, max(1, int(np.ceil(n * depth))))
        top, bottom = lists[n - read], lists[read - 1]  # the last value read, from the top and from the bottom
        up, down = np.maximum(asked[active], 0.0), np.minimum(asked[active], 0.0)
        last = read == n
        if last:
            upper = lower = asked[active] @ rows.T
        else:
            upper = up @ np.maximum(rows, top).T + down @ np.minimum(rows, bottom).T
            lower = up @ np.where(rows >= top, rows, low).T + down @ np.where(rows <= bottom, rows, high).T
            lower = np.array(lower)
        left = []
        for i, q in enumerate(active):
            others = ids != own[q]
            m = min(k, int(others.sum()))
            if not m:
                continue
            floor = np.where(others, lower[i], -np.inf)
            kth = np.partition(floor, n - m)[n - m]
            inside = np.flatnonzero(others & (upper[i] >= kth - 2 * slack[q]))
            if not last and len(inside) > 4 * k:
                left.append(q)
                continue
            score = exact[inside] @ queries[q]  # outsiders cannot qualify: settle the few that can
            done[q] = inside[np.lexsort((ids[inside], -score))[:m]]
        active = np.array(left, np.int64)
        if not len(active):
            break


def packed(vectors: DataFrame) -> DataFrame:
    """Blocks of at most BLOCK_ROWS vectors of one length: ``width, ids, rows``, in the narrowest integers that hold the components."""

    def run(batches):
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), batch.column("v")
            widths = rows.value_lengths().to_numpy()
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                for start in range(0, len(at), BLOCK_ROWS):
                    part = at[start : start + BLOCK_ROWS]
                    values = rows.take(pa.array(part)).flatten().to_numpy()
                    values = values.astype(np.promote_types(np.min_scalar_type(min(values.min(), -1)), np.min_scalar_type(-max(values.max(), 0) - 1)))
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [ids[part].tobytes()], "rows": [values.tobytes()]})

    return vectors.mapInArrow(run, "width int, ids binary, rows binary")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for each query.

    Both inputs hold ``vec_id`` and ``v``, an array of long integers, as made by `quantized`; scores
    are exact as far as they fit 64 bits. The queries are sent to the candidates, of which there are more. A query's own row takes no part; equal scores go to the smaller id. Vectors are only
    compared with vectors of the same length. A repeated id counts as often as it occurs.
    """
    dealt = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    n_parts, n_groups = (max(1, -(-rows.count() // size)) for rows, size in ((queries, SENT_QUERIES), (vectors, BLOCK_ROWS)))
    asked = queries.groupBy(F.size("v").alias("width"), dealt("vec_id", n_parts).alias("part")).agg(F.collect_list(F.struct("vec_id", "v")).alias("asked"))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    # The queries are repeated for every group. Spark judges them by their size before that and would broadcast them all through the driver.
    pairs = packed(vectors).withColumn("group", dealt("ids", n_groups)).hint("merge").join(asked.hint("merge"), ["width", "group"])

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                asked = batch.column("asked")[row].values
                own = asked.field("vec_id").to_numpy()
                q = asked.field("v").flatten().to_numpy().reshape(len(own), -1)
                ids = np.frombuffer(batch.column("ids")[row].as_py(), np.int64)
                raw = batch.column("rows")[row].as_py()
                x = np.frombuffer(raw, f"i{len(raw) // (len(ids) * q.shape[1])}").reshape(len(ids), -1)
                found = best(q, x, ids, own, k)
                at, to = np.repeat(np.arange(len(own)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
                score = (q[at] * x[to].astype(np.int64)).sum(axis=1)
                yield pa.RecordBatch.from_pydict({"query_id": own[at], "vec_id": ids[to], "score": score})

    found = pairs.select("ids", "rows", "asked").mapInArrow(run, "query_id long, vec_id long, score long")
    # Every block sends k rows per query, so the final choice reads few rows.
    first = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return first.select("query_id", F.posexplode("best").alias("pos", "b")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.s")).alias("score")
    )


def quantized(table: DataFrame, column: str = "embedding", steps: int = 256) -> DataFrame:
    """``vec_id, v``: components as whole steps of ``1 / steps``, rounded down.

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    v = F.col(column)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.where(F.col("vec_id").isNotNull() & v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, bad))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(v, lambda x: F.floor(x.cast("double") * steps)).alias("v"))

"""Exact top-k search by integer inner product, dimension block by dimension block.

Candidates lie in vertical layout: one array for each dimension.  For a query, partial
products are summed over one block of dimensions after another.  After each block, the
norms of what remains of the query and of a candidate bound how much the candidate can
still gain; candidates that cannot reach the k-th best known score leave, and the
survivors are compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.vectors import best, blocks_needed, in_block, matrix, meet, usable_vectors

#: Parts that a component of 1.0 has.
SCALE = 1024
#: Dimensions summed between two rounds of leaving candidates out.
DIMENSIONS = 16

_FOUND = "query_id long, vec_id long, score long"


def search_block(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                 dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the query, index of the row, score) of the ``k`` best ``rows`` for each query.

    ``queries`` and ``rows`` hold whole numbers, a vector in each row; ``own`` and ``ids``
    are their ids, and a row with the query's id is left out.  Ties go to the smaller id.
    Sums are exact: in doubles while they stay below 2**53, in 64-bit integers beyond.
    """
    dim = rows.shape[1]
    exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * dim < 2.0 ** 53
    columns = np.ascontiguousarray(rows.T)
    cuts = [*range(0, dim, dimensions), dim]

    def rest(vectors: np.ndarray) -> np.ndarray:
        """For each cut, the norm of what lies behind it, a little enlarged for rounding."""
        squares = np.vstack([np.square(vectors[:, a:b]).sum(1) for a, b in zip(cuts, cuts[1:])] + [np.zeros(len(vectors))])
        return np.sqrt(squares[::-1].cumsum(0)[::-1]) * (1 + 1e-9)

    row_rest, query_rest = rest(rows), rest(queries)
    kind = np.float64 if exact else np.int64
    columns, queries = columns.astype(kind), queries.astype(kind)
    out = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != own[q])
        partial = np.zeros(len(alive), kind)
        threshold = -np.inf
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            block = columns[a:b] if len(alive) == len(ids) else columns[a:b, alive]
            partial = partial + query[a:b] @ block
            if len(alive) > k and b < dim:
                if i == 0:  # the leaders so far, summed to the end, give the first threshold
                    lead = np.argpartition(-partial, k - 1)[:k]
                    threshold = float((partial[lead] + query[b:] @ columns[b:, alive[lead]]).min())
                slack = 1e-9 * (1 + abs(threshold))
                keep = partial + query_rest[i + 1, q] * row_rest[i + 1, alive] >= threshold - slack
                alive, partial = alive[keep], partial[keep]
        top = np.lexsort((ids[alive], -partial))[:k]
        out.append((np.full(len(top), q), alive[top], partial[top].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def top_k_products(table: DataFrame, every: int, k: int, vec_id: str = "vec_id",
                   vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    Queries are the rows whose id is divisible by ``every``, candidates all other rows.

    A component x counts as floor(scale * x).  Returns (query_id, rank from 1, vec_id,
    score), ties to the smaller vec_id, all candidates where there are fewer than ``k``.
    Rows whose id is null, or whose vector is null, empty or holds null or non-finite
    components, take no part; repeated rows count once; vectors of different lengths do
    not meet.  An id that stands with several vectors is a candidate with each of them.
    Further columns are ignored.
    """
    whole = usable_vectors(table, vec_id, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    queries = whole.where(F.col("vec_id") % every == 0)
    shards = blocks_needed(whole)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asked) or not len(offered):
            return pa.table([[], [], []], schema=_SCHEMA)
        dim = asked["dim"][0].as_py()
        own, ids = asked["vec_id"].to_numpy(), offered["vec_id"].to_numpy()
        q, row, score = search_block(matrix(asked["vector"], dim), own, matrix(offered["vector"], dim), ids, k)
        return pa.table([own[q], ids[row], score], schema=_SCHEMA)

    found = meet(queries, blocks_needed(queries), whole.withColumn("shard", in_block(shards)), shards, search, _FOUND)
    return best(found, k)


_SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

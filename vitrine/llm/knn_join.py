"""Exact top-k search by inner product: a join of query cells and data cells around pivots.

Every vector belongs to the cell of its nearest pivot.  Per cell, the radius
and the distance of the k+1 nearest members are known.  From these alone each
query cell gets a score that k candidates surely reach, and each data cell the
distance from its pivot below which a member cannot reach it.  Neighbouring query
cells with few queries form one group, and a data row goes once to each group it
could matter to.  There blocks of queries and data are multiplied, and the
blocks' best are merged.  Vectors hold whole numbers, so scores and ties are
exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.sources.tables import read_table

PIVOTS = 64  # cells; also the most vectors that the driver reads
BLOCK_ROWS = 16_384  # data rows that meet a block of queries in one task
QUERY_ROWS = 2_048
FOUND = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of whole numbers as rows; missing trailing components are 0."""
    counts = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(counts), max(size, int(counts.max(initial=0)))), dtype=np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)] = flat
    return out


def in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with their cell and the distance from its pivot."""

    @F.arrow_udf("cell int, distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors, pivots.shape[1]).astype(np.float64)
        p = np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))
        cell = ((p**2).sum(axis=1) - 2 * x @ p.T).argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(np.linalg.norm(x - p[cell], axis=1))], ["cell", "distance"])

    return rows.withColumn("at", nearest("vector")).select("vec_id", "vector", "at.cell", "at.distance")


def least_distances(pivots: np.ndarray, queries: dict[int, float], data: dict[int, list[float]], k: int) -> np.ndarray:
    """For each data cell and query cell, how far from its pivot a row must be to matter; infinity if none can.

    queries: radius of each query cell; data: of each data cell, the distances of its k+1 nearest members, ascending.
    """
    least = np.full((len(pivots), len(pivots)), np.inf)
    norms, dots = np.linalg.norm(pivots, axis=1), pivots @ pivots.T
    for i, radius in queries.items():
        sure = sorted((dots[i, j] - radius * norms[j] - (norms[i] + radius) * d for j, near in data.items() for d in near), reverse=True)
        bar = sure[k] if len(sure) > k else -np.inf  # one of them may be the query itself
        for j in data:
            reach = norms[i] + radius
            gap = bar - dots[i, j] - radius * norms[j]
            least[j, i] = -np.inf if gap <= 0 else gap / reach * (1 - 1e-9) - 1e-6 if reach > 0 else np.inf
    return least


def query_groups(counts: dict[int, int], pivots: np.ndarray, rows: int) -> list[list[int]]:
    """Query cells in groups of at most ``rows`` queries, near ones together; a larger cell is a group of its own."""
    if not counts:
        return []
    start = pivots[min(counts)]
    groups, size = [], rows
    for cell in sorted(counts, key=lambda i: (float(np.linalg.norm(pivots[i] - start)), i)):
        if size + counts[cell] > rows:
            groups.append([])
            size = 0
        groups[-1].append(cell)
        size += counts[cell]
    return groups


def best_in_block(k: int):
    """The k best data rows of one block for each query of one block."""

    def best(queries: pa.Table, data: pa.Table) -> pa.Table:
        ids = data["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, asked = ids[order], queries["vec_id"].to_numpy()
        x, q = matrix(data["vector"].combine_chunks(), 0)[order], matrix(queries["vector"].combine_chunks(), 0)
        width = min(x.shape[1], q.shape[1])
        x, q = x[:, :width], q[:, :width]
        largest = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * width
        exact = np.float64 if largest < 2**53 else np.int64
        out = []
        for i in range(0, len(q), 256):
            scores = (q[i : i + 256].astype(exact) @ x.T.astype(exact)).astype(np.int64)
            own = asked[i : i + 256, None] == ids
            for query, row, mine in zip(asked[i : i + 256], scores, own, strict=True):
                there = np.flatnonzero(~mine)
                if len(there) > k:
                    bar = np.partition(row[there], len(there) - k)[len(there) - k]
                    above = there[row[there] > bar]
                    there = np.concatenate([above, there[row[there] == bar][: k - len(above)]])  # ids ascend
                out.append((np.full(len(there), query), ids[there], row[there]))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (zip(*out, strict=True) if out else ([], [], []))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return best


def top_k(queries: DataFrame, data: DataFrame, k: int, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k data rows with the highest inner product for each query, ties to the smaller id.

    Both inputs have vec_id (long) and vector (array<long>); rows where either
    is null take no part, nor does any data row with the query's own id.  A
repeated data row counts as often as it occurs, a repeated query once.  Vectors
    of different sizes compare as if the shorter one ended in zeros.  Returns
    query_id, rank from 1, vec_id and score.
    """
    queries, data = (x.select("vec_id", "vector").filter("vec_id is not null and vector is not null") for x in (queries, data))
    queries = queries.distinct()
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    chosen = np.unique(matrix(sample, 0), axis=0).astype(np.float64) if len(sample) else np.zeros((1, 1))
    queries, data = in_cells(queries, chosen), in_cells(data, chosen)
    nearest = Window.partitionBy("cell").orderBy("distance")
    # One member an id: of these, only one can be the query itself, however often its row is repeated.
    single = data.groupBy("vec_id").agg(F.min(F.struct("distance", "cell")).alias("m")).select("m.cell", "m.distance")
    members = single.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    summary = {r["cell"]: sorted(r["near"]) for r in members.groupBy("cell").agg(F.collect_list("distance").alias("near")).collect()}
    asked = {r["cell"]: (r["radius"], r["n"]) for r in queries.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    least = least_distances(chosen, {i: r for i, (r, _) in asked.items()}, summary, k)
    groups = query_groups({i: n for i, (_, n) in asked.items()}, chosen, query_rows)
    parts = [-(-sum(asked[i][1] for i in cells) // query_rows) for cells in groups]
    bounds = np.array([least[:, cells].min(axis=1) for cells in groups]).reshape(len(groups), len(chosen)).T
    data_blocks = max(1, -(-data.count() // block_rows))

    @F.arrow_udf("array<struct<group:int,part:int>>")
    def wanted_by(cells: pa.Array, distances: pa.Array) -> pa.Array:
        far = distances.to_numpy()[:, None] >= bounds[cells.to_numpy()]
        out = [[{"group": i, "part": b} for i in np.flatnonzero(row).tolist() for b in range(parts[i])] for row in far]
        return pa.array(out, pa.list_(pa.struct([("group", pa.int32()), ("part", pa.int32())])))

    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(data_blocks)).cast("int")
    sent = data.select("vec_id", "vector", block.alias("block"), F.inline(wanted_by("cell", "distance")))
    places = [(cell, g, parts[g]) for g, cells in enumerate(groups) for cell in cells]
    at = queries.sparkSession.createDataFrame(places, "cell int, group int, parts int")
    part = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.col("parts")).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1))).alias("block")
    copied = queries.join(F.broadcast(at), "cell").select("vec_id", "vector", "group", part.alias("part"), every_block)  # a row for each pivot at most
    copied = copied.toDF(*copied.columns)  # columns of their own, since queries and data may come from one table
    keys = ("group", "part", "block")
    found = copied.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(best_in_block(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others, on components scaled by 256 and floored."""
    rows = read_table(spark, data_dir, "embeddings").filter(usable(F.col("embedding")))
    scaled = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(scaled.filter(F.col("vec_id") % 50 == 0), scaled, 5)

"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is indexed under the leaf it falls into.
A query visits leaves best bin first: a priority queue of branches by the distance of their
centres. How many leaves to visit is calibrated: for a few queries the true neighbours among all
rows are found, and the visits widen until they would have met the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.llm.frames import stored
from taxrecon.llm.vectors import bounded_sample, matrix, usable

PART_ROWS = 4096
_LEAST_LEAF = 16
_FOUND = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int32())]
_FOUND_SCHEMA = "query_id long, vec_id long, score double, leaf int"


class Tree:
    """Centres of nested k-means clusters; a branch is a list of its children, a leaf a number."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 7):
        self.leaves, self.sample = 0, sample
        self.random = np.random.default_rng(seed)
        self.root = self._grow(sample, leaf_rows, branches)
        del self.random
        self.sample_leaves = self.leaf_of(sample)

    def _grow(self, rows: np.ndarray, leaf_rows: int, branches: int):
        if len(rows) > leaf_rows:
            centres = rows[self.random.choice(len(rows), branches, replace=False)]
            for _ in range(8):
                own = nearest(rows, centres)
                used = np.unique(own)
                centres = np.stack([rows[own == k].mean(axis=0) for k in used])
            own = nearest(rows, centres)
            if len(np.unique(own)) > 1:
                return centres, [self._grow(rows[own == k], leaf_rows, branches) for k in range(len(centres))]
        self.leaves += 1
        return self.leaves - 1

    def leaf_of(self, rows: np.ndarray, node=None) -> np.ndarray:
        """The leaf of each row, always taking the nearest centre."""
        node = self.root if node is None else node
        if isinstance(node, int):
            return np.full(len(rows), node, np.int32)
        found = np.empty(len(rows), np.int32)
        own = nearest(rows, node[0])
        for k in np.unique(own):
            found[own == k] = self.leaf_of(rows[own == k], node[1][k])
        return found

    def reach(self, queries: np.ndarray, k: int, visited: list[list[int]]) -> np.ndarray:
        """A distance within which each query's visited leaves hold ``k`` neighbours for sure.

        It is measured on the sample, and spares the search from returning ``k`` rows per leaf.
        """
        if len(self.sample) <= k:
            return np.full(len(queries), np.inf)
        square = (self.sample**2).sum(axis=1) - 2 * queries @ self.sample.T
        for row, leaves in zip(square, visited):
            row[~np.isin(self.sample_leaves, leaves)] = np.inf
        near = np.partition(square, k, axis=1)[:, k] + (queries**2).sum(axis=1)
        return np.sqrt(np.maximum(near, 0)) * (1 + 1e-6) + 1e-6

    def visit(self, query: np.ndarray, most: int, rows: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves for a query, best bin first; more until they hold ``least`` rows."""
        queue, found = [(0.0, 0, self.root)], []
        pushed = held = 0
        while queue and (len(found) < most or held < least):
            node = heappop(queue)[2]
            if isinstance(node, int):
                found.append(node)
                held += (rows or {}).get(node, 0)
                continue
            for distance, child in zip(((node[0] - query) ** 2).sum(axis=1), node[1]):
                pushed += 1
                heappush(queue, (distance, pushed, child))
        return found


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _closest(query_ids, queries, reach, ids, vectors, leaves, k: int) -> Iterator[tuple]:
    """The ``k`` nearest of some vectors within each query's reach, by distance, then id; never itself."""
    for query_id, query, far in zip(query_ids, queries, reach):
        distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        if len(ids) > k + 1:
            near = np.flatnonzero(distance <= np.partition(distance, k)[k])
        else:
            near = np.arange(len(ids))
        near = near[(ids[near] != query_id) & (distance[near] <= far)]
        for i in near[np.lexsort((ids[near], distance[near]))][:k]:
            yield int(query_id), int(ids[i]), float(distance[i]), int(leaves[i])


def _found(rows: Iterator[tuple]) -> list[pa.Array]:
    columns = list(zip(*rows)) or [()] * len(_FOUND)
    return [pa.array(c, kind) for c, (_, kind) in zip(columns, _FOUND)]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def visits_needed(index: DataFrame, tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that the share ``recall`` of the true neighbours of some queries is met."""

    reach = tree.reach(queries, k, [list(range(tree.leaves))] * len(queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = (batch.column(c).to_numpy() for c in ("id", "leaf"))
            rows = _closest(query_ids, queries, reach, ids, matrix(batch.column("vector")), leaves, k)
            yield pa.RecordBatch.from_arrays(_found(rows), names=[n for n, _ in _FOUND])

    true = _ranked(index.mapInArrow(scan, _FOUND_SCHEMA), k).toPandas()
    if true.empty:
        return tree.leaves
    order = {q: tree.visit(v, tree.leaves) for q, v in zip(query_ids.tolist(), queries)}
    places = np.array([order[r.query_id].index(r.leaf) for r in true.itertuples()])
    visits = 1
    while visits < tree.leaves and (places < visits).mean() < recall:
        visits = min(tree.leaves, visits + max(1, visits // 8))
    return visits


def search(
    df: DataFrame, id: str, vector: str, is_query: Column, k: int = 10, recall: float = 0.97,
    most_sampled: int = 20_000, leaf_sample: int = 250, calibration: int = 100,
) -> DataFrame:
    """The ``k`` nearest rows of every row where ``is_query`` holds: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. ``id`` is a
    whole number. Vectors that are null, zero or not finite take no part, and a query only meets
    vectors of its own length. The tree comes from about ``most_sampled`` rows with at most ``leaf_sample`` of them to a leaf,
    fewer in large tables, and
    about ``calibration`` queries set the number of visits that finds the share ``recall``. With
    k rows or fewer, all are returned. Large leaves are searched in parts. Repeated ids count as
    rows of their own but never meet a query of the same id. Other columns play no part.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    rows = rows.where(usable("vector") & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy("n").collect()
    if not sizes:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = []
    for n, count in sizes:  # leaves of similar size, however large the table
        own_leaf = min(leaf_sample, max(_LEAST_LEAF, PART_ROWS * most_sampled // count))
        found.append(_search_alike(rows.where(F.size("vector") == n), k, recall, most_sampled, own_leaf, calibration))
    return reduce(DataFrame.unionByName, found)


def _search_alike(rows: DataFrame, k: int, recall: float, most_sampled: int, leaf_sample: int, calibration: int) -> DataFrame:
    """``search`` among vectors of one length."""
    tree = Tree(bounded_sample(rows, "id", "vector", most_sampled), leaf_sample)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(shared.value.leaf_of(matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=[*batch.schema.names, "leaf"])

    index = stored(rows.mapInArrow(place, ", ".join(f"{c} {t}" for c, t in [*rows.dtypes, ("leaf", "int")])), "index")
    queries = index.where("is_query").select("id", "vector")
    share = min(1.0, calibration / max(1, queries.count()))
    known = queries.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000).toArrow()
    visits = tree.leaves
    if known.num_rows:
        visits = visits_needed(index, tree, known["id"].to_numpy(), matrix(known["vector"]), k, recall)
    held = dict(index.groupBy("leaf").count().collect())
    parts = {leaf: -(-count // PART_ROWS) for leaf, count in held.items()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = matrix(batch.column("vector"))
            visited = [shared.value.visit(q, visits, held, k + 1) for q in queries]
            blocks = [slice(i, i + 256) for i in range(0, len(queries), 256)]
            reach = np.concatenate([shared.value.reach(queries[b], k, visited[b]) for b in blocks])
            wanted = [
                (i, leaf, part) for i, leaves in enumerate(visited) for leaf in leaves for part in range(parts.get(leaf, 0))
            ]
            at, leaf, part = zip(*wanted) if wanted else ((), (), ())
            for start in range(0, len(at), 10_000):
                own = slice(start, start + 10_000)
                chosen = batch.take(pa.array(at[own], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(reach[list(at[own])]), pa.array(leaf[own], pa.int32()), pa.array(part[own], pa.int32())],
                    names=["id", "vector", "reach", "leaf", "part"],
                )

    def meet(stored_rows: pa.Table, sent: pa.Table) -> pa.Table:
        if not stored_rows.num_rows or not sent.num_rows:
            return pa.table(_found(iter(())), names=[n for n, _ in _FOUND])
        ids, leaves = stored_rows["id"].to_numpy(), stored_rows["leaf"].to_numpy()
        queries = sent["id"].to_numpy(), matrix(sent["vector"]), sent["reach"].to_numpy()
        found = _closest(*queries, ids, matrix(stored_rows["vector"]), leaves, k)
        return pa.table(_found(found), names=[n for n, _ in _FOUND])

    number = F.create_map(*[F.lit(x).cast("int") for item in parts.items() for x in item])
    placed = index.select("id", "vector", "leaf", F.pmod(F.xxhash64("id"), number[F.col("leaf")]).cast("int").alias("part"))
    sent = queries.mapInArrow(send, f"id long, vector {dict(queries.dtypes)['vector']}, reach double, leaf int, part int")
    found = placed.groupBy("leaf", "part").cogroup(sent.groupBy("leaf", "part")).applyInArrow(meet, _FOUND_SCHEMA)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")

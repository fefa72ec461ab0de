"""Links between near-equal vectors, found by tiled comparison along principal directions.

Unit vectors are turned so that their first components hold the most. The first component orders
them into tiles: two vectors whose first components are further apart than the linking distance
can't be linked, so a tile meets only itself and its neighbours. Within two tiles, the dot products
over the leading components plus the product of what is left of both norms bound the cosine, and
only rows and columns that can still reach the threshold are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import sampled, stored
from taxrecon.llm.graph import components

LEADING = 16
TILE_ROWS = 4096


def usable(vector: str) -> Column:
    """True for a vector that is not null or zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def bounded_sample(df: DataFrame, id: str, vector: str, most_rows: int) -> np.ndarray:
    """About ``most_rows`` vectors (all, if there are fewer), chosen by a hash of their id."""
    share = F.lit(min(1.0, most_rows / max(1, df.count())))
    found = df.where(sampled(id, share)).orderBy(id).select(vector).toArrow()
    return matrix(found[vector]) if found.num_rows else np.zeros((0, 0))


def _turn(basis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"))
            values = values / np.abs(values).max(axis=1, keepdims=True)
            values = values / np.linalg.norm(values, axis=1, keepdims=True) @ basis
            turned = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("copies"), pa.array(values[:, 0]), turned],
                names=["id", "label", "copies", "lead", "vector"],
            )

    return run


def _links(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of ``least`` or more."""
    linked = np.zeros((len(a), len(b)), bool)
    rest_a, rest_b = (np.linalg.norm(x[:, LEADING:], axis=1) for x in (a, b))
    for i in range(0, len(a), 512):
        part = slice(i, i + 512)
        bound = a[part, :LEADING] @ b[:, :LEADING].T + rest_a[part, None] * rest_b
        possible = bound >= least - 1e-9
        rows, columns = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
        if len(rows):
            linked[np.ix_(i + rows, columns)] = a[i + rows] @ b[columns].T >= least
    return linked


def _roots(linked: np.ndarray, id_a: np.ndarray, id_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the smallest id that its links lead to; its own if it has none."""
    root_a, root_b = id_a.copy(), id_b.copy()
    open_a, open_b = linked.any(1), linked.any(0)
    while open_a.any():
        rows = np.array([open_a.argmax()])
        in_a, in_b = np.zeros(len(id_a), bool), np.zeros(len(id_b), bool)
        while len(rows):
            in_a[rows] = True
            columns = np.flatnonzero(linked[rows].any(0) & ~in_b)
            in_b[columns] = True
            rows = np.flatnonzero(linked[:, columns].any(1) & ~in_a)
        smallest = min(id_a[in_a].min(), id_b[in_b].min())
        root_a[in_a], root_b[in_b] = smallest, smallest
        open_a &= ~in_a
        open_b &= ~in_b
    return root_a, root_b


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        second = table["second"].to_numpy()
        id, copies, vector = table["id"].to_numpy(), table["copies"].to_numpy(), matrix(table["vector"])
        same = table["same"][0].as_py()
        a = np.flatnonzero(~second)
        b = a if same else np.flatnonzero(second)
        linked = _links(vector[a], vector[b], least)
        if same:
            np.fill_diagonal(linked, False)
        root_a, root_b = _roots(linked, id[a], id[b])
        found = [(id[a], linked @ copies[b], root_a)] + ([] if same else [(id[b], copies[a] @ linked, root_b)])
        columns = [np.concatenate(c) for c in zip(*found)]
        some = columns[1] > 0
        return pa.table({n: c[some] for n, c in zip(("id", "links", "root"), columns)})

    return run


def link(df: DataFrame, id: str, vector: str, label: str, least: float = 0.98, most_sampled: int = 20_000) -> DataFrame:
    """One row per row: ``id``, ``n_links``, ``component_id`` and ``kept`` (it names its component).

    Two rows are linked when their labels are equal and the cosine of their vectors is ``least``
    or more. Equal vectors are compared once and counted as often as they occur. Rows without a
    label, and vectors that are null, zero or not finite, have no links. Vectors of different
    lengths are never linked.
    The principal directions come from about ``most_sampled`` vectors; the result does not depend
    on them. Other columns of ``df`` play no part.
    """
    rows = df.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    good = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    sizes = [r[0] for r in good.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    if not sizes:
        return df.select(id, F.lit(0).cast("long").alias("n_links"), F.col(id).alias("component_id"), F.lit(True).alias("kept"))
    known = reduce(DataFrame.unionByName, [_link_alike(good.where(F.size("vector") == n), least, most_sampled) for n in sizes])
    component = F.coalesce("component", "id")
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _link_alike(good: DataFrame, least: float, most_sampled: int) -> DataFrame:
    """The number of links and the component of each label and vector, for vectors of one length."""
    distinct = stored(
        good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    sample = bounded_sample(distinct, "id", "vector", most_sampled)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    basis = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    kinds = dict(distinct.dtypes)
    turned = distinct.select("id", "label", "copies", "vector").mapInArrow(
        _turn(basis), f"id {kinds['id']}, label {kinds['label']}, copies long, lead double, vector array<double>"
    )
    # Unit vectors linked by a cosine of c lie at most sqrt(2 - 2c) apart, in any one direction too.
    width = float(np.sqrt(max(2 - 2 * least, 1e-4))) + 1e-9
    turned = stored(turned.withColumn("cell", F.floor(F.col("lead") / width)), "turned")

    parts = turned.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"))
    near = [
        parts.select("label", (F.col("cell") - step).alias("cell"), F.col("parts").alias(name))
        for step, name in ((1, "after"), (-1, "before"))
    ]
    tiles = parts.join(near[0], ["label", "cell"], "left").join(near[1], ["label", "cell"], "left")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    count_up = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    meeting = lambda first, next, p, q, second: F.struct(
        first.alias("first"), F.lit(next).alias("next"), p.alias("p"), q.alias("q"), second.alias("second")
    )
    cell = F.col("cell")
    meets = F.concat(
        F.transform(count_up("parts"), lambda q: meeting(cell, False, F.least(own, q), F.greatest(own, q), own > q)),
        F.when(F.col("after").isNotNull(), F.transform(count_up("after"), lambda q: meeting(cell, True, own, q, F.lit(False))))
        .otherwise(F.array()),
        F.when(F.col("before").isNotNull(), F.transform(count_up("before"), lambda q: meeting(cell - 1, True, q, own, F.lit(True))))
        .otherwise(F.array()),
    )
    pairs = turned.join(tiles, ["label", "cell"]).select("id", "label", "copies", "vector", F.explode(meets).alias("t"))
    pairs = pairs.select("id", "label", "copies", "vector", "t.*", (~F.col("t.next") & (F.col("t.p") == F.col("t.q"))).alias("same"))
    found = stored(
        pairs.groupBy("label", "first", "next", "p", "q").applyInArrow(
            _compare(least), f"id {kinds['id']}, links long, root {kinds['id']}"
        ), "links",
    )
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )

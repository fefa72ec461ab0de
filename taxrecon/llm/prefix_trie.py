"""The trie of all conversations: which ones start with the same turns, and what sharing them saves.

Every turn is reduced to a hash of its role and text, and a conversation to the sequence of these.
The sequences are cut into sorted ranges of similar size. A range is one padded matrix of turn ids,
ordered by numpy's lexsort. Where a row first differs from the one before it, new nodes start at
every depth from there on, so the nodes of each depth are runs of rows, aggregated with reduceat.
A node whose run goes on in the next range is put together from its parts, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.llm.frames import sized, stored
from taxrecon.operators.scan import scan_ranges

_KEY = 16  # bytes of a turn's hash
_COLUMNS = 32  # turns compared in one step, so that a single long conversation does not widen all rows
_JOINED_IDS = 50_000
_NUMBERS = ["depth", "conversation", "parent", "n_conversations", "n_children", "n_leaves", "saved_bytes"]
_SCHEMA = (
    "key binary, parent_key binary, shard int, part int, ends string, ends_sha256 string, "
    + ", ".join(f"{c} long" for c in _NUMBERS)
)


def _turn_ids(sequences: bytes) -> np.ndarray:
    """A number from 1 for each turn of some joined sequences, in the order of the turns' hashes."""
    high, low = np.frombuffer(sequences, ">u8").reshape(-1, 2).astype(np.uint64).T
    order = np.lexsort((low, high))
    new = np.ones(len(order), bool)
    new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
    ids = np.empty(len(order), np.int32)
    ids[order] = new.cumsum()
    return ids


def sort_rows(turns: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences (equal ones by id), and how many turns each shares with the one before.

    ``turns`` holds the turn ids of all sequences in a row. Columns are taken in steps; only rows
    that are still equal to a neighbour and have turns left go on to the next step.
    """
    starts = lengths.cumsum() - lengths
    order, group = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    shared, at = np.zeros(len(lengths), np.int64), 0
    rows = np.arange(len(lengths))
    while len(rows):
        own = order[rows]
        matrix = np.zeros((len(rows), _COLUMNS), np.int32)
        for column in range(_COLUMNS):
            there = np.flatnonzero(lengths[own] > at + column)
            matrix[there, column] = turns[starts[own[there]] + at + column]
        sorted_ = np.lexsort((*matrix.T[::-1], group[rows]))
        order[rows], matrix = own[sorted_], matrix[sorted_]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        tied = group[rows][1:] == group[rows][:-1]
        shared[rows[1:][tied]] = at + (~changed[tied]).sum(axis=1)
        split = np.append(True, group[1:] != group[:-1])
        split[rows[1:][tied & changed[:, -1]]] = True
        group = split.cumsum()
        at += _COLUMNS
        # Of equal rows those that end here sort before those that go on, so they take part once more.
        going_on = np.bincount(group, lengths[order] > at)[group] > 0
        rows = np.flatnonzero((np.bincount(group)[group] > 1) & going_on)
    order = order[np.lexsort((ids[order], group))]
    return order, np.minimum(shared, lengths[order])


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences start with in common; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // _KEY
    different = (np.frombuffer(a, ">u8", n * 2) != np.frombuffer(b, ">u8", n * 2)).reshape(-1, 2).any(axis=1)
    return int(different.argmax()) if different.any() else n


def _path_keys(sequence: bytes, depth: int) -> list[bytes]:
    """A key for the node at each depth up to ``depth`` on the way of a sequence."""
    state, keys = blake2b(digest_size=16), []
    for d in range(depth + 1):
        keys.append(state.digest())
        state.update(sequence[d * _KEY : (d + 1) * _KEY])
    return keys


def _range_nodes(rows: pa.Table, sides: pa.Table) -> Iterator[dict[str, list]]:
    """Nodes of one range, by depth; those that reach beyond it as parts with a key."""
    ids = rows["id"].to_numpy()
    sequences = rows["sequence"].to_pylist()
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences)) // _KEY
    order, shared = sort_rows(_turn_ids(b"".join(sequences)), lengths, ids)
    ends = lengths.cumsum()
    # Bytes of the texts before each turn, over all rows; a row's own count from its first turn on.
    sizes = np.append(0, rows["bytes"].combine_chunks().flatten().to_numpy().astype(np.int64).cumsum())
    ids, lengths, first = ids[order], lengths[order], (ends - lengths)[order]
    before = _shared_turns(sides["before"][0].as_py(), sequences[order[0]])
    after = _shared_turns(sequences[order[-1]], sides["after"][0].as_py())
    shared[0] = before
    next_shared = np.append(shared[1:], after)
    leaf = (next_shared < lengths).astype(np.int64)
    saved = sizes[first + np.maximum(shared, 0)] - sizes[first]
    before_keys, after_keys = _path_keys(sequences[order[0]], before), _path_keys(sequences[order[-1]], after)
    shard = sides["shard"][0].as_py()
    row = np.arange(len(ids))
    above, above_starts = None, None
    for depth in range(int(lengths.max()) + 1):
        row = row[lengths[row] >= depth]
        new = shared[row] < depth
        at = np.flatnonzero(new | (row == row[0]))
        add = lambda values: np.add.reduceat(values.astype(np.int64), at)
        least = np.minimum.reduceat(ids[row], at)
        spared = saved[row] - (sizes[first[row] + depth - 1] - sizes[first[row]] if depth else 0)
        ended = add(lengths[row] == depth)
        keys: list[bytes | None] = [None] * len(at)
        if depth <= before:
            keys[0] = before_keys[depth]
        if depth <= after:
            keys[-1] = after_keys[depth]
        parent = np.searchsorted(above_starts, row[at], side="right") - 1 if depth else np.zeros(1, int)
        parent_keys = [above[0][i] for i in parent.tolist()] if depth else [None]
        texts, digests = [], []
        for i, (start, n) in enumerate(zip(at.tolist(), ended.tolist())):
            text = ",".join(map(str, ids[row[start : start + min(n, _JOINED_IDS)]].tolist())) if n else ""
            if keys[i] is None:
                state = sha256(text.encode())
                for more in range(_JOINED_IDS, n, _JOINED_IDS):
                    state.update(("," + ",".join(map(str, ids[row[start + more : start + min(n, more + _JOINED_IDS)]].tolist()))).encode())
                digests.append(state.hexdigest())
                texts.append(None)
            else:
                digests.append(None)
                texts.append(text or None)
        yield {
            "key": keys, "parent_key": parent_keys, "shard": [shard] * len(at), "part": [0] * len(at), "ends": texts,
            "ends_sha256": digests, "depth": [depth] * len(at), "conversation": least.tolist(),
            "parent": above[1][parent].tolist() if depth else [None], "n_conversations": add(np.ones(len(row))).tolist(),
            "n_children": add((lengths[row] > depth) & (shared[row] <= depth)).tolist(), "n_leaves": add(leaf[row]).tolist(),
            "saved_bytes": add(np.where(new, 0, spared)).tolist(),
        }
        for i in {0, len(at) - 1}:  # what else ended at a node that reaches beyond this range
            if keys[i] is not None and ended[i] > _JOINED_IDS:
                own = ids[row[at[i] : at[i] + ended[i]]]
                more = [",".join(map(str, own[k : k + _JOINED_IDS].tolist())) for k in range(_JOINED_IDS, len(own), _JOINED_IDS)]
                none, zero = [None] * len(more), [0] * len(more)
                yield {
                    "key": [keys[i]] * len(more), "parent_key": [parent_keys[i]] * len(more), "shard": [shard] * len(more),
                    "part": list(range(1, len(more) + 1)), "ends": more, "ends_sha256": none, "depth": [depth] * len(more),
                    "conversation": [int(least[i])] * len(more), "parent": none, "n_conversations": zero, "n_children": zero,
                    "n_leaves": zero, "saved_bytes": zero,
                }
        above, above_starts = (keys, least), row[at]


def _nodes(rows: pa.Table, sides: pa.Table) -> pa.Table:
    kinds = {"key": pa.binary(), "parent_key": pa.binary(), "shard": pa.int32(), "part": pa.int32(), "ends": pa.string(),
             "ends_sha256": pa.string()} | {c: pa.int64() for c in _NUMBERS}
    schema = pa.schema(list(kinds.items()))
    return pa.concat_tables([pa.table(c, schema) for c in _range_nodes(rows, sides)])


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined parts of each key, from rows sorted by key and place."""
    key, state = None, None
    for batch in batches:
        done = []
        for own, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                state.update(b",")
            else:
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = own, sha256()
            state.update(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], names=["key", "digest"])


def build_trie(
    turns: DataFrame, id: str, place: str, role: str, text: str, conversations: DataFrame | None = None,
    range_turns: int = 500_000,
) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has a row per turn: its conversation's ``id``, a whole number, and its ``place`` there,
    by which turns are ordered; null comes first, and ties go by a hash of the turn. Null roles and texts read as empty.
    ``conversations`` (column ``id``) may list ids that count even without turns. Turns without an
    id are left out. Repeated rows are turns of their own, and other columns play no part. Without
    any conversation there are no nodes.

    Columns: ``conversation``, the smallest id that starts with these turns; ``depth``, how many they
    are; ``parent``, the same id of the node one turn up; ``n_conversations`` that start so;
    ``n_children``; ``n_leaves``, the nodes without children at or below this one; ``saved_bytes``,
    the text bytes spared at or below it if each node's last text is kept once; ``ends_sha256``,
    the digest of the comma-joined ids of conversations that end here, ascending.

    A conversation's hashes are held in one task, 20 bytes a turn; its texts are not.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    by = F.coalesce(F.col(role), F.lit(""))
    hashed = turns.select(
        F.col(id).cast("long").alias("id"), F.col(place).alias("place"),
        F.md5(F.concat(F.octet_length(by).cast("string"), F.lit(" "), by, said).cast("binary")).alias("turn"),
        F.octet_length(said).alias("bytes"),
    ).where("id IS NOT NULL")
    if conversations is not None:
        without = conversations.select(F.col(id).cast("long").alias("id")).where("id IS NOT NULL").distinct()
        hashed = hashed.unionByName(without, allowMissingColumns=True)
    listed = F.sort_array(F.collect_list(F.when(F.col("turn").isNotNull(), F.struct("place", "turn", "bytes"))))
    sequences = stored(
        hashed.groupBy("id").agg(listed.alias("t"))
        .select("id", F.unhex(F.array_join("t.turn", "")).alias("sequence"), F.col("t.bytes").alias("bytes")), "sequences",
    )
    total = sequences.agg(F.sum(F.size("bytes") + 1)).first()[0] or 0
    ranges = max(1, total // range_turns, min(total // 4096, scan_ranges(sequences)))
    ranged = stored(
        sequences.repartitionByRange(ranges, "sequence", "id").withColumn("shard", F.spark_partition_id()), "sorted-sequences"
    )
    # One row per range, and a range is large, so a single task can order them.
    in_order = Window.orderBy("shard")
    sides = ranged.groupBy("shard").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    found = stored(ranged.groupBy("shard").cogroup(sides.groupBy("shard")).applyInArrow(_nodes, _SCHEMA), "trie-nodes")

    parts = found.where("key IS NOT NULL")
    digests = parts.where("ends IS NOT NULL").select("key", "shard", "part", "ends").repartition("key")
    digests = digests.sortWithinPartitions("key", "shard", "part").mapInArrow(_digest_parts, "key binary, digest string")
    sums = ["n_conversations", "n_children", "n_leaves", "saved_bytes"]
    joined = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conversation").alias("conversation"),
        *[F.sum(c).alias(c) for c in sums],
    ).join(digests, "key", "left")
    joined = stored(joined.withColumn("ends_sha256", F.coalesce("digest", F.lit(sha256().hexdigest()))).drop("digest"), "joined-nodes")
    own = ["depth", "conversation", *sums, "ends_sha256"]
    nodes = found.where("key IS NULL").select("parent_key", "parent", *own)
    nodes = nodes.unionByName(joined.select("parent_key", F.lit(None).cast("long").alias("parent"), *own))
    above = sized(joined.select(F.col("key").alias("parent_key"), F.col("conversation").alias("above")))
    return nodes.join(above, "parent_key", "left").select(
        "conversation", "depth", F.coalesce("above", "parent").alias("parent"), *sums, "ends_sha256"
    )


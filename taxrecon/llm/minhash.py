"""Near-duplicate texts by weighted Jaccard similarity of their word shingles.

A text is the set of its five-word shingles, each weighted by how often it occurs there times an
inverse document frequency over the whole corpus. Improved consistent weighted sampling draws a
fixed number of samples from that weighted set, and two texts agree in a sample with a chance equal
to their similarity. Texts that share a band of samples are candidates, and candidates are
verified on their whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import sized, slices, stored, texts
from taxrecon.llm.graph import components, tops

WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 14, 3  # a pair at similarity 0.8 misses every band once in 20,000 times
SAMPLES = BANDS * ROWS
WINDOW = 4
BLOCK, BLOCK_WORDS = 2000, 1_000_000  # what of a large bucket is compared with as much in one step
_WORD = re.compile(r"\w+")
_CELLS, _PARTS = 1 << 18, 16
# A shingle's frequency counts from this share of documents: what a few copies have in common keeps
# nearly its full weight, and boilerplate that much of the corpus carries loses most of it.
_PRIOR = 0.1
_DRAWS = 1 << 16
_BAND_SCHEMA = "id long, band int, key long, next long, words long"


class WordHashes(dict):
    """Hashes of words, remembered while a task runs and freed with it."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        found = self[word] = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return found

    def of(self, text: str) -> np.ndarray:
        words = _WORD.findall(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all runs of five words and how often each occurs; a shorter text is one run."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ words[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs, return_counts=True)


def _cell(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(46)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, hashes = np.zeros(_CELLS, np.int64), WordHashes()
    for batch in slices(batches, "text"):
        cells = [_cell(shingles(hashes.of(t))[0]) for t in texts(batch, "text")]
        counts += np.bincount(np.concatenate(cells), minlength=_CELLS)
    if counts.any():
        parts = [p.tobytes() for p in counts.reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(parts)], names=["part", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
    return pa.table({"part": table["part"][:1].cast(pa.int32()), "counts": [total.tobytes()]})


def shingle_weights(df: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency weights over all texts of ``df``, by cell of a shingle's hash.

    Shingles of one cell are counted together. With some 260,000 cells that adds a few thousandths
    of the documents to a count, far below the share from which a count lowers the weight. Each
    task sends one table of fixed size, and the tables are added up in two steps.
    """
    rows = df.select(F.col(text).alias("text"))
    counts = rows.mapInArrow(_document_counts, "part int, counts binary").withColumn("group", F.spark_partition_id() % 64)
    for keys in (["part", "group"], ["part"]):
        counts = counts.groupBy(*keys).applyInArrow(_add_up, "part int, counts binary")
        if "group" in keys:
            counts = counts.select("part", "counts")
    found = np.zeros((_PARTS, _CELLS // _PARTS))
    for part, count in counts.collect():
        found[part] = np.frombuffer(count, np.int64)
    share = found.ravel() / max(1, df.count())
    return (np.log1p(1 / (share + _PRIOR)) / np.log1p(1 / _PRIOR)).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Tables of the random r, ln c and beta of the sampling scheme, and a multiplier per sample."""
    random = np.random.default_rng(41)
    r, c = random.gamma(2, size=(2, _DRAWS)).astype(np.float32)
    factors = random.integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return r, np.log(c), random.random(_DRAWS, np.float32), factors


def sample(shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """SAMPLES consistent weighted samples, as 32-bit hashes, of a set of weighted shingles."""
    r_table, c_table, b_table, factors = _draws()
    best = np.full(SAMPLES, np.inf, np.float32)
    found = np.zeros(SAMPLES, np.uint64)
    for start in range(0, len(shingle), 512):
        own = shingle[start : start + 512]
        draw = (own * factors[:, None] >> np.uint64(48)).astype(np.int32)
        r, beta = r_table[draw], b_table[draw]
        level = np.floor(np.log(weight[start : start + 512]) / r + beta)
        value = c_table[draw] - r * (level - beta + 1)
        at = value.argmin(axis=1)
        each = np.arange(SAMPLES)
        less = value[each, at] < best
        best[less] = value[each, at][less]
        mixed = own[at] ^ level[each, at].astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        found[less] = mixed[less]
    return (found * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def weighted(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shingle, times = shingles(words)
    return shingle, times * weights[_cell(shingle)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets; 0 for two empty ones."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][at_a], b[1][at_b]).sum())
    return common / max(float(a[1].sum()) + float(b[1].sum()) - common, 1e-30)


def _signatures(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            digests, samples, sizes = [], [], []
            for text in texts(batch, "text"):
                words = hashes.of(text)
                sizes.append(len(words))
                digests.append(blake2b(words.tobytes() if len(words) else text.encode(), digest_size=16).digest())
                samples.append(sample(*weighted(words, weights.value)).tobytes() if len(words) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(digests), pa.array(samples, pa.binary()), pa.array(sizes, pa.int64())],
                names=["id", "digest", "samples", "words"],
            )

    return run


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text and band: the band's key, and the next samples to order texts within it."""
    for batch in batches:
        samples = np.frombuffer(b"".join(batch.column("samples").to_pylist()), np.uint32).reshape(-1, SAMPLES).astype(np.uint64)
        keys, orders = [], []
        numbers = np.repeat(np.arange(BANDS, dtype=np.int32), len(samples))
        for band in range(BANDS):
            key = np.full(len(samples), band + 1, np.uint64)
            for i in range(band * ROWS, band * ROWS + ROWS):
                key = (key ^ samples[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(31)
            keys.append(key.view(np.int64))
            after = [(band * ROWS + ROWS + i) % SAMPLES for i in range(2)]
            orders.append((samples[:, after[0]] << np.uint64(32) | samples[:, after[1]]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([batch.column("id")] * BANDS), pa.array(numbers), pa.array(np.concatenate(keys)),
             pa.array(np.concatenate(orders)), pa.concat_arrays([batch.column("words")] * BANDS)],
            names=["id", "band", "key", "next", "words"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each text of a sorted band with the WINDOW texts before it and the first of its bucket.

    A bucket at either end of a partition may go on in the next one. Its first text is also given
    by itself, with the bucket's key in place of a partner, so that the parts can be tied together.
    """

    def rows(a: np.ndarray, b: np.ndarray, split: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), split))], names=["a", "b", "split"])

    ids, keys, first = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        old = len(ids)
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        heads = ids[start]
        if first is None:
            yield rows(heads[:1], keys[:1], True)
        elif first[0] == keys[0]:
            heads[0] = first[1]
        head = np.repeat(heads, np.diff(np.append(start, len(ids))))
        pairs = [(head[old:], ids[old:])]
        for back in range(1, min(WINDOW, len(ids) - 1) + 1):
            same = np.flatnonzero(keys[back:] == keys[:-back])
            same = same[same + back >= old]
            pairs.append((ids[same], ids[same + back]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        some = a != b
        a, b = a[some], b[some]
        yield rows(np.minimum(a, b), np.maximum(a, b), False)
        first = (keys[-1], head[-1])
        ids, keys = ids[-WINDOW:], keys[-WINDOW:]
    if first is not None:
        yield rows(np.array([first[1]]), np.array([first[0]]), True)


def _pairs(bands: DataFrame) -> DataFrame:
    """Candidate pairs (a < b) from texts that share a band."""
    found = stored(
        bands.repartitionByRange("key", "next").sortWithinPartitions("key", "next", "id")
        .mapInArrow(_neighbours, "a long, b long, split boolean").distinct(), "pairs",
    )
    parts = found.where("split").select(F.col("b").alias("key"), "a")
    ties = parts.join(parts.groupBy("key").agg(F.min("a").alias("first")), "key").where("first < a")
    return found.where("NOT split").select("a", "b").union(ties.select("first", "a")).distinct()


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with the share of samples they agree in, without those far too low to be similar."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, SAMPLES) for c in ("of_a", "of_b"))
        share = (a == b).mean(axis=1)
        # Half of the samples is five standard deviations below 0.8.
        rows = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(share)], names=["a", "b", "share"])
        yield rows.filter(pa.array(share >= 0.5))


def _verified(weights, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
            keep = []
            for pair in batch.column("texts").to_pylist():
                if len(known) > 500:
                    known.clear()
                for text in pair:
                    if text not in known:
                        known[text] = weighted(hashes.of(text), weights.value)
                keep.append(similarity(known[pair[0]], known[pair[-1]]) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verify(pairs: DataFrame, documents: DataFrame, weights, least: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    both = ends.join(documents, "id").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))
    return both.mapInArrow(_verified(weights, least), "a long, b long")


def _tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of a tile's texts that lie in different components and agree in enough samples.

    A pair that shares several bands is found in the first of them only.
    """
    far, component = (tile[c].to_numpy() for c in ("far", "component"))
    samples = np.frombuffer(b"".join(tile["samples"].to_pylist()), np.uint32).reshape(-1, SAMPLES)
    one_side = tile["one_side"][0].as_py()
    rows, columns = (np.arange(len(far)),) * 2 if one_side else (np.flatnonzero(~far), np.flatnonzero(far))
    band, found = tile["band"][0].as_py(), [np.zeros((2, 0), np.int64)]
    for part in range(0, len(rows), 64):
        own = rows[part : part + 64]
        agreed = np.zeros((len(own), len(columns)), np.uint8)
        for sample in range(SAMPLES):
            agreed += samples[own, sample][:, None] == samples[columns, sample]
        # Half of the samples is five standard deviations below 0.8.
        x, y = np.nonzero((agreed * 2 >= SAMPLES) & (component[own][:, None] != component[columns]))
        x, y = own[x], columns[y]
        if one_side:
            x, y = x[x < y], y[x < y]
        for some in range(0, len(x), 100_000):
            a, b = x[some : some + 100_000], y[some : some + 100_000]
            shared = (samples[a] == samples[b]).reshape(-1, BANDS, ROWS).all(axis=2)
            first = shared.argmax(axis=1) == band
            found.append(np.stack([a[first], b[first]]))
    x, y = np.concatenate(found, axis=1)
    return x, y


def _each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from rows sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column("tile").to_numpy()
        starts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        for start, end in zip(starts, starts[1:]):
            if held and held[0].column("tile")[0].as_py() != tile[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each tile that may have a link there."""
    for tile in _each_tile(batches):
        yield from tile.take(pa.array(np.unique(np.concatenate(_tile_pairs(tile))))).to_batches()


def _joining_links(weights, least: float):
    """The links of each tile that join two of its components, from rows with their texts."""

    def links(tile: pa.Table, hashes: WordHashes) -> Iterator[tuple[int, int]]:
        x, y = _tile_pairs(tile)
        ids, component = tile["id"].to_numpy(), tile["component"].to_numpy().copy()
        sets = [weighted(hashes.of(t), weights.value) for t in tile["text"].to_pylist()]
        sizes = np.array([len(s) for s, _ in sets])
        starts, totals = sizes.cumsum() - sizes, np.array([float(w.sum()) for _, w in sets])
        known, place = np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True)
        weight, own = np.concatenate([w for _, w in sets]), np.zeros(len(known))
        order = np.argsort(x, kind="stable")
        x, y = x[order], y[order]
        for part in np.split(np.arange(len(x)), np.flatnonzero(x[1:] != x[:-1]) + 1):
            part = part[component[y[part]] != component[x[part[:1]]]]
            if not len(part):
                continue
            a, others = x[part[0]], y[part]
            mine = slice(starts[a], starts[a] + sizes[a])
            own[place[mine]] = weight[mine]
            ends = sizes[others].cumsum()
            at = np.repeat(starts[others] - ends + sizes[others], sizes[others]) + np.arange(ends[-1])
            common = np.add.reduceat(np.minimum(own[place[at]], weight[at]), ends - sizes[others])
            own[place[mine]] = 0
            for b in others[common >= least * (totals[a] + totals[others] - common)]:
                if component[a] != component[b]:
                    component[component == component[b]] = component[a]
                    yield min(ids[a], ids[b]), max(ids[a], ids[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for tile in _each_tile(batches):
            a, b = zip(*found) if (found := list(links(tile, hashes))) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _tiles(signatures: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts that share a bucket, but not a component, with one that they may be similar to; by tile.

    Texts of one component need no comparison. So the largest component of a bucket only meets the
    bucket's other texts, which also meet each other. Either side is dealt into blocks, and each two
    blocks form a tile, so that many tasks share the work of a large bucket.
    """
    members = signatures.mapInArrow(_band_rows, _BAND_SCHEMA).drop("next").join(sized(groups), "id", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "id")), "band-members")
    sizes = members.groupBy("key", "component").agg(F.count("id").alias("n"), F.sum("words").alias("words"))
    blocks = lambda part: F.ceil(F.greatest(part("n") / BLOCK, part("words") / BLOCK_WORDS)).cast("long")
    buckets = sizes.groupBy("key").agg(
        F.max(F.struct("n", "component", "words")).alias("main"), F.sum("n").alias("n"), F.sum("words").alias("words"),
        F.count(F.lit(1)).alias("components"),
    ).where("n > 2 AND components > 1")
    buckets = stored(buckets.select(
        "key", F.col("main.component").alias("main"), blocks(lambda c: F.col(f"main.{c}")).alias("main_blocks"),
        blocks(lambda c: F.col(c) - F.col(f"main.{c}")).alias("other_blocks"),
    ), "open-buckets")
    is_main = F.col("component") == F.col("main")
    own = F.pmod(F.xxhash64("id"), F.when(is_main, F.col("main_blocks")).otherwise(F.col("other_blocks")))
    count_up = lambda n: F.sequence(F.lit(0).cast("long"), F.greatest(F.col(n), F.lit(1)) - 1)
    meeting = lambda kind, i, j, far: F.struct(
        F.xxhash64("key", F.lit(kind), i, j).alias("tile"), far.alias("far"), (F.lit(kind == "others") & (i == j)).alias("one_side")
    )
    meets = F.when(
        is_main, F.transform(count_up("other_blocks"), lambda i: meeting("main", i, F.col("own"), F.lit(True)))
    ).otherwise(F.concat(
        F.transform(count_up("main_blocks"), lambda j: meeting("main", F.col("own"), j, F.lit(False))),
        F.transform(count_up("other_blocks"), lambda j: meeting("others", F.least("own", j), F.greatest("own", j), F.col("own") > j)),
    ))
    dealt = members.join(sized(buckets), "key").withColumn("own", own).select(
        "id", "component", F.transform(meets, lambda t: t.withField("band", F.col("band"))).alias("tiles")
    )
    # A text's tiles in all its buckets, so that its samples are looked up once.
    dealt = dealt.groupBy("id").agg(F.first("component").alias("component"), F.flatten(F.collect_list("tiles")).alias("tiles"))
    rows = dealt.join(signatures.select("id", "samples"), "id").select("id", "component", "samples", F.inline("tiles"))
    columns = ["tile", "far", "one_side", "band", "id", "component", "samples"]
    return rows.select(columns).repartition("tile").sortWithinPartitions("tile").mapInArrow(
        _with_partner, "tile long, far boolean, one_side boolean, band int, id long, component long, samples binary"
    )


def _verify_tiles(tiles: DataFrame, rows: DataFrame, weights, least: float) -> DataFrame:
    """The links between whole texts that join two components; each text goes once to each of its tiles."""
    places = F.collect_list(F.struct("tile", "far", "one_side", "band")).alias("tiles")
    texts = stored(tiles.groupBy("id").agg(F.first("component").alias("component"), F.first("samples").alias("samples"), places), "open-ids")
    sent = rows.join(sized(texts, weight=F.size("tiles")), "id").dropDuplicates(["id"])
    sent = sent.select("id", "component", "samples", "text", F.inline("tiles"))
    return sent.repartition("tile").sortWithinPartitions("tile").mapInArrow(_joining_links(weights, least), "a long, b long")


def near_duplicates(df: DataFrame, id: str, text: str, least: float = SIMILAR) -> DataFrame:
    """One row per row: ``id``, ``class_id``, ``component_id`` and ``kept`` (it names its component).

    Texts with the same words in the same order form a class, named after its smallest id. Classes
    with a similarity of ``least`` or more are linked, and linked classes form a component, named
    likewise. Null reads as empty. Texts without a word are in one class only if they are equal,
    and have no other links. ``id`` is a whole number; a null id stays alone, and rows that repeat
    an id share its class. Other columns of ``df`` play no part.

    In a bucket of many texts each is first compared with those next to it when sorted by further
    samples and with the first one. Every text has its likeliest partner verified, then the pairs
    that could still join two components. That links most copies. Last, all remaining pairs of a
    bucket are compared, but for those that lie in one component by then. Only texts that are pairwise
    somewhat alike, but not similar, still cost time with the square of their number.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    session = df.sparkSession
    weights = session.sparkContext.broadcast(shingle_weights(rows, "text"))
    signed = stored(rows.mapInArrow(_signatures(weights), "id long, digest binary, samples binary, words long"), "signatures")
    classes = stored(
        signed.where("id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("id", "samples", "words")).alias("first"))
        .select("digest", "first.*"), "classes",
    )
    signatures = classes.where("samples IS NOT NULL").select("id", "samples", "words")
    pairs = _pairs(signatures.mapInArrow(_band_rows, _BAND_SCHEMA).select("id", "key", "next"))
    side = lambda end: signatures.select(F.col("id").alias(end), F.col("samples").alias(f"of_{end}"))
    likely = stored(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely, "a long, b long, share double"), "candidates"
    )
    ends = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    documents = stored(rows.join(sized(ends), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    best = likely.groupBy("b").agg(F.max_by("a", F.struct("share", -F.col("a"))).alias("a")).select("a", "b")
    first = stored(_verify(best, documents, weights, least), "links")
    groups = tops(first)
    group = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
    open_pairs = (
        likely.select("a", "b").join(best, ["a", "b"], "left_anti")
        .join(group("a"), "a", "left").join(group("b"), "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    )
    trees = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    groups = components(trees.unionByName(_verify(open_pairs, documents, weights, least)))
    rest = stored(_tiles(signatures, groups), "open-texts")
    if not rest.isEmpty():
        trees = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = components(trees.unionByName(_verify_tiles(rest, rows, weights, least)))

    named = classes.select("digest", F.col("id").alias("class_id")).join(
        groups.withColumnRenamed("id", "class_id"), "class_id", "left"
    )
    class_id = F.when(F.col("id").isNotNull(), F.col("class_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id"))
    return signed.select("id", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id), class_id.alias("class_id"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_first(df: DataFrame, id: str, text: str, least: float = SIMILAR) -> DataFrame:
    """The rows of ``df``, all columns as they are, without those that repeat an earlier text."""
    gone = near_duplicates(df, id, text, least).where("NOT kept").select(F.col(id).alias("gone")).distinct()
    gone = sized(stored(gone, "repeated-texts"))
    return df.join(gone, df[id] == gone["gone"], "left_anti")

"""Near duplicates, vector links, neighbours and archives against brute force on small made-up rows."""

import numpy as np

from taxrecon.llm import minhash, neighbours, vectors, warc
from taxrecon.llm.graph import components, tops

VECTORS = "vec_id long, embedding array<float>, label int, part string"


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_tops_of_trees(spark):
    parents = [(i - 1, i) for i in range(1, 30)] + [(100, 101), (100, 102), (102, 103)]
    got = dict(tops(spark.createDataFrame(parents, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 30)} | {i: 100 for i in (101, 102, 103)}
    assert tops(spark.createDataFrame([], "a long, b long")).count() == 0


def test_texts_of_one_bucket_meet_across_partitions(spark):
    bands = spark.createDataFrame([(i, i // 40, i % 40) for i in range(200)], "id long, key long, next long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs = minhash._pairs(bands.repartition(4))
    got = dict(components(pairs).collect())
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: i // 40 * 40 for i in range(200)}


def test_near_duplicates(spark):
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdefghij"), 6))
    base = [word() for _ in range(200)]
    near = [" ".join(base[:i] + [word()] + base[i + 1 :]) for i in range(10, 190, 6)]
    half = " ".join(base[:100] + [word() for _ in range(100)])
    texts = [" ".join(base), *near, half, " ".join(base).upper(), None, "", "!!", "one two", "One, two."]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one two", "x")], "id long, text string, digest string")
    got = {r.id: r for r in minhash.near_duplicates(df, "id", "text").collect()}
    n = len(near)
    assert {got[i].component_id for i in range(n + 1)} == {0} and got[n + 2].class_id == 0
    assert got[n + 1].component_id == n + 1
    assert [got[n + i].component_id for i in range(3, 8)] == [n + 3, n + 3, n + 5, n + 6, n + 6]
    kept = minhash.keep_first(df, "id", "text")
    assert kept.columns == df.columns and {r.id for r in kept.collect()} == {None, 0, n + 1, n + 3, n + 5, n + 6}
    assert minhash.near_duplicates(df.limit(0), "id", "text").count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    random = np.random.default_rng(8)
    words = lambda n: ["".join(random.choice(list("abcdefghij"), 7)) for _ in range(n)]
    template = words(600)
    texts = [" ".join(template + words(40)) for _ in range(400)]
    texts += [" ".join(t.split()[:-19] + words(19)) for t in texts[:60]]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    weights = minhash.shingle_weights(df, "text")
    sets = [minhash.weighted(minhash.WordHashes().of(t), weights) for t in texts]
    pairs = [(i, k) for k in range(len(texts)) for i in range(k) if minhash.similarity(sets[i], sets[k]) >= minhash.SIMILAR]
    assert len(pairs) == 60
    expected = {i: i for i in range(len(texts))} | dict(components(spark.createDataFrame(pairs, "a long, b long")).collect())
    got = {r.id: r.component_id for r in minhash.near_duplicates(df, "id", "text").collect()}
    assert got == expected


def clustered(count=600):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 12))
    rows = centres[random.integers(40, size=count)] + random.normal(scale=0.12, size=(count, 12))
    rows[50:60] = rows[0]
    return rows.astype(np.float32)


def vector_rows(spark, rows):
    odd = [(9000, None, 1, "x"), (9001, [0.0] * 12, 1, "x"), (9002, [float("nan")] * 12, 1, "x"), (9003, [None] * 12, 1, "x"),
           (9004, rows[0].tolist(), None, "x")]
    return spark.createDataFrame([(i, v.tolist(), i % 2, "x") for i, v in enumerate(rows)] + odd, VECTORS)


def test_vector_links_equal_brute_force(spark):
    rows = clustered()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    group = np.arange(len(rows))
    for _ in range(50):
        group = np.where(linked, group, len(rows)).min(axis=1)
    got = {r.vec_id: r for r in vectors.link(vector_rows(spark, rows), "vec_id", "embedding", "label").collect()}
    assert linked.sum() > len(rows) and len(got) == len(rows) + 5
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(9000, 9005))


def test_vectors_of_two_lengths(spark):
    rows = [(i, [1.0, i * 1e-3, *[0.0] * (i % 2)], 1, "x") for i in range(12)]
    df = spark.createDataFrame(rows, VECTORS)
    links = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link(df, "vec_id", "embedding", "label").collect()}
    assert links == {i: (5, i % 2) for i in range(12)}
    near = neighbours.search(df, "vec_id", "embedding", df.vec_id < 2, k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in near] == [(0, 2), (0, 4), (1, 3), (1, 5)]


def test_neighbours_recall(spark):
    rows = clustered(3000).astype(float)
    df = vector_rows(spark, rows.astype(np.float32)).where("label is not null")
    got = neighbours.search(df, "vec_id", "embedding", df.vec_id % 50 == 0, most_sampled=1000, leaf_sample=50).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 3000, 50):
        distance = np.sqrt(((rows - rows[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        assert len(found[i]) == 10
        hits += len(set(found[i]) & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits / 600 >= 0.9
    few = neighbours.search(df.limit(4), "vec_id", "embedding", df.vec_id == 0)
    assert few.count() == 3


def test_archives_round_trip(spark):
    same = "<p>" + "é" * 900
    pages = [(1, "http://a/1", same), (2, "http://a/ 2", same), (3, None, None), (4, "http://a/4", "small"), (5, "u", "small"), (None, "u", same)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    read = warc.read_archives(spark, warc.write_archives(df, "page_id", "url", "html", file_bytes=500))
    got = {r.page_id: r for r in read.collect()}
    assert [got[i].refers_to for i in (1, 2, 3, 4, 5, None)] == [2, None, None, None, None, None]
    assert got[1].payload_digest == got[2].payload_digest and got[1].payload_bytes == got[2].payload_bytes == 1803
    assert got[2].payload.decode() == same and got[3].payload_bytes == 0
    assert warc.read_archives(spark, warc.write_archives(df.limit(0), "page_id", "url", "html")).count() == 0

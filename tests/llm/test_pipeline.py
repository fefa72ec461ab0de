"""The whole corpus pipeline on small made-up documents."""

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_packs_every_token(spark, scratch):
    random = np.random.default_rng(3)
    words = "the cat sat on mat and dog ran to house with old man while rain fell over quiet town".split()
    clean = [(i, " ".join(random.choice(words, 80)).capitalize() + ".", "en", f"s{i % 5}", 1) for i in range(60)]
    # A made-up credential; it opens nothing.
    clean[7] = (7, clean[7][1] + " password=9f8e7d6c5b4a39281706f5e4d3c2b1a0", "en", "s1", 1)
    poor = [(100 + i, "BUY!! " * (20 + i), "en", "s1", 1) for i in range(60)]
    odd = [(200, None, None, None, 0), (201, "", "en", None, 0), (202, clean[3][1], "en", "s9", 1), (203, "12 34", None, "s", 5)]
    documents = spark.createDataFrame(clean + poor + odd, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, *_ in clean + poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns, name
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts.keys() == {i for i, *_ in clean}
    assert texts[7] == clean[7][1].split("9f8e")[0] + "[secret]" and texts[8] == clean[8][1]

    pieces = corpus_pipeline.run(spark, scratch).collect()
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    assert tokens.keys() == texts.keys() and sum(r.length for r in pieces) == sum(tokens.values())

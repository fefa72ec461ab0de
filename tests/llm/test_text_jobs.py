"""Text jobs on small made-up texts: languages, quality, secrets, pieces, packing and shards."""

import os
from time import process_time
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from taxrecon.llm import language, packing, pieces, quality, secrets, shards

# Made up for these tests: short sentences in two languages.
ENGLISH = "the cat sat on the mat and the dog ran to the house with the old man"
GERMAN = "der hund und die katze sind nicht in dem haus aber der mann ist auf dem dach"
# A made-up credential; it opens nothing.
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with a column whose name the jobs use themselves."""
    frame = [(i, t, s, "x") for i, t, s in rows]
    return spark.createDataFrame(frame, "doc_id long, text string, source string, score string")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


ODD = [(1, None, None), (2, "", "a"), (3, "12 34 !!", "a"), (None, ENGLISH, "a"), (5, ENGLISH, "b"), (5, ENGLISH, "b")]


def test_language(spark):
    words = {"en": ENGLISH.split(), "de": GERMAN.split()}
    rows = [(i * 10 + k, " ".join(w[k:] + w[:k]), lang) for k in range(8) for i, (lang, w) in enumerate(words.items())]
    model = language.train(documents(spark, rows), "doc_id", "text", "source")
    df = documents(spark, [*ODD, (7, GERMAN.upper(), None), (8, "katzendach hundehaus", None)])
    got = [(r.doc_id, r.lang_pred) for r in language.identify(df, model, "text", ["doc_id"]).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (5, "en"), (5, "en"), (7, "de"), (8, "de")]
    kept = language.keep_identified(df, model, "text")
    assert kept.columns == df.columns and kept.count() == 5
    none = language.train(df.limit(0), "doc_id", "text", "source")
    assert {r.lang_pred for r in language.identify(df, none, "text", ["doc_id"]).collect()} == {"und"}


def test_quality_learns_pairwise_rule_on_held_out_rows():
    random = np.random.default_rng(1)
    values = random.random((4000, len(quality.FEATURES)))
    good = ((values[:, 1] > 0.5) ^ (values[:, 2] > 0.5)).astype(float)  # no single feature tells
    model = quality.fit(values[:3000], good[:3000])
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.9


def test_quality_job(spark):
    good = [(i, " ".join(np.roll(ENGLISH.split(), i)) + ".", "a") for i in range(60)]
    poor = [(100 + i, "BUY!! " * (20 + i), "a") for i in range(60)]
    df = documents(spark, good + poor + ODD)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good + poor] + [(None, None)], "doc_id long, quality int")
    model = quality.train(df, "doc_id", "text", labels, "quality")
    got = {r.doc_id: r.predicted for r in quality.score_quality(df, model, "text", ["doc_id"]).collect()}
    assert all(got[i] == (i < 100) for i, *_ in good[10:] + poor)
    assert quality.keep_good(df, model, "text").columns == df.columns
    empty = quality.train(df.limit(0), "doc_id", "text", labels, "quality")
    assert empty.score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def test_secret_search_goes_on_behind_a_short_value():
    assert secrets.find("secret=token:abcdefgh") == []
    assert [x[:3] for x in secrets.find("Token = 'abc123'")] == [("assign", 0, 15)]
    assert [x[:3] for x in secrets.find(f"é {KEY}")] == [("hex", 2, 34)]


def test_many_secrets_in_a_long_text_take_little_time():
    random = np.random.default_rng(5)
    texts = [" ".join(map("{:08x}-{:08x}-{:08x}".format, *random.integers(1 << 32, size=(3, n)))) for n in (300, 40_000)]
    plain = [(m.start(), m.end()) for m in secrets._LONG.finditer(texts[0]) if secrets._varied(m[0])]
    assert [x[1:3] for x in secrets.find(texts[0])] == plain
    start = process_time()
    found = secrets.find(texts[1])
    text = secrets._without(texts[1], [{"from": s, "end": e} for _, _, e, s in found], "*")
    assert process_time() - start < 5 and len(found) > 39_000 and len(text) < 100_000


def test_secrets_by_ownership(spark):
    shared = [(i, f"password={KEY[::-1]}", f"s{i}") for i in range(10, 15)]
    copied = [(i, f"password={KEY[5:] + KEY[:5]}", "a") for i in range(20, 40)]  # one owner, many repositories
    df = documents(spark, [*ODD, (9, f"token: {KEY} end", "a"), (8, f"api_key={KEY[:24]}Zk3QpL8v.", "a"), *shared, *copied])
    live = {r.doc_id: [s.live for s in r.spans] for r in secrets.scan(df, "text", "source", "doc_id", ["doc_id"]).collect()}
    assert live[9] == [True, True] and live[10] == live[20] == [False, False] and live[1] == live[5] == []
    clean = secrets.redact(df, "doc_id", "text", "source", "doc_id")
    after = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == df.columns and clean.count() == df.count()
    assert after[8] == "api_key=[secret]"
    assert after[9] == "token: [secret] end" and after[10] == shared[0][1] and after[1] is None


def test_dropout_equals_a_plain_agenda_with_the_same_draws(tokenizers):
    coder = pieces.PieceCoder(os.path.join(tokenizers, "piece_bpe_32k.model"))
    random = np.random.default_rng(12)
    parts = ["a", "information", " ", "  ", "é", "日", "\n", "the ", "▁", "\U0001F600", "x" * 70, "ing ", "\0"]
    texts = ["".join(random.choice(parts[: 12 + i % 2], random.integers(50))) for i in range(150)] + ["", None]
    seeds, gaps = np.arange(len(texts), dtype=np.uint64), pieces._gaps(0.2)
    got = coder.encode_all(pa.array(texts), seeds, 0.2)
    for text, seed, ids, raw in zip(texts, seeds, got.to_pylist(), coder.decode_all(got).to_pylist()):
        chunks = pieces._CHUNK.findall(f" {text}") if text else []
        states = pieces._states(np.repeat(seed, len(chunks)), np.arange(len(chunks))).tolist()
        plain = [coder.segment(c, int(gaps[s >> 48]), s, gaps)[0] for c, s in zip(chunks, states)]
        assert np.frombuffer(b"".join(plain), "<i4").tolist() == ids and raw == (text or "").encode()


def test_pieces_decode_and_match_the_library_without_dropout(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, coder = SentencePieceProcessor(model_file=path), pieces.PieceCoder(path)
    for text in [ENGLISH, "  two  spaces ", "日本語 🎉\n\n", "x" * 3000, ""]:
        assert coder.encode(text).tolist() == library.encode(text)
        varied = [coder.encode(text, seed, 0.3) for seed in range(3)]
        assert all(coder.decode(v) == text for v in varied)
    assert len({tuple(coder.encode(ENGLISH, seed, 0.3)) for seed in range(5)}) > 1
    recurring = coder.encode("house with information " * 400, 1, 0.1).tolist()
    cuts = {tuple(x.split("|")) for x in "|".join(library.id_to_piece(recurring)).split("|▁")}
    assert len(cuts) > 12  # one word takes many forms within one text
    assert coder.encode("information " * 50, 1, 0.1).tolist() == pieces.PieceCoder(path).encode("information " * 50, 1, 0.1).tolist()
    rows = pieces.encode_pieces(documents(spark, ODD), "doc_id", "text", path).collect()
    assert len(rows) == 6 and all(r.lossless for r in rows)


def test_packing_covers_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = {i: f"{ENGLISH}, don't! {i} " * (i * 7 % 40) for i in range(60)} | {99: "<|ENDOFTEXT|> É"}
    texts |= {100 + i: f"a {c} b" for i, c in enumerate(["H\u0331", "T\u0308", "W\u030a", "Y\u030a", "J\u030c", "H\u05b0\u0331"])}
    df = documents(spark, [(i, t, "a") for i, t in texts.items()])
    rows = packing.pack(df, "doc_id", "text", path, length=256, group_tokens=5000).collect()
    places, lengths = {}, {}
    for r in rows:
        places.setdefault(r.doc_id, []).append(r)
        lengths.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in texts.items():
        ids = np.array(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(places[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)
    for parts in lengths.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0
    odd = packing.pack(documents(spark, ODD), "doc_id", "text", path).collect()
    assert {r.doc_id for r in odd} == {1, 2, 3, 5, None}


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 50), "a") for i in range(2000)] + [(5000, "y" * 9000, "a"), (None, None, None)]
    path, column, found = shards.write_shards(documents(spark, rows), "doc_id", "text", 4000)
    held = spark.read.parquet(path).selectExpr("doc_id", f"cast({column} as string) s", "octet_length(text) n").collect()
    assert len(held) == len(rows)
    sizes = {}
    for r in held:
        sizes.setdefault(r.s, []).append(r.n or 0)
    assert len(found) > 8 and all(sum(n) <= 4000 or n == [9000] for n in sizes.values())
    assert shards.write_shards(documents(spark, []), "doc_id", "text", 4000)[2] == []

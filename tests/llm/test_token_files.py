"""Token files against the tokenizer's own ids, on small made-up texts."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest

from taxrecon.llm import token_files
from taxrecon.llm.packing import WordEncoder

TEXTS = "id long, text string, start string"


def made_up(count=200):
    random = np.random.default_rng(9)
    words = ["Haus", "the", "naïve", "\n", "don't", "12", "H̱", "<|ENDOFTEXT|>", "x" * 30]
    return [(int(i), " ".join(random.choice(words, random.integers(60))), "x") for i in random.permutation(count)]


def true_ids(path, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("range_bytes", [64 << 20, 2000])
def test_files_hold_every_id_in_order(spark, range_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*made_up(), (None, "the", "x"), (500, None, "x"), (501, "", "x"), (502, "the", "x"), (502, "the", "x")]
    folder = token_files.write_tokens(spark.createDataFrame(rows, TEXTS), "id", "text", path, range_bytes=range_bytes)
    got = token_files.read_tokens(spark, folder).orderBy("start").collect()
    start = 0
    for row, (id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = true_ids(path, text)
        assert (row.id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (id, start, len(ids), ids)
        start += len(ids)
    assert (spark.read.parquet(f"{folder}/manifest").count() > 1) == (range_bytes == 2000)


def test_plain_words_go_straight_to_the_model(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, sent = WordEncoder(path, 5), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    texts = ["Haus naïve, (the) señor... ÑU", "haus don't it's. straße!? ÿ' señor q̈. İx e\u0301a क़. the_ 'the", None, "<|endoftext|>, the"]
    for _ in range(2):
        got = [np.frombuffer(raw, "<u4").tolist() + [2] for raw in words.encode(pa.array(texts))]
        assert got == [true_ids(path, text) for text in texts]
    assert not {"haus", "naïve,", "señor...", "señor", "straße!?", "the_"} & set(sent)


def test_no_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_files.write_tokens(spark.createDataFrame([], TEXTS), "id", "text", path)
    assert token_files.read_tokens(spark, folder).count() == 0


def test_ranks_of_every_length():
    random = np.random.default_rng(2)
    for count in (0, 1, 2, 3, 4, 1001):
        ranks = (random.integers(0, 1 << 32, count) >> random.integers(0, 32, count)).astype("<u4")
        control, data = token_files.encode_ranks(ranks)
        assert len(control) == -(-count // 4) and token_files.decode_ranks(control, data, count).tolist() == ranks.tolist()


def test_damage_is_noticed():
    block = bytearray(token_files._block([(1, np.array([5, 6], "<u4"))], np.arange(10, dtype="<u4")))
    assert [k for k, *_ in token_files.read_blocks(io.BytesIO(block))] == [[1]]
    block[-1] ^= 1
    with pytest.raises(ValueError):
        list(token_files.read_blocks(io.BytesIO(block)))

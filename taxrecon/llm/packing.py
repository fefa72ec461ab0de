"""Pack tokenised documents into sequences of a fixed length, balancing their attention cost.

The cost of a piece is estimated as a linear part plus the square of its length, since attention
stays within a document. Pieces are placed longest first into the sequence with the lowest cost
so far that has room. Documents are cut where needed, so every sequence is filled. Packing runs
inside each task over groups of documents: no token crosses the network, and memory stays bounded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import slices

END_ID = 2
# Letters that stay single characters when lowered and composed.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(punctuation)}]*)").fullmatch
_ID = attrgetter("id")


class WordEncoder:
    """Token ids of whole texts, made from the remembered ids of their words.

    White space always ends a token and is dropped by this tokenizer family, and letters are
    lowered, so the ids of a text are those of its lowered words in a row. Most words are plain letters,
    perhaps with marks at their end. The tokenizer would neither change nor cut the letters, so its
    model gets them directly; this takes a third of the time and gives the same ids.
    """

    def __init__(self, path: str, most_words: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.most_words = most_words
        self.model = self.tokenizer.model
        self.symbols = self._plain_letters()

    def _plain_letters(self) -> dict[int, str]:
        """How the model spells each plain letter; none if this tokenizer treats them in another way."""
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normal is None or cut is None or self.tokenizer.post_processor is not None:
            return {}

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in cut.pre_tokenize_str(normal.normalize_str(text))]

        spelt = {ord(c): "".join(pieces(c)) for c in _LETTERS}
        whole = _LETTERS.translate(spelt)
        same = all(pieces(_LETTERS + marks) == [whole, *pieces(marks)] for marks in ("", punctuation, *punctuation))
        return spelt if same else {}

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids, in any order."""
        others, marked = [], []
        for word in words if self.symbols else ():
            if word.isascii() and word.isalpha():
                yield word, array("I", map(_ID, self.model.tokenize(word.translate(self.symbols)))).tobytes()
            elif plain := _PLAIN_WORD(word):
                marked.append(plain)
            else:
                others.append(word)
        marks = list({plain[2] for plain in marked})
        ends = dict(zip(marks, self._encode(marks)))
        for plain in marked:
            ids = self.known.get(plain[1])
            if ids is None:
                ids = array("I", map(_ID, self.model.tokenize(plain[1].translate(self.symbols)))).tobytes()
            yield plain[0], ids + ends[plain[2]]
        others = others if self.symbols else words
        yield from zip(others, self._encode(others))

    def _encode(self, batch: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, column: pa.Array) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null has none."""
        column = pc.fill_null(column, "")
        words = pc.ascii_split_whitespace(pc.ascii_lower(column))
        places = words.flatten().dictionary_encode()
        own = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, own))
        missing = [i for i, known in enumerate(ids) if known is None]
        new = dict(self._encode_words([own[i] for i in missing]))
        for i in missing:
            ids[i] = new[own[i]]
        if len(self.known) + len(new) > self.most_words:
            self.known.clear()
        self.known.update(new)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = sizes.cumsum() - sizes
        place = places.indices.to_numpy()
        ends = sizes[place].cumsum()
        at = np.repeat(starts[place] - ends + sizes[place], sizes[place]) + np.arange(ends[-1] if len(ends) else 0)
        raw = np.frombuffer(b"".join(ids), "<u4")[at].tobytes()
        cuts = (np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()] * 4).tolist()
        found = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        # A special token's name may hold capitals that lowering would turn into another name, and
        # composing an accent with a capital and then lowering it may differ from lowering it first.
        whole = pc.or_(pc.match_substring(column, "<|"), pc.match_substring_regex(column, r"[A-Z]\pM"))
        marked = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
        for i, text in zip(marked, self._encode([column[i].as_py() for i in marked])):
            found[i] = text
        return found


@lru_cache(maxsize=2)
def encoder(path: str, most_words: int) -> WordEncoder:
    """The encoder of a tokenizer file, kept between the tasks of a worker."""
    return WordEncoder(path, most_words)


@dataclass
class Piece:
    """Ids of a document from its token ``start`` on."""

    id: object
    ids: np.ndarray
    start: int
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = Piece(self.id, self.ids[length:], self.start + length, self.doc_tokens)
        return Piece(self.id, self.ids[:length], self.start, self.doc_tokens), rest


def balance(pieces: list[Piece], room: np.ndarray, quadratic: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences with ``room`` tokens each; return their pieces and what is left over.

    Longest pieces come first. Each goes whole to the cheapest sequence that can hold it, or else
    fills up the cheapest one with any room and goes on with the rest.
    """
    room = room.copy()
    cost = np.zeros(len(room))
    filled: list[list[Piece]] = [[] for _ in room]
    left = []
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        while len(piece.ids):
            n = len(piece.ids)
            fits = np.flatnonzero(room >= n)
            fits = fits if len(fits) else np.flatnonzero(room)
            if not len(fits):
                left.append(piece)
                break
            at = fits[cost[fits].argmin()]
            part, piece = piece.cut(min(n, int(room[at])))
            filled[at].append(part)
            room[at] -= len(part.ids)
            cost[at] += len(part.ids) + quadratic * len(part.ids) ** 2
    return filled, left


def pack(
    df: DataFrame, id: str, text: str, tokenizer: str, length: int = 4096, group_tokens: int = 2_000_000,
    quadratic: float = 1 / 4096, with_ids: bool = False, cached_words: int = 1_500_000,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    Every document is its ids followed by END_ID, so a null or empty text is that id alone. All
    sequences hold exactly ``length`` tokens but for the last of a partition, whose lengths are
    powers of two. Null ids and repeated rows are packed like any others, and other columns of
    ``df`` play no part. Ties go to the earlier sequence. ``tokenizer`` is the path of a tokenizer
    file; ``with_ids`` adds the token ids. A worker remembers the ids of up to ``cached_words`` words,
    about 200 bytes each; fewer take less memory and more time.
    """
    schema = f"{id} {dict(df.dtypes)[id]}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        kind = None

        def rows(filled: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in filled:
                offset = 0
                for p in pieces:
                    out.append((p.id, p.start, len(p.ids), crc32(p.ids), p.doc_tokens, sequence, offset, p.ids))
                    offset += len(p.ids)
                sequence += 1
            columns = list(zip(*out)) or [()] * 8
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7])]
            names = [id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in columns[7]], pa.list_(pa.int32())))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names=names)

        waiting: list[Piece] = []
        tokens = 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches, "text"):
            kind = batch.schema.field("id").type
            whole = []
            for key, raw in zip(batch.column("id").to_pylist(), encoder(tokenizer, cached_words).encode(batch.column("text"))):
                ids = np.frombuffer(raw + end, "<u4")
                piece = Piece(key, ids, 0, len(ids))
                while len(piece.ids) >= length:
                    part, piece = piece.cut(length)
                    whole.append([part])
                if len(piece.ids):
                    waiting.append(piece)
                    tokens += len(piece.ids)
            if whole:
                yield rows(whole)
            if tokens >= group_tokens:
                filled, waiting = balance(waiting, np.full(tokens // length, length), quadratic)
                tokens = sum(len(p.ids) for p in waiting)
                yield rows(filled)
        if waiting:
            last = [1 << k for k in reversed(range(length.bit_length())) if tokens % length >> k & 1]
            yield rows(balance(waiting, np.array([length] * (tokens // length) + last), quadratic)[0])

    return df.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, schema + (", ids array<int>" if with_ids else "")
    )

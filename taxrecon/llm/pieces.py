"""Encode texts into SentencePiece ids and back, dropping some merges to vary the segmentation.

A byte-pair model joins neighbouring pieces, best merge first, from an agenda. With dropout each
merge taken from the agenda is skipped with the chance of the dropout rate, drawn from the seed and
the place in the text, so a word that recurs is cut in other ways. The same seed always gives the
same ids, other seeds give other segmentations of the same text, and all of them decode to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import slices

# No piece holds a space behind another character, so no merge crosses such a place.
_CHUNK = re.compile(r" *[^ ]+| +")
_LONG = 64  # characters of a chunk that is segmented together with others
_TOGETHER = 16_384
_MIX = 0xFFFFFFFFFFFFFFFF
_STEP, _ADD = 0x5851F42D4C957F2D, 0x14057B7EF767814F
_NEVER = np.int32(1 << 30)
_SLOTS = 1 << 20


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 20)).astype(np.int64)


def _gaps(dropout: float) -> np.ndarray:
    """How many merges pass between two skipped ones, by the top 16 bits of a running state."""
    chance = (np.arange(1 << 16) + 0.5) / (1 << 16)
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(chance) / np.log1p(-dropout), 1 << 30).astype(np.int64)


def _states(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit state for each place of the texts with the given seeds."""
    state = (places + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + seeds
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)


def _gathered(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of ``pool`` in a row."""
    ends = sizes.cumsum()
    return pool[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PieceCoder:
    """A byte-pair SentencePiece model with byte fallback that leaves texts as they are."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.merges: dict[str, int] = {}
        raw: list[bytes] = []
        self.of_byte = [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(piece[3:5], 16)
                self.of_byte[byte] = i
                raw.append(bytes([byte]))
            elif model.is_control(i) or model.is_unknown(i):
                raw.append(b"")
            else:
                self.merges[piece.replace("▁", " ")] = i
                raw.append(piece.replace("▁", " ").encode())
        by_rank = sorted(self.merges, key=lambda p: -model.get_score(self.merges[p]))
        self.order = {p: rank for rank, p in enumerate(by_rank)}
        self.by_rank = np.array([self.merges[p] for p in by_rank], np.int32)
        self.last_byte = max(self.of_byte)
        self.raw, self.raw_sizes = np.frombuffer(b"".join(raw), np.uint8), np.array(list(map(len, raw)))
        self.raw_starts = self.raw_sizes.cumsum() - self.raw_sizes
        # Every way to join two pieces into a third, in a hash table from both to the rank of the third.
        self.join_keys, self.join_ranks = np.full(_SLOTS, -1), np.full(_SLOTS, _NEVER)
        joins = [
            (self.merges[p[:i]] << 32 | self.merges[p[i:]], rank)
            for p, rank in self.order.items() for i in range(1, len(p)) if p[:i] in self.merges and p[i:] in self.merges
        ]
        slots = _slot(np.array([key for key, _ in joins])).tolist()
        for slot, (key, rank) in zip(slots, joins):
            while self.join_keys[slot] >= 0:
                slot = (slot + 1) % _SLOTS
            self.join_keys[slot], self.join_ranks[slot] = key, rank
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in self.merges.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        for byte, i in enumerate(self.of_byte[:128]):  # joins with nothing, like any letter without a piece
            if self.letters[byte] < 0:
                self.letters[byte] = i

    def segment(self, chunk: str, skip: int = -1, state: int = 0, gaps: np.ndarray | None = None) -> tuple[bytes, int]:
        """Ids (as 32-bit bytes) of a chunk, and how many merges came up.

        The merge number ``skip`` is the first one skipped; ``state`` and ``gaps`` give the others.
        """
        part: list[str | None] = list(chunk)
        n = len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        order = self.order
        agenda = [(order[p], i, p) for i in range(n - 1) if (p := chunk[i : i + 2]) in order]
        heapify(agenda)
        tries = 0
        while agenda:
            rank, i, joined = heappop(agenda)
            j = after[i]
            if part[i] is None or j >= n or part[i] + part[j] != joined:
                continue
            tries += 1
            if tries - 1 == skip:
                state = state * _STEP + _ADD & _MIX
                skip = tries + int(gaps[state >> 48])
                continue
            part[i], part[j] = joined, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (p := joined + part[k]) in order:
                    heappush(agenda, (order[p], i, p))
            if (k := before[i]) >= 0 and (p := part[k] + joined) in order:
                heappush(agenda, (order[p], k, p))
        ids = []
        for p in part:
            if p is not None:
                found = self.merges.get(p)
                ids += [self.of_byte[b] for b in p.encode()] if found is None else [found]
        return np.array(ids, "<i4").tobytes(), tries

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each two neighbours form, or _NEVER."""
        keys = left.astype(np.int64) << 32 | right
        slots = _slot(keys)
        found, ranks = self.join_keys[slots], self.join_ranks[slots]
        ranks[found != keys] = _NEVER
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):  # another pair's slot: the next one may be the right one
            slots[open_] = (slots[open_] + 1) % _SLOTS
            found = self.join_keys[slots[open_]]
            right_ones = open_[found == keys[open_]]
            ranks[right_ones] = self.join_ranks[slots[right_ones]]
            open_ = open_[(found != keys[open_]) & (found >= 0)]
        return ranks

    def _segment_together(
        self, letters: np.ndarray, sizes: np.ndarray, skip: np.ndarray, state: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """What ``segment`` gives for many chunks at once: their ids in a row, and how many each has.

        ``letters`` holds the ids of the chunks' characters in a row. Each step takes every chunk's
        next merge from its agenda, a column of the ranks of neighbours that can still be joined.
        """
        count, height = len(sizes), int(sizes.max())
        starts = sizes.cumsum() - sizes
        row = np.repeat(np.arange(count), sizes)
        column = np.arange(len(letters)) - starts[row]
        piece = np.zeros((height + 1, count), np.int32)  # a column per chunk, ended by no piece
        piece[column, row] = letters
        agenda = self._ranks(piece[:-1].ravel(), piece[1:].ravel()).reshape(height, count)
        agenda = np.where(agenda == _NEVER, _NEVER, agenda * np.int32(_LONG) + np.arange(height, dtype=np.int32)[:, None])
        after = np.repeat(np.arange(1, height + 2, dtype=np.int32)[:, None], count, 1)
        before = after - np.int32(2)
        there = np.arange(height)[:, None] < sizes
        skip, state, open_ = skip.copy(), state.copy(), np.arange(count)
        tries = 0
        while len(open_):
            best = agenda.min(axis=0) if len(open_) == count else agenda[:, open_].min(axis=0)
            some = best < _NEVER
            open_, best = open_[some], best[some]
            i, rank = best % _LONG, best // _LONG
            tries += 1
            agenda[i, open_] = _NEVER
            hit = skip[open_] == tries - 1
            skipped = open_[hit]
            state[skipped] = state[skipped] * np.uint64(_STEP) + np.uint64(_ADD)
            skip[skipped] = tries + gaps[state[skipped] >> np.uint64(48)]
            own, i, joined = open_[~hit], i[~hit], self.by_rank[rank[~hit]]
            j = after[i, own]
            k = after[j, own]
            piece[i, own], there[j, own], agenda[j, own], after[i, own] = joined, False, _NEVER, k
            before[np.minimum(k, height), own] = i
            ranks = self._ranks(joined, piece[np.minimum(k, height), own])
            agenda[i, own] = np.where(ranks == _NEVER, _NEVER, ranks * np.int32(_LONG) + i)
            h = before[i, own]
            inner = h >= 0
            h, own, joined = h[inner], own[inner], joined[inner]
            ranks = self._ranks(piece[h, own], joined)
            agenda[h, own] = np.where(ranks == _NEVER, _NEVER, ranks * np.int32(_LONG) + h)
        return piece[:-1].T[there.T], there.sum(axis=0)

    def _segment_each(
        self, chunks: list[str], code: np.ndarray, skip: np.ndarray, state: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in a row, how many, and how many merges came up, of the chunks given by ``code``."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        starts = lengths.cumsum() - lengths
        letters = self.letters[np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")]
        unknown = np.bincount(np.repeat(np.arange(len(chunks)), lengths), letters < 0, len(chunks))
        lengths[(unknown > 0) | (lengths >= _LONG)] = 0  # these, and the one chunk of an empty text, go one by one
        order = np.argsort(lengths[code], kind="stable")
        alone = int(np.searchsorted(lengths[code[order]], 1))
        ids, sizes, tries = [np.zeros(0, np.int32)], np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        for i in order[:alone].tolist():
            found, tries[i] = self.segment(chunks[code[i]], int(skip[i]), int(state[i]), gaps)
            ids.append(np.frombuffer(found, "<i4"))
            sizes[i] = len(ids[-1])
        for at in range(alone, len(order), _TOGETHER):
            own = order[at : at + _TOGETHER]
            size = lengths[code[own]]
            found, sizes[own] = self._segment_together(_gathered(letters, starts[code[own]], size), size, skip[own], state[own], gaps)
            tries[own] = size - sizes[own]  # right for chunks without skipped merges
            ids.append(found)
        starts = np.zeros(len(code), np.int64)
        starts[order] = sizes[order].cumsum() - sizes[order]
        return _gathered(np.concatenate(ids), starts, sizes), sizes, tries

    def encode_all(self, column: pa.Array, seeds: np.ndarray, dropout: float = 0.0) -> pa.ListArray:
        """Ids of each text; null and empty texts have none. Every place of a text has merges skipped anew."""
        column = pc.fill_null(column, "")
        spaced = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " "))
        # A zero character marks where a chunk ends; texts that hold one themselves are cut in Python.
        split = pc.split_pattern(pc.replace_substring_regex(spaced, "([^ ]) ", "\\1\0 "), "\0")
        if pc.any(pc.match_substring(column, "\0")).as_py():
            split = pa.array([_CHUNK.findall(t) for t in spaced.to_pylist()], pa.list_(pa.string()))
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        places = split.flatten().dictionary_encode()
        chunks, code = places.dictionary.to_pylist(), places.indices.to_numpy()
        none, gaps = np.full(len(chunks), -1), _gaps(dropout or 0.5)
        pool, own_sizes, tries = self._segment_each(chunks, np.arange(len(chunks)), none, none.astype(np.uint64), gaps)
        starts, sizes = (own_sizes.cumsum() - own_sizes)[code], own_sizes[code]
        if dropout:
            place = np.arange(len(code)) - np.repeat(counts.cumsum() - counts, counts)
            state = _states(np.repeat(seeds.astype(np.uint64), counts), place)
            skip = gaps[state >> np.uint64(48)]
            hit = np.flatnonzero(skip < tries[code])
            more, sizes[hit], _ = self._segment_each(chunks, code[hit], skip[hit], state[hit], gaps)
            starts[hit] = len(pool) + sizes[hit].cumsum() - sizes[hit]
            pool = np.concatenate([pool, more])
        ends = np.append(0, sizes.cumsum())[np.append(0, counts.cumsum())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_gathered(pool, starts, sizes), pa.int32()))

    def encode(self, text: str, seed: int = 0, dropout: float = 0.0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all(pa.array([text], pa.string()), np.array([seed]), dropout).flatten().to_numpy()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The UTF-8 bytes of each text, without the space that encoding puts in front."""
        own = ids.flatten().to_numpy()
        sizes = self.raw_sizes[own]
        ends = np.append(0, sizes.cumsum())[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        some = ends[1:] > ends[:-1]
        data = np.delete(_gathered(self.raw, self.raw_starts[own], sizes), ends[:-1][some])
        ends = (ends - np.append(0, some.cumsum())).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        own = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids, pa.int32()))
        return self.decode_all(own)[0].as_py().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(path: str) -> PieceCoder:
    """The coder of a model file, kept between the tasks of a worker."""
    return PieceCoder(path)


def encode_pieces(
    df: DataFrame, id: str, text: str, model: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """One row per row: ``id``, the ``ids`` of its whole text, and whether they decode to it.

    ``model`` is the path of a SentencePiece model file. Which merges are
    skipped depends on the seed, the row's id and the place in its text. Null and empty texts have no ids.
    Repeated rows get equal ids, and other columns of ``df`` play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model)
        for batch in slices(batches, "text"):
            drawn = b"".join(blake2b(f"{seed} {key}".encode(), digest_size=8).digest() for key in batch.column("id").to_pylist())
            ids = own.encode_all(batch.column("text"), np.frombuffer(drawn, "<u8"), dropout)
            lossless = pc.equal(own.decode_all(ids), pc.fill_null(batch.column("text"), "").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, lossless], names=[id, "ids", "lossless"])

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{id}` {rows.dtypes[0][1]}, ids array<int>, lossless boolean")

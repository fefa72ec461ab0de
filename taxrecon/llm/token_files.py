"""Tokenised texts in compact binary files, read back id by id.

Token ids are replaced by their rank in the whole corpus, most frequent first, so that most fit one
byte. A rank takes one to four bytes. The bytes of a block lie apart from its control bytes, each of
which gives the lengths of four ranks; a table of all 256 control bytes tells where the bytes of the
ranks go, so numpy decodes a block in one step.

A dataset is a folder with the files, the ranking, and a manifest that lists the files in order.
Files hold ranges of document ids, in ascending order. Readers go by the manifest, which is written
last; a task that runs again writes the same files.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.llm.frames import new_folder, slices, stored
from taxrecon.llm.packing import END_ID, encoder
from taxrecon.operators.scan import prefix_scan

MANIFEST, RANKING = "manifest", "ranking"
_HEAD = struct.Struct("<4sIQQI")  # mark, documents, ids, bytes of ranks, CRC-32 of what follows
_MARK = b"TKN1"
_BLOCK_IDS = 1_000_000
_LENGTHS = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3  # of a control byte's four ranks, less one
_USED = (np.arange(4) <= _LENGTHS[:, :, None]).reshape(256, 16)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and rank bytes of some ranks below 2^32."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    lengths = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (lengths.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8)[_USED[control].ravel()].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` was given."""
    used = _USED[np.frombuffer(control, np.uint8)].ravel()
    ranks = np.zeros(len(used), np.uint8)
    ranks[used] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4")[:count]


def _tokenise(tokenizer: str, cached_words: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches, "text"):
            ids = [raw + end for raw in encoder(tokenizer, cached_words).encode(batch.column("text"))]
            narrow = [np.frombuffer(raw, "<u4").astype(kind).tobytes() for raw in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(crc32, ids), pa.int64()), pa.array(narrow, pa.binary())],
                names=["id", "check", "ids"],
            )

    return run


def rank_ids(tokens: DataFrame, kind: str, vocabulary: int) -> np.ndarray:
    """All token ids, the most frequent of ``tokens`` first; ties go to the smaller id.

    Tasks send one table of the vocabulary's size each, and tables are added up in two steps.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in slices(batches, "ids"):
            raw = b"".join(batch.column("ids").to_pylist())
            counts += np.bincount(np.frombuffer(raw, kind), minlength=vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], names=["counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for raw in batch.column("counts"):
                counts += np.frombuffer(raw.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], names=["counts"])

    each = tokens.select("ids").mapInArrow(count, "counts binary")
    parts = each.repartition(16).mapInArrow(add_up, "counts binary").collect()
    total = sum((np.frombuffer(r.counts, np.int64) for r in parts), np.zeros(vocabulary, np.int64))
    return np.argsort(-total, kind="stable").astype("<u4")


def _put(system: FileSystem, folder: str, name: str, parts: Iterator[bytes]) -> int:
    """Write a file under a temporary name, then give it its own; returns its size."""
    temporary, final, size = f"{folder}/.{name}.{uuid.uuid4().hex}", f"{folder}/{name}", 0
    with system.open_output_stream(temporary, compression=None) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    if system.get_file_info(final).type == FileType.NotFound:
        system.move(temporary, final)
    else:  # an earlier attempt of this task got as far and wrote the same bytes
        system.delete_file(temporary)
    return size


def _block(documents: list[tuple[int | None, np.ndarray]], rank_of: np.ndarray) -> bytes:
    keys, ids = zip(*documents)
    known = np.array([k is not None for k in keys])
    index = np.array([k or 0 for k in keys], "<i8").tobytes() + np.array(list(map(len, ids)), "<u8").tobytes() + known.tobytes()
    ranks = rank_of[np.concatenate(ids)]
    control, data = encode_ranks(ranks)
    body = index + control + data
    return _HEAD.pack(_MARK, len(keys), len(ranks), len(data), crc32(body)) + body


def read_blocks(stream) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token counts and ranks of each block of an opened file; fails on a damaged one."""
    while head := stream.read(_HEAD.size):
        mark, documents, count, size, check = _HEAD.unpack(head)
        controls = -(-count // 4)
        body = stream.read(17 * documents + controls + size)
        if mark != _MARK or crc32(body) != check:
            raise ValueError("damaged token file")
        keys = np.frombuffer(body, "<i8", documents)
        sizes = np.frombuffer(body, "<u8", documents, 8 * documents).astype(np.int64)
        known = np.frombuffer(body, bool, documents, 16 * documents)
        at = 17 * documents
        ranks = decode_ranks(body[at : at + controls], body[at + controls :], count)
        yield [k if there else None for k, there in zip(keys.tolist(), known)], sizes, ranks


def write_tokens(
    df: DataFrame, id: str, text: str, tokenizer: str, path: str | None = None, range_bytes: int = 64 << 20,
    cached_words: int = 1_000_000,
) -> str:
    """Write the token ids of every row's whole text under ``path`` (a new shared folder if none is given).

    Returns the folder. Every text is followed by END_ID, so a null or empty text is that id alone.
    Ids of rows are whole numbers; a null id comes first, and rows that repeat an id are written
    each, side by side. Other columns of ``df`` play no part, and an empty table gives an empty
    manifest. ``path`` must be a folder that Python can write to from every executor. A file gets
    about ``range_bytes`` of token ids before coding; a longer text is not split.
    """
    from tokenizers import Tokenizer

    path = path or new_folder(df.sparkSession, "tokens")
    system, folder = FileSystem.from_uri(path)
    system.create_dir(folder)
    vocabulary = max(END_ID, *Tokenizer.from_file(tokenizer).get_vocab().values()) + 1
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    tokens = stored(rows.mapInArrow(_tokenise(tokenizer, cached_words, kind), "id long, check long, ids binary"), "token-ids")
    ranking = rank_ids(tokens, kind, vocabulary)
    _put(system, folder, RANKING, iter([ranking.tobytes()]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        rank_of = np.empty(vocabulary, "<u4")
        rank_of[ranking] = np.arange(vocabulary)
        shard, totals = TaskContext.get().partitionId(), np.zeros(2, np.int64)

        def blocks() -> Iterator[bytes]:
            held, size = [], 0
            for batch in batches:
                for key, raw in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                    held.append((key, np.frombuffer(raw, kind)))
                    size += len(held[-1][1])
                    totals[:] += 1, len(held[-1][1])
                    if size >= _BLOCK_IDS:
                        yield _block(held, rank_of)
                        held, size = [], 0
            if held:
                yield _block(held, rank_of)

        name = f"tokens-{shard:06d}.bin"
        size = _put(system, folder, name, blocks())
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in (shard, name, *totals.tolist(), size)], names=["shard", "file", "documents", "ids", "bytes"]
        )

    size = tokens.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    ordered = tokens.repartitionByRange(size // range_bytes + 1, "id", "check").sortWithinPartitions("id", "check", "ids")
    manifest = ordered.select("id", "ids").mapInArrow(write, "shard long, file string, documents long, ids long, bytes long")
    manifest.where("documents > 0").write.parquet(posixpath.join(path, MANIFEST))
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files that the manifest under ``path`` lists.

    Columns: ``id``, ``start`` (token ids of all documents before it), ``n_tokens`` and ``ids``, its
    token ids as little-endian unsigned 32-bit integers.
    """
    schema = "shard long, file string, documents long, ids long, bytes long"
    files = spark.read.schema(schema).parquet(posixpath.join(path, MANIFEST)).select("shard", "file", "ids")
    files = prefix_scan(files, [], ["shard"], sums={"start": F.col("ids")}, include_current=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        ranking = None
        for batch in batches:
            if ranking is None:
                with system.open_input_stream(f"{folder}/{RANKING}", compression=None) as stream:
                    ranking = np.frombuffer(stream.read(), "<u4")
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    for keys, sizes, ranks in read_blocks(stream):
                        raw, ends = ranking[ranks].tobytes(), sizes.cumsum()
                        cuts = [0, *(ends * 4).tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes),
                             pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                            names=["id", "start", "n_tokens", "ids"],
                        )
                        start += int(ends[-1])

    spread = files.select("file", F.col("start").cast("long").alias("start")).repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "id long, start long, n_tokens long, ids binary")

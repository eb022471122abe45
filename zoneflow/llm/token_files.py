"""Token ids in binary files whose every token can be read without decoding a block.

An id is split into bytes.  Level 0 holds the lowest byte of every id; a bit beside it
says whether the id continues, and the next bytes of those that do form level 1, and so
on.  A directory with the number of set bits before every 512 lets a reader find an
id's next byte by counting a few bits.

A file also holds the ids of its documents and where each begins, and files sort by name in
the order of their documents, so nothing but the files is needed to read them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tokens import text_encoder
from zoneflow.llm.words import BLOCK_BYTES
from zoneflow.session import work_dir
from zoneflow.sinks.interim import saved

MAGIC = b"TOKENS02"
HEADER_BYTES = 32
RANK_BITS = 512
FILE_TOKENS = 1 << 22


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, continuation bits, set bits before every 512) for each level."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(levels) == 0 or len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(rest) // RANK_BITS) * (RANK_BITS // 8), np.uint8)
        padded[: len(bits)] = bits
        per_part = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(1, dtype=np.uint64)
        ranks = np.zeros(len(per_part) + 1, np.uint64)
        np.cumsum(per_part, out=ranks[1:])
        levels.append((rest.astype(np.uint8), padded, ranks))
        rest = rest[more] >> 8
    return levels


def pack_file(ids: np.ndarray, first: np.ndarray, docs: pa.Array | None = None) -> bytes:
    """A file's bytes: header, where each document begins, the levels, then the documents' ids as an Arrow stream."""
    levels = encode_levels(ids)
    parts = [MAGIC, struct.pack("<QQQ", len(first) - 1, len(ids), len(levels)), first.astype("<u8").tobytes()]
    for values, bits, ranks in levels:
        parts += [struct.pack("<Q", len(values)), ranks.astype("<u8").tobytes(), bits.tobytes(), values.tobytes()]
    if docs is not None:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("id", docs.type)])) as out:
            out.write_batch(pa.RecordBatch.from_arrays([docs], names=["id"]))
        parts.append(sink.getvalue().to_pybytes())
    return b"".join(parts)


def read_header(data: bytes) -> tuple[int, int, int]:
    """Documents, tokens and levels of a file, from its first HEADER_BYTES bytes."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    return struct.unpack_from("<QQQ", data, 8)


class TokenFile:
    """A token file held in memory or mapped from disk."""

    def __init__(self, data):
        view = memoryview(data)
        docs, self.n_tokens, n_levels = read_header(bytes(view[:HEADER_BYTES]))
        at = HEADER_BYTES
        self.first = np.frombuffer(view, "<u8", docs + 1, at)
        at += 8 * (docs + 1)
        self.levels = []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<Q", view, at)
            parts = -(-n // RANK_BITS)
            ranks = np.frombuffer(view, "<u8", parts + 1, at + 8)
            at += 8 + 8 * (parts + 1)
            bits = np.frombuffer(view, np.uint8, parts * RANK_BITS // 8, at)
            at += len(bits)
            self.levels.append((np.frombuffer(view, np.uint8, n, at), bits, ranks))
            at += n
        self._docs = view[at:]

    def docs(self) -> pa.Array:
        """The ids of the documents, in the order of ``first``."""
        return pa.ipc.open_stream(pa.py_buffer(self._docs)).read_all()["id"].combine_chunks()

    def __getitem__(self, i: int) -> int:
        """Token i: one byte and a bit count for each level it reaches."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value, shift = 0, 0
        for values, bits, ranks in self.levels:
            value |= int(values[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                return value
            part = i // RANK_BITS
            before = np.bitwise_count(bits[part * RANK_BITS // 8 : i >> 3]).sum()
            i = int(ranks[part]) + int(before) + int(bits[i >> 3] & ((1 << (i & 7)) - 1)).bit_count()
            shift += 8
        return value

    def ids(self) -> np.ndarray:
        """All token ids."""
        out = self.levels[0][0].astype(np.uint32)
        at = None
        for k, (values, bits, _) in enumerate(self.levels):
            if k:
                out[at] |= values.astype(np.uint32) << np.uint32(8 * k)
            more = np.unpackbits(bits, count=len(values), bitorder="little").view(bool)
            at = np.flatnonzero(more) if at is None else at[more]
        return out


def _write(tokenizer: str, folder: str, end_id: int, file_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        ids_parts: list[np.ndarray] = []
        names: list[pa.Array] = []
        counts: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            first = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
            # A new name for each attempt: only files of tasks that finished are listed in the result.
            name = f"{part:08d}-{number:08d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack_file(np.concatenate(ids_parts), first, pa.concat_arrays(names)))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

        from pyspark import TaskContext

        part, number, held = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for a, b, ids, first in encoder.encode(batch.column(1), min(BLOCK_BYTES, file_tokens)):
                lengths = np.diff(first) + 1
                out = np.full(len(ids) + b - a, end_id, np.uint32)
                out[np.arange(len(ids)) + np.repeat(np.arange(b - a), lengths - 1)] = ids
                ids_parts.append(out)
                counts.append(lengths)
                names.append(batch.column(0).slice(a, b - a))
                held += len(out)
                if held >= file_tokens:
                    yield flush()
                    ids_parts, names, counts, held, number = [], [], [], 0, number + 1
        if counts:
            yield flush()

    return run


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Write the token ids of whole texts, ``end_id`` after each, in ascending id order.

    Returns the list of files (path), whose names sort in the order of their documents.
    ``folder`` is a URI in a store that all executors reach.
    Null and empty texts hold the end id alone; rows with a null id come first; repeated
    rows are written each.  Other columns are not read; no rows write no file.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    return saved(ordered.mapInArrow(_write(tokenizer, folder, end_id, file_tokens), "path string"), "token-file-list")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = []
        for path in batch.column(0).to_pylist():
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as source:
                sizes.append(read_header(source.read(HEADER_BYTES))[1])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["path", "n_tokens"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as source:
                tokens = TokenFile(source.read_buffer())
            raw = memoryview(tokens.ids().astype("<u4")).cast("B")
            first = tokens.first.astype(np.int64)
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [tokens.docs(), pa.array(first[:-1] + start), pa.array(np.diff(first)), pa.array(crc, pa.int64())],
                names=["id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Per document, from the files (path) alone: id_col, start (ids of all documents before it), n_tokens, ids_crc32.

    ``id_type`` is the type that the ids were written with.  As many tasks read as there are files.
    """
    tasks = max(1, files.count())
    listed = files.select("path").repartition(tasks, "path")
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    # The window sees a name and a number for each file, not for each document.
    starts = listed.mapInArrow(_sizes, "path string, n_tokens long").select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    read = starts.repartition(tasks, "path").mapInArrow(_read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
    return read.withColumnRenamed("id", id_col)


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files below the shared folder, as a URI."""
    path = work_dir(docs.sparkSession, "tokens")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"

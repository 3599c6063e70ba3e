"""Token ids of documents in seekable Zstandard files.

A file is a run of independent Zstandard frames and ends with the public
seekable-format table: for each frame its compressed size, its plain size and
the low 32 bits of the XXH64 of its plain bytes.  Any Zstandard tool can unpack
the whole file; a reader that wants some documents unpacks only their frames.

Plain bytes of a frame, little-endian: document count (uint32), document ids
(int64 each), token counts (int64 each), token ids (uint32 each).  Documents
stand in rising order of id.  A skippable frame before the seek table holds the
first document id of every frame, so that a reader finds a document by binary
search.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.tokens import shared_encoder
from quarry.session import scratch_path
from quarry.sources.versions import file_system

SEEK_TABLE_MAGIC, SEEK_FOOTER_MAGIC, DIRECTORY_MAGIC = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
NO_ID = -(1 << 63)     # stands for a missing document id, which sorts first
FRAME_TOKENS = 1 << 18


class TokenFileWriter:
    """Append documents in id order; ``close`` writes the directory and the seek table."""

    def __init__(self, sink, frame_tokens: int = FRAME_TOKENS, level: int = 1) -> None:
        self.sink, self.frame_tokens = sink, frame_tokens
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int, int]] = []
        self.firsts: list[int] = []
        self.documents = self.tokens = 0
        self._reset()

    def _reset(self) -> None:
        self.doc_ids: list[int] = []
        self.parts: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= self.frame_tokens:
            self._flush()

    def _flush(self) -> None:
        if not self.doc_ids:
            return
        plain = b"".join([struct.pack("<I", len(self.doc_ids)),
                          np.array(self.doc_ids, "<i8").tobytes(),
                          np.array([len(p) for p in self.parts], "<i8").tobytes(),
                          *(p.astype("<u4", copy=False).tobytes() for p in self.parts)])
        packed = self.packer.compress(plain)
        self.sink.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.firsts.append(self.doc_ids[0])
        self.documents += len(self.doc_ids)
        self.tokens += self.held
        self._reset()

    def close(self) -> None:
        self._flush()
        directory = np.array(self.firsts, "<i8").tobytes()
        self.sink.write(struct.pack("<II", DIRECTORY_MAGIC, len(directory)) + directory)
        # The directory is itself a frame without plain bytes in the seek table.
        entries = [*self.frames, (8 + len(directory), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = b"".join(struct.pack("<III", *e) for e in entries)
        footer = struct.pack("<IBI", len(entries), 1 << 7, SEEK_FOOTER_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer))
                        + table + footer)


class TokenFileReader:
    """Random access to the documents of a token file."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_FOOTER_MAGIC or not flags & 1 << 7:
            raise ValueError("not a seekable token file")
        source.seek(size - 9 - 12 * count)
        table = np.frombuffer(source.read(12 * count), "<u4").reshape(count, 3)
        self.begins = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        self.checks = table[:-1, 2]
        self.sizes = table[:-1, 1]
        source.seek(int(self.begins[count - 1]) + 8)
        self.firsts = np.frombuffer(source.read(8 * (count - 1)), "<i8").tolist()

    def frame(self, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """Documents of one frame, after its checksum has been compared."""
        self.source.seek(int(self.begins[k]))
        plain = zstandard.ZstdDecompressor().decompress(
            self.source.read(int(self.begins[k + 1] - self.begins[k])), int(self.sizes[k]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checks[k]:
            raise ValueError(f"frame {k} is damaged")
        n = struct.unpack_from("<I", plain)[0]
        doc_ids = np.frombuffer(plain, "<i8", n, 4)
        counts = np.frombuffer(plain, "<i8", n, 4 + 8 * n)
        ids = np.frombuffer(plain, "<u4", -1, 4 + 16 * n)
        ends = np.cumsum(counts)
        for doc_id, begin, end in zip(doc_ids.tolist(), (ends - counts).tolist(), ends.tolist()):
            yield doc_id, ids[begin:end]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self.firsts)):
            yield from self.frame(k)

    def documents(self, doc_id: int) -> list[np.ndarray]:
        """Token ids of every document with this id; only frames that may hold it are unpacked."""
        low = max(0, bisect_left(self.firsts, doc_id) - 1)
        return [ids for k in range(low, bisect_right(self.firsts, doc_id))
                for found, ids in self.frame(k) if found == doc_id]


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int,
                      partitions: int | None = None) -> DataFrame:
    """Encode all texts and write them to token files in ascending order of doc_id.

    Returns one row per file: path, first_id, documents, tokens.  Each document
    ends with ``end_id``; a null text is empty, a null doc_id sorts first, and
    rows that share a doc_id are ordered by text.  A task that runs twice writes
    two files, and the table names the one of the run that counts.
    """
    spark = documents.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id")
               .sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        end = np.array([end_id], np.uint32)
        for batch in batches:
            if writer is None:
                system, base = file_system(folder)
                system.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.tokens.zst"
                sink = system.open_output_stream(f"{base}/{name}", compression=None)
                writer, first = TokenFileWriter(sink), batch.column(0)[0].as_py()
            doc_ids = batch.column(0).fill_null(NO_ID).to_pylist()
            for found in shared_encoder(tokenizer).encode(batch.column(1)):
                cuts = found.bounds.tolist()
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    writer.add(doc_ids[found.first_row + i], np.concatenate([found.ids[a:b], end]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{name}"], "first_id": pa.array([first], pa.int64()),
                "documents": [writer.documents], "tokens": [writer.tokens]})

    return stored(ordered.mapInArrow(
        write, "path string, first_id long, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it.  It comes from a running
    sum over the file table, which has one row for each file.
    """
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "path")
    placed = files.withColumn("start", F.sum("tokens").over(order) - F.col("tokens"))
    count = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, inner = file_system(path)
                with system.open_input_file(inner) as source:
                    reader = TokenFileReader(source)
                    for k in range(len(reader.firsts)):
                        rows = [(d, len(ids), zlib.crc32(ids.tobytes()))
                                for d, ids in reader.frame(k)]
                        counts = np.array([r[1] for r in rows], np.int64)
                        starts = start + np.cumsum(counts) - counts
                        start += int(counts.sum())
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array([None if r[0] == NO_ID else r[0] for r in rows],
                                               pa.int64()),
                            "start": starts, "n_tokens": counts,
                            "ids_crc32": pa.array([r[2] for r in rows], pa.int64())})

    return placed.select("path", "start").repartition(count).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_archive(documents: DataFrame, tokenizer: str, end_id: int = 1,
                  folder: str | None = None) -> DataFrame:
    """Write all documents to token files and read every document back from them."""
    folder = folder or scratch_path(documents.sparkSession, "token-archive")
    return read_token_files(write_token_files(documents, tokenizer, folder, end_id))

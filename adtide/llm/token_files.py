"""Token ids in Arrow files of equal-length sequences.

A data set is a folder of file pairs. ``<name>.arrow`` is an Arrow stream-file (IPC file)
whose record batches hold two fixed-size-list columns: ``ids``, sequences of equal length,
and ``mask``, false where the last sequence is padded. ``<name>.documents.arrow`` says where
each document lies in it. Documents follow each other without gaps, in ascending id order,
from file to file. Any sequence can be read alone, without decompression or copying.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm import bpe
from adtide.session import run_dir, write_parquet


class TokenWriter:
    """Packs documents' ids into the sequences of one file, one record batch at a time."""

    def __init__(self, folder: str, name: str, id_type: pa.DataType, token_type: np.dtype,
                 length: int, rows: int):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(path, recursive=True)
        self.length, self.rows = length, rows
        self.block = np.zeros(length * rows, token_type)
        self.filled = self.tokens = self.documents = 0
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(token_type), length)),
            ("mask", pa.list_(pa.bool_(), length))])
        self.index_schema = pa.schema([("id", id_type), ("start", pa.int64()), ("n", pa.int64())])
        base = posixpath.join(path, name)
        self.streams = [self.files.open_output_stream(f"{base}{end}")
                        for end in (".arrow", ".documents.arrow")]
        self.data = pa.ipc.new_file(self.streams[0], self.schema)
        self.index = pa.ipc.new_file(self.streams[1], self.index_schema)

    def add(self, ids: np.ndarray) -> None:
        """Append further ids; a long document needs no more memory than a block."""
        self.tokens += len(ids)
        while len(ids):
            part = ids[:len(self.block) - self.filled]
            self.block[self.filled:self.filled + len(part)] = part
            self.filled += len(part)
            ids = ids[len(part):]
            if self.filled == len(self.block):
                self._write()

    def list_documents(self, ids: pa.Array, ends: list[int]) -> None:
        """Note the documents whose last ids were just added, and where each ends."""
        stops = np.array(ends, np.int64)
        starts = np.append(self.listed_to if self.documents else 0, stops[:-1])
        self.listed_to = ends[-1]
        self.documents += len(ends)
        self.index.write_batch(pa.record_batch(
            [ids, pa.array(starts), pa.array(stops - starts)], schema=self.index_schema))

    def _write(self) -> None:
        rows = -(-self.filled // self.length)
        size = rows * self.length
        self.block[self.filled:size] = 0
        columns = [pa.array(self.block[:size]), pa.array(np.arange(size) < self.filled)]
        self.data.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns],
            schema=self.schema))
        self.filled = 0

    def close(self) -> None:
        if self.filled:
            self._write()
        for x in (self.data, self.index, *self.streams):
            x.close()


class TokenFile:
    """Random access to one file's sequences; on a local disk they are memory-mapped."""

    def __init__(self, path: str):
        self.files, at = fs.FileSystem.from_uri(path)
        self.at = at
        self.data = pa.ipc.open_file(self._open(at))
        self.length = self.data.schema.field("ids").type.list_size
        self.rows = self.data.get_batch(0).num_rows if self.data.num_record_batches else 1
        self.held = (-1, None)

    def _open(self, path: str):
        if isinstance(self.files, fs.LocalFileSystem):
            return pa.memory_map(path)
        return self.files.open_input_file(path)

    def block(self, number: int) -> np.ndarray:
        """All ids of one record batch, as a view of the file."""
        if self.held[0] != number:
            ids = self.data.get_batch(number).column("ids")
            self.held = (number, ids.flatten().to_numpy(zero_copy_only=True))
        return self.held[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (a view) and the mask of one sequence."""
        batch, row = divmod(number, self.rows)
        mask = self.data.get_batch(batch).column("mask")[row].values
        ids = self.block(batch)[row * self.length:(row + 1) * self.length]
        return ids, mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, as views of the blocks that hold them."""
        size = self.length * self.rows
        while n:
            number, at = divmod(start, size)
            part = self.block(number)[at:at + n]
            yield part
            start, n = start + len(part), n - len(part)

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Record batches of (id, start, n): which ids belong to which document."""
        reader = pa.ipc.open_file(self._open(self.at.removesuffix(".arrow") + ".documents.arrow"))
        return map(reader.get_batch, range(reader.num_record_batches))


def write_tokens(documents: DataFrame, vocabulary_path: str, end_id: int, text: str = "text",
                 id_column: str = "doc_id", length: int = 2048, rows: int = 256,
                 folder: str | None = None) -> DataFrame:
    """Encode all texts, write them as token files and return the list of files.

    The list has one row per file: ``part`` (its place in the order), ``path``,
    ``documents``, ``tokens`` and ``start`` (ids in the files before it). ``end_id`` closes
    every document; a null text counts as empty and has only that. Ids of null documents
    come last, repeated ids in a fixed order of their texts. An empty table gives no file.

    ``folder`` is where the data set goes, a new folder under the shared folder by default.
    Every task writes files under new names and only those of tasks that succeeded are
    listed, so lost executors leave nothing wrong behind.
    """
    spark = documents.sparkSession
    folder = folder or run_dir(spark, "tokens")
    vocabulary = bpe.read_vocabulary(vocabulary_path)
    token_type = np.dtype(np.uint16 if max(vocabulary.size - 1, end_id) < 1 << 16 else np.uint32)

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encode(words: list[bytes]) -> list[bytes]:
            tokens, counts = bpe.merge_symbols(vocabulary, *bpe.symbols(vocabulary, words))
            data, width = tokens.astype(token_type).tobytes(), token_type.itemsize
            stops = (np.cumsum(counts) * width).tolist()
            return [data[a:b] for a, b in zip([0, *stops], stops)]

        table = bpe.PretokenTable(vocabulary, encode,
                                  lambda i: np.array([i], token_type).tobytes(), b"")
        writer, end = None, np.array([end_id], token_type)
        number = TaskContext.get().partitionId()
        name = f"part-{number:06d}-{uuid.uuid4().hex}"
        for part in parts:
            if not part.num_rows:
                continue
            writer = writer or TokenWriter(f"{folder}/data", name, part.column("id").type,
                                           token_type, length, rows)
            ends: list[int] = []
            for values, index, start, stop in table.batches(t.as_py() for t in part.column("text")):
                size = np.fromiter(map(len, values), np.int64, len(values)) // token_type.itemsize
                flat = np.frombuffer(b"".join(values), token_type)
                n = size[index]
                before = np.append(0, np.cumsum(n))
                shift = (np.cumsum(size) - size)[index] - before[:-1]
                ids = flat[np.repeat(shift, n) + np.arange(before[-1])]
                for a, b in zip(before[start].tolist(), before[stop].tolist(), strict=True):
                    writer.add(ids[a:b])
                    writer.add(end)
                    ends.append(writer.tokens)
            writer.list_documents(part.column("id"), ends)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "part": number, "path": f"{folder}/data/{name}.arrow",
                "documents": writer.documents, "tokens": writer.tokens}], schema=pa.schema([
                    ("part", pa.int32()), ("path", pa.string()),
                    ("documents", pa.int64()), ("tokens", pa.int64())]))

    source = documents.select(documents[id_column].alias("id"),
                              documents[text].cast("string").alias("text"))
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text").asc()]
    files = (source.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(batches, "part int, path string, documents long, tokens long"))
    files = write_parquet(files, f"{folder}/files")
    # One row per file, so one task can number them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))


def read_digests(files: DataFrame, id_type: str = "long", id_column: str = "doc_id") -> DataFrame:
    """Read token files back, one task per few files.

    Returns per document ``id_column``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers).
    """
    def batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path, before in zip(part["path"].to_pylist(), part["start"].to_pylist(), strict=True):
                file = TokenFile(path)
                for listed in file.documents():
                    sums = []
                    for start, n in zip(listed["start"].to_pylist(), listed["n"].to_pylist(),
                                        strict=True):
                        crc = 0
                        for ids in file.tokens(start, n):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    starts = pa.array(listed["start"].to_numpy() + before)
                    yield pa.RecordBatch.from_arrays(
                        [listed["id"], starts, listed["n"], pa.array(sums, pa.int64())],
                        ["id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(
        batches, f"id {id_type}, start long, n_tokens long, ids_crc32 long"
    ).withColumnRenamed("id", id_column)

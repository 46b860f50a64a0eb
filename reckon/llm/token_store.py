"""Tokenized corpora as flat id files with compact document boundaries.

A file holds the ids of its documents one after another (16 bits each if the
vocabulary allows, else 32), then the documents' ids and their ends as two
Elias-Fano sequences, then a fixed footer. Files follow one another in
ascending order of document id.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.llm.elias_fano import EliasFano
from reckon.llm.staging import stage
from reckon.llm.tokens import text_encoder

MAGIC = b"TOKENS01"
# Bytes an id takes, documents without an id, least document id, sizes of the two sequences, magic.
FOOTER = "<BQqQQ8s"
# Ids of tokens, and boundaries of documents, read at once.
READ = 1 << 22
DOCUMENTS = 1 << 14


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(inner)
        end = self._file.size() - struct.calcsize(FOOTER)
        self.width, self._unnamed, self._least, a, b, magic = struct.unpack(
            FOOTER, self._file.read_at(struct.calcsize(FOOTER), end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self._named = EliasFano.from_bytes(self._file.read_at(a, end - b - a))
        self.ends = EliasFano.from_bytes(self._file.read_at(b, end - b))

    def __len__(self) -> int:
        return self.ends.n

    def doc_id(self, i: int) -> int | None:
        return None if i < self._unnamed else self._named[i - self._unnamed] + self._least

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """Ids of documents ``first`` up to ``last`` of the file."""
        unnamed = max(0, min(last, self._unnamed) - first)
        named = self._named.between(first + unnamed - self._unnamed, last - self._unnamed)
        return [None] * unnamed + (named.astype(np.int64) + self._least).tolist()

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids from position ``first`` up to ``last`` of the file."""
        data = self._file.read_at((last - first) * self.width, first * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def ids(self, i: int) -> np.ndarray:
        """Ids of document ``i`` of the file."""
        return self.read(self.ends[i - 1] if i else 0, self.ends[i])


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every ``text`` of ``docs`` into token files below ``folder``; return their list.

    Each document ends with ``end_id``. The list has a row per file:
    ``shard`` (their order), ``path``, ``n_docs``, ``n_ids`` and ``first_id``,
    the number of ids in all files before it. A NULL text is empty; documents
    without an id come first; repeated ids keep all their rows. A file is
    listed only if its task succeeded, so repeated tasks do no harm.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        width = 2 if encoder.size <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}.bin"
        lengths: list[int] = []
        doc_ids: list[int | None] = []
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                system, inner = fs.FileSystem.from_uri(path)
                system.create_dir(inner.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(inner)
            doc_ids.extend(batch.column("doc_id").to_pylist())
            for ids in encoder.encode(t.as_py() for t in batch.column("text")):
                ids = np.frombuffer(ids + end, "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
        if out is None:
            return
        named = np.array([i for i in doc_ids if i is not None], np.int64)
        least = int(named[0]) if len(named) else 0
        a, b = EliasFano.of(named - least).to_bytes(), EliasFano.of(np.cumsum(lengths)).to_bytes()
        out.write(a + b + struct.pack(FOOTER, width, len(doc_ids) - len(named), least, len(a), len(b), MAGIC))
        out.close()
        yield pa.record_batch([[shard], [path], [len(lengths)], [sum(lengths)]], ["shard", "path", "n_docs", "n_ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(ordered.mapInArrow(run, "shard bigint, path string, n_docs bigint, n_ids bigint"), "token-files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the listed files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist(), strict=True):
                file = TokenFile(path)
                end = 0
                for i in range(0, len(file), DOCUMENTS):
                    stop = min(i + DOCUMENTS, len(file))
                    ends = file.ends.between(i, stop).astype(np.int64)
                    starts = np.concatenate([[end], ends[:-1]])
                    end = ends[-1]
                    yield pa.record_batch([pa.array(file.doc_ids(i, stop), pa.int64()), pa.array(starts + first),
                                           pa.array(ends - starts), pa.array(list(_checksums(file, starts, ends)), pa.int64())],
                                          ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("path", "first_id").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _checksums(file: TokenFile, starts: np.ndarray, ends: np.ndarray) -> Iterator[int]:
    """CRC-32 of each document's ids, reading their part of the file once from front to back."""
    loaded, at = np.zeros(0, "<u4"), 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        crc = 0
        while start < end:
            if not at <= start < at + len(loaded):
                at = start
                loaded = file.read(at, min(at + READ, int(ends[-1])))
            stop = min(end, at + len(loaded))
            crc = zlib.crc32(loaded[start - at:stop - at], crc)
            start = stop
        yield crc

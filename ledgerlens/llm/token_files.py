"""Token ids in binary files whose chunks are shuffled into planes before compression.

The ids of one chunk are taken apart: all lowest bytes first, then all second bytes and so on (or,
finer, one plane for each bit). Within a plane values are alike, so it compresses well, and planes
of zeros cost nothing. An index at the end of a file tells where each chunk lies and how many ids
each document has, so any range of ids can be read alone.

Layout of a file, numbers little-endian: chunks; index as JSON; its length as 8 bytes; ``MAGIC``.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.files import file_system, new_file, remove_folder
from ledgerlens.llm.tables import new_folder, read_table, settle
from ledgerlens.llm.words import split_words, text_slices

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 18
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker remembers; further ones are encoded each time they occur in a slice.
REMEMBERED = 400_000


# --- Format ---------------------------------------------------------------------------------


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of a chunk of ids, lowest first, without the highest ones that are all zero."""
    parts = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        parts = np.unpackbits(parts[:, None, :], axis=1, bitorder="little").reshape(32, -1)
        parts = np.packbits(parts, axis=1, bitorder="little")
    used = np.flatnonzero(parts.any(axis=1))
    return [part.tobytes() for part in parts[: used[-1] + 1 if len(used) else 0]]


def from_planes(planes: list[bytes], n: int, bits: bool = False) -> np.ndarray:
    """Undo ``to_planes`` for a chunk of ``n`` ids."""
    parts = np.zeros((32 if bits else 4, n), dtype=np.uint8)
    for row, plane in zip(parts, planes, strict=False):
        held = np.frombuffer(plane, dtype=np.uint8)
        row[:] = np.unpackbits(held, count=n, bitorder="little") if bits else held
    if bits:
        parts = np.packbits(parts.reshape(4, 8, n), axis=1, bitorder="little").reshape(4, n)
    return np.ascontiguousarray(parts.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes documents' ids one after the other; keeps no more than a chunk of them."""

    def __init__(self, out: pa.NativeFile, bits: bool = False):
        self.out, self.bits, self.at = out, bits, 0
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.chunks: list[list[int]] = []
        self.documents: list[tuple[int | None, int]] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= CHUNK_IDS:
            ids = np.concatenate(self.waiting)
            full = len(ids) // CHUNK_IDS * CHUNK_IDS
            for start in range(0, full, CHUNK_IDS):
                self._chunk(ids[start : start + CHUNK_IDS])
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def _chunk(self, ids: np.ndarray) -> None:
        planes = [self.packer.compress(plane) for plane in to_planes(ids, self.bits)]
        self.chunks.append([self.at, len(ids), *map(len, planes)])
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def close(self) -> int:
        """Write what is left and the index; returns the number of ids in the file."""
        if self.n_waiting:
            self._chunk(np.concatenate(self.waiting))
        doc_ids, sizes = zip(*self.documents, strict=True) if self.documents else ((), ())
        index = {"bits": self.bits, "chunk_ids": CHUNK_IDS, "chunks": self.chunks, "doc_ids": doc_ids, "sizes": sizes}
        packed = self.packer.compress(json.dumps(index, separators=(",", ":")).encode())
        self.out.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        self.out.close()
        return sum(sizes)


class TokenFile:
    """Reads ids of a file by range."""

    def __init__(self, path: str):
        system, place = file_system(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        self.file.seek(size - 16)
        tail = self.file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        self.file.seek(size - 16 - length)
        self.index = json.loads(zstandard.decompress(self.file.read(length)))
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0, dtype=np.uint32))

    def _chunk(self, number: int) -> np.ndarray:
        if self.held[0] != number:
            at, n, *lengths = self.index["chunks"][number]
            self.file.seek(at)
            planes = [zstandard.decompress(self.file.read(length)) for length in lengths]
            self.held = number, from_planes(planes, n, self.index["bits"])
        return self.held[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over all documents of the file."""
        size, parts = self.index["chunk_ids"], []
        while start < stop:
            chunk, offset = divmod(start, size)
            parts.append(self._chunk(chunk)[offset : offset + stop - start])
            start += len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, the place of its first id in the file, and its ids."""
        at = 0
        for doc_id, size in zip(self.index["doc_ids"], self.index["sizes"], strict=True):
            yield doc_id, at, self.ids(at, at + size)
            at += size


# --- Encoding -------------------------------------------------------------------------------


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never join what white space parts.

    Most words of a corpus are repeats, so each worker encodes a word once and remembers its ids.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        words = split_words(texts)
        vocabulary = words.vocabulary.to_pylist()
        fresh = [word for word in vocabulary if word not in self.known]
        encoded = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        new = {word: np.array(e.ids, dtype="<u4").tobytes() for word, e in zip(fresh, encoded, strict=True)}
        parts = [self.known.get(word) or new.get(word, b"") for word in vocabulary]
        for word, ids in new.items():
            if len(self.known) >= REMEMBERED:
                break
            self.known[word] = ids
        pool = np.frombuffer(b"".join(parts), dtype="<u4")
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        first = np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(parts) else sizes
        n = sizes[words.codes]
        stops = np.concatenate(([0], np.cumsum(n)))
        ids = pool[np.repeat(first[words.codes] - stops[:-1], n) + np.arange(stops[-1])]
        edges = stops[words.starts]
        for start, stop in zip(edges, edges[1:], strict=False):
            yield ids[start:stop]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


# --- Spark ----------------------------------------------------------------------------------


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, bits: bool = False) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) and write their ids in ascending order of ``doc_id``.

    ``tokenizer`` is the tokenizer's JSON. ``end_id`` follows the ids of each document; a null text has
    only that. Null ids come first. ``folder`` is a shared folder. Returns the complete files as
    ``path``, ``n_tokens`` and ``start``, the number of ids in all files before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, path, first = _encoder(tokenizer), None, "", None
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            at = 0
            doc_ids = batch.column(0).to_pylist()
            for texts in text_slices(batch.column(1)):
                for ids in encoder.encode(texts):
                    if out is None:
                        path, first = new_file(folder, ".ids"), doc_ids[at]
                        system, place = file_system(path)
                        out = TokenFileWriter(system.open_output_stream(place), bits)
                    out.add(doc_ids[at], np.concatenate((ids, end)))
                    at += 1
        if out is not None:
            yield pa.record_batch([pa.array([path]), pa.array([out.close()]), pa.array([first], type=pa.int64())],
                                  names=["path", "n_tokens", "first"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    files = settle(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(write, "path string, n_tokens long, first long"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))


def describe_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: each document's ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    Each file is read in a task of its own; the explicit number keeps adaptive execution from merging these tasks,
    whose few rows look small.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = [(doc_id, before + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, at, ids in TokenFile(path).documents()]
                yield pa.record_batch([pa.array(column, type=pa.int64()) for column in zip(*rows, strict=True)],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartitionByRange(max(1, files.count()), "start")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, write their ids, and describe each document by what the files hold.

    The tokenizer is read from ``tokenizer_dir``, by default the folder in TOKENIZER_DIR. The files lie
    in the session's shared folder and are removed once they are read.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_folder(spark, "token-ids")
    found = settle(describe_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)))
    remove_folder(folder)
    return found

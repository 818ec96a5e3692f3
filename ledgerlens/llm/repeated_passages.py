"""Passages that occur more than once in a corpus, found on Burrows-Wheeler transforms.

A passage of ``min_bytes`` is repeated if it starts at any two places, in one document or in two.
All texts are cut into pieces such that equal passages always fall into pieces with the same
anchor, a short string that the passage itself selects. Pieces whose anchor occurs once are done
with. If all pieces of an anchor are equal, so are their passages. The pieces of every other anchor
are laid one after the other, and a threshold-bounded interval expansion finds how much of its
text each suffix shares with its neighbours: a breadth-first backward extension on the transform
yields the common prefixes by increasing length and stops at ``min_bytes``.

Texts stay in files in the shared folder. Spark shuffles hashes, and of texts only the pieces that
have to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.files import file_system, new_file, remove_folder
from ledgerlens.llm.tables import new_folder, read_table, settle
from ledgerlens.llm.words import mixed, text_slices

MIN_BYTES = 200
#: Starts of passages that are looked at together.
CHUNK = 1 << 16
#: Text of pieces that one transform holds. Anchors with more than that are counted string by string.
BLOCK_BYTES = 2 << 20
#: Never part of a UTF-8 text.
SEPARATOR = 0xFF

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_LETTERS = mixed(np.arange(256))


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# --- Pieces ---------------------------------------------------------------------------------


def anchor_width(min_bytes: int) -> int:
    """The length of anchors: the largest power of two within a third of a passage."""
    return 1 << max(0, (max(min_bytes, 3) // 3).bit_length() - 1)


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes (a power of two) at every place that has so many."""
    out, held = _LETTERS[data], 1
    while held < width:
        joined = out[:-held] * (_STEP ** np.uint64(held) | np.uint64(1))
        joined += out[held:]
        out, held = joined, held * 2
    return mixed(out)


def cut_pieces(data: np.ndarray, starts: np.ndarray, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts that lie one after the other in ``data``, text ``i`` from ``starts[i]``, into pieces.

    Yields arrays: the place of the first passage of each piece in ``data``, the number of its
    passages, the hash of their anchor, and a hash of the piece. Passages that overlap the end of
    a text belong to none.
    """
    width = anchor_width(min_bytes)
    window = min_bytes - width + 1
    powers, inverse = _powers(int(_STEP), CHUNK + window), _powers(pow(int(_STEP), -1, 1 << 64), CHUNK + window)
    ends = np.repeat(starts[1:].astype(np.int64), np.diff(starts))
    for begin in range(0, len(data) - min_bytes + 1, CHUNK):
        hashes = string_hashes(data[begin : begin + CHUNK + min_bytes - 1], width)
        least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        held = 1
        while held * 2 <= window:
            least = np.minimum(least[:-held], least[held:])
            held *= 2
        n = len(hashes) - window + 1
        least = np.minimum(least[:n], least[window - held :][:n])
        anchor = (least & _LOW).astype(np.int64)
        end = ends[begin : begin + n]
        place = np.flatnonzero(np.arange(begin + min_bytes, begin + min_bytes + n) <= end)
        if not len(place):
            continue
        anchor, end = anchor[place], end[place]
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (end[1:] != end[:-1]))))
        passages = np.diff(np.append(first, len(place)))
        first = place[first]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * powers[: len(hashes)])))
        piece = mixed((sums[first + passages - 1 + window] - sums[first]) * inverse[first]) ^ passages.astype(np.uint64)
        yield first + begin, passages, hashes[(least[first] & _LOW).astype(np.int64)], piece


# --- Transform ------------------------------------------------------------------------------


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """The places in ``data`` in the order of the strings that start there, compared up to ``depth`` bytes.

    ``data`` is a ring: its end is followed by its start. Places are ranked by eight bytes first; ranks of neighbouring strings are joined until they
    cover ``depth``. Only places that are still tied are sorted again.
    """
    n = len(data)
    key = np.resize(data, n + 7).astype(np.uint64)
    for held in (1, 2, 4):
        key = (key[:-held] << np.uint64(8 * held)) | key[held:]
    key = key[:n]
    order = np.argsort(key)
    slots, sorted_keys, width = np.arange(n), key[order], 8
    rank = np.zeros(n, dtype=np.int64)
    while True:
        new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(slots)))
        rank[order[slots]] = np.repeat(slots[heads], sizes)
        tied = np.repeat(sizes > 1, sizes)
        slots = slots[tied]
        if width >= depth or not len(slots):
            return order
        places = order[slots]
        keys = (rank[places].astype(np.uint64) << np.uint64(32)) | rank[(places + width) % n].astype(np.uint64)
        again = np.argsort(keys)
        order[slots], sorted_keys, width = places[again], keys[again], width * 2


def long_prefixes(data: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes in ``data``, read as a ring, start at more than one place.

    Let the suffixes be sorted and ``before`` be their transform. Take two suffixes with the same
    byte before them and none between with that byte. One byte longer, they are neighbours, and
    share one byte more than all suffixes between them do. So, level by level, each border between suffixes that
    share exactly ``level`` bytes settles the borders that a backward extension over it leads to.
    Borders that are open when the level reaches ``length`` share at least that much.
    """
    n = len(data)
    order = suffix_order(data, length)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    target = np.empty(n, dtype=np.int32)
    target[by_byte] = np.arange(n, dtype=np.int32)
    first = np.concatenate(([True], before[by_byte[1:]] != before[by_byte[:-1]]))
    earlier = np.empty(n, dtype=np.int32)
    earlier[by_byte[1:]] = by_byte[:-1]

    settled = np.zeros(n + 1, dtype=bool)
    borders = np.flatnonzero(first)
    settled[borders] = True
    settled[n] = True
    # Within a run of one byte a border leads to a single other one; the rest spans an interval.
    single = np.zeros(n, dtype=bool)
    single[1:] = before[1:] == before[:-1]
    apart = ~single
    apart[by_byte[first]] = False
    ahead = np.flatnonzero(apart).astype(np.int32)
    edge = np.zeros(n, dtype=bool)
    edge[earlier[ahead]] = edge[ahead] = True
    section = np.cumsum(edge, dtype=np.int32) - edge
    low, high, leads = section[earlier[ahead]], section[ahead], target[ahead]
    for _ in range(1, length):
        if not len(borders):
            break
        reached = target[borders[single[borders]]]
        if len(leads):
            passed = np.cumsum(np.bincount(section[borders], minlength=section[-1] + 2), dtype=np.int32)
            hit = passed[high] > passed[low]
            reached = np.concatenate((reached, leads[hit]))
            low, high, leads = low[~hit], high[~hit], leads[~hit]
        borders = reached[~settled[reached]]
        settled[borders] = True
    shared = ~settled
    out = np.zeros(n, dtype=bool)
    out[order] = shared[:n] | shared[1:]
    return out


# --- Texts in files -------------------------------------------------------------------------


def _store(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text) to a row for each document that says where its text lies, its size and digest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, part = None, "", 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                if out is None:
                    path = new_file(folder, ".parquet")
                    system, place = file_system(path)
                    out = pq.ParquetWriter(place, pa.schema([("text", pa.binary())]), filesystem=system,
                                           compression="zstd", use_dictionary=False, write_statistics=False)
                plain = texts.cast(pa.binary()).fill_null(b"")
                out.write_table(pa.table({"text": plain}), row_group_size=max(1, len(plain)))
                values = plain.to_pylist()
                n = len(values)
                yield pa.record_batch(
                    [batch.column(0).slice(at, n), pa.array([path] * n), pa.array(np.full(n, part)), pa.array(np.arange(n)),
                     pa.array(map(len, values), type=pa.int64()), pa.array([hashlib.sha256(v).digest() for v in values], type=pa.binary())],
                    names=["doc_id", "path", "part", "row", "n_bytes", "digest"])
                at, part = at + n, part + 1
        if out is not None:
            out.close()

    return write


def _with_texts(use: Callable[[pa.RecordBatch, pa.Array], Iterator[pa.RecordBatch]]) -> Callable:
    """Call ``use`` with rows that begin with path, part and row, sorted so, and the texts that lie there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, part, texts = None, None, None, None
        for batch in batches:
            places = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            begin = 0
            for i in range(1, len(places) + 1):
                if i < len(places) and places[i] == places[begin]:
                    continue
                if places[begin][0] != path:
                    path, part = places[begin][0], None
                    system, place = file_system(path)
                    file = pq.ParquetFile(system.open_input_file(place))
                if places[begin][1] != part:
                    part = places[begin][1]
                    texts = file.read_row_group(part).column(0).combine_chunks()
                rows = batch.slice(begin, i - begin)
                yield from use(rows, texts)
                begin = i

    return read


def _at_files(rows: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Send ``rows`` to tasks by the place of their texts, and map each place's rows with ``use``."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "path", "part").sortWithinPartitions("path", "part", "row").mapInArrow(_with_texts(use), schema)


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each starts."""
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


# --- Spark ----------------------------------------------------------------------------------


def _pieces_of(min_bytes: int) -> Callable:
    def use(rows: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        data, starts = _laid_out(texts.take(rows.column("row")))
        ids = np.asarray(rows.column("text_id"))
        for first, passages, anchor, piece in cut_pieces(data, starts, min_bytes):
            text = np.searchsorted(starts, first, side="right") - 1
            yield pa.record_batch([pa.array(ids[text]), pa.array((first - starts[text]).astype(np.int64)), pa.array(passages.astype(np.int32)),
                                   pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64))],
                                  names=["text_id", "start", "passages", "anchor", "piece"])

    return use


def _bodies_of(min_bytes: int) -> Callable:
    """Fetch the text of pieces."""

    def use(rows: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        spots = zip(*(rows.column(c).to_pylist() for c in ("row", "start", "passages")), strict=True)
        held, text, bodies = -1, b"", []
        for row, start, passages in spots:
            if row != held:
                held, text = row, memoryview(texts[row].as_buffer())
            bodies.append(bytes(text[start : start + passages + min_bytes - 1]))
        yield pa.record_batch([*(rows.column(c) for c in ("anchor", "piece", "places", "crowded", "passages")), pa.array(bodies, type=pa.binary())],
                              names=["anchor", "piece", "places", "crowded", "passages", "body"])

    return use


def _spans(found: np.ndarray, starts: np.ndarray, passages: np.ndarray) -> pa.Array:
    """The runs of marked passages of each piece, counted from its start, as lists of (low, high)."""
    inside = np.zeros(len(found) + 1, dtype=np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + passages, -1)
    marked = found & (np.cumsum(inside[:-1], dtype=np.int8) > 0)
    flips = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False]))))
    low, high = flips[::2], flips[1::2]
    piece = np.searchsorted(starts, low, side="right") - 1
    offsets = np.searchsorted(piece, np.arange(len(starts) + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array((x - starts[piece]).astype(np.int32)) for x in (low, high)], names=["low", "high"])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _expand(min_bytes: int) -> Callable:
    """(anchor, piece, places, passages, body), sorted by anchor, to the repeated passages of each piece."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        data, starts = _laid_out(table.column("body").combine_chunks())
        spaced = np.full(len(data) + len(table), SEPARATOR, dtype=np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(len(table)), np.diff(starts))] = data
        starts = starts[:-1].astype(np.int64) + np.arange(len(table))
        passages = np.asarray(table.column("passages")).astype(np.int64)
        found = long_prefixes(spaced, min_bytes)
        for i in np.flatnonzero(np.asarray(table.column("places")) > 1):
            found[starts[i] : starts[i] + passages[i]] = True
        return pa.record_batch([table.column(c).combine_chunks() for c in ("anchor", "piece")] + [_spans(found, starts, passages)],
                               names=["anchor", "piece", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if sum(b.column("body").nbytes for b in waiting) < BLOCK_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            anchor = np.asarray(table.column("anchor"))
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if last:
                yield solve(table.slice(0, last).combine_chunks())
                waiting = table.slice(last).combine_chunks().to_batches()
        if waiting:
            yield solve(pa.Table.from_batches(waiting).combine_chunks())

    return run


def _strings(min_bytes: int) -> Callable:
    """(anchor, piece, places, passages, body) to a row for each passage, with 128 bits of hashes."""
    width = anchor_width(min_bytes)
    parts = sorted({*range(0, min_bytes - width + 1, width), min_bytes - width})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                rows = batch.slice(begin, 4096)
                data, starts = _laid_out(rows.column("body"))
                passages = np.asarray(rows.column("passages"))
                row = np.repeat(np.arange(len(passages)), passages)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
                at, hashes = starts[row] + offset, string_hashes(data, width)
                one, two = np.zeros(len(row), dtype=np.uint64), np.ones(len(row), dtype=np.uint64)
                for part in parts:
                    one = mixed(one ^ hashes[at + part])
                    two = mixed(two * _STEP + hashes[at + part])
                yield pa.record_batch([*(rows.column(c).take(pa.array(row)) for c in ("anchor", "piece", "places")),
                                       pa.array(offset.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                                      names=["anchor", "piece", "places", "low", "one", "two"])

    return run


def _remaining(min_bytes: int) -> Callable:
    """Remove what repeated passages cover, and describe what is left of each text."""

    def use(rows: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        out = []
        for row, spans in zip(rows.column("row").to_pylist(), rows.column("spans"), strict=True):
            text = np.frombuffer(texts[row].as_buffer(), dtype=np.uint8)
            edge = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edge, np.asarray(spans.values.field("low")), 1)
            np.add.at(edge, np.asarray(spans.values.field("high")) + min_bytes - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((int(gone.sum()), n_spans, hashlib.sha256(text[~gone].tobytes()).hexdigest()))
        columns = list(zip(*out, strict=True))
        yield pa.record_batch([rows.column("digest"), pa.array(columns[0], type=pa.int64()), pa.array(columns[1], type=pa.int64()), pa.array(columns[2])],
                              names=["digest", "n_removed", "n_spans", "kept_sha256"])

    return use


def remove_repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove each byte that a passage of ``min_bytes`` covers which starts at two places or more.

    ``documents`` has ``doc_id`` and ``text``; texts are compared as UTF-8 bytes, a null text as an
    empty one. Returns a row for each row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the
    removed stretches) and ``kept_sha256`` of the bytes left. Equal texts of that length lose everything, whatever their ids.
    Passages don't cross texts. A text of any length is worked on in
    chunks; only its bytes have to fit into memory.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "passages")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held = settle(rows.mapInArrow(_store(folder), "doc_id long, path string, part long, row long, n_bytes long, digest binary"))
    place = ["path", "part", "row"]
    texts = settle(held.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*place)).alias("at"))
                   .select("digest", "copies", "at.*", F.monotonically_increasing_id().alias("text_id")))

    pieces = _at_files(texts.select(*place, "text_id"), _pieces_of(min_bytes),
                       "text_id long, start long, passages int, anchor long, piece long")
    # Settled, so that the join reads both sides from a shuffle and can split a very common anchor.
    met = settle(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("piece").alias("a"), F.max("piece").alias("b"))
                 .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike")))
    again = settle(pieces.join(met, "anchor"))

    # One place of each piece that has to be compared; anchors with very many of them are counted instead.
    different = (again.where("not alike").groupBy("anchor", "piece")
                 .agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("text_id", "start", "passages")).alias("one"))
                 .select("anchor", "piece", "places", "one.*"))
    crowds = (different.groupBy("anchor").agg(F.sum(F.col("passages") + min_bytes - 1).alias("size"))
              .select("anchor", (F.col("size") > BLOCK_BYTES).alias("crowded")))
    asked = different.join(crowds, "anchor").join(texts.select("text_id", *place), "text_id")
    bodies = settle(_at_files(asked.select(*place, "start", "passages", "anchor", "piece", "places", "crowded"), _bodies_of(min_bytes),
                              "anchor long, piece long, places long, crowded boolean, passages int, body binary"))
    spans = "spans array<struct<low: int, high: int>>"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = (bodies.where("not crowded").repartition(n, "anchor").sortWithinPartitions("anchor")
                .mapInArrow(_expand(min_bytes), f"anchor long, piece long, {spans}"))
    strings = bodies.where("crowded").mapInArrow(_strings(min_bytes), "anchor long, piece long, places long, low int, one long, two long")
    often = strings.groupBy("one", "two").agg(F.sum("places").alias("n")).where("n > 1").select("one", "two")
    counted = (strings.join(often, ["one", "two"]).groupBy("anchor", "piece")
               .agg(F.collect_list(F.struct("low", (F.col("low") + 1).alias("high"))).alias("spans")))
    found = compared.unionByName(counted).where(F.size("spans") > 0)

    whole = F.array(F.struct(F.lit(0).alias("low"), F.col("passages").alias("high")))
    marked = (again.where("alike").withColumn("spans", whole)
              .unionByName(again.where("not alike").join(found, ["anchor", "piece"]), allowMissingColumns=True)
              .select("text_id", F.transform("spans", lambda s: F.struct((s["low"] + F.col("start")).alias("low"), (s["high"] + F.col("start")).alias("high"))).alias("spans")))
    marked = marked.groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    rest = _at_files(texts.where("copies = 1").join(marked, "text_id").select(*place, "digest", "spans"), _remaining(min_bytes),
                     "digest binary, n_removed long, n_spans long, kept_sha256 string")
    gone = texts.where("copies > 1").select("digest", F.lit(None).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                                            F.lit(hashlib.sha256().hexdigest()).alias("kept_sha256"))
    out = settle(held.join(rest.unionByName(gone), "digest", "left").select(
        "doc_id", "n_bytes",
        F.coalesce("n_removed", F.when(F.col("n_spans") == 1, F.col("n_bytes")), F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256")))
    remove_folder(folder)
    return out


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur again anywhere."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))

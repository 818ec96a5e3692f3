"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join looks for candidates with chosen paths. Every document is summarised by minimum hashes
of its shingle set. A run sends it down a path of buckets, each named by a hash token that is
sampled by the bucket before, so documents stay together as long as they share the sampled
tokens. Buckets that are small enough are compared by brute force on short sketches; larger ones
are split by the next token. Runs are repeated until a pair at the threshold is met with the
target recall. Candidates are then compared exactly, on whole shingle sets.

Documents with equal shingle sets are one text to the join and are never compared with each
other, so thousands of copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.tables import free_name, read_table, settle
from ledgerlens.llm.words import mixed, split_words, text_slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
HASHES = 64
#: Buckets on a path, and paths for each document. A pair at the threshold shares a whole path of
#: four with probability 0.41, so sixteen runs miss it once in several thousand times.
DEPTH = 4
RUNS = 16
#: A bucket of up to this many texts is compared by brute force instead of being split further.
SMALL_BUCKET = 64
#: Sketches estimate the similarity with a standard error of 0.05; pairs well below the threshold
#: are still passed on to the exact comparison.
SKETCH_THRESHOLD = 0.62
#: Texts of one candidate group that a task compares at once; larger groups are dealt out in
#: pairs of blocks.
BLOCK = 2048

_KEY_BITS = np.uint64(44)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The set of word shingles of each text, as sorted 44-bit hashes, and where each set starts.

    A text with fewer words than ``width`` has one shingle of all its words; one without words
    has none.
    """
    words = split_words(texts)
    n = len(words.codes)
    text = words.texts()
    hashes = pd.util.hash_array(np.asarray(words.vocabulary.to_pylist(), dtype=object), categorize=False)
    code = hashes[words.codes] if n else np.zeros(0, dtype=np.uint64)
    left = words.starts[1:][text] - np.arange(n)
    rolling = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        ahead = np.zeros(n, dtype=np.uint64)
        ahead[: max(0, n - k)] = code[k:]
        rolling = np.where(left > k, rolling * _STEP + ahead, rolling)
    first = np.zeros(n, dtype=bool)
    first[words.starts[:-1][np.diff(words.starts) > 0]] = True
    at = np.flatnonzero(first | (left >= width))
    keys = np.unique((text[at].astype(np.uint64) << _KEY_BITS) | (mixed(rolling[at]) >> (np.uint64(64) - _KEY_BITS)))
    starts = np.searchsorted(keys, np.arange(len(words.starts), dtype=np.uint64) << _KEY_BITS)
    return keys & ((np.uint64(1) << _KEY_BITS) - np.uint64(1)), starts


def _fixed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.dtype.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, text) to (doc_id, text_key, digest_1, digest_2, signature); texts without words are left out."""
    odd = mixed(np.arange(1, HASHES + 1)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(2)):
            ids, keys = (batch.column(c).slice(at, len(texts)) for c in (0, 1))
            at += len(texts)
            sets, starts = shingle_sets(texts)
            some = np.flatnonzero(np.diff(starts))
            if not len(some):
                continue
            first = starts[some]
            short = mixed(sets).astype(np.uint32)
            signature = np.empty((len(some), HASHES), dtype=np.uint32)
            for k in range(HASHES):
                turned = short * odd[k]
                turned ^= turned >> np.uint32(15)
                turned *= odd[HASHES - 1 - k]
                signature[:, k] = np.minimum.reduceat(turned, first)
            digests = [np.add.reduceat(mixed(sets ^ np.uint64(salt << 50)), first).astype(np.int64) for salt in (1, 2)]
            yield pa.record_batch([ids.take(pa.array(some)), keys.take(pa.array(some)), pa.array(digests[0]), pa.array(digests[1]), _fixed(signature)],
                                  names=["doc_id", "text_key", "digest_1", "digest_2", "signature"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, signature) to a row for each run with the buckets on the text's path."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = _matrix(batch.column(1), np.uint32, HASHES)
        rows = np.arange(len(signature))[:, None]
        bucket = np.broadcast_to(mixed(np.arange(RUNS)), (len(signature), RUNS))
        path = []
        for _ in range(DEPTH):
            sampled = (mixed(bucket) % np.uint64(HASHES)).astype(np.int64)
            bucket = mixed(bucket ^ mixed(signature[rows, sampled] + (sampled.astype(np.uint64) << np.uint64(32))))
            path.append(pa.array(bucket.ravel().astype(np.int64)))
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(signature)), RUNS)))
        yield pa.record_batch([ids, *path], names=["doc_id", *(f"bucket_{k}" for k in range(DEPTH))])


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row connected to each of ``n`` rows by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brute force within small buckets: (bucket, doc_id, signature) sorted by bucket, to edges.

    Row ``i`` is compared with row ``i + k`` for every ``k`` that any bucket of the batch needs,
    all buckets at once. The rows of a batch's last bucket wait for the next batch.
    """
    rest = None

    def edges(table: pa.Table) -> pa.RecordBatch:
        bucket = np.asarray(table.column(0))
        ids = np.asarray(table.column(1))
        sketch = (_matrix(table.column(2), np.uint32, HASHES) & np.uint32(255)).astype(np.uint8)
        left, right = [], []
        for k in range(1, SMALL_BUCKET):
            at = np.flatnonzero(bucket[k:] == bucket[:-k])
            if not len(at):
                break
            alike = (sketch[at] == sketch[at + k]).mean(axis=1) >= SKETCH_THRESHOLD
            left.append(at[alike])
            right.append(at[alike] + k)
        a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (left, right))
        root = _roots(a, b, len(ids))
        at = np.flatnonzero(root != np.arange(len(ids)))
        return pa.record_batch([pa.array(ids[at]), pa.array(ids[root[at]])], names=["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        bucket = np.asarray(table.column(0))
        last = int(np.flatnonzero(bucket != bucket[-1])[-1]) + 1 if (bucket != bucket[-1]).any() else 0
        rest = table.slice(last)
        if last:
            yield edges(table.slice(0, last))
    if rest is not None and rest.num_rows:
        yield edges(rest)


def candidate_groups(texts: DataFrame) -> DataFrame:
    """Group texts that may be similar: ``doc_id`` and ``component``, for groups of two or more.

    ``texts`` has one row with ``doc_id`` and ``signature`` for each different shingle set. A
    bucket that the last token still leaves large goes into one group whole.
    """
    columns = ", ".join(f"bucket_{k} long" for k in range(DEPTH))
    paths = texts.select("doc_id", "signature").mapInArrow(_paths, f"doc_id long, {columns}")
    met = paths.groupBy("bucket_0").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    paths = settle(paths.join(met, "bucket_0"))

    small = paths.where(F.col("size") <= SMALL_BUCKET).select(F.col("bucket_0").alias("bucket"), "doc_id", "size")
    # A bucket's name stands for the whole path to it, so large buckets are split by paths, each counted once.
    split = paths.where(F.col("size") > SMALL_BUCKET)
    last = f"bucket_{DEPTH - 1}"
    ends = settle(split.groupBy(*(f"bucket_{k}" for k in range(1, DEPTH))).agg(F.count(F.lit(1)).alias("n")))
    deeper = F.posexplode(F.array(*(f"bucket_{k}" for k in range(1, DEPTH)))).alias("level", "bucket")
    levels = ends.select(last, "n", deeper)
    sizes = levels.groupBy("bucket").agg(F.sum("n").alias("size"))
    # The first bucket on the path that is small enough, or else the last one.
    rank = F.when(F.col("size") <= SMALL_BUCKET, F.col("level")).otherwise(2 * DEPTH - F.col("level"))
    leaf = (levels.join(sizes, "bucket").groupBy(last)
            .agg(F.min(F.struct(rank.alias("rank"), "bucket", "size")).alias("leaf"))
            .select(last, "leaf.bucket", "leaf.size").where("size > 1"))
    leaves = settle(small.unionByName(split.select("doc_id", last).join(leaf, last).select("bucket", "doc_id", "size")))

    compared = (leaves.where(F.col("size") <= SMALL_BUCKET).join(texts.select("doc_id", "signature"), "doc_id")
                .select("bucket", "doc_id", "signature").repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(_compare_buckets, "a long, b long"))
    large = leaves.where(F.col("size") > SMALL_BUCKET)
    hubs = large.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    whole = large.join(hubs, "bucket").select(F.col("doc_id").alias("a"), "b")
    return components(compared.unionByName(whole)).withColumnRenamed("node", "doc_id")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its shingle set as 32-bit hashes."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(batch.num_columns - 1)):
            sets, starts = shingle_sets(texts)
            short = sets.astype(np.uint32)
            offsets = (starts * 4).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(short)])
            rest = [c.slice(at, len(texts)) for c in batch.columns[:-1]]
            at += len(texts)
            yield pa.record_batch([*rest, packed], names=[*batch.schema.names[:-1], "shingles"])


def common_shingles(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share."""
    sizes = np.array([len(s) for s in sets])
    _, code, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    again = found[code] > 1
    row, code = row[again], code[again]
    order = np.argsort(code, kind="stable")
    row, code = row[order], np.unique(code[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [start, start + width]))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[row[part], code[part] - start] = 1
        common += held @ held.T
    return common


def _link(group: pd.DataFrame) -> pd.DataFrame:
    """Compare the texts of one block, or of two blocks with each other, exactly."""
    sets = [np.frombuffer(s, dtype=np.uint32) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    common = common_shingles(sets)
    linked = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    block = group["block"].to_numpy()
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    ids = group["doc_id"].to_numpy()
    order = np.argsort(ids)
    a, b = np.nonzero(linked[np.ix_(order, order)])
    root = np.empty(len(ids), dtype=np.int64)
    root[order] = ids[order][_roots(a, b, len(ids))]
    return pd.DataFrame({"doc_id": ids, "links": (linked @ group["copies"].to_numpy()).astype(np.int64), "root": root})


def _text_classes(texts: DataFrame) -> DataFrame:
    """Each row of ``texts`` (``doc_id``, ``text_key``, ``text``) that has an id and words, with its class.

    ``component`` names the class, ``class_id`` is the smallest id in it, and ``n_links`` counts the rows linked to.
    """
    named = texts.where("doc_id is not null")
    signed = settle(named.mapInArrow(_sign, "doc_id long, text_key long, digest_1 long, digest_2 long, signature binary"))
    digest = ["digest_1", "digest_2"]
    distinct = settle(signed.groupBy(*digest).agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.count(F.lit(1)).alias("copies"),
                                                  F.any_value("signature").alias("signature"))
                      .withColumn("text_id", F.monotonically_increasing_id()))

    groups = candidate_groups(distinct.select(F.col("text_id").alias("doc_id"), "signature")).withColumnRenamed("doc_id", "text_id")
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(blocks, "component").join(distinct.select("text_id", "one.*", "copies"), "text_id")
               .withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")))
    sets = (named.join(members, ["doc_id", "text_key"]).dropDuplicates(["text_id"])
            .select(F.col("text_id").alias("doc_id"), "component", "copies", "blocks", "block", "text")
            .mapInArrow(_sets, "doc_id long, component long, copies long, blocks int, block int, shingles binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    linked = settle(sets.select("*", other)
                    .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
                    .groupBy("component", "low", "high").applyInPandas(_link, "doc_id long, links long, root long"))

    links = linked.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("links").alias("links"))
    classes = components(linked.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "text_id")
    found = settle(distinct.select(*digest, "text_id", F.col("one.doc_id").alias("least"), "copies")
                   .join(links, "text_id", "left").join(classes, "text_id", "left")
                   .select(*digest, "least", F.coalesce("component", "text_id").alias("component"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = found.groupBy("component").agg(F.min("least").alias("class_id"))
    return signed.select("doc_id", "text_key", *digest).join(found.drop("least").join(names, "component"), digest).drop(*digest)


def _keyed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns a row for each row of ``documents``: ``doc_id``, ``class_id`` (the smallest id
    among the documents that links connect it with) and ``n_links`` (the documents it is linked
    to, copies included). Null and blank texts are linked to nothing. Rows that share an id are
    told apart by their texts. A null id takes no part in links and gets a null class. Texts of any
    length are compared whole.
    """
    texts = _keyed(documents, doc_id, text)
    blank = texts.where(F.col("doc_id").isNull() | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return _text_classes(texts).select("doc_id", "class_id", "n_links").unionByName(
        blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Columns stay as they are. Rows without an id all stay. Documents that share an id but not a class all stay;
    of rows with the same id and text one is kept.
    """
    key, row_id = free_name(documents, "_text_key"), free_name(documents, "_row_id")
    rows = _text_classes(_keyed(documents, doc_id, text)).select("doc_id", "text_key", "component").distinct()
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    dropped = (rows.join(rows.groupBy("component").agg(first), "component")
               .where(F.struct("doc_id", "text_key") != F.col("first"))
               .select(F.col("doc_id").alias(row_id), F.col("text_key").alias(key)))
    named = documents.where(F.col(doc_id).isNotNull()).withColumns({row_id: F.col(doc_id).cast("long"), key: F.xxhash64(text)})
    kept = named.join(dropped, [row_id, key], "left_anti").dropDuplicates([row_id, key]).select(*documents.columns)
    return kept.unionByName(documents.where(F.col(doc_id).isNull()))


def similar_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return similar_documents(read_table(spark, data_dir, "documents"))

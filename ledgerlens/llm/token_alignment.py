"""How the tokens of two tokenizers correspond, learned from where both end in the same texts.

Each text is encoded by both. Where a token of the first and one of the second end at the same
byte, the two are linked; such places also cut the tokens into groups that cover the same bytes.

Links are kept as an inverted index. A posting says in which texts a pair of tokens is linked:
a bitmap over the texts of one segment, of which only words with a bit are stored. Further planes
of the bitmap hold the binary digits of how often the pair is linked in a text. The planes joined by OR
and counted give the number of texts; each plane counted and weighted gives the number of links. Pairs
are counted over the whole corpus, and the postings return the counts to the texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table, settle
from ledgerlens.llm.words import text_slices

FIRST_VOCABULARY = "byte_bpe_50k.json"
SECOND_VOCABULARY = "piece_bpe_32k.model"
#: Texts of one segment at most, so that a text's row has 16 bits.
SEGMENT_ROWS = 1 << 16
#: Texts that are encoded together, in bytes.
ENCODED_BYTES = 1 << 20
#: Bits for a token id in the key of a pair.
ID_BITS = 22

#: How byte-level vocabularies split a text into words before they join bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = re.compile(r"\s{1000}")


# --- Tokenizers -----------------------------------------------------------------------------


class ByteTokens:
    """A byte-level BPE tokenizer read from its JSON; ``strings`` are the bytes of each token.

    Such a vocabulary numbers its tokens in the order of their merges, so the ids serve as ranks.
    """

    def __init__(self, definition: str):
        import tiktoken

        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printed]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
        parsed = json.loads(definition)
        special = {t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if i not in special}
        self.strings = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.strings[i] = token
        self.encoding = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

        self.lengths = np.array([len(s) for s in self.strings])
        self.definition = definition

    def encode(self, text: str) -> list[int]:
        """The ids of a space and the text."""
        if _BLANKS.search(text):
            return self._plain.encode(" " + text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(" " + text)

    @cached_property
    def _plain(self):
        """The slower tokenizer itself, for texts with more white space in a row than the fast one can take."""
        from tokenizers import Tokenizer

        plain = Tokenizer.from_str(self.definition)
        plain.encode_special_tokens = True
        return plain


class PieceTokens:
    """A sentencepiece tokenizer, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.strings = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]

        self.lengths = np.array([len(s) for s in self.strings])

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@lru_cache(maxsize=1)
def _tokenizers(first: str, second: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(first), PieceTokens(second)


# --- Groups and links -----------------------------------------------------------------------


@lru_cache(maxsize=1)
def _digits(limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of each number below ``limit``, with a free column after them, and their count."""
    width = len(str(limit))
    text = "".join(str(i).ljust(width + 1) for i in range(limit)).encode()
    return np.frombuffer(text, dtype=np.uint8).reshape(limit, width + 1), np.array([len(str(i)) for i in range(limit)])


def written_groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``.

    ``a_ends`` and ``b_ends`` mark the tokens that end a group; ``n_a`` and ``n_b`` count the tokens of each text.
    """
    group_a, group_b = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
    until_a, until_b = np.flatnonzero(a_ends) + 1, np.concatenate(([0], np.flatnonzero(b_ends) + 1))
    ids, mark = np.empty(len(a) + len(b), dtype=np.int64), np.empty(len(a) + len(b), dtype=np.uint8)
    at_a, at_b = np.arange(len(a)) + until_b[group_a], np.arange(len(b)) + until_a[group_b]
    ids[at_a], ids[at_b] = a, b
    mark[at_a], mark[at_b] = np.where(a_ends, ord("|"), ord(",")), np.where(b_ends, ord(";"), ord(","))
    digits, length = _digits(1 << int(max(a.max(initial=1), b.max(initial=1))).bit_length())
    length = length[ids]
    text = digits[ids]
    text[np.arange(len(ids)), length] = mark
    written = text[np.arange(text.shape[1]) <= length[:, None]].tobytes()
    stops = np.concatenate(([0], np.cumsum(length + 1)))[np.concatenate(([0], np.cumsum(n_a + n_b)))]
    return [written[start : stop - 1] for start, stop in zip(stops, stops[1:], strict=False)]


def _heads(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def postings(pair: np.ndarray, row: np.ndarray) -> dict[str, np.ndarray | list[bytes]]:
    """The bitmap planes of each pair, from one (pair, row of its text) for each link.

    A plane is a list of 64-bit words that aren't zero and of their numbers. ``n_texts`` stands with the first
    plane of a pair, ``n_links`` with each of its planes.
    """
    key, times = np.unique((pair << 16) | row, return_counts=True)
    bit = np.uint64(1) << (key & 63).astype(np.uint64)
    word = key >> 6
    first = _heads(word)
    words = word[first]
    planes = [np.bitwise_or.reduceat(np.where((times >> k) & 1, bit, np.uint64(0)), first)
              for k in range(int(times.max(initial=0)).bit_length())]
    out: dict[str, list] = {"pair": [], "plane": [], "n_texts": [], "n_links": [], "words": [], "bits": []}
    anywhere = np.bitwise_count(np.bitwise_or.reduce(planes)).astype(np.int64)
    new = _heads(words >> 10)
    texts = dict(zip((words[new] >> 10).tolist(), np.add.reduceat(anywhere, new).tolist(), strict=True))
    for k, plane in enumerate(planes):
        some = np.flatnonzero(plane)
        if not len(some):
            continue
        held, bits = words[some], plane[some]
        begin = _heads(held >> 10)
        pairs = (held[begin] >> 10).tolist()
        stops = np.append(begin, len(held)).tolist()
        numbers = (held & 1023).astype("<u2")
        out["pair"] += pairs
        out["plane"] += [k] * len(pairs)
        out["n_texts"] += [texts.pop(p, 0) for p in pairs]
        out["n_links"] += (np.add.reduceat(np.bitwise_count(bits).astype(np.int64), begin) << k).tolist()
        out["words"] += [numbers[s:e].tobytes() for s, e in zip(stops, stops[1:], strict=False)]
        out["bits"] += [bits[s:e].tobytes() for s, e in zip(stops, stops[1:], strict=False)]
    return out


#: Two kinds of rows: texts (without a pair) and postings (without a row).
_SCHEMA = pa.schema([
    ("segment", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n_texts", pa.int64()), ("n_links", pa.int64()),
    ("words", pa.binary()), ("bits", pa.binary()),
])
_DDL = ("segment long, row int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pair long, plane int, n_texts long, "
        "n_links long, words binary, bits binary")


def _rows(n: int, **columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[f.name], type=f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _aligned(texts: list[str | None], one: ByteTokens, two: PieceTokens) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """The numbers of tokens and groups of each text, digests of the groups, and (pair, text) for each link."""
    kept, tokens = [], ([], [])
    for i, text in enumerate(texts):
        if text:
            a, b, whole = one.encode(text), two.encode(text), b" " + text.encode()
            if b"".join([one.strings[t] for t in a]) == whole and b"".join([two.strings[t] for t in b]) == whole:
                kept.append(i)
                tokens[0].append(np.array(a, dtype=np.int64))
                tokens[1].append(np.array(b, dtype=np.int64))
    numbers, digests = np.zeros((3, len(texts)), dtype=np.int64), [""] * len(texts)
    if not kept:
        return numbers, digests, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    numbers[0][kept], numbers[1][kept] = ([len(x) for x in ids] for ids in tokens)
    a, b = (np.concatenate(ids) for ids in tokens)
    ends = np.cumsum(one.lengths[a]), np.cumsum(two.lengths[b])
    common = []
    for own, other in (ends, ends[::-1]):
        reached = np.zeros(own[-1] + 1, dtype=bool)
        reached[other] = True
        common.append(reached[own])
    row = np.repeat(np.arange(len(texts)), numbers[1])[common[1]]
    numbers[2] = np.bincount(row, minlength=len(texts))
    for i, text in zip(kept, written_groups(a, b, *common, numbers[0][kept], numbers[1][kept]), strict=True):
        digests[i] = hashlib.sha256(text).hexdigest()
    return numbers, digests, (a[common[0]] << ID_BITS) | b[common[1]], row


def _align(first: str, second: bytes):
    """(doc_id, text) to rows for texts and postings. Texts are encoded in small slices; a segment's links are indexed together."""

    def segment(number: int, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        pairs, rows, at = [], [], 0
        for part in text_slices(texts, ENCODED_BYTES):
            (n_a, n_b, n_groups), digests, pair, row = _aligned(part.to_pylist(), *_tokenizers(first, second))
            n = len(part)
            yield _rows(n, segment=np.full(n, number), row=np.arange(at, at + n), doc_id=doc_ids.slice(at, n), n_a=n_a, n_b=n_b,
                        n_groups=n_groups, groups_sha256=digests)
            pairs.append(pair)
            rows.append(row + at)
            at += n
        if any(map(len, pairs)):
            found = postings(np.concatenate(pairs), np.concatenate(rows))
            yield _rows(len(found["pair"]), segment=np.full(len(found["pair"]), number), **found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                for begin in range(0, len(texts), SEGMENT_ROWS):
                    part = texts.slice(begin, SEGMENT_ROWS)
                    yield from segment(number, batch.column(0).slice(at, len(part)), part)
                    at, number = at + len(part), number + 1

    return run


def _return_scores(table: pa.Table) -> pa.Table:
    """Give each text of a segment the scores of its links, from the bitmaps of scored pairs."""
    lengths = np.array([len(w) // 2 for w in table.column("words").to_pylist()])
    word = np.frombuffer(b"".join(table.column("words").to_pylist()), dtype="<u2").astype(np.int64)
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint8)
    weight = np.int64(1) << np.asarray(table.column("plane")).astype(np.int64)
    scores = [np.repeat(weight * np.asarray(table.column(c)).astype(np.int64), lengths) for c in ("count", "best")]
    sums = np.zeros((2, int(word.max()) * 64 + 64), dtype=np.int64)
    for begin in range(0, len(word), 1 << 18):
        part = slice(begin, begin + (1 << 18))
        at, bit = np.nonzero(np.unpackbits(bits[begin * 8 : part.stop * 8].reshape(-1, 8), axis=1, bitorder="little"))
        for total, score in zip(sums, scores, strict=True):
            np.add.at(total, word[part][at] * 64 + bit, score[part][at])
    row = np.flatnonzero(sums[0])
    return pa.table({"segment": pa.array(np.full(len(row), table.column("segment")[0].as_py())), "row": pa.array(row.astype(np.int32)),
                     "count_sum": pa.array(sums[0][row]), "n_best": pa.array(sums[1][row])})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair: ``a``, ``b``, ``n_texts``, ``n_links``, and ``best``, whether ``b`` has no pair with more links."""
    pairs = (aligned.where("pair is not null").groupBy("pair").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_links").alias("n_links"))
             .select("pair", F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "n_texts", "n_links"))
    pairs = settle(pairs)
    most = pairs.groupBy("b").agg(F.max("n_links").alias("most"))
    return pairs.join(most, "b").select("pair", "a", "b", "n_texts", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def linked_texts(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) with both tokenizers: a row for each text and for each posting."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return settle(rows.mapInArrow(_align(first, second), _DDL))


def align_tokens(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """Describe how the tokens of each text correspond, and how usual its links are in the corpus.

    ``first`` is the JSON of a byte-level tokenizer, ``second`` a sentencepiece model. Returns for each row of
    ``documents``: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links that no other
    link of their second token outnumbers in the corpus), ``count_sum`` (the corpus counts of its links) and
    ``groups_sha256``. Null and empty texts, and those that a tokenizer changes, have no tokens. Repeated rows count each.
    A text of any length is encoded whole and has to fit into a worker's memory with its tokens.
    """
    aligned = linked_texts(documents, first, second)
    pairs = settle(pair_counts(aligned).select("pair", F.col("n_links").alias("count"), "best"))
    scored = aligned.where("pair is not null").select("segment", "pair", "plane", "words", "bits").join(pairs, "pair")
    scores = (scored.select("segment", "plane", "count", F.col("best").cast("long").alias("best"), "words", "bits")
              .groupBy("segment").applyInArrow(_return_scores, "segment long, row int, count_sum long, n_best long"))
    texts = aligned.where("pair is null").select("segment", "row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    return texts.join(scores, ["segment", "row"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def token_alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of all documents; the tokenizers lie in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST_VOCABULARY), encoding="utf-8") as file:
        first = file.read()
    with open(os.path.join(folder, SECOND_VOCABULARY), "rb") as file:
        second = file.read()
    return align_tokens(read_table(spark, data_dir, "documents"), first, second)

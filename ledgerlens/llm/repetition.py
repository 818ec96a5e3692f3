"""Quality rules that measure how much of a text repeats itself.

Rolling hashes of word n-grams of several lengths mark the characters that lie inside n-grams
found twice or more in the same text; lines that repeat an earlier line are measured likewise.
Each text is measured whole and by itself, so the rules need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.tables import free_name, read_table
from ledgerlens.llm.words import Words, mixed, split_words, text_slices

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_WORDS = 0.20
#: Largest share of a text's word characters inside n-grams that occur twice or more, by length.
MAX_COVERAGE = {5: 0.30, 7: 0.28, 10: 0.25}
#: Largest share of a text's characters in lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.30
#: Most marks from ``SYMBOLS`` for each word.
MAX_SYMBOLS_PER_WORD = 0.1
SYMBOLS = "[#*$%&|<>]"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_coverage double, line_coverage double, base_failed boolean, kept boolean"
)

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[starts[1:]] - total[starts[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeated_words(words: Words, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n-gram length, which words lie in an n-gram found twice or more in their text."""
    n = len(words.codes)
    text = words.texts()
    seed = mixed(text)
    code = mixed(words.codes)
    left = words.starts[1:][text] - np.arange(n)  # words from here to the end of the text
    rolling, out = np.zeros(n, dtype=np.uint64), {}
    for length in range(1, max(lengths) + 1):
        ahead = np.zeros(n, dtype=np.uint64)
        ahead[: max(0, n - length + 1)] = code[length - 1 :]
        rolling = rolling * _STEP + ahead
        if length in lengths:
            at = np.flatnonzero(left >= length)
            hits = at[_repeated(mixed(rolling[at]) ^ seed[at])]
            edges = np.zeros(n + length + 1, dtype=np.int64)
            np.add.at(edges, hits, 1)
            np.add.at(edges, hits + length, -1)
            out[length] = np.cumsum(edges)[:n] > 0
    return out


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the number and the characters of lines with a word that repeat an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    starts = offsets - offsets[0]
    encoded = lists.flatten().dictionary_encode()
    if not len(encoded):
        return np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    codes = np.asarray(encoded.indices).astype(np.int64)
    worded = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary))) > 0
    size = np.asarray(pc.utf8_length(encoded.dictionary)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    _, first = np.unique(text * len(encoded.dictionary) + codes, return_index=True)
    again = worded[codes]
    again[first] = False
    return _sums(again, starts), _sums(np.where(again, size[codes], 0), starts)


def measure(texts: pa.Array) -> pa.StructArray:
    """Measure each text; a null text counts as empty."""
    words = split_words(texts)
    starts = words.starts
    n_words = np.diff(starts)
    size = np.asarray(pc.utf8_length(words.vocabulary)).astype(np.int64)[words.codes]
    word_chars = _sums(size, starts)
    n_symbols = np.asarray(pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0)).astype(np.int64)
    n_dup_lines, line_chars = repeated_lines(texts)
    n_chars = np.asarray(pc.fill_null(pc.utf8_length(texts), 0)).astype(np.int64)

    inside = repeated_words(words, tuple({WINDOW, *MAX_COVERAGE}))
    n_repeat_words = _sums(inside[WINDOW], starts)
    coverage = {k: _sums(np.where(inside[k], size, 0), starts) / np.maximum(word_chars, 1) for k in MAX_COVERAGE}
    line_coverage = line_chars / np.maximum(n_chars, 1)

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > round(100 * MAX_REPEATED_WORDS) * n_words)
    kept = ~base_failed & (line_coverage <= MAX_LINE_COVERAGE) & (n_symbols <= MAX_SYMBOLS_PER_WORD * n_words)
    for length, most in MAX_COVERAGE.items():
        kept &= coverage[length] <= most
    columns = {
        "n_words": n_words.astype(np.int64), "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "repeat_coverage": coverage[WINDOW],
        "line_coverage": line_coverage, "base_failed": base_failed, "kept": kept,
    }
    return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))


def _measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [measure(part) for part in text_slices(texts)]
        yield pa.concat_arrays(parts) if parts else measure(texts)


def repetition(text: Column | str) -> Column:
    """Measures of a text's repetition and the verdict on it, as a struct (see ``MEASURES``).

    A text fails the base rule with fewer than ten words, or with more than a fifth of its words
    in five-word windows that occur twice or more. It is kept if it passes that rule and
    repeated n-grams of every length, repeated lines and symbols all stay under their limits.
    Null and empty texts have no words and so fail.
    """
    return arrow_udf(_measured, MEASURES)(text)


def drop_repetitive(documents: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that pass the repetition rules, with their columns as they were."""
    name = free_name(documents, "measures")
    return documents.withColumn(name, repetition(documents[text])).where(F.col(f"{name}.kept")).drop(name)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document: one row each, with the counts, the base rule and the verdict."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", repetition("text").alias("m")).select("doc_id", "m.*")

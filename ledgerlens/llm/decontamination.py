"""Benchmark passages in documents, found although a few characters differ.

An item may differ from a passage by a budget of edits. The item is cut into one piece more than
the budget, so at least one piece must occur in the passage unchanged. One automaton finds every
piece of every item in a single pass over a text, and only the surroundings of a hit are compared
with the whole item, by bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.tables import free_name, read_table

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Shorter items occur in ordinary text by chance; they count only as a document of their own.
MIN_CHARS = 20
#: Items are searched in blocks of so many characters, each with an automaton of its own.
BLOCK_CHARS = 2_000_000

FOUND = "array<struct<item_id: long, edits: int>>"


def normal(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def least_edits(item: str, text: str) -> int:
    """Fewest insertions, deletions and substitutions that turn ``item`` into some part of ``text``.

    Each column of the edit-distance table is held as two bit vectors, of the rows where it rises
    and where it falls, and computed at once from the column before.
    """
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    rises, falls, edits, best = every, 0, size, size
    for char in text:
        same = places.get(char, 0)
        flat = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (every & ~(flat | rises)), rises & flat
        edits += bool(up & top) - bool(down & top)
        best = min(best, edits)
        up, down = (up << 1) & every, (down << 1) & every
        rises, falls = down | (every & ~(same | falls | up)), up & (same | falls)
    return best


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = items
        self.whole = defaultdict(list)
        self.pieces = ahocorasick.Automaton()
        for number, (_, item) in enumerate(items):
            if len(item) < MIN_CHARS:
                self.whole[item].append(number)
                continue
            pieces = len(item) // CHARS_PER_EDIT + 1
            cuts = [len(item) * i // pieces for i in range(pieces + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                self.pieces.get(item[start:end], None) or self.pieces.add_word(item[start:end], [])
                self.pieces.get(item[start:end]).append((number, end))
        if len(self.pieces):
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """The items that ``text`` contains, each once, with the fewest edits."""
        text = normal(text)
        found = dict.fromkeys(self.whole.get(text, ()), 0)
        spans: dict[int, list[list[int]]] = defaultdict(list)
        for last, hits in self.pieces.iter(text) if len(self.pieces) else ():
            for number, end in hits:
                size = len(self.items[number][1])
                budget = size // CHARS_PER_EDIT
                start = max(0, last + 1 - end - budget)
                stop = last + 1 - end + size + budget
                while spans[number] and start <= spans[number][-1][1]:  # a repeated piece may begin before the last window
                    first, final = spans[number].pop()
                    start, stop = min(start, first), max(stop, final)
                spans[number].append([start, stop])
        for number, parts in spans.items():
            item = self.items[number][1]
            budget = len(item) // CHARS_PER_EDIT
            edits = 0 if item in text else min(least_edits(item, text[a:b]) for a, b in parts)
            if edits <= budget:
                found[number] = edits
        return [{"item_id": self.items[n][0], "edits": e} for n, e in sorted(found.items())]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int | None, str]]]:
    """The different items in blocks of bounded size."""
    rows = benchmark.select(F.col(item_id).cast("long"), F.col(text)).where(F.col(text).isNotNull()).distinct()
    block, chars = [], 0
    for number, item in rows.toLocalIterator():
        if item := normal(item):
            if block and chars + len(item) > BLOCK_CHARS:
                yield block
                block, chars = [], 0
            block.append((number, item))
            chars += len(item)
    if block:
        yield block


def contained_items(text: Column, items: list[tuple[int | None, str]]) -> Column:
    """The items of one block that a text contains, as an array of ``item_id`` and ``edits``."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(items)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        for texts in batches:
            yield pa.array([finder.find(t.as_py()) for t in texts], type=kind)

    return arrow_udf(find, FOUND)(text)


def find_items(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id``, ``item_id``, ``edits``.

    Case and the kind and amount of white space don't count. An item may differ by one edit for
    every 20 characters. An item under 20 characters must be the whole document. Null and blank
    texts and items are never found; repeated items count once, repeated documents each.
    """
    found = None
    for items in _blocks(benchmark, item_id, item_text):
        part = (documents.select(F.col(doc_id).alias("doc_id"), contained_items(documents[text], items).alias("found"))
                .select("doc_id", F.inline("found")))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = documents.select(F.col(doc_id).alias("doc_id"), F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits")).limit(0)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Keep the documents that contain no benchmark item, with their columns as they were."""
    name = free_name(documents, "found")
    for items in _blocks(benchmark, item_id, item_text):
        documents = (documents.withColumn(name, contained_items(documents[text], items))
                     .where(F.size(name) == 0).drop(name))
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the edits between them."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

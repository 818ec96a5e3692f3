"""Credentials in texts, including those that only their neighbours give away.

Some parts of a credential are telling by themselves: a value assigned to a password, an access
key with its prefix, a long hexadecimal string. Others look like ordinary text: a user name, a bare
random string, the address of a service. These weak parts are reported only where a part that
completes them lies within the same scope, a stretch of a few lines. Parts are brought together by
an interval join: equal document and scope cell first, distance second.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.lists import fold_in_blocks
from ledgerlens.llm.tables import read_table, settle

#: Characters between two parts that may belong to one credential.
SCOPE = 200

SPANS = "array<struct<start: int, kind: int, stop: int>>"


@dataclass(frozen=True)
class Part:
    """A kind of part: what it is, how to find it, and the least size of the group that holds its value."""

    kind: str
    role: str
    pattern: str
    group: int
    least: int
    weak: bool = False
    also: str = ""


PARTS = (
    Part("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Part("access", "identifier", r"AKIA[A-Z0-9]+", 0, 16),
    Part("hex", "secret", r"[0-9a-f]{32,}", 0, 32),
    Part("user", "identifier", r"""(?i)(?:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, True),
    Part("bare", "secret", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])", 0, 40, True,
         r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
    Part("endpoint", "endpoint", r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", 0, 8, True),
)


def part_spans(text: Column, part: Part) -> Column:
    """Where a part occurs, in code points: matches from left to right, less those that are too short.

    The text between matches comes from splitting at them, so places are sums of lengths.
    """
    none = F.array().cast(SPANS)
    pattern = F.lit(part.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, part.pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(part.group)).alias("value"),
    )

    size = lambda match: match["gap"] + F.coalesce(F.length(match["whole"]), F.lit(0))

    def step(held: Column, match: Column) -> Column:
        start, stop = held["at"] + match["gap"], held["at"] + size(match)
        good = match["whole"].isNotNull() & (F.length(match["value"]) >= part.least)
        if part.also:
            good &= match["value"].rlike(part.also)
        span = F.struct(start.alias("start"), F.lit(PARTS.index(part)).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(good, F.concat(held["spans"], F.array(span))).otherwise(held["spans"]).alias("spans"))

    begin = lambda at: F.struct(at.alias("at"), none.alias("spans"))
    spans = fold_in_blocks(found, size, lambda block, at: F.aggregate(block, begin(at), step, lambda held: held["spans"]))
    return F.when(text.rlike(part.pattern), spans).otherwise(none)


def _roles(kind: Column) -> Column:
    return F.element_at(F.array(*(F.lit(p.role) for p in PARTS)), kind + 1)


def completed_parts(parts: DataFrame) -> DataFrame:
    """The weak parts with a part of another role within ``SCOPE`` characters.

    ``parts`` has ``row``, ``start``, ``kind`` and ``stop``. Each part is entered in the cells of
    the text that it touches, and its partners in the cells they can reach, so only parts that lie
    close together meet.
    """
    weak = [i for i, p in enumerate(PARTS) if p.weak]

    def cells(frame: DataFrame, margin: int) -> DataFrame:
        first, last = F.greatest(F.col("start") - margin, F.lit(0)), F.col("stop") + margin
        return frame.withColumn("cell", F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE))))

    a = cells(parts.where(F.col("kind").isin(weak)), 0).alias("a")
    b = cells(parts, SCOPE).alias("b")
    near = ((F.col("a.row") == F.col("b.row")) & (F.col("a.cell") == F.col("b.cell"))
            & (_roles(F.col("a.kind")) != _roles(F.col("b.kind")))
            & (F.col("a.start") - F.col("b.stop") <= SCOPE) & (F.col("b.start") - F.col("a.stop") <= SCOPE))
    return a.join(b, near, "left_semi").select("row", "start", "kind", "stop").distinct()


def credential_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All credential parts of each document.

    Returns ``doc_id``, ``base`` (parts that count by themselves) and ``spans`` (those and the weak
    parts that a neighbour completes), one row for each row of ``documents``. Spans are sorted by
    start, then by the order of ``PARTS``. Null and empty texts have none.
    """
    whole = F.coalesce(documents[text], F.lit(""))
    strong = [part_spans(whole, p) for p in PARTS if not p.weak]
    weak = [part_spans(whole, p) for p in PARTS if p.weak]
    found = settle(documents.select(F.monotonically_increasing_id().alias("row"), documents[doc_id].alias("doc_id"),
                                    F.array_sort(F.concat(*strong)).alias("base"), F.concat(*weak).alias("weak")))
    parts = (found.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("part")).select("row", "part.*"))
    more = completed_parts(parts).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "stop")).alias("more"))
    return (found.join(more, "row", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPANS)))).alias("spans")))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(p.kind) for p in PARTS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["stop"])), ",")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its credential parts by kind and where they lie."""
    spans = credential_spans(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{p.kind}") for i, p in enumerate(PARTS) if not p.weak]
    return spans.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

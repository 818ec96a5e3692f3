"""An index from account terms to the codes that list them, as bitmaps over an edition.

Most terms are plain text. Whether such a term occurs in a code's cells doesn't depend on the other
terms it stands with, so each distinct term meets the catalog once, not once for each request. For
each level of shortening the index holds a bitmap of the edition's codes, in words of 64. A request's
codes are what is left when the bitmaps of all its terms and of its categories are joined by AND, so requests may
have any number of terms. Shortening a plain term never loses a code, so the bitmaps of all levels
come out of the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accounts import shorten
from ..functions.patterns import is_literal
from ..schema import CREDIT_CELLS, DEBIT_CELLS

WORD_BITS = 64
#: Stands between the joined cells of a code; terms that hold it are left to the theta join.
CELL_END = "\x01"


def all_literal() -> Column:
    """True when each term of a request is plain text, not a pattern."""
    return F.forall(F.concat("debit_terms", "credit_terms"), lambda t: F.coalesce(is_literal(t) & ~t.contains(CELL_END), F.lit(True)))


def numbered(codes: DataFrame) -> DataFrame:
    """Give each prepared code its word and bit within its edition."""
    place = F.row_number().over(Window.partitionBy("c_year").orderBy("tc_pos", "tc")) - 1
    return (codes.withColumn("_place", place)
            .withColumns({"c_word": F.floor(F.col("_place") / WORD_BITS).cast("int"), "c_bit": F.expr(f"shiftleft(1L, _place % {WORD_BITS})")}).drop("_place"))


def level_names(depth: int) -> list[str]:
    return [f"m{level}" for level in range(depth + 1)]


def _strings(terms: DataFrame, codes: DataFrame, depth: int) -> DataFrame:
    """Bitmaps of the codes that list each (year, side, term), for every level.

    Terms that are equal once shortened meet the catalog once. The condition is a single substring test over a
    code's joined cells, which stays small enough to be compiled.
    """
    levels = F.explode(F.array(*[F.lit(level) for level in range(depth + 1)])).alias("level")
    short = terms.select("*", levels).withColumn("short", shorten(F.col("term"), F.col("level")))
    text = F.struct(F.lit("d").alias("c_side"), F.concat_ws(CELL_END, *["c_" + c for c in DEBIT_CELLS]).alias("c_text"))
    other = F.struct(F.lit("c").alias("c_side"), F.concat_ws(CELL_END, *["c_" + c for c in CREDIT_CELLS]).alias("c_text"))
    cells = codes.select("c_year", "c_word", "c_bit", "c_complete", F.inline(F.array(text, other)))
    listed = (F.col("short") == "") | (F.col("c_complete") & F.col("c_text").contains(F.col("short")))
    distinct = short.select("fiscal_year", "side", "short").distinct()
    n = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = distinct.repartition(n, "short").join(F.broadcast(cells), (F.col("fiscal_year") == F.col("c_year")) & (F.col("side") == F.col("c_side")) & listed)
    bits = met.groupBy("fiscal_year", "side", "short", F.col("c_word").alias("word")).agg(F.bit_or("c_bit").alias("bits"))
    masks = [F.bit_or(F.when(F.col("level") == level, F.col("bits")).otherwise(F.lit(0).cast("long"))).alias(name)
             for level, name in enumerate(level_names(depth))]
    return short.join(bits, ["fiscal_year", "side", "short"]).groupBy("fiscal_year", "side", "term", "word").agg(*masks)


def code_bitmaps(reqs: DataFrame, codes: DataFrame, key_cols: list[str], depth: int) -> DataFrame:
    """For each request of plain terms, the words of its bitmaps: ``word`` and one column for each level.

    ``codes`` is a numbered catalog. Words without any code are left out. The result is partitioned by key.
    The words of a term stay together until its requests are dealt out by key. The index is hashed, and requests
    stream past it, so an account that many requests name isn't sorted in one task.
    """
    categories = F.coalesce(F.to_json("categories"), F.lit("null"))
    term = lambda side, column: F.transform(F.filter(F.array_distinct(column), lambda t: t != ""), lambda t: F.struct(F.lit(side).alias("side"), t.alias("term")))
    terms = F.concat(term("d", "debit_terms"), term("c", "credit_terms"), F.array(F.struct(F.lit("k").alias("side"), categories.alias("term"))))
    n = int(reqs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = reqs.withColumns({"_terms": terms, "_n": F.size(terms)})
    year = [] if "fiscal_year" in key_cols else ["fiscal_year"]
    asked = asked.select(*key_cols, *year, "_n", F.inline("_terms"))

    distinct = asked.where("side <> 'k'").select("fiscal_year", "side", "term").distinct()
    names = level_names(depth)
    selections = reqs.select("fiscal_year", F.lit("k").alias("side"), categories.alias("term"), "categories").distinct()
    chosen = (selections.join(F.broadcast(codes), (F.col("fiscal_year") == F.col("c_year")) & (
                  F.col("categories").isNull() | F.array_contains("categories", F.col("c_letter"))))
              .groupBy("fiscal_year", "side", "term", F.col("c_word").alias("word")).agg(F.bit_or("c_bit").alias("bits"))
              .select("fiscal_year", "side", "term", "word", *[F.col("bits").alias(m) for m in names]))
    index = _strings(distinct, codes, depth).unionByName(chosen)
    whole = index.groupBy("fiscal_year", "side", "term").agg(F.collect_list(F.struct("word", *names)).alias("_words"))

    met = asked.join(whole.hint("shuffle_hash"), ["fiscal_year", "side", "term"]).repartition(n, *key_cols)
    met = met.select(*key_cols, *year, "_n", F.inline("_words"))
    return (met.groupBy(*key_cols, *year, "word").agg(F.count(F.lit(1)).alias("_met"), F.any_value("_n").alias("_n"), *[F.bit_and(m).alias(m) for m in names])
            .where((F.col("_met") == F.col("_n")) & (F.col(names[-1]) != 0)).drop("_met", "_n"))


def literal_pairs(reqs: DataFrame, codes: DataFrame, key_cols: list[str], depth: int, fields: list[str]) -> DataFrame:
    """Requests of plain terms with the codes they match: exactly, or else at ``level`` 1 to ``depth``.

    Returns the key, ``tier``, ``level`` and ``fields`` of the codes; payload twins aren't removed.
    """
    codes = numbered(codes)
    names = level_names(depth)
    year = [] if "fiscal_year" in key_cols else ["fiscal_year"]
    words = code_bitmaps(reqs, codes, key_cols, depth)
    whole = words.groupBy(*key_cols, *year).agg(F.bit_or("m0").alias("_exact"), F.collect_list(F.struct("word", *names)).alias("_words"))
    exact = F.col("_exact") != 0
    held = whole.select(*key_cols, *year, exact.alias("_found"), F.inline("_words"))
    wanted = F.when(F.col("_found"), F.col("m0")).otherwise(F.col(names[-1]))
    pairs = held.join(F.broadcast(codes), (F.col("fiscal_year") == F.col("c_year")) & (F.col("word") == F.col("c_word"))
                      & (wanted.bitwiseAND(F.col("c_bit")) != 0))
    level = F.lit(depth)
    for i in range(depth - 1, -1, -1):
        level = F.when(F.col(names[i]).bitwiseAND(F.col("c_bit")) != 0, F.lit(i)).otherwise(level)
    tier = F.when(F.col("_found"), F.lit("exact")).otherwise(F.lit("close"))
    return pairs.select(*key_cols, tier.alias("tier"), level.alias("level"), *fields)

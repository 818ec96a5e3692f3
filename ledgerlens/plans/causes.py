"""Why lines find no code: the smallest sets of their accounts that no code lists together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import category_of, newest_year
from ..operators.matching import prepare_catalog, tiered_pairs
from ..operators.term_index import numbered
from ..schema import CLOSE_MATCHES, SLOT_TERMS
from ..session import settle_if_shared
from ..sources.tables import read_catalog
from .batches import batch_analysis_full

SIGNATURE = ["_sig_categories", "sig_debits", "sig_credits"]

#: Of the 64 sets of six terms, as bits, those without the first term, those without the second, and so on.
SETS_WITHOUT = [sum(1 << s for s in range(64) if not s >> place & 1) for place in range(2 * SLOT_TERMS)]


def _sided_terms() -> Column:
    """A signature's terms, debits first, each with its side."""
    side = lambda name, terms: F.transform(terms, lambda t: F.struct(F.lit(name).alias("side"), t.alias("term")))
    return F.concat(side("d", "sig_debits"), side("c", "sig_credits"))


def codes_of_terms(signatures: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """Every distinct ``side`` and ``term`` with each code of the edition that it matches by itself."""
    terms = signatures.select(F.inline(_sided_terms())).distinct()
    alone = lambda side: F.when(F.col("side") == side, F.array("term")).otherwise(F.array().cast("array<string>"))
    asked = terms.select(F.col("side").alias("of_side"), F.col("term").alias("of_term"), F.lit(year).alias("fiscal_year"), F.lit(None).cast("array<string>").alias("categories"),
                         F.lit(None).cast("string").alias("kw"), alone("d").alias("debit_terms"), alone("c").alias("credit_terms"))
    pairs = tiered_pairs(asked, catalog, ["of_side", "of_term"], 0, with_text=False, n_terms=1)
    return pairs.select(F.col("of_side").alias("side"), F.col("of_term").alias("term"), "tc")


def codes_of_sets(terms: list[str]) -> list[Column]:
    """For each set of up to three terms, from their bitmaps of codes: the codes that match all of it. The first set is empty."""
    every = F.lit(-1).cast("long")
    return [reduce(Column.bitwiseAND, [F.col(t) for i, t in enumerate(terms) if s >> i & 1], every) for s in range(1 << len(terms))]


def with_matched_sets(rows: DataFrame, terms: list[str], allowed: Column) -> DataFrame:
    """Adds ``matched``, the sets of terms that single codes match, as the bits of a long: bit 5 is the first and third term.

    ``terms`` name bitmaps of the codes that each term matches by itself; ``allowed`` are the codes of the line's
    categories. Sets are put together from those of the first and the last terms, which keeps the expression short.
    """
    low, high = codes_of_sets(terms[:SLOT_TERMS]), codes_of_sets(terms[SLOT_TERMS:])
    halves = {f"_low{i}": c for i, c in enumerate(low)} | {f"_high{i}": c.bitwiseAND(F.col("_allowed")) for i, c in enumerate(high)}
    bit = lambda s: F.lit(1 << s if s < 63 else -(1 << 63)).cast("long")
    held = lambda s: F.col(f"_low{s % len(low)}").bitwiseAND(F.col(f"_high{s // len(low)}")) != 0
    sets = [F.when(held(s), bit(s)).otherwise(F.lit(0).cast("long")) for s in range(len(low) * len(high))]
    return rows.withColumn("_allowed", allowed).withColumns(halves).withColumn("matched", reduce(Column.bitwiseOR, sets)).drop("_allowed", *halves)


def smallest_unmatched(n_terms: Column, matched: Column) -> Column:
    """The smallest sets of terms that aren't among the ``matched`` sets, each as the bits of its terms.

    A set is smallest if it is matched as soon as any one term is left out.
    """
    unmatched = F.bitwise_not(matched)
    larger = [F.shiftleft(unmatched.bitwiseAND(F.lit(without)), 1 << place) for place, without in enumerate(SETS_WITHOUT)]
    smallest = unmatched.bitwiseAND(F.bitwise_not(reduce(Column.bitwiseOR, larger)))
    sets = F.sequence(F.lit(0), F.pow(F.lit(2), n_terms).cast("int") - 1)
    return F.flatten(F.transform(F.array(smallest), lambda bits: F.filter(sets, lambda s: F.getbit(bits, s) == 1)))  # bits are found once


def sets_matched_by_codes(signatures: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """For each signature with a term that some code matches: ``matched``, the sets of its terms that single codes match.

    Codes are bits in words of 64, and a term's words travel as one row. So a signature brings a row for each of its
    terms, however many codes these match.
    """
    codes = numbered(prepare_catalog(catalog.where(F.col("fiscal_year") == year), False))
    words = (codes_of_terms(signatures, catalog, year).join(F.broadcast(codes.select("tc", "c_word", "c_bit")), "tc")
             .groupBy("side", "term", "c_word").agg(F.bit_or("c_bit").alias("bits"))
             .groupBy("side", "term").agg(F.collect_list(F.struct("c_word", "bits")).alias("words")))
    letters = (codes.groupBy("c_word", "c_letter").agg(F.bit_or("c_bit").alias("bits"))
               .groupBy("c_word").agg(F.collect_list(F.struct("c_letter", "bits")).alias("letters")))

    place = signatures.select(*SIGNATURE, F.posexplode(_sided_terms()).alias("place", "_t")).select(*SIGNATURE, "place", "_t.*")
    n = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = place.join(words.hint("shuffle_hash"), ["side", "term"]).repartition(n, *SIGNATURE).select(*SIGNATURE, "place", F.inline("words"))
    none = F.lit(0).cast("long")
    names = [f"t{i}" for i in range(2 * SLOT_TERMS)]
    by_word = met.groupBy(*SIGNATURE, "c_word").agg(*[F.bit_or(F.when(F.col("place") == i, F.col("bits")).otherwise(none)).alias(t) for i, t in enumerate(names)])
    chosen = F.filter("letters", lambda x: F.array_contains("_sig_categories", x["c_letter"]))
    allowed = F.aggregate(chosen, none, lambda bits, x: bits.bitwiseOR(x["bits"]))
    sets = with_matched_sets(by_word.join(F.broadcast(letters), "c_word"), names, allowed)
    return sets.groupBy(*SIGNATURE).agg(F.bit_or("matched").alias("matched"))


def causes_of(analyzed: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """The causes behind all analysed lines without an exact match, with the lines and entities that have each.

    Lines are first counted by signature. A term's codes don't depend on the terms beside it, so each distinct term meets
    the catalog once; a signature then needs only to know which sets of its terms single codes match, 64 at most.
    """
    lines = analyzed.where(F.col("match_type").isNull() | (F.col("match_type") == CLOSE_MATCHES))
    counted = settle_if_shared(lines.groupBy(*SIGNATURE, "entity_id").agg(F.count(F.lit(1)).alias("n")))
    signatures = counted.select(*SIGNATURE).distinct()

    letters = catalog.where(F.col("fiscal_year") == year).agg(F.collect_set(category_of(F.col("tc")))).first()[0]
    any_code = F.arrays_overlap("_sig_categories", F.array(*map(F.lit, letters)).cast("array<string>"))
    empty_set = F.when(any_code, F.lit(1)).otherwise(F.lit(0)).cast("long")
    known = signatures.join(sets_matched_by_codes(signatures, catalog, year), SIGNATURE, "left")
    matched = F.coalesce("matched", F.lit(0).cast("long")).bitwiseOR(empty_set)
    n_terms = F.size("sig_debits") + F.size("sig_credits")
    causes = known.select(*SIGNATURE, F.explode(smallest_unmatched(n_terms, matched)).alias("cause"))

    def held(terms: str, first: Column) -> Column:
        inside = lambda t, i: F.floor(F.col("cause") / F.pow(F.lit(2), i + first)) % 2 == 1
        return F.array_sort(F.filter(terms, inside))

    named = causes.select(*SIGNATURE, held("sig_debits", F.lit(0)).alias("debit_terms"), held("sig_credits", F.size("sig_debits")).alias("credit_terms"))
    cause = ["debit_terms", "credit_terms"]
    return (counted.join(named, SIGNATURE).groupBy(*cause, "entity_id").agg(F.sum("n").alias("n"))
            .groupBy(*cause).agg(F.sum("n").alias("n_lines"), F.count("entity_id").alias("n_entities")))


def unmatched_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of accounts that keep lines from an exact match, and how many lines each concerns."""
    catalog = read_catalog(spark, data_dir)
    return causes_of(batch_analysis_full(spark, data_dir, columns=("entity_id",)), catalog, newest_year(catalog))

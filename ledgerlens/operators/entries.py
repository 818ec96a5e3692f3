"""Operators over journal-entry lines: reading slots, normalising, offsetting, signatures and
the current-lines table (repeated loads dropped, reloads superseding, bad lines quarantined)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.accounts import missing_as_null, normalize_slot
from ..functions.offsets import net_common, offset_common, offset_signature, signature_side
from ..functions.patterns import terms_are_valid
from ..schema import CREDIT_SLOTS, DEBIT_SLOTS, SLOTS


def require_slots(df: DataFrame) -> DataFrame:
    """Fail when one of the six account slot columns is absent."""
    missing = [s for s in SLOTS if s not in df.columns]
    if missing:
        raise ValueError(f"journal entries lack the account slot columns {missing}")
    return df


def entries_scan(lines: DataFrame) -> DataFrame:
    """Slots as text, with the usual missing-value tokens read as NULL; other columns unchanged."""
    require_slots(lines)
    return lines.withColumns({s: missing_as_null(F.col(s).cast("string")) for s in SLOTS})


def normalize_accounts(lines: DataFrame) -> DataFrame:
    """Slots cut to their first six characters, missing slots as ''."""
    require_slots(lines)
    return lines.withColumns({s: normalize_slot(F.col(s)) for s in SLOTS})


def debit_array() -> Column:
    return F.array(*[F.col(s) for s in DEBIT_SLOTS])


def credit_array() -> Column:
    return F.array(*[F.col(s) for s in CREDIT_SLOTS])


def with_offset_terms(normalized: DataFrame, netting: bool = False) -> DataFrame:
    """Adds debit_terms and credit_terms after offsetting (or netting) the normalised slots."""
    rule = net_common if netting else offset_common
    d, c = rule(debit_array(), credit_array())
    return normalized.withColumns({"debit_terms": d, "credit_terms": c})


def with_signature(normalized: DataFrame, netting: bool = False) -> DataFrame:
    """Adds the signature (sig_debits, sig_credits) and starts_with_4 from the normalised slots.

    The signature is the offset terms with blanks and repeats removed and each side sorted;
    matching depends on nothing else, so the costly join runs once per distinct signature.
    """
    four = reduce(or_, [F.col(s).startswith("4") for s in SLOTS])
    if netting:
        d, c = net_common(debit_array(), credit_array())
        sig_d, sig_c = signature_side(d), signature_side(c)
    else:
        normalized = normalized.withColumn("_common", F.sort_array(F.array_intersect(debit_array(), credit_array())))
        sig_d, sig_c = offset_signature(F.col("_common"), [F.col(s) for s in DEBIT_SLOTS], [F.col(s) for s in CREDIT_SLOTS])
    return normalized.withColumns({"sig_debits": sig_d, "sig_credits": sig_c, "starts_with_4": four}).drop("_common")


def slots_valid(normalized: DataFrame) -> Column:
    """True when every non-empty normalised slot compiles as a regular expression."""
    return terms_are_valid([F.col(s) for s in SLOTS])


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest load of each (batch_id, line_no); identical repeated rows count once.

    The latest load is the max over a struct led by loaded_at. Spark sorts rows for such an aggregation, so they
    are dealt out by key first and sorted once, in partitions, and not in the scan too, where a task may hold
    several files. Rows tied on loaded_at are copies of each other.
    """
    require_slots(lines)
    rest = [c for c in lines.columns if c not in ("batch_id", "line_no", "loaded_at")]
    latest = lines.repartition("batch_id", "line_no").groupBy("batch_id", "line_no").agg(F.max(F.struct("loaded_at", *rest)).alias("_m"))
    return latest.select("batch_id", "line_no", *[F.col("_m." + c).alias(c) for c in ["loaded_at"] + rest]).select(
        *lines.columns
    )


def with_later_loads(lines: DataFrame, later: DataFrame) -> DataFrame:
    """The loads of two tables, marked so that ``current_lines`` prefers ``later`` where both hold a load of the same time.

    The mark is the first column, ``_later``, and thus decides ties before the contents do.
    """
    marked = lambda df, mark: df.select(F.lit(mark).alias("_later"), *lines.columns)
    return marked(lines, 0).unionByName(marked(later, 1))


def classify_current(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Adds quarantine_reason: 'unknown_batch', else 'invalid_pattern', else NULL."""
    known = batches.select("batch_id", F.lit(True).alias("_known"))
    j = current.join(known, "batch_id", "left")
    norm_ok = terms_are_valid([normalize_slot(F.col(s)) for s in SLOTS])
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_batch")).when(~norm_ok, F.lit("invalid_pattern"))
    return j.withColumn("quarantine_reason", reason).drop("_known")


def entries_ingest_split(lines: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted current lines with the input columns, quarantined current lines with a reason)."""
    classified = classify_current(current_lines(lines), batches)
    accepted = classified.where(F.col("quarantine_reason").isNull()).select(*lines.columns)
    quarantined = classified.where(F.col("quarantine_reason").isNotNull())
    return accepted, quarantined


def entries_ingest(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """The clean current-lines table, one row per (batch_id, line_no)."""
    return entries_ingest_split(lines, batches)[0]

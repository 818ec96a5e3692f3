"""Journal-entry uploads as CSV files with a header (ID, Debit1..3, Credit1..3, extras).

Columns are bound by name, never by position, and every value is read as text so account
numbers keep their leading zeros. Slot columns are renamed to the table's lower-case names;
other columns pass through under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.accounts import missing_as_null
from ..schema import SLOTS, SLOT_WIDTH

_RENAMES = {"ID": "entry_ref", **{s.capitalize(): s for s in SLOTS}}


def read_entries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Entry lines of the CSV files at ``path`` with slots as text and missing tokens as NULL.

    A file without one of the six slot columns is an error. Extra columns whose names start
    with Debit or Credit are cut to six characters like the slots.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    missing = [c for c in _RENAMES if c != "ID" and c not in raw.columns]
    if missing:
        raise ValueError(f"entry file lacks the columns {missing}")
    out = raw.withColumnsRenamed({k: v for k, v in _RENAMES.items() if k in raw.columns})
    extra = [c for c in out.columns if (c.startswith("Debit") or c.startswith("Credit"))]
    cut = {c: F.substring(missing_as_null(F.col(c)), 1, SLOT_WIDTH) for c in extra}
    cut.update({s: missing_as_null(F.col(s)) for s in SLOTS})
    return out.withColumns(cut)

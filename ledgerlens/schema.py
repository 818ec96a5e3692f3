"""Column names, fixed label tables and other constants of the ledger data model."""

from __future__ import annotations

# The nine payload columns of a catalog row, in their fixed order.
PAYLOAD_COLUMNS = (
    "description",
    "comment",
    "reference",
    "budgetary_debits",
    "budgetary_credits",
    "proprietary_debits",
    "proprietary_credits",
    "memo_debits",
    "memo_credits",
)

# Column objects of a delivered catalog file, in the same order as PAYLOAD_COLUMNS.
FILE_COLUMNS = (
    "Description",
    "Comment",
    "Reference",
    "Budgetary_Debits",
    "Budgetary_Credits",
    "Proprietary_Debits",
    "Proprietary_Credits",
    "Memo_Debits",
    "Memo_Credits",
)

CATALOG_COLUMNS = ("fiscal_year", "tc", "tc_pos") + PAYLOAD_COLUMNS

DEBIT_CELLS = ("budgetary_debits", "proprietary_debits", "memo_debits")
CREDIT_CELLS = ("budgetary_credits", "proprietary_credits", "memo_credits")
ACCOUNT_CELLS = (
    "budgetary_debits",
    "budgetary_credits",
    "proprietary_debits",
    "proprietary_credits",
    "memo_debits",
    "memo_credits",
)

# (ledger, side, cell column) for every account cell.
CELL_LEDGER_SIDE = (
    ("budgetary", "debit", "budgetary_debits"),
    ("budgetary", "credit", "budgetary_credits"),
    ("proprietary", "debit", "proprietary_debits"),
    ("proprietary", "credit", "proprietary_credits"),
    ("memo", "debit", "memo_debits"),
    ("memo", "credit", "memo_credits"),
)

DEBIT_SLOTS = ("debit1", "debit2", "debit3")
CREDIT_SLOTS = ("credit1", "credit2", "credit3")
SLOTS = DEBIT_SLOTS + CREDIT_SLOTS

# Account slots on each side of an entry line or a logged lookup.
SLOT_TERMS = 3

# Characters an account slot is cut to before matching.
SLOT_WIDTH = 6

# Default number of trailing characters the close tier drops, one level per character.
DEFAULT_DEPTH = 3

# Category letters and their report labels.
CATEGORY_LABELS = (
    ("A", "A. Funding"),
    ("B", "B. Disb and Pbls"),
    ("C", "C. Coll and Recvs"),
    ("D", "D. Adj/Write-offs/Reclass"),
    ("E", "E. Accr/Nonbudg Transfers"),
    ("F", "F. Yearend"),
    ("G", "G. Memo Entries"),
    ("H", "H. Specialized Entries"),
)
CATEGORY_LETTERS = tuple(letter for letter, _ in CATEGORY_LABELS)

# Text read as a missing account slot (the usual spreadsheet and CSV missing-value tokens).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "-1.#IND",
    "-1.#QNAN",
)

# Labels written into analysis results.
EXACT_MATCHES = "Exact Matches"
CLOSE_MATCHES = "Close Matches"
INVALID_PATTERN = "Invalid Pattern"
NO_MATCHES = "No Matches"
MISSING_PROPRIETARY = "Potentially missing Proprietary"
MISSING_BUDGETARY = "Potentially missing Budgetary"

# Labels of the eight rows of a lookup's criteria section.
CRITERIA_LABELS = (
    ("Debits", "debit1"),
    ("Debits", "debit2"),
    ("Debits", "debit3"),
    ("Credits", "credit1"),
    ("Credits", "credit2"),
    ("Credits", "credit3"),
    ("Keyword", "keyword"),
    ("Fiscal Year", "fiscal_year"),
)

"""A plain-Python statement of the matching rules, used by the tests as an independent answer.

It loops over entries and codes one at a time with Python's ``re`` module, which is slow but
obviously follows the rules; the tests compare the Spark jobs with it on whole small tables.
"""

from __future__ import annotations

import re

PAYLOAD = (
    "description", "comment", "reference", "budgetary_debits", "budgetary_credits",
    "proprietary_debits", "proprietary_credits", "memo_debits", "memo_credits",
)
DEBIT_CELLS = ("budgetary_debits", "proprietary_debits", "memo_debits")
CREDIT_CELLS = ("budgetary_credits", "proprietary_credits", "memo_credits")
MISSING = {
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#N/A N/A", "#NA",
    "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
}


def normalize(v):
    if v is None or v in MISSING:
        return ""
    return v[:6]


def compiles(p):
    try:
        re.compile(p)
        return True
    except re.error:
        return False


def _hit(term, cells):
    return any(re.search(term, cell) for cell in cells)


def account_match(code, dterms, cterms):
    dterms = [t for t in dterms if t]
    cterms = [t for t in cterms if t]
    if not dterms and not cterms:
        return True
    if any(code[c] is None for c in PAYLOAD):
        return False
    return all(_hit(t, [code[c] for c in DEBIT_CELLS]) for t in dterms) and all(
        _hit(t, [code[c] for c in CREDIT_CELLS]) for t in cterms
    )


def keyword_match(code, keyword):
    if not keyword:
        return True
    pat = re.compile(keyword, re.IGNORECASE)
    return any(code[c] is not None and pat.search(code[c]) for c in ("description", "comment"))


def shorten(t, n):
    return t[: max(len(t) - n, 0)]


def tiers(codes, dterms, cterms, keyword="", depth=3):
    """(tier, [(level, tc_pos, tc)]) for terms already known to compile."""
    exact = [(0, c["tc_pos"], c["tc"]) for c in codes if account_match(c, dterms, cterms) and keyword_match(c, keyword)]
    if exact:
        return "exact", sorted(exact)
    best = {}
    for level in range(1, depth + 1):
        sd = [shorten(t, level) for t in dterms]
        sc = [shorten(t, level) for t in cterms]
        if not all(compiles(t) for t in sd + sc if t):
            continue
        for c in codes:
            if c["tc"] not in best and account_match(c, sd, sc):
                best[c["tc"]] = level
    kept = {}
    for c in codes:
        if c["tc"] in best:
            key = tuple(c[p] for p in PAYLOAD)
            cand = (best[c["tc"]], c["tc_pos"], c["tc"])
            if key not in kept or cand < kept[key]:
                kept[key] = cand
    close = [x for x in kept.values() if keyword_match(next(c for c in codes if c["tc"] == x[2]), keyword)]
    if close:
        return "close", sorted(close)
    return None, []


def two_ledger(code):
    def ne(v):
        return v is not None and v != ""

    b = ne(code["budgetary_debits"]) or ne(code["budgetary_credits"])
    p = ne(code["proprietary_debits"]) or ne(code["proprietary_credits"])
    return b and p


def analyze_line(slots, d, c, codes, categories=tuple("ABCDEFGH")):
    """(matching_tcs, match_type, potential_concern, best_level) for one line.

    ``slots`` are its six raw slots, ``d`` and ``c`` the terms left on each side after offsetting.
    """
    norm = [normalize(s) for s in slots]
    terms = [t for t in d + c if t]
    if not all(compiles(t) for t in terms):
        return None, "Invalid Pattern", "", None
    allowed = [x for x in codes if x["tc"][:1] in set(categories)]
    tier, found = tiers(allowed, d, c)
    if tier is None:
        return None, None, "", None
    by_tc = {x["tc"]: x for x in allowed}
    concern = ""
    if any(two_ledger(by_tc[tc]) for _, _, tc in found):
        concern = "Potentially missing Proprietary" if any(s.startswith("4") for s in norm) else "Potentially missing Budgetary"
    label = "Exact Matches" if tier == "exact" else "Close Matches"
    return ", ".join(tc for _, _, tc in found), label, concern, min(lv for lv, _, _ in found)


def lookup(codes, debits, credits, keyword, depth=3):
    """[(tc, tier, level, rank)] for one request; None when a term or the keyword is invalid."""
    terms = [t for t in list(debits) + list(credits) if t]
    if not all(compiles(t) for t in terms) or (keyword and not compiles(keyword)):
        return None
    tier, found = tiers(codes, debits, credits, keyword, depth)
    return [(tc, tier, lv, i + 1) for i, (lv, _, tc) in enumerate(found)]

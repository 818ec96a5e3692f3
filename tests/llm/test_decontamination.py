"""Edit matching against the plain edit-distance table."""

import random

from ledgerlens.llm.decontamination import Finder, drop_contaminated, find_items, least_edits, normal


def _table(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_edit_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(800):
        item, text = ("".join(rng.choice("abé ") for _ in range(rng.randrange(1, n))) for n in (90, 140))
        assert least_edits(item, text) == _table(item, text)


def test_every_passage_within_the_budget_is_found():
    rng = random.Random(2)
    item = normal("".join(rng.choice("abcdefghij ") for _ in range(230)))
    finder = Finder([(5, item)])
    for _ in range(300):
        passage = list(item)
        for _ in range(rng.randrange(25)):
            at = rng.randrange(len(passage))
            passage[at : at + rng.choice([0, 1])] = rng.choice(["", "z", "q"])
        text = normal("before it " * rng.randrange(4) + "".join(passage) + " and after")
        edits = _table(item, text)
        assert finder.find(text) == ([{"item_id": 5, "edits": edits}] if edits <= len(item) // 20 else [])


def test_repetitive_items_edited_at_their_beginning():
    again, other, end = "abcdefghijklmno", "pqrstuvwxyz0123", "456789zyxwvutsr"
    item = again + other + again + end
    passage = again.replace("h", "#") + other.replace("w", "#") + again + end
    for before in ("", "some words that come before it ", f"{again} and {end} " * 3):
        assert Finder([(5, item)]).find(f"{before}{passage} and after") == [{"item_id": 5, "edits": 2}]


def test_odd_rows_and_columns(spark, odd_documents, no_documents):
    prose = " ".join(f"word{i}" for i in range(3, 30))
    items = [(1, prose.upper()), (1, prose.upper()), (2, None), (3, " "), (4, "ONE"), (None, prose.replace(" ", "\n"))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((str(r.doc_id), str(r.item_id), r.edits) for r in find_items(odd_documents, benchmark).collect())
    each = [(d, i, 0) for d in ("1", "1", "2", "9", "None") for i in ("1", "None")]
    assert got == sorted([*each, ("6", "4", 0)])
    kept = drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns and kept.where("found <> 9").count() == 0
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 7, 8}
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
    assert find_items(no_documents, benchmark).count() == 0 and find_items(odd_documents, benchmark.limit(0)).count() == 0

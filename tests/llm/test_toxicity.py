"""Undisguised words, learned word lists, and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.toxicity import LETTERS, Decoder, count_letters, learn_words, letter_model, score_documents, toxicity_report
from ledgerlens.llm.words import split_words


@pytest.fixture(scope="module")
def model(spark):
    # Insults, made up for the test, among harmless words.
    corpus = spark.createDataFrame([("the idiot said that a stupid clown is an idiot and it was trash in the end " * 5,), (None,), ("",)], "text string")
    counts = count_letters(corpus)
    assert counts.sum() == len("the idiot said that a stupid clown is an idiot and it was trash in the end ") * 5 - 3
    return letter_model(counts)


def test_probabilities_add_up(model):
    assert np.allclose(np.exp(model.reshape(-1, LETTERS)).sum(axis=1), 1, atol=1e-4)


def test_disguises_are_undone(model):
    decoder = Decoder(model)
    disguised = {"1d10t": "idiot", "id!ot": "idiot", "i.d.i.o.t": "idiot", "stuuuupid": "stupid", "$tup1d": "stupid", "cl*wn": "clown",
                 "tr@sh!!": "trash", "Trash,": "trash", "(idiot)": "idiot", "end***": "end"}
    assert {word: decoder.restore(word) for word in disguised} == disguised
    for word in ("said", "12.5", "2024-01-05", "", "***", "été"):
        assert decoder.restore(word) == word.strip("*")


def test_words_of_mostly_lookalikes(spark):
    # Insults, made up for the test, and disguised by hand.
    plain = "the idiot and the asshole said that they hate what is stupid as trash in the end "
    decoder = Decoder(letter_model(count_letters(spark.createDataFrame([(plain * 20,)], "text string"))))
    disguised = {"4$$h0l3": "asshole", "1d107": "idiot", "h473": "hate", "57up1d": "stupid", "7r45h!": "trash"}
    assert {word: decoder.restore(word) for word in disguised} == disguised
    for word in ("455", "2024", "12.5", "555-7713", "169.122.221.182", "9233a8ecf7c5b09fe594"):
        assert decoder.restore(word) == word
    assert "idiot" in decoder.readings("idiot99") and "idiot" in decoder.readings("(1d10t2024)")


def test_words_with_spaces_between_their_letters(spark):
    # Insults, made up for the test.
    plain = "you are such a moron and you idiot are a clown with a bad end to it "
    decoder = Decoder(letter_model(count_letters(spark.createDataFrame([(plain * 20,)], "text string"))))
    spaced = {"you i d i o t!": {"idiot"}, "such a m o r o n": {"a", "moron"}, "y o u i d i o t": {"you", "idiot"}, "(b a d)": {"bad"},
              "i d * o t": {"idiot"}, "i - d - i - o - t": {"idiot"}, "c l 0 w n, a": {"clown", "a"}, "a b": set(), "- - - -": set(), "": set()}
    texts = split_words(pa.array([*spaced, None]))
    found = decoder.spaced_words(texts)
    assert [{word for row, word in found if row == i} for i in range(len(spaced) + 1)] == [*spaced.values(), set()]


def test_companions_of_toxic_words_are_not_learned():
    texts = [(1, ["idiot", "alpha", "beta"])] * 5 + [(1, ["idiot", "gamma"])] * 3 + [(1, ["omega"])] + [(0, ["delta", "gamma"])] * 20
    learned, otherwise = learn_words(texts)
    assert set(learned) == {"idiot"}
    assert learned["idiot"] > 0.8 > 0.3 > otherwise


def test_beginnings_stand_for_inflected_words():
    texts = [(1, [f"vexor{end}"]) for end in ("a", "um", "is", "es")] + [(0, ["vex", "delta"])] * 9
    assert set(learn_words(texts)[0]) == {"vexor*"}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(r.predicted for r in toxic) > 0.8 * len(toxic) > 50
    assert sum(r.predicted for r in clean) < 0.01 * len(clean)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (99, 0)], "doc_id long, toxic int")
    scored = score_documents(odd_documents, labels)
    assert scored.count() == odd_documents.count() and scored.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.7)").count() == 0
    assert score_documents(odd_documents, labels.limit(0)).select("score").distinct().count() == 1
    assert score_documents(no_documents, labels).count() == 0

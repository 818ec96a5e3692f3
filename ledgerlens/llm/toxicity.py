"""Toxicity of texts whose writers try to hide it.

Disguised words are read as the output of a noisy channel: someone wrote a word, and letters were
swapped for look-alikes, drawn out, masked, or set apart. Each disguised word becomes a lattice of
letters it may have had, and the likeliest path under a character model of the whole corpus restores
it. The restored words are then scored by a short list of words and word beginnings that were
learned from labelled texts.
"""

from __future__ import annotations

import heapq
import math
import re
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.tables import read_table
from ledgerlens.llm.words import Words, split_words, text_slices

#: Labelled texts that the word list is learned from, at most, of either label.
SAMPLE = {1: 3000, 0: 6000}
THRESHOLD = 0.7
BEGINNINGS = (4, 5, 6)
#: A word is learned if it is this precise and explains so many toxic texts that no other word does.
LEAST_PRECISION = 0.9
LEAST_TEXTS, LEAST_SHARE = 2, 0.001
#: Other words are learned too if so many different texts have them that chance would hardly pick only
#: toxic ones. They must be in a share of all toxic texts, of which some are compared.
CHANCE, COMMON, COMPARED = 0.01, 0.05, 30

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "€": "e", "*": "aeiou",
}
#: Log-probability of a swap, and of a look-alike or digit that stands for nothing. The second is low, or else
#: rare letters would be left out of words that consist of look-alikes.
SWAPPED, DROPPED = -1.0, -9.0
#: Log-probability that a word with digits is a number or a code and no disguised word, before its characters
#: are looked at, and of each character then: one of ten digits, or one of 36 letters and digits.
NUMBER, DIGIT = 3.0, -math.log(10)
CODE, SIGN = -12.0, -math.log(36)
#: What a space between single letters may be: nothing, or the end of a word.
GAP = [("", 0.0), (" ", 0.0)]
#: Marks around a word that are no part of it. An exclamation mark before a word may be a letter.
BEFORE, AFTER = ".,;:?\"'()[]{}<>#%&*|/\\-_~", ".,;:?!\"'()[]{}<>#%&*|/\\-_~"

LETTERS = 27  # a to z, and 0 for anything else
_CODES = np.zeros(0x250, dtype=np.int32)
for _point in range(0x250):
    _letter = unicodedata.normalize("NFD", chr(_point))[0].lower().replace("ß", "s")
    _CODES[_point] = ord(_letter) - 96 if "a" <= _letter <= "z" else 0

_DECORATION = re.compile(r"([^\w\s])\1{2,}")
_DIGIT = re.compile(r"\d")
_NUMBER = re.compile(r"[$€+]?\d+(?:[^\w$@!|]\d+)*[$€+]?")
_DISGUISED = re.compile(r"[^\W\d_].*[\d\W_].*[^\W_]|[\d@$!+|*].*[^\W\d_]|[^\W\d_].*[\d@$+|]|([^\W\d_])\1\1", re.DOTALL)


# --- Character model ------------------------------------------------------------------------


def count_letters(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How often each run of four letters occurs in all texts, accents and case aside.

    Each task sums up its own texts first. There are at most 27 to the power of 4 different runs, so the
    counts take up a few megabytes however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**4, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                joined = "\n\n\n".join(t for t in texts.to_pylist() if t)
                points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
                codes = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 0)
                if len(codes) > 3:
                    runs = ((codes[:-3] * LETTERS + codes[1:-2]) * LETTERS + codes[2:-1]) * LETTERS + codes[3:]
                    total += np.bincount(runs, minlength=LETTERS**4)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["run", "n"])

    rows = (documents.select(text).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(LETTERS**4, dtype=np.int64)
    counts[rows["run"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def letter_model(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Log-probability of a letter after three others, blended with what follows two, one and none."""
    grams = counts.reshape((LETTERS,) * 4).astype(np.float64)
    model = np.full(LETTERS, 1 / LETTERS)
    for order in range(4):
        seen = grams.sum(axis=tuple(range(3 - order))) if order < 3 else grams
        model = (seen + weight * model) / (seen.sum(axis=-1, keepdims=True) + weight)
    return np.log(model).reshape(-1).astype(np.float32)


def bare(word: str) -> str:
    """``word`` in lower case, without marks around it."""
    return _DECORATION.sub("", word.lower()).lstrip(BEFORE).rstrip(AFTER)


def single_letter(word: str) -> str | None:
    """The one character of ``word`` that may be a letter, nothing for mere marks, or None for longer words."""
    letter = word if word in LOOKALIKES else bare(word)
    return letter if not letter or len(letter) == 1 and (letter.isalnum() or letter in LOOKALIKES) else None


def as_written(word: str) -> float:
    """Log-probability of ``word`` as a number or a code; one without digits is neither."""
    if not any(c.isdigit() for c in word):
        return -math.inf
    if _NUMBER.fullmatch(word):
        return NUMBER + DIGIT * sum(c.isdigit() for c in word)
    return CODE + SIGN * sum(c.isalnum() or c in LOOKALIKES for c in word)


class Decoder:
    """Restores disguised words under a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def lattice(self, word: str) -> list[list[tuple[str, float]]]:
        """For each character, what it may stand for and at what cost."""
        steps = []
        for i, char in enumerate(word):
            if char.isalpha():
                drawn_out = i > 1 and word[i - 2] == word[i - 1] == char
                repeats = i > 0 and word[i - 1] == char and word[i + 1 : i + 2] == char
                steps.append([("", 0.0)] if drawn_out else [(char, 0.0), ("", 0.0)] if repeats else [(char, 0.0)])
            else:
                swaps = [(letter, SWAPPED) for letter in LOOKALIKES.get(char, "")]
                steps.append([*swaps, ("", DROPPED if swaps or char.isdigit() else 0.0)])
        return steps

    def decode(self, word: str, spaced: bool = False) -> str:
        """The likeliest letters behind ``word``, or the likeliest words if its letters were set apart.

        A word with digits is returned as it is if it is more likely a number or a code.
        """
        steps = self.lattice(word)
        if spaced:
            steps = [step for options in steps for step in (GAP, options)][1:]
        # By the last three letters: the best way to get there, as the last letter and the way before it.
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for options in steps:
            ahead: dict[int, tuple[float, tuple]] = {}
            for last, (score, so_far) in paths.items():
                for letter, cost in options:
                    state, total = last, score + cost
                    if letter:
                        point = ord(letter)
                        run = last * LETTERS + (int(_CODES[point]) if point < len(_CODES) else 0)
                        state, total = run % LETTERS**3, total + float(self.model[run])
                    if state not in ahead or total > ahead[state][0]:
                        ahead[state] = total, (letter, so_far) if letter else so_far
            paths = ahead
        best, way = max(((score + float(self.model[last * LETTERS]), way) for last, (score, way) in paths.items()), key=lambda end: end[0])
        if best < as_written(word):
            return word
        letters = []
        while way:
            letter, way = way
            letters.append(letter)
        return "".join(reversed(letters))

    def restore(self, word: str) -> str:
        """``word`` in lower case, without marks around it, and undisguised if it is disguised."""
        word = bare(word)
        if LOOKALIKES.keys().isdisjoint(word) and not _DISGUISED.search(word):
            return word
        return self.remembered(word)

    def readings(self, word: str) -> list[str]:
        """``word`` restored, and also without a number before or after it, whose digits may be no letters."""
        found = [self.restore(word)]
        if not word.isalpha() and _DIGIT.search(word):
            rest = bare(word).strip("0123456789")
            if len(rest) > 2:
                found.append(self.restore(rest))
        return found

    def remembered(self, word: str, spaced: bool = False) -> str:
        """What ``decode`` returns, kept for the next time."""
        key = f" {word}" if spaced else word
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = self.decode(word, spaced)
        return self.known[key]

    def spaced_words(self, words: Words) -> set[tuple[int, str]]:
        """The different words of each text that were written with spaces between their letters, as (text, word)."""
        return {(text, word) for text, run in set(spaced_runs(words)) for word in self.remembered(run, spaced=True).split()}


def spaced_runs(words: Words) -> list[tuple[int, str]]:
    """Three or more characters in a row that stand alone and may be letters, as (text, characters).

    Marks around a character don't count, and neither do marks that stand between two of them.
    """
    few = pc.fill_null(pc.invert(pc.match_substring_regex(words.vocabulary, r"[\pL\pN].*[\pL\pN]")), False)
    single = {c: letter for c in np.flatnonzero(few).tolist() if (letter := single_letter(words.vocabulary[c].as_py())) is not None}
    alone = np.zeros(len(words.vocabulary) + 1, dtype=bool)
    alone[list(single)] = True
    alone, text = alone[words.codes], words.texts()
    edges = np.flatnonzero(np.concatenate(([True], (alone[1:] != alone[:-1]) | (text[1:] != text[:-1]), [True]))) if len(alone) else []
    runs = ((int(text[a]), "".join(single[c] for c in words.codes[a:b].tolist())) for a, b in pairwise(edges) if alone[a] and b - a >= 3)
    return [(row, run) for row, run in ((row, bare(run)) for row, run in runs) if len(run) >= 3]


# --- Learned words --------------------------------------------------------------------------


def features(word: str) -> list[str]:
    """The word and its beginnings; a beginning ends with a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)] if len(word) > 2 else []


def learn_words(texts: list[tuple[int, list[str]]], clean_weight: float = 1.0) -> tuple[dict[str, float], float]:
    """Words that tell toxic texts, with the probability that a text with the word is toxic.

    ``texts`` are labels and restored words. One word after the other is taken that explains most of
    the toxic texts left, so words that only accompany it are not. Of the others, those are taken that
    many toxic texts have which are no copies of each other. ``clean_weight`` is the number of texts that
    each clean one stands for. The second result is the probability for texts without any.
    """
    vocabularies = [set(words) for label, words in texts if label]
    one: dict[str, str] = {}  # equal features of different texts as one string
    toxic = [{one.setdefault(f, f) for w in words for f in features(w)} for words in vocabularies]
    clean = [words for label, words in texts if not label]
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    frequent = {f for f, n in Counter(f for found in toxic for f in found).items() if n >= least}
    innocent = Counter(f for words in clean for f in {f for w in words for f in features(w)} & frequent)
    where: dict[str, set[int]] = defaultdict(set)
    for i, found in enumerate(toxic):
        for f in found & frequent:
            where[f].add(i)
    chance = {f: (len(at) + 0.5) / (len(at) + clean_weight * innocent[f] + 1) for f, at in where.items()}
    exact = {f for f, at in where.items() if len(at) >= LEAST_PRECISION * (len(at) + clean_weight * innocent[f])}

    def rank(f: str) -> tuple[int, bool, int, str]:
        return -len(where[f] - explained), f.endswith("*"), -len(f), f

    explained: set[int] = set()
    learned: dict[str, float] = {}
    queue = [rank(f) for f in exact]
    heapq.heapify(queue)
    while queue:
        f = heapq.heappop(queue)[-1]
        now = rank(f)
        if -now[0] < least:
            continue
        if queue and now > queue[0]:
            heapq.heappush(queue, now)
            continue
        learned[f] = chance[f]
        explained |= where[f]

    def different_texts(f: str) -> float:
        some = [vocabularies[i] for i in sorted(where[f])[:COMPARED]]
        return len(set().union(*some)) * len(some) / sum(map(len, some))

    if toxic and clean:
        needed = math.log(CHANCE / max(1, len(exact))) / math.log(len(toxic) / len(texts))
        often = {f for f in exact if not f.endswith("*") and len(where[f]) >= max(needed, COMMON * len(toxic)) and not innocent[f]}
        learned |= {f: chance[f] for f in often if different_texts(f) >= needed}
    left = len(toxic) - len(explained)
    return learned, min(0.5, (left + 0.1) / (left + clean_weight * len(clean) + 1))


# --- Spark ----------------------------------------------------------------------------------


def restored_words(text: Column, model: np.ndarray) -> Column:
    """The different words of each text, restored, as one array."""

    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            found: list[list[str]] = []
            for texts in text_slices(batch):
                words = split_words(texts)
                plain = [decoder.readings(w) for w in words.vocabulary.to_pylist()]
                rows = [set().union(*(plain[c] for c in np.unique(words.codes[a:b]))) for a, b in pairwise(words.starts)]
                for row, word in decoder.spaced_words(words):
                    rows[row].add(word)
                found += [sorted(row) for row in rows]
            yield pa.array(found, type=pa.list_(pa.string()))

    return arrow_udf(restore, "array<string>")(text)


def toxicity(text: Column, model: np.ndarray, learned: dict[str, float], otherwise: float) -> Column:
    """Probability that a text is toxic, from the learned words among its restored ones."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)

        def chance(word: str) -> float:
            return max((learned[f] for f in features(word) if f in learned), default=0.0)

        for batch in batches:
            scores = [np.zeros(0)]
            for texts in text_slices(batch):
                words = split_words(texts)
                toxic = np.fromiter((max(map(chance, decoder.readings(w))) for w in words.vocabulary.to_pylist()), dtype=np.float64, count=len(words.vocabulary))
                at = np.flatnonzero(toxic[words.codes]) if len(words.codes) else np.zeros(0, dtype=np.int64)
                pairs = np.unique(words.texts()[at] * len(toxic) + words.codes[at])
                clean = np.zeros(len(texts))
                np.add.at(clean, pairs // max(1, len(toxic)), np.log1p(-toxic[pairs % max(1, len(toxic))]))
                for row, word in sorted(decoder.spaced_words(words)):
                    clean[row] += np.log1p(-chance(word))
                scores.append(np.where(clean < 0, np.maximum(1 - np.exp(clean), otherwise), otherwise))
            yield pa.array(np.concatenate(scores))

    return arrow_udf(score, "double")(text)


def labelled_sample(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Up to ``SAMPLE`` labelled texts, and how many clean texts each clean one stands for.

    The rows with the smallest id hashes are taken of each label, so the sample is the same each time.
    """
    counts = {row["toxic"]: row["count"] for row in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    parts = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in SAMPLE.items()]
    sample = parts[0].unionByName(parts[1]).select("doc_id", "toxic")
    taken = {label: min(most, counts.get(label, 0)) for label, most in SAMPLE.items()}
    weight = (counts.get(0, 0) / max(1, taken[0])) / max(1.0, counts.get(1, 0) / max(1, taken[1]))
    return documents.join(F.broadcast(sample), "doc_id"), weight  # a broadcast of 9,000 short rows at most


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) by what ``labels`` (``doc_id``, ``toxic``) teach.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``, one row for each document.
    Null and empty texts get the score of texts without learned words. Labels of held-out documents and
    null labels are not used; without labels every text gets the same low score.
    """
    model = letter_model(count_letters(documents))
    sample, weight = labelled_sample(documents.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id"))))
    rows = sample.select("toxic", restored_words(F.col("text"), model).alias("words")).toLocalIterator()
    learned, otherwise = learn_words([(row["toxic"], list(map(sys.intern, row["words"]))) for row in rows], weight)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model, learned, otherwise).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score."""
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))

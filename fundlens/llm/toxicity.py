"""Toxicity from a learned lexicon, found in spite of misspellings.

The lexicon holds words, and stems with any ending, that occur in toxic
documents far more than elsewhere. Stems have to be spelled right; words with a
known stem stay in the lexicon, so that they are found misspelled as well. All Levenshtein automata of its long words
run at once: a state is the set of places in the lexicon's trie that the
letters so far can have reached, each with its number of edits. States and
moves are worked out when a word first needs them, so a word without any near
term stops after a few letters. Words that clean documents use are no
misspellings, however close they are.

What a hit means depends on the words around it. Hits inside quotation marks
are counted apart, and so are hits close to another one. A logistic model
learns how much each count says.

Defined results: an empty or null text has no hits and gets the score of such
documents. Without labelled documents every score is 0. Repeated ids are
scored row by row. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundlens.llm.shared import bounded_sample, id_checksum, stored
from fundlens.llm.words import text_slices
from fundlens.sources.tables import read_table

TRAINING_DOCUMENTS = 10_000
# A term has to be toxic in more than half of its documents, by so many
# standard errors.
CERTAINTY = 2.5
STEM_LETTERS = range(4, 7)
EDITED_LETTERS = 5  # shorter words have to be spelled right
CONTEXT_WORDS = 6
HELD_WORDS = 1_000_000
FOUND_STEM, START = 1, 2

LETTERS = re.compile(r"[^\W\d_]+")
QUOTES = "\"“”„‟«»"
UNITS = re.compile(rf"[^\W\d_]+|[{QUOTES}]")


class Lexicon:
    """Words and stems, matched by lazily built Levenshtein automata."""

    def __init__(self, words: Iterable[str], stems: Iterable[str] = (), clean: Iterable[str] = ()):
        self.clean = frozenset(clean)
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: set[int] = set()
        for word in words:
            self.ends[self._add(word)] = word
        for stem in stems:
            self.stems.add(self._add(stem))
        # States are numbered; from 0 no term can be reached, and 1 has found a stem.
        self.places: list[frozenset] = [frozenset(), frozenset(), self._closed({(0, 0)})]
        self.numbers = {self.places[0]: 0, self.places[2]: START}
        self.moves: list[dict[str, int]] = [{}, {}, {}]
        # Words met so far, and those that contain a term.
        self.known: set[str] = set()
        self.hits: set[str] = set()

    def _add(self, word: str) -> int:
        node = 0
        for letter in word:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """With the places one missing letter further on."""
        return frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()})

    def _move(self, state: int, letter: str) -> int:
        before = self.places[state]
        places = {(self.children[node][letter], edits) for node, edits in before if letter in self.children[node]}
        for node, edits in before:
            if not edits:  # a letter too many, or a wrong one
                places.update({(node, 1)}, {(child, 1) for child in self.children[node].values()})
        reached = self._closed(places)
        if any(not edits and node in self.stems for node, edits in reached):
            number = FOUND_STEM
        elif reached in self.numbers:
            number = self.numbers[reached]
        else:
            number = self.numbers[reached] = len(self.places)
            self.places.append(reached)
            self.moves.append({})
        self.moves[state][letter] = number
        return number

    def match(self, word: str) -> int:
        """0: no term; 1: a term or a stem with an ending; 2: one edit from a term."""
        state, moves = START, self.moves
        for letter in word:
            following = moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state <= FOUND_STEM:
                return state
        edits = [e for node, e in self.places[state] if node in self.ends and (not e or len(self.ends[node]) >= EDITED_LETTERS)]
        return 0 if not edits or (min(edits) and word in self.clean) else 1 + min(edits)

    def remember(self, words: set[str]) -> None:
        """Find out which of the words, with marks around them, contain a term."""
        if len(self.known) > HELD_WORDS:
            self.known, self.hits = set(), set()
        new, match = words - self.known, self.match
        self.hits.update(word for word in new if any(map(match, LETTERS.findall(word))))
        self.known |= new


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray  # for each count of hit_counts(), then for no hits


def hit_counts(lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
    """For each text: hits spelled right, misspelled ones, those close to
    another hit, and those in quotation marks, which count nowhere else."""
    lowered = [(text or "").lower() for text in texts]
    words = [set(text.split()) for text in lowered]
    lexicon.remember(set().union(*words))
    counts = np.zeros((len(texts), 4))
    for k, (text, own) in enumerate(zip(lowered, words)):
        if not own.isdisjoint(lexicon.hits):
            counts[k] = _in_context(lexicon, UNITS.findall(text))
    return counts


def _in_context(lexicon: Lexicon, units: list[str]) -> list[int]:
    found = [(k, kind) for k, unit in enumerate(units) if (kind := lexicon.match(unit))]
    right = misspelled = close = quoted = 0
    for n, (k, kind) in enumerate(found):
        before, after = units[max(0, k - CONTEXT_WORDS) : k], units[k + 1 : k + 1 + CONTEXT_WORDS]
        if any(u in QUOTES for u in before) and any(u in QUOTES for u in after):
            quoted += 1
            continue
        right, misspelled = right + (kind == 1), misspelled + (kind == 2)
        close += any(0 < abs(other - k) <= CONTEXT_WORDS for other, _ in found[max(0, n - 1) : n + 2])
    return [right, misspelled, close, quoted]


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack((np.minimum(np.log2(1 + counts), 3), np.ones(len(counts))))


def _scores(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(counts) @ weights, -30, 30)))


def _fitted(counts: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    x, weights = _features(counts), np.zeros(counts.shape[1] + 1)
    ridge = np.diag([0.1] * counts.shape[1] + [0.001])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents words and stems occur: term, whether it is a
    stem, documents, and toxic ones among them."""
    for batch in batches:
        every, toxic = Counter(), Counter()
        for start, texts in text_slices(batch.column("text")):
            labels = batch.column("toxic").slice(start, len(texts)).to_pylist()
            for text, label in zip(texts.to_pylist(), labels):
                words = set(LETTERS.findall((text or "").lower()))
                terms = {(word, False) for word in words} | {(word[:n], True) for word in words for n in STEM_LETTERS if len(word) > n}
                every.update(terms)
                if label:
                    toxic.update(terms)
        terms = list(every)
        for k in range(0, len(terms), 50_000):
            part = terms[k : k + 50_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([t for t, _ in part], pa.string()),
                    pa.array([s for _, s in part], pa.bool_()),
                    pa.array([every[t] for t in part], pa.int64()),
                    pa.array([toxic[t] for t in part], pa.int64()),
                ],
                names=["term", "stem", "documents", "toxic"],
            )


def choose_terms(rows: list[tuple[str, bool, int]]) -> tuple[list[str], list[str]]:
    """Words and stems for a lexicon from (term, stem, toxic documents). A stem
    is taken if it occurs in far more documents than any one word with it; the
    shortest stem stands for longer ones. Words stay beside their stem, which
    only finds them spelled right."""
    words = {term: n for term, stem, n in rows if not stem}
    stems: list[str] = []
    for term, _, n in sorted((r for r in rows if r[1]), key=lambda r: (len(r[0]), r[0])):
        if not term.startswith(tuple(stems)) and n > 1.5 * max((m for w, m in words.items() if w.startswith(term)), default=0):
            stems.append(term)
    return sorted(words), stems


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from so many labelled documents (label 0 or 1) at most. Their number
    also bounds the lexicon, which gets every term that is toxic for certain."""
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    chosen = bounded_sample(chosen, "id", sample)
    training = stored(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("text", "toxic"))
    counted = training.mapInArrow(_count_terms, "term string, stem boolean, documents long, toxic long")
    counted = stored(counted.groupBy("term", "stem").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")).where("documents > 1"))
    # The lower end of Wilson's interval for the toxic share.
    n, z = F.col("documents"), CERTAINTY
    share = F.col("toxic") / n
    lower = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    found = counted.where(lower > 0.5).select("term", "stem", "toxic").collect()
    words, stems = choose_terms([tuple(row) for row in found])
    lexicon = Lexicon(words, stems)
    near = {word[:k] + word[k + 1 :] for word in words if len(word) >= EDITED_LETTERS for k in range(len(word))}
    lengths = [len(word) for word in words] or [0]
    clean = counted.where(~F.col("stem") & (F.col("toxic") * 2 <= n) & F.length("term").between(min(lengths) - 1, max(lengths) + 1))
    match = F.broadcast(documents.sparkSession.createDataFrame([(x,) for x in sorted(near)] or [("",)], "part string"))
    # One edit apart means that both give the same rest without one letter, or that one is such a rest.
    rests = F.explode(F.concat(F.array("term"), F.transform(F.sequence(F.lit(1), F.length("term")), lambda k: F.concat(F.col("term").substr(F.lit(1), k - 1), F.col("term").substr(k + 1, F.length("term"))))))
    close = clean.select("term", rests.alias("part")).join(match, "part").select("term").distinct().collect()
    lexicon = Lexicon(words, stems, (row.term for row in close))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                counts = hit_counts(lexicon, texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in counts.T), batch.column("toxic").slice(start, len(texts)).cast(pa.float64())],
                    names=["right", "misspelled", "close", "quoted", "toxic"],
                )

    rows = training.mapInArrow(count, "right double, misspelled double, close double, quoted double, toxic double").toArrow()
    table = np.column_stack([rows[name].to_numpy() for name in rows.column_names]) if len(rows) else np.zeros((0, 5))
    return ToxicityModel(lexicon, _fitted(table[:, :4], table[:, 4]) if len(table) else np.array([0, 0, 0, 0, -30.0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the counts of its hits, and score (0 to 1)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["right", "misspelled", "close", "quoted", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                counts = hit_counts(shared.value.lexicon, texts.to_pylist())
                scores = _scores(counts, shared.value.weights)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), *(pa.array(c) for c in counts.T), pa.array(scores)], names=["id", *names]
                )

    return rows.mapInArrow(score, StructType([rows.schema["id"], *(StructField(name, DoubleType()) for name in names)]))


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_toxicity(documents, labels.where(id_checksum(F.col("doc_id")) % 5 != 0))
    return score_toxicity(documents, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(id_checksum(F.col("id")) % 5 == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

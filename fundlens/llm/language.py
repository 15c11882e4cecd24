"""Language of a text by n-gram filters that share their bits.

Training counts each language's letter trigrams. A trigram belongs to every
language in which it is about as frequent as where it is most frequent. All
languages share one Bloom filter whose cells are bit masks, one bit per
language in as many 64-bit words as they need, so a few look-ups and an AND
return every language that has the trigram. The filter grows with the trigrams. A text's hits are counted per language. A filter with more bits set
also answers yes more often by chance; the counts are corrected for that, and
the largest decides.

Defined results: a text without letters, or null, is "und" with score 0. Equal
counts go to the first language in alphabetical order. Without any labelled
text every language is "und". An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fundlens.llm.shared import bounded_sample, id_checksum
from fundlens.llm.words import mixed, text_slices
from fundlens.sources.tables import read_table

UNDETERMINED = "und"
TRAINING_DOCUMENTS = 20_000
LEAST_FILTER_BITS, LOOKUPS = 20, 2
CELLS_PER_TRIGRAM = 4
LEAST_COUNT = 3
BELONGS_SHARE = 0.3
MASK_BITS = np.uint64(64)

_SPACE = np.uint32(32)
_LETTERS = np.zeros(0x110000, bool)


def _letters() -> np.ndarray:
    """Which code points are letters; worked out once per process."""
    if not _LETTERS.any():
        _LETTERS[:] = [chr(c).isalpha() for c in range(0x110000)]
    return _LETTERS


class Trigrams(NamedTuple):
    """keys: the hashed letter trigrams of some texts; text: where each
    belongs; letters: the number of letters of each text."""

    keys: np.ndarray
    text: np.ndarray
    letters: np.ndarray


def trigrams(texts: list[str | None]) -> Trigrams:
    """Runs of three characters of lower-cased texts. All but letters count as
    a blank; runs with a blank in the middle are left out."""
    joined = [f" {text.lower()} " if text else "  " for text in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, _SPACE).astype(np.uint64)
    ends = np.cumsum([len(text) for text in joined])
    text = np.repeat(np.arange(len(joined)), np.diff(ends, prepend=0))
    keys = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    middle = letter[1:-1]
    return Trigrams(mixed(keys[middle]), text[1:-1][middle], np.bincount(text[letter], minlength=len(joined)))


class LanguageFilter:
    """The bit-sliced filter of all languages."""

    def __init__(self, languages: list[str], keys: np.ndarray, masks: np.ndarray):
        """masks: for each trigram, the words of bits of the languages that have it."""
        self.languages = languages
        self.bits = max(LEAST_FILTER_BITS, (CELLS_PER_TRIGRAM * len(keys)).bit_length())
        self.cells = np.zeros((1 << self.bits, masks.shape[1]), np.uint64)
        for cells in self._places(keys):
            np.bitwise_or.at(self.cells, cells, masks)
        self.by_chance = np.array([self._bit(self.cells, k).mean() for k in range(len(languages))]) ** LOOKUPS

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        word, bit = divmod(np.uint64(language), MASK_BITS)
        return masks[:, word] >> bit & np.uint64(1)

    def _places(self, keys: np.ndarray) -> list[np.ndarray]:
        last = np.uint64((1 << self.bits) - 1)
        return [keys >> np.uint64(self.bits * k) & last for k in range(LOOKUPS)]

    def languages_of(self, keys: np.ndarray) -> np.ndarray:
        """The bit masks of the languages that have each trigram."""
        first, *rest = self._places(keys)
        masks = self.cells[first]
        for cells in rest:
            masks = masks & self.cells[cells]
        return masks

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        found = trigrams(texts)
        masks, total = self.languages_of(found.keys), np.bincount(found.text, minlength=len(texts))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counts = np.empty((len(self.languages), len(texts)))
        for k, chance in enumerate(self.by_chance):
            hits = np.bincount(found.text, self._bit(masks, k), len(texts))
            counts[k] = np.maximum(0, (hits - total * chance) / (1 - chance)) if chance < 1 else 0
        best, every = counts.argmax(axis=0), counts.sum(axis=0)
        scores = np.divide(counts.max(axis=0), every, out=np.full(len(texts), 1 / len(self.languages)), where=every > 0)
        blank = found.letters == 0
        names = [UNDETERMINED if b else self.languages[k] for k, b in zip(best, blank)]
        return names, np.where(blank, 0.0, scores)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            found = trigrams(texts.to_pylist())
            languages = pc.dictionary_encode(batch.column("language").slice(start, len(texts)))
            codes = languages.indices.to_numpy()[found.text]
            for code, language in enumerate(languages.dictionary):
                keys, counts = np.unique(found.keys[codes == code], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language.as_py()] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
                    names=["language", "trigram", "count"],
                )


def learn_filter(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    documents: int = TRAINING_DOCUMENTS,
) -> LanguageFilter:
    """Learn from the texts whose language is given, from so many documents at
    most. Their number also bounds the filter, which gets all of their trigrams."""
    known = labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    sample = bounded_sample(known.select(F.col(id_col).alias("id")).distinct(), "id", documents)
    rows = known.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    counted = rows.join(sample, "id").select("language", "text").mapInArrow(_count_trigrams, "language string, trigram long, count long")
    counted = counted.groupBy("language", "trigram").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT)
    table = counted.toArrow()
    languages = sorted(pc.unique(table["language"]).to_pylist())
    code = np.searchsorted(np.array(languages, object), table["language"].to_numpy()).astype(np.int64) if languages else np.zeros(0, np.int64)
    count = table["count"].to_numpy().astype(float)
    share = count / np.maximum(1, np.bincount(code, count, len(languages)))[code]
    keys, place = np.unique(table["trigram"].to_numpy().view(np.uint64), return_inverse=True)
    top = np.zeros(len(keys))
    np.maximum.at(top, place, share)
    own = share >= BELONGS_SHARE * top[place]
    word, bit = divmod(code[own].astype(np.uint64), MASK_BITS)
    masks = np.zeros((len(keys), 1 + len(languages) // int(MASK_BITS)), np.uint64)
    np.bitwise_or.at(masks, (place[own], word), np.uint64(1) << bit)
    return LanguageFilter(languages, keys, masks)


def predict_language(documents: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, language and score (the winner's share of
    all corrected counts)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                names, scores = shared.value.predict(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["id", "language", "score"],
                )

    return rows.mapInArrow(predict, StructType([rows.schema["id"], StructField("language", StringType()), StructField("score", DoubleType())]))


def predict_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_checksum(F.col("doc_id")) % 4 == 2, F.lit(False))
    model = learn_filter(documents.where(~held_out))
    return predict_language(documents, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(id_checksum(F.col("id")) % 4 == 2, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )

"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of signs. Three letters in a row are
bound into one vector: each letter's vector is rotated by its place, and the
three are multiplied. A text is the sum of its trigram vectors, a language the
sum of its training texts, and a text takes the language whose profile has the
largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeledger.llm.tables import read_corpus
from tradeledger.llm.words import texts_of
from tradeledger.llm.workers import lean, prepare_workers

DIMENSIONS = 1024
UNDETERMINED = "und"
# Training reads about this many texts of each language at most, chosen by hash of the id.
TRAINING_TEXTS = 5000

_SLICE_TEXTS = 256
_SLICE_CHARS = 1 << 20
_SPACE = 32


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


class TextVectors:
    """Sums of trigram vectors, for many texts at once."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self._is_letter = _letter_table()
        self._vectors: dict[int, np.ndarray] = {}

    def _letters(self, codes: np.ndarray) -> np.ndarray:
        for c in codes.tolist():
            if c not in self._vectors:
                signs = np.random.default_rng([7, c]).integers(0, 2, self.dimensions)
                self._vectors[c] = (2 * signs - 1).astype(np.float32)
        return np.stack([self._vectors[c] for c in codes.tolist()])

    def slices(self, texts: list[str]) -> Iterator[tuple[slice, np.ndarray]]:
        """Vectors of consecutive texts; a text without letters has a zero vector."""
        start = 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and stop - start < _SLICE_TEXTS and (stop == start or chars < _SLICE_CHARS):
                chars += len(texts[stop])
                stop += 1
            yield slice(start, stop), self._vectors_of(texts[start:stop])
            start = stop

    def _vectors_of(self, texts: list[str]) -> np.ndarray:
        m = len(texts)
        lowered = [f" {t.lower()} " for t in texts]
        code = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32)
        text = np.repeat(np.arange(m), [len(t) for t in lowered])
        letter = self._is_letter[code]
        # Whatever stands between two words counts as one space; each text ends in one.
        beside = letter.copy()
        beside[:-1] |= letter[1:]
        beside[np.cumsum([len(t) for t in lowered]) - 1] = True
        code, text = np.where(letter, code, _SPACE)[beside], text[beside]

        seen = np.zeros(0x110000, dtype=np.int64)
        seen[code] = 1
        alphabet = np.flatnonzero(seen)
        seen[alphabet] = np.arange(len(alphabet))
        place, a = seen[code], len(alphabet)
        same = text[2:] == text[:-2]
        gram, owner = ((place[:-2] * a + place[1:-1]) * a + place[2:])[same], text[2:][same]
        if a**3 <= 1 << 22:
            used = np.zeros(a**3, dtype=np.int64)
            used[gram] = 1
            grams = np.flatnonzero(used)
            used[grams] = np.arange(len(grams))
            gram = used[gram]
        else:
            grams, gram = np.unique(gram, return_inverse=True)

        letters = self._letters(alphabet)
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        total = np.zeros((m, self.dimensions), dtype=np.float32)
        # Few columns at a time, so that any mix of scripts fits in memory.
        for at in range(0, len(grams), 8192):
            part = grams[at : at + 8192]
            here = (gram >= at) & (gram < at + len(part))
            counts = np.bincount(owner[here] * len(part) + gram[here] - at, minlength=m * len(part))
            bound = first[part // (a * a)] * second[part // a % a] * letters[part % a]
            total += counts.reshape(m, -1).astype(np.float32) @ bound
        return total


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    vectors: np.ndarray

    def compare(self, texts: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of each text vector."""
        length = np.linalg.norm(texts, axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosine = texts @ self.vectors.T / np.maximum(length, 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        score = np.where(length > 0, np.clip(cosine[np.arange(len(texts)), best], 0, 1), 0)
        return [self.languages[b] if n > 0 else UNDETERMINED for b, n in zip(best, length)], score


def learn_profiles(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = TRAINING_TEXTS,
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Profiles of every language in ``labelled``; rows without a language are left out.

    A language with more than ``texts_per_language`` texts is learnt from about
    that many of them, chosen by a hash of the id. Only the profiles, one vector
    for each language, reach the driver.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.select(
        F.xxhash64(id_column).alias("h"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).filter("lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = [(lang, texts_per_language / n) for lang, n in counts.items() if n > texts_per_language]
    if shares:
        share = F.create_map(*[F.lit(x) for pair in shares for x in pair])
        rows = rows.filter(F.pmod("h", F.lit(1 << 20)) < F.coalesce(share[F.col("lang")], F.lit(1.0)) * (1 << 20))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = TextVectors(dimensions), {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), dtype=object)
            for part, vectors in model.slices(texts_of(batch.column(0))):
                for lang in set(languages[part]):
                    own = vectors[languages[part] == lang].sum(axis=0, dtype=np.float64)
                    total[lang] = total.get(lang, 0) + own
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total)), pa.array([v.tolist() for v in total.values()])], names=["lang", "vector"]
            )

    summed = (
        rows.select("text", "lang")
        .mapInArrow(lean(sums), "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
        .orderBy("lang")
        .collect()
    )
    vectors = np.array([[v["value"] for v in r["vector"]] for r in summed], dtype=np.float64).reshape(-1, dimensions)
    length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles([r["lang"] for r in summed], (vectors / length).astype(np.float32))


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    columns: list[str] | None = None,
) -> DataFrame:
    """``documents`` with the columns ``lang_pred``, ``score`` (0 to 1) and ``has_letter``.

    ``columns`` names the input columns to keep, by default all; input columns
    named like the new ones are replaced. A text that is null or has no letter
    has the language ``und`` and score 0; so has every text if ``profiles`` holds
    no language, and ``has_letter`` tells the two apart. Only the text is looked
    at, all of it.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    new = StructType().add("lang_pred", "string").add("score", "double").add("has_letter", "boolean")
    names = [c for c in (columns or documents.columns) if c not in new.names]
    kept = [F.col("`" + c.replace("`", "``") + "`") for c in names]
    model = spark.sparkContext.broadcast(profiles)
    dimensions = profiles.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TextVectors(dimensions)
        for batch in batches:
            languages, scores, lettered = [], [], []
            for _, part in vectors.slices(texts_of(batch.column(0))):
                found, score = model.value.compare(part)
                languages += found
                scores.append(score)
                lettered += part.any(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[1:],
                    pa.array(languages, pa.string()),
                    pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64()),
                    pa.array(lettered, pa.bool_()),
                ],
                names=[*names, *new.names],
            )

    schema = StructType(documents.select(kept).schema.fields + new.fields)
    return documents.select(F.col(text_column).alias("_text"), *kept).mapInArrow(lean(run), schema)


def held_out(id_column: str = "doc_id"):
    """A fifth of all ids, never used for training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of four fifths of them."""
    documents = read_corpus(spark, root, "documents")
    profiles = learn_profiles(documents.filter(~held_out()))
    return identify_languages(documents, profiles, columns=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )

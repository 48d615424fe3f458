"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds those of its
letters, each permuted by its place, and a text's vector bundles those of all its n-grams.
The prototype of a language bundles the texts known to be in it.  A text gets the
language whose prototype has the largest cosine with its vector.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.batches import of_texts

#: Components of a vector, and letters in an n-gram.
DIMENSIONS, LETTERS = 512, 3
#: Letter vectors; the first stands for all that is no letter, a to z have their own, and others share the rest by code point.
SLOTS = 64
#: The language of a text without letters.
UNKNOWN = "und"


def _slots() -> np.ndarray:
    """The slot of every character."""
    found = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(len(found)):
        low = chr(point).lower()
        if low.isalpha():
            found[point] = ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low[0]) % (SLOTS - 27)
    return found


_SLOTS = _slots()


class Grams:
    """Vectors of letter n-grams, made when first needed; their number is bounded by SLOTS ** LETTERS."""

    def __init__(self):
        self._letters = np.random.default_rng(10).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
        self._rows = np.full(SLOTS ** LETTERS, -1, np.int32)
        self._vectors, self._used = np.zeros((1024, DIMENSIONS), np.int8), 0

    @staticmethod
    def of(text: str) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of ``text`` that hold a letter, and how often each occurs."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        slots = _SLOTS[points].astype(np.int64)
        slots = slots[np.append(True, (slots[1:] > 0) | (slots[:-1] > 0))] if len(slots) else slots  # one gap between words
        slots = np.concatenate([[0], slots, [0]])
        codes = sum(slots[i:len(slots) - LETTERS + 1 + i] * SLOTS ** (LETTERS - 1 - i) for i in range(LETTERS))
        grams, counts = np.unique(codes, return_counts=True)
        return grams[grams > 0], counts[grams > 0]

    def vectors(self, grams: np.ndarray) -> np.ndarray:
        new = grams[self._rows[grams] < 0]
        if len(new):
            if self._used + len(new) > len(self._vectors):
                self._vectors = np.concatenate([self._vectors, np.zeros((len(self._vectors) + len(new), DIMENSIONS), np.int8)])
            bound = np.ones((len(new), DIMENSIONS), np.int8)
            for place in range(LETTERS):
                letter = new // SLOTS ** (LETTERS - 1 - place) % SLOTS
                bound *= np.roll(self._letters, place, axis=1)[letter]
            self._rows[new] = np.arange(self._used, self._used + len(new))
            self._vectors[self._used:self._used + len(new)] = bound
            self._used += len(new)
        return self._vectors[self._rows[grams]]

    def bundle(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the n-grams' vectors, each as often as it occurs."""
        total = np.zeros(DIMENSIONS)
        for at in range(0, len(grams), 4096):
            total += counts[at:at + 4096].astype(np.float32) @ self.vectors(grams[at:at + 4096]).astype(np.float32)
        return total


class Prototypes(NamedTuple):
    """Languages in order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> Prototypes:
    """A prototype for every non-null value of ``lang``, from all texts that have one.

    N-grams are counted in the tasks and summed by language; the driver gets one vector
    for each language.
    """
    def count(batches):
        for batch in batches:
            by_language: dict[str, np.ndarray] = {}
            for name, x in zip(batch["lang"].to_pylist(), batch["text"]):
                grams, counts = Grams.of(x.as_py())
                by_language.setdefault(name, np.zeros(SLOTS ** LETTERS, np.int64))[grams] += counts
            for name, counts in by_language.items():
                grams = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([name] * len(grams), pa.string()), grams, counts[grams]], names=["lang", "gram", "n"])

    def bundle(counted: pa.Table) -> pa.Table:
        vector = Grams().bundle(counted["gram"].to_numpy(), counted["n"].to_numpy())
        return pa.table({"lang": counted["lang"][:1], "vector": pa.array([vector], pa.list_(pa.float64()))})

    known = of_texts(docs).select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    found = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")) \
        .groupBy("lang").applyInArrow(bundle, "lang string, vector array<double>").collect()
    found = sorted((r.lang, np.array(r.vector)) for r in found if np.any(r.vector))
    vectors = np.array([v / np.linalg.norm(v) for _, v in found]).reshape(-1, DIMENSIONS)
    return Prototypes([name for name, _ in found], vectors)


def with_language(docs: DataFrame, learnt: Prototypes, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of every whole text, and ``score``, its cosine.

    A negative cosine scores 0.  A null text, or one without a letter, is UNKNOWN with a
    score of 0, as is every text where nothing was learnt.  Ties go to the first language
    by name.  Columns of the two names are replaced; others play no part.
    """
    def predict(texts: pa.Array) -> pa.Array:
        grams, found = _grams(), []
        for x in texts:
            held, counts = Grams.of(x.as_py() or "")
            vector = grams.bundle(held, counts)
            size = np.linalg.norm(vector)
            if len(held) and size and learnt.languages:
                cosines = learnt.vectors @ vector / size
                best = int(cosines.argmax())
                found.append({"lang": learnt.languages[best], "score": min(1.0, max(0.0, float(cosines[best])))})
            else:
                found.append({"lang": UNKNOWN, "score": 0.0})
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    # Marked so that a filter on the prediction does not make Spark predict twice.
    once = F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()
    found = of_texts(docs).withColumn("_found", once(text))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")


_made: list[Grams] = []


def _grams() -> Grams:
    """The n-gram vectors that this process has made so far."""
    if not _made:
        _made.append(Grams())
    return _made[0]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: every fifth by a checksum of its id, and those without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def language_report(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, learnt from the documents that are not held out."""
    learnt = learn_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), learnt) \
        .select("doc_id", "held_out", "lang_pred", "score")

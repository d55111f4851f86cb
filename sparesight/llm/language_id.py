"""Language identification with hyperdimensional profiles.

Every letter gets a random vector of +1 and -1. A trigram's vector binds its
letters by multiplication after rotating the first by two places and the
second by one. A text is the bundle (sum) of its trigram vectors, and a
language is the bundle of its training texts. The prediction is the language
whose prototype has the largest cosine with the text.

Bundles are sums, so a text's product with a prototype is the sum of its
trigrams' products with that prototype. Those products are computed once per
trigram and worker, which avoids adding up long vectors for every text.
Trigram vectors are nearly orthogonal, so the length of a text's bundle is
taken from its trigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNKNOWN = "und"
LETTER_BITS = 21


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


@lru_cache(maxsize=4096)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(letter)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams of a text as packed integers, and their counts.

    Letters are lower-cased; any run of other characters is one blank, and
    the text begins and ends with a blank. No letters: no trigrams.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _lower_letters()[points], [0]]).astype(np.uint64)
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    if len(letters) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    bits = np.uint64(LETTER_BITS)
    return np.unique((letters[:-2] << bits | letters[1:-1]) << bits | letters[2:], return_counts=True)


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 per trigram."""
    mask = (1 << LETTER_BITS) - 1
    out = np.empty((len(trigrams), DIMENSIONS), np.int8)
    for i, t in enumerate(trigrams.tolist()):
        a, b, c = t >> 2 * LETTER_BITS, t >> LETTER_BITS & mask, t & mask
        out[i] = np.roll(_letter_vector(a), 2) * np.roll(_letter_vector(b), 1) * _letter_vector(c)
    return out


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A unit prototype vector per language, from all of its texts.

    Rows with a null text or language teach nothing. Trigrams are counted and
    their vectors added up in Spark; what reaches the driver is one vector per language.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                found = [trigram_counts(t) for t in texts]
                keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([n for _, n in found]), len(keys))
                yield pd.DataFrame({"lang": lang, "trigram": keys.astype(np.int64), "n": sums.astype(np.int64)})

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                for start in range(0, len(rows), 512):
                    part = rows.iloc[start:start + 512]
                    vectors = trigram_vectors(part["trigram"].to_numpy()).astype(np.float64)
                    totals[lang] = totals.get(lang, 0) + part["n"].to_numpy(np.float64) @ vectors
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": [lang], "vector": [total]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "vector": [np.sum(rows["vector"].to_list(), axis=0)]})

    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = (texts.where("text IS NOT NULL AND lang IS NOT NULL").mapInPandas(count, "lang string, trigram long, n long")
            .groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
            .mapInPandas(bundle, "lang string, vector array<double>")
            .groupBy("lang").applyInPandas(add, "lang string, vector array<double>").collect())
    found = {r.lang: np.array(r.vector) for r in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


class Classifier:
    """Compares texts with prototypes; keeps the products of the trigrams it has met."""

    KEPT_TRIGRAMS = 1 << 19

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.languages = [*prototypes]
        self.matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS).T
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.products = np.empty((0, len(self.languages)), np.float32)

    def _learn(self, trigrams: np.ndarray) -> None:
        if len(self.known) > self.KEPT_TRIGRAMS:
            self._forget()
        new = np.setdiff1d(trigrams, self.known)
        parts = [trigram_vectors(new[i:i + 512]).astype(np.float32) @ self.matrix for i in range(0, len(new), 512)]
        keys = np.concatenate([self.known, new])
        order = np.argsort(keys)
        self.known, self.products = keys[order], np.concatenate([self.products, *parts])[order]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        counted = [trigram_counts(t) for t in texts]
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        self._learn(np.unique(np.concatenate([k for k, _ in counted])) if counted else self.known[:0])
        out = []
        for keys, n in counted:
            if len(keys):
                cosines = n @ self.products[np.searchsorted(self.known, keys)] / np.sqrt(DIMENSIONS * float(n @ n))
                best = int(np.argmax(cosines))
                out.append((self.languages[best], float(np.clip(cosines[best], 0, 1))))
            else:
                out.append((UNKNOWN, 0.0))
        return out


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct ``lang, score`` per text: the language with the largest cosine, and that cosine (0 to 1).

    ``und`` and 0 for a null text, a text without letters, or without any
    prototype. Equal cosines go to the language that sorts first. The whole
    text counts, whatever its length.
    """
    @F.pandas_udf("lang string, score double")
    def predicted(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Classifier(prototypes)
        for texts in frames:
            for start in range(0, len(texts), 500):
                yield pd.DataFrame(model.predict(texts.iloc[start:start + 500].tolist()), columns=["lang", "score"])
    return predicted.asNondeterministic()(text)  # else a filter on the result makes the planner predict twice


def least_score(docs: DataFrame, prototypes, text_col: str = "text", lang_col: str = "lang", least_chars: int = 200) -> float:
    """The score that a text of at least ``least_chars`` characters should reach to be in a learned language.

    It is three quarters of the score that all but one in a hundred of the
    labelled texts of that length reach; 0 without such texts. Texts in other
    languages share some letter sequences with the learned ones and score far below.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) >= least_chars))
    scores = known.select(identify(F.col(text_col), prototypes)["score"].alias("score"))
    return 0.75 * (scores.agg(F.percentile_approx("score", 0.01, 10000)).first()[0] or 0.0)

"""Quality rules: repetition limits, and divergence from what texts of a language look like.

Two histograms are taken of each document: its characters by class, and its
words by the common words of the corpus (all others together). References are
the same histograms summed over all documents of a language. A document fails
when its Jensen-Shannon distance to every reference is above a limit. Short
documents are not judged by a histogram that needs more characters or words.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparesight.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
CLASSES = ("lower-case or caseless letter", "upper-case letter", "digit", "blank", "punctuation", "other")
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The index in ``CLASSES`` of every code point."""
    def of(c: str) -> int:
        kind = unicodedata.category(c)
        return (3 if c.isspace() else 1 if kind in ("Lu", "Lt") else 0 if kind[0] in "LM" else 2 if kind[0] == "N"
                else 4 if kind[0] == "P" and c not in SYMBOLS else 5)
    return np.array([of(chr(i)) for i in range(0x110000)], np.uint8)


def repeated_words(words: list, size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + size - max(i, upto)
            upto = i + size
    return covered


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and repeated words."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def histograms(text: str | None, common: list[bytes]) -> np.ndarray:
    """Characters by class, then the common words, then all other words."""
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = Counter(text.lower().encode("utf-8", "surrogatepass").split())
    found = [counts[w] for w in common]
    return np.array([*np.bincount(_character_classes()[points], minlength=len(CLASSES)), *found,
                     counts.total() - sum(found)])


def common_words(texts: DataFrame, least_share: float) -> list[str]:
    """All words that make up ``least_share`` or more of the words of some language, in order.

    Counted exactly over all rows of ``texts(text, lang)`` in two passes. The
    first counts words in a fixed number of hash buckets. A common word's
    bucket is at least as common, and a language has at most ``1 / least_share``
    such buckets; the second pass counts only words that fall into them.
    """
    words = (texts.where("lang IS NOT NULL")
             .select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
             .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(1 << 16))))
    buckets = stored(words.groupBy("lang", "bucket").agg(F.count(F.lit(1)).alias("n")), "word-buckets")
    totals = buckets.groupBy("lang").agg((F.sum("n") * least_share).alias("least"))
    heavy = buckets.join(totals, "lang").where("n >= least").select("lang", "bucket", "least")
    counts = words.join(F.broadcast(heavy), ["lang", "bucket"]).groupBy("lang", "word", "least").count()
    return sorted({r.word for r in counts.where("count >= least").select("word").distinct().collect()})


def js_distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every histogram row to every reference row."""
    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = references / np.maximum(references.sum(axis=1, keepdims=True), 1)
    out = np.empty((len(p), len(q)))
    for j, ref in enumerate(q):
        middle = (p + ref) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            gap = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(ref > 0, ref * np.log2(ref / middle), 0)
        out[:, j] = np.sqrt(np.clip(gap.sum(axis=1) / 2, 0, 1))
    return out


@dataclass
class Standards:
    """The common words, and for every language the summed histograms of its documents."""

    common: list[bytes]
    references: np.ndarray

    def distances(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """For each text the distance to the nearest reference, by character classes and by words."""
        if not len(self.references) or not len(texts):
            return np.zeros(len(texts)), np.zeros(len(texts))
        rows, cut = np.stack([histograms(t, self.common) for t in texts]), len(CLASSES)
        return (js_distances(rows[:, :cut], self.references[:, :cut]).min(axis=1),
                js_distances(rows[:, cut:], self.references[:, cut:]).min(axis=1))


def learn_standards(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    word_share: float = 0.004) -> Standards:
    """References over all documents with a text and a language."""
    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    common = [w.encode() for w in common_words(texts, word_share)]

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in frame.itertuples(index=False):
                sums[lang] = sums.get(lang, 0) + histograms(text, common)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(total)), "n": total})

    rows = (texts.mapInPandas(add, "lang string, place int, n long")
            .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    return Standards(common, rows.pivot(index="lang", columns="place", values="n").sort_index().to_numpy(float))


def judged(text: Column, standards: Standards, least_chars: int = 100, least_words: int = 50,
           most_class_distance: float = 0.25, most_word_distance: float = 0.55) -> Column:
    """A struct with a text's measures, its distances and the verdict ``kept``.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or over
    ``MOST_REPEATED_PERCENT`` percent of the words lie in repeated five-word windows. Null and
    blank texts have no words and fail. A text is compared with the references
    of all languages, so a wrong or missing language does it no harm. Without
    references only the base rules decide.
    """
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "class_distance double, word_distance double, base_failed boolean, kept boolean")
    def judge(frame: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([measures(t) for t in frame],
                           columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")
        parts = [standards.distances(frame.iloc[i:i + 500]) for i in range(0, len(frame), 500)]
        out["class_distance"] = np.concatenate([p[0] for p in parts]) if parts else 0.0
        out["word_distance"] = np.concatenate([p[1] for p in parts]) if parts else 0.0
        out["base_failed"] = (out["n_words"] < LEAST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * out["n_words"])
        strange = ((out["word_chars"] >= least_chars) & (out["class_distance"] > most_class_distance)) \
            | ((out["n_words"] >= least_words) & (out["word_distance"] > most_word_distance))
        out["kept"] = ~out["base_failed"] & ~strange
        return out
    return judge(text)

"""Language identification by rank order of character n-grams.

A language's profile is its most frequent n-grams (one to three letters, with
word ends) in order of frequency. A document gets the language whose profile
its own most frequent n-grams disagree with least: the distance adds up how far
each n-gram is out of place, and n-grams that a profile lacks count as fully
out of place.

Defined cases: a NULL text, or one without a letter, is ``und`` with score 0, and
so is every text when nothing was learned; equal distances go to the language
that sorts first; equal frequencies rank by code point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.text_tasks import map_texts, slices

UNKNOWN = "und"
EDGE = 1  # stands for everything between words


def letter_table() -> np.ndarray:
    """For each code point whether it is a letter or a mark within a word."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three letters, 21 bits a letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(letters[codes], codes, EDGE).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != EDGE) | (codes[:-1] != EDGE)))]
    if len(codes) < 3:
        return np.empty(0, np.uint64)
    one, two = codes << np.uint64(42), codes << np.uint64(21)
    pairs = one[:-1] | two[1:]
    return np.concatenate((one[codes != EDGE], pairs, (pairs[:-1] | codes[2:])[codes[1:-1] != EDGE]))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent of ``grams``, most frequent first."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = 300) -> dict[str, list[int]]:
    """Ranked n-grams of each language over all of ``docs`` with a language.
    The result has ``size`` numbers a language, whatever the corpus."""

    def count(batches):
        letters = letter_table()
        for whole in batches:
            for batch in slices(whole, whole.column(1)):
                by: dict[str, list[str]] = {}
                for name, t in zip(*(c.to_pylist() for c in batch.columns)):
                    by.setdefault(name, []).append(t)
                for name, texts in by.items():
                    values, counts = np.unique(ngrams(" ".join(texts), letters), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(values), pa.string()),
                         pa.array(values.astype(np.int64)), pa.array(counts.astype(np.int64))],
                        ["lang", "gram", "n"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = (known.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place).filter(F.col("place") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify(docs: DataFrame, keys: list[str], profiles: dict[str, list[int]],
             text: str = "text", size: int = 300) -> DataFrame:
    """``keys`` of every document with ``lang_pred`` and ``score``: 1 for the
    profile's own order of n-grams, 0 for none in common."""

    def prepare():
        letters, names = letter_table(), sorted(profiles)
        known = np.unique(np.array([g for n in names for g in profiles[n]], np.uint64))
        places = np.full((len(names), len(known) + 1), -1, np.int64)
        for k, n in enumerate(names):
            places[k, np.searchsorted(known, np.array(profiles[n], np.uint64))] = np.arange(len(profiles[n]))

        def judge(t: str | None) -> tuple[str, float]:
            top = ranked(ngrams(t, letters), size) if t and names else ()
            if not len(top):
                return UNKNOWN, 0.0
            at = np.searchsorted(known, top)
            at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
            of = places[:, at]
            off = np.where(of < 0, size, np.minimum(np.abs(of - np.arange(len(top))), size)).sum(1)
            best = int(off.argmin())
            return names[best], 1 - float(off[best]) / (size * len(top))

        def run(texts):
            found = [judge(t) for t in texts]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return run

    return map_texts(docs, keys, text, "lang_pred string, score double", prepare)


def predict_languages(docs: DataFrame, keys: list[str], held_out: Column, text: str = "text",
                      lang: str = "lang", size: int = 300) -> DataFrame:
    """Learn from the documents that are not ``held_out``, then identify all."""
    marked = docs.withColumn("held_out", held_out)
    profiles = learn_profiles(marked.filter(~F.col("held_out")), text, lang, size)
    return identify(marked, [*keys, "held_out"], profiles, text, size)

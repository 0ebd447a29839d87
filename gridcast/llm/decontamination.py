"""Benchmark passages in a corpus.

All runs of ``window`` words of the benchmark's items go into one Aho-Corasick
automaton, which reads every document once. Texts are compared as words: ASCII
letters in lower case, digits and all signs beyond ASCII, with everything else
as a gap. Since that changes no byte positions, hits map back to the original.

Defined cases: a NULL text has no words and no hits; items without a word are
ignored; an item of fewer words than the window counts where it occurs whole;
repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text_tasks import map_texts
from gridcast.session import discard, materialize

GAPS = bytes(c if c >= 0x80 or chr(c).isdigit() or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
             for c in range(256))
SPANS = "array<struct<first:int,last:int,begin:int,end:int>>"
HITS = f"n_words long, spans {SPANS}, items array<string>"


def normalised(text: str | None) -> bytes:
    """UTF-8 of the same length as the text's, with gaps as spaces."""
    return (text or "").encode("utf-8", "replace").translate(GAPS)


def windows(text: str | None, size: int) -> Iterator[str]:
    words = normalised(text).decode("latin-1").split(" ")
    words = [w for w in words if w]
    for k in range(max(1, len(words) - size + 1) if words else 0):
        yield f" {' '.join(words[k:k + size])} "


def blocks(benchmark: DataFrame, item: str, text: str, size: int, max_chars: int) -> Iterator[dict[str, list[str]]]:
    """Item ids by window, in parts of about ``max_chars`` characters of windows."""
    part: dict[str, list[str]] = {}
    chars = 0
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        for w in windows(row[1], size):
            chars += 0 if w in part else len(w)
            part.setdefault(w, []).append(row[0])
        if chars > max_chars:
            yield part
            part, chars = {}, 0
    yield part


def scan(docs: DataFrame, keys: list[str], text: str, part: dict[str, list[str]]) -> DataFrame:
    """``keys`` with the words, hit spans (first and last word; begin and end in
    the original text) and items of every document."""

    def prepare():
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for w, items in part.items():
            automaton.add_word(w, (w.count(" ") - 1, items))
        if part:
            automaton.make_automaton()

        def find(t: str | None) -> tuple[int, list, list]:
            raw = normalised(t)
            words = raw.split()
            found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} ")) if part and words else []
            if not found:
                return len(words), [], []
            # Spaces before a position give the word there; a hit ends on a space.
            joined = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
            stops = np.searchsorted(np.flatnonzero(joined == 32), [e for e, _ in found]) - 1
            hit = np.zeros(len(words) + 2, bool)
            for last, (_, (n, _)) in zip(stops, found):
                hit[last - n + 2:last + 2] = True
            edges = np.flatnonzero(hit[1:] != hit[:-1])
            first, last = edges[::2], edges[1::2] - 1
            # Words begin and end at the same bytes in the original.
            filled = np.concatenate(([False], np.frombuffer(raw, np.uint8) != 32, [False]))
            bounds = np.flatnonzero(filled[1:] != filled[:-1])
            chars = np.concatenate(([0], np.cumsum((np.frombuffer(t.encode("utf-8", "replace"), np.uint8) & 0xC0) != 0x80)))
            spans = [dict(first=int(a), last=int(b), begin=int(chars[bounds[2 * a]]), end=int(chars[bounds[2 * b + 1]]))
                     for a, b in zip(first, last)]
            return len(words), spans, sorted({i for _, (_, items) in found for i in items if i is not None})

        def run(texts):
            n, spans, items = zip(*map(find, texts))
            span = pa.struct([(k, pa.int32()) for k in ("first", "last", "begin", "end")])
            return [pa.array(n, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]

        return run

    return map_texts(docs, keys, text, HITS, prepare)


def words_in(spans: Column) -> Column:
    """Words covered by spans, each once."""
    return F.aggregate(F.sort_array(spans), F.struct(F.lit(-1).alias("reached"), F.lit(0).cast("long").alias("n")),
                       lambda a, s: F.struct(F.greatest(a["reached"], s["last"]).alias("reached"), (a["n"] + F.greatest(
                           F.lit(0), s["last"] - F.greatest(a["reached"], s["first"] - 1))).alias("n")), lambda a: a["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, keys: list[str], text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = 13,
                       min_percent: int = 5, max_chars: int = 50_000_000) -> DataFrame:
    """``keys`` of every document with ``n_words``, ``n_hit`` (words in benchmark
    passages), ``n_items``, ``items``, ``contaminated`` (at least ``min_percent``
    of its words are hit) and ``spans``.

    A benchmark of more than ``max_chars`` characters of windows doesn't fit one
    automaton: documents are then scanned once for each part of it, and the hits
    add up."""
    parts = blocks(benchmark, item, item_text, window, max_chars)
    part, after = next(parts), next(parts, None)
    if after is None:
        found = scan(docs, keys, text, part)
    else:
        carried = [*keys, "_scanned", "_spans", "_items"]
        found, held = docs.select(*keys, F.col(text).alias("_scanned")), None
        while part is not None:
            before = found if held is not None else found.withColumns(
                {"spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")})
            before = before.withColumnsRenamed({"spans": "_spans", "items": "_items"})
            found = (scan(before.withColumn("_copy", F.col("_scanned")), carried, "_copy", part)
                     .withColumns({"spans": F.concat("_spans", "spans"),
                                   "items": F.array_distinct(F.concat("_items", "items"))}))
            found, done = materialize(found.drop("_spans", "_items")), held
            held = found
            if done is not None:
                discard(done)
            part, after = after, next(parts, None)
    return (found.withColumn("n_hit", words_in(F.col("spans")))
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
            .select(*keys, "n_words", "n_hit", "n_items", "items", "contaminated", "spans"))

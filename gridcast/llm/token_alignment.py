"""Which tokens of two tokenizers stand for the same text.

Both token sequences cover the same bytes of a document. An as-of merge finds, for
the start of each token, the token of the other side that covers it; done in both
directions, this gives every overlap. Where both sides start a token at the same byte,
a group begins: the smallest runs of tokens that have the same text.

All tokens of a group are linked across the sides. ``score_links`` counts in how many
documents of the corpus each pair of ids is linked and rates the links of every
document by these counts.

Defined cases: a text that is NULL or empty, or that either side changes (one with the
sign that SentencePiece writes for a space), has no tokens; repeated rows are rated
alike and count each; texts of any length are aligned whole; an empty table gives an
empty table; columns besides ``keys`` and ``text`` are left out, whatever their names.
"""

from __future__ import annotations

import json
import re
import sys
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text_tasks import map_arrow_texts
from gridcast.llm.word_table import SPACE_SIGN, WordTable, byte_set, spread
from gridcast.session import materialize

WORDS_AT_ONCE = 500
# How byte-level BPE cuts text before it merges.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible Latin-1
    signs for themselves, signs from U+0100 on for the others in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevelSide:
    """Tokens of a byte-level BPE definition of the tokenizers library, merged by
    tiktoken, which is several times faster; special tokens are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        byte, model = byte_signs(), json.loads(definition)
        special = {t["content"] for t in model.get("added_tokens", [])}
        ranks = {bytes(map(byte.__getitem__, entry)): i for entry, i in model["model"]["vocab"].items() if entry not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.bytes[i] = entry

    def ids(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceSide:
    """Tokens of a SentencePiece model that puts a space before a text."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.encode().replace(SPACE_SIGN, b" ")
                      for i, p in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))]

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text)


def spaced_words(raw: np.ndarray) -> np.ndarray:
    """Starts of words at single spaces, over which neither side joins text: not after
    another space or its SentencePiece sign, nor before white space, signs that may be, or the end."""
    open_ended = byte_set(b" \t\n\v\f\r\xc2\xe1\xe2\xe3")
    start = raw == 0x20
    start[1:] &= (raw[:-1] != 0x20) & (raw[:-1] != SPACE_SIGN[-1])
    start[:-1] &= ~open_ended[raw[1:]]
    start[-1:] = False
    return start


def encode_words(sides: list, words: list[bytes]) -> list[bytes]:
    """For each word the number of side a's ids, these, and side b's. Words that can
    follow each other are encoded as one text; one that a side changes has no ids."""
    text = b"".join(words)
    stops, found = np.cumsum([len(w) for w in words]), []
    for side in sides:
        ids = side.ids(text[1:].decode())  # both sides put the space back
        parts = list(map(side.bytes.__getitem__, ids))
        if b"".join(parts) != text:
            return [bytes(4)] if len(words) == 1 else [encode_words(sides, [w])[0] for w in words]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        found.append((np.array(ids, np.uint32).tobytes(), [0, *(4 * np.searchsorted(ends, stops) + 4).tolist()]))
    (a, at), (b, bt) = found
    return [((j - i) // 4).to_bytes(4, sys.byteorder) + a[i:j] + b[k:m] for i, j, k, m in zip(at, at[1:], bt, bt[1:])]


@lru_cache(maxsize=1)
def load_sides(byte_level: str, pieces: bytes) -> tuple[list, WordTable]:
    """Both sides and a table of the words that they have encoded."""
    sides = [ByteLevelSide(byte_level), PieceSide(pieces)]
    # Such words change where they stand beside others.
    alone = re.compile(rb" (?:[ \t-\r\xc2\xe1-\xe3]|$)|.* $|.*" + SPACE_SIGN, re.DOTALL).match

    def encode(words: list[bytes]) -> list[bytes]:
        out = {w: encode_words(sides, [w])[0] for w in words if alone(w)}
        others = [w for w in words if w not in out]
        for k in range(0, len(others), WORDS_AT_ONCE):
            part = others[k:k + WORDS_AT_ONCE]
            out.update(zip(part, encode_words(sides, part)))
        return [out[w] for w in words]

    return sides, WordTable(encode, spaced_words, limit=200_000)


def encode_both(table: WordTable, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each side all ids of ``texts`` and the number of the text that each is from.
    Texts with a word that a side changes have none."""
    flat, sizes, codes, n_words = table.entries(pa.array([" " + t if t else "" for t in texts], pa.string()))
    text = np.repeat(np.arange(len(texts)), n_words)
    changed = np.zeros(len(texts), bool)
    changed[text[sizes[codes] == 1]] = True
    codes, text = codes[~changed[text]], text[~changed[text]]
    first = np.cumsum(sizes) - sizes
    n_a = flat[first].astype(np.int64)
    place, last_a = np.arange(len(flat)) - np.repeat(first, sizes), np.repeat(n_a, sizes)
    out = []
    for chosen, n in (((place > 0) & (place <= last_a), n_a), (place > last_a, sizes - 1 - n_a)):
        out.append((spread(flat[chosen], n, codes)[0].astype(np.int64), np.repeat(text, n[codes])))
    return out


def covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each start, the token of the other side that covers it, by its place."""
    left = pd.DataFrame({"at": starts})
    right = pd.DataFrame({"at": others, "token": np.arange(len(others))})
    return pd.merge_asof(left, right, on="at")["token"].to_numpy()


class Aligned:
    """The tokens ``a`` and ``b`` of some documents, with document and group of each."""

    def __init__(self, sides: list, encoded: list[tuple[np.ndarray, np.ndarray]]):
        self.ids, self.document = zip(*encoded)
        sizes = [np.array([len(e) for e in side.bytes])[x] for side, x in zip(sides, self.ids)]
        # Bytes are counted on from document to document, which keys them by document.
        starts = [np.cumsum(s) - s for s in sizes]
        over = [covering(starts[0], starts[1]), covering(starts[1], starts[0])]
        shared = [starts[1][over[0]] == starts[0], starts[0][over[1]] == starts[1]]
        self.group = [np.cumsum(s) - 1 for s in shared]
        self.group_document = self.document[0][shared[0]]
        # Overlaps of both directions; those that start together are in each.
        a, b = np.arange(len(starts[0])), np.flatnonzero(~shared[1])
        self.overlaps = np.append(a, over[1][b]), np.append(over[0], b)

    def links(self) -> tuple[np.ndarray, ...]:
        """Document, id of each side and times of all linked pairs, each pair once a document."""
        (keys_a, times_a), (keys_b, times_b) = (np.unique(g << 32 | x, return_counts=True) for g, x in zip(self.group, self.ids))
        in_b = np.bincount(keys_b >> 32, minlength=len(self.group_document))
        partners = in_b[keys_a >> 32]
        i = np.repeat(np.arange(len(keys_a)), partners)
        j = np.arange(len(i)) + np.repeat((np.cumsum(in_b) - in_b)[keys_a >> 32] - np.cumsum(partners) + partners, partners)
        times = times_a[i] * times_b[j]
        document, a, b = self.group_document[keys_a[i] >> 32], keys_a[i] & 0xFFFFFFFF, keys_b[j] & 0xFFFFFFFF
        width = int(b.max(initial=0)) + 1
        key = (document * (int(a.max(initial=0)) + 1) + a) * width + b
        order = np.argsort(key)
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        at = order[first]
        return document[at], a[at], b[at], np.add.reduceat(times[order], first) if len(first) else times

    def written(self, n_documents: int) -> list[str]:
        """Groups by document as ``a1,a2|b1;a3|b2,b3``."""
        ends = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in self.group]
        before = [np.bincount(g, minlength=len(self.group_document)) for g in self.group]
        n = sum(map(len, self.ids))
        out = np.empty(n, object)
        places = (np.arange(len(self.ids[0])) + (np.cumsum(before[1]) - before[1])[self.group[0]],
                  np.arange(len(self.ids[1])) + np.cumsum(before[0])[self.group[1]])
        for place, ids, end, mark in zip(places, self.ids, ends, "|;"):
            names = np.array([f"{i}{sep}" for sep in ("," + mark) for i in range(int(ids.max(initial=0)) + 1)], object)
            out[place] = names[ids + end * (len(names) // 2)]
        stops = np.cumsum(sum(np.bincount(d, minlength=n_documents) for d in self.document))
        parts = out.tolist()
        return ["".join(parts[a:b])[:-1] for a, b in zip([0, *stops.tolist()], stops.tolist())]


def align_tokens(docs: DataFrame, keys: list[str], byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``keys`` of every document with the number of tokens on both sides (``n_a``, ``n_b``),
    of their groups, links and overlaps, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and the
    linked pairs of ids with the times that each occurs.

    Side a is a byte-level BPE definition of the tokenizers library, side b a SentencePiece
    model with byte fallback; both see the text with a space before it."""
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        definitions = f.read(), g.read()

    def prepare():
        sides, table = load_sides(*definitions)

        def run(texts: pa.Array) -> list[pa.Array]:
            n, found = len(texts), Aligned(sides, encode_both(table, texts.to_pylist()))
            count = lambda documents, weights=None: pa.array(np.bincount(documents, weights, n).astype(np.int64))
            document, a, b, times = found.links()
            pairs = pa.StructArray.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(times)], ["a", "b", "times"])
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(document, minlength=n))), pa.int32())
            return [*map(count, found.document), count(found.group_document), count(document, times),
                    count(found.document[0][found.overlaps[0]]), pa.array(found.written(n), pa.string()),
                    pa.ListArray.from_arrays(offsets, pairs)]

        return run

    added = ("n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups string, "
             "pairs array<struct<a:int,b:int,times:long>>")
    return map_arrow_texts(docs, keys, text, added, prepare, size=1 << 20)


def score_links(aligned: DataFrame, table_pairs: int = 500_000) -> DataFrame:
    """``aligned`` documents, without their ``pairs``, with ``n_best`` (links whose pair is in as
    many documents as any pair of its side-a id) and ``count_sum`` (over all links, the
    number of documents that hold the pair).

    The counts of the most frequent pairs, ``table_pairs`` at most, are broadcast; other
    pairs in more than one document meet theirs in a shuffle."""
    # A stored row keeps its number, whichever executor reads it again.
    stored = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()))
    pairs = stored.select("_row", F.inline("pairs"))
    counts = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("documents")))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each id at most
    by_size = counts.groupBy(F.floor(F.log2("documents")).alias("power")).agg(F.count("*").alias("n")).collect()
    least, n = 1 << 62, 0
    for r in sorted(by_size, reverse=True):
        n += r["n"]
        if n > table_pairs:
            break
        least = 1 << r["power"]
    counted = pairs.join(F.broadcast(counts.filter(F.col("documents") >= least)), ["a", "b"], "left")
    if least > 2:
        rest = counted.filter("documents is null").drop("documents").join(
            counts.filter(F.col("documents").between(2, least - 1)), ["a", "b"], "left")
        counted = counted.filter("documents is not null").unionByName(rest)
    rated = counted.fillna(1, ["documents"]).join(F.broadcast(most), "a")
    scores = rated.groupBy("_row").agg(
        F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return stored.drop("pairs").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])

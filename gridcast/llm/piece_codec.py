"""SentencePiece ids from tables of prefixes.

A byte-pair encoding has a useful property: if a word's ids are cut off after
any of them, what is left is the encoding of that prefix. So each prefix of a
word has one last piece, and the whole encoding follows from these alone:

1. An automaton of all pieces finds those that end at each place of the word.
2. Of these, the last piece of the prefix is the one that stands beside the last
   piece of what comes before it: the two are compatible if their joined text is
   encoded as just these two.
3. The ids are read backwards, from the last piece of the whole word.

Whether two pieces are compatible is tested once and remembered. A sign without a
piece becomes the ids of its bytes and joins nothing. Texts are cut where no piece has
the signs on both sides, and each distinct word is encoded once per table (``word_table``).

Defined cases: a NULL or empty text has the begin and end id alone; texts of any
length are encoded whole; repeated rows are encoded alike; an empty table gives an
empty table; columns besides ``keys`` and ``text`` are left out, whatever their names.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.text_tasks import map_arrow_texts
from gridcast.llm.word_table import SPACE_SIGN, WordTable, add_neighbours, between_neighbours

SPACE = SPACE_SIGN.decode()


class PrefixEncoder:
    """Ids of single words for a SentencePiece model of the byte-pair kind."""

    def __init__(self, model):
        import ahocorasick

        normal = [i for i in range(model.get_piece_size()) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.piece = {i: model.id_to_piece(i) for i in normal}
        self.id = {p: i for i, p in self.piece.items()}
        self.score = {p: model.get_score(i) for i, p in self.piece.items()}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for p, i in self.id.items():
            if self.merged(p) == [p]:  # others can't come out of merging
                self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """``text`` by the definition: the best-scored neighbours merge first, the
        leftmost of equals. For texts of one or two pieces."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                s = score.get(parts[k] + parts[k + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        a, b = self.piece[left], self.piece[right]
        fit = self.fits[left, right] = self.merged(a + b) == [a, b]
        return fit

    def encode(self, word: str) -> np.ndarray:
        # The last piece of each prefix and its length; -1 for a sign without a piece.
        last, size, fits = [-1] * (len(word) + 1), [1] * (len(word) + 1), self.fits
        done = 0
        for end, (piece, n) in self.automaton.iter(word):
            end += 1
            if end == done:
                continue
            before = last[end - n]
            if before >= 0:
                fit = fits.get((before, piece))
                if fit is None:
                    fit = self.compatible(before, piece)
                if not fit:
                    continue
            last[end], size[end], done = piece, n, end
        ids, at = [], len(word)
        while at:
            if last[at] < 0:
                ids.extend(self.byte_ids[list(word[at - 1].encode("utf-8", "replace"))][::-1])
            else:
                ids.append(last[at])
            at -= size[at]
        return np.array(ids[::-1], np.uint32)


@lru_cache(maxsize=1)
def load_codec(definition: bytes):
    """The model and its word table, shared by all tasks of a Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    encoder = PrefixEncoder(model)
    joined = np.zeros((256, 256), bool)
    for piece in encoder.id:
        add_neighbours(joined, piece.encode())
        add_neighbours(joined, piece.replace(SPACE, " ").encode())
    # A text may have the sign for a space beside a space.
    joined[0x20, SPACE_SIGN[0]] = joined[SPACE_SIGN[-1], 0x20] = True
    return model, WordTable(lambda words: [
        encoder.encode(w.decode("utf-8", "replace").replace(" ", SPACE)).tobytes() for w in words], between_neighbours(joined))


def encode_pieces(docs: DataFrame, keys: list[str], model_file: str, text: str = "text") -> DataFrame:
    """``keys`` of every document with ``ids`` (begin and end id included, as little-endian
    unsigned 32-bit integers) and ``decoded``, the text that the model makes of these ids.

    ``model_file`` is a SentencePiece model of the byte-pair kind with byte
    fallback that takes texts as they are and puts a space before them."""
    with open(model_file, "rb") as f:
        definition = f.read()

    def prepare():
        model, words = load_codec(definition)

        def run(texts: pa.Array) -> list[pa.Array]:
            given = texts.fill_null("")
            spaced = pa.array([" " + t if t else "" for t in given.to_pylist()], pa.string())
            flat, counts = words.ids(spaced)
            stops = np.cumsum(counts)
            edges = np.stack([stops - counts, stops], 1).ravel()
            flat = np.insert(flat, edges, np.tile(np.array([model.bos_id(), model.eos_id()], np.uint32), len(counts)))
            offsets = np.append(0, np.cumsum(counts + 2))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int32)))
            ids = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * offsets).astype(np.int32)),
                                                                   pa.py_buffer(flat.astype("<u4", copy=False))])
            return [ids, pa.array(model.decode(lists.to_pylist()), pa.string())]

        return run

    return map_arrow_texts(docs, keys, text, "ids binary, decoded string", prepare)

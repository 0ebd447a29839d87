"""Token ids of whole texts from the ids of their words, each encoded once."""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa

# The sign that some tokenizers write for a space.
SPACE_SIGN = "▁".encode()


def byte_set(signs: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(signs)] = True
    return found


def add_neighbours(joined: np.ndarray, entry: bytes) -> None:
    """Let a table of byte pairs (256 x 256) know the neighbours in a vocabulary's entry."""
    codes = np.frombuffer(entry, np.uint8)
    joined[codes[:-1], codes[1:]] = True


def between_neighbours(joined: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Starts of words in bytes of text: signs that no token holds together with the one
    before. ``joined`` tells for the last byte of a sign and the first of the next whether
    any token may have both."""
    # Bytes 0x80 to 0xBF go on with a sign.
    apart = (~joined & ((np.arange(256) & 0xC0) != 0x80)).ravel()
    return lambda raw: np.append(False, apart[raw[:-1].astype(np.uint16) << 8 | raw[1:]])


def cut_words(texts: pa.Array, starts: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all ``texts`` in order, and how many each text has. ``starts`` marks
    the bytes at which words start; so does every text. NULL counts as empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary()), pa.array([b""], pa.large_binary())])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(texts)]
    raw = np.frombuffer(data, np.uint8)[:ends[-1]] if data else np.empty(0, np.uint8)
    start = np.append(starts(raw), True) if len(raw) else np.ones(1, bool)
    start[ends] = True
    edges = np.flatnonzero(start)
    words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), data])
    return words.dictionary_encode(), np.diff(np.searchsorted(edges, ends))


def spread(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``flat``, of ``sizes`` each, in the order of ``codes``, and where each ends."""
    lengths = sizes[codes]
    stops = np.cumsum(lengths)
    first = (np.cumsum(sizes) - sizes)[codes] - stops + lengths
    return flat[np.repeat(first, lengths) + np.arange(stops[-1] if len(stops) else 0)], stops


class WordTable:
    """Ids by word for a function that encodes a list of new words, each as the
    bytes of unsigned 32-bit integers. Texts are cut where ``starts`` says (``cut_words``).

    Holds at most twice ``limit`` words: when as many have come in, those that
    were not met again since the last time go."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], starts: Callable[[np.ndarray], np.ndarray],
                 limit: int = 500_000):
        self.encode, self.starts, self.limit = encode, starts, limit
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def look_up(self, words: list[bytes]) -> list[bytes]:
        if not words:
            return []
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent
        known = self.recent
        missing = [w for w in words if w not in known]
        older = self.older
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in known]
        if new:
            known.update(zip(new, self.encode(new)))
        return list(itemgetter(*words)(known)) if len(words) > 1 else [known[words[0]]]

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """What the table has for the distinct words of ``texts``, one after another, with the
        length of each, the distinct word that stands at each place, and the words by text."""
        words, n_words = cut_words(texts, self.starts)
        found = self.look_up(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32), sizes, words.indices.to_numpy(), n_words

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and their number by text."""
        *known, n_words = self.entries(texts)
        ids, stops = spread(*known)
        return ids, np.diff(np.append(0, stops)[np.cumsum(n_words)], prepend=0)

"""Sets of word shingles as sorted 64-bit hashes, for many texts at a time."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Shingler:
    """Words are runs between ASCII white space, with ASCII letters in lower case.

    A word's hash is a polynomial of its bytes, taken from running sums over all
    texts at once; a shingle's combines the hashes of its words. A text with
    fewer words than a shingle has one, its whole sequence."""

    def __init__(self, size: int = 5):
        self.size = size
        self.up = self.down = np.ones(1, np.uint64)
        self.weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def powers(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n, x, np.uint64)])
                                  for x in (BASE, pow(BASE, -1, 1 << 64)))

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        raw = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
        self.powers(len(data))
        inside = ~SPACE[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, stops = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum(BYTES[data] * self.up[:len(data)])]
        words = mix((sums[stops] - sums[starts]) * self.down[starts])
        # The words of each text, then its shingles.
        ends = np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]) + 1)
        n = max(0, len(words) - self.size + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(self.size):
            runs += words[k:k + n] * self.weights[k]
        runs = mix(runs)
        out, first = [], 0
        for last in ends.tolist():
            if last - first >= self.size:
                out.append(np.unique(runs[first:last - self.size + 1]))
            elif last > first:
                short = words[first:last] * self.weights[:last - first]
                out.append(mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first)))
            else:
                out.append(np.empty(0, np.uint64))
            first = last
        return out

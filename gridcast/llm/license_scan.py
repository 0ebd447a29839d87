"""Licence statements in documents.

A licence is stated by its name, its usual notice, an SPDX identifier or its whole
terms. Text that knows a licence's wording compresses it well, so:

1. Candidate blocks are stretches in licences' vocabulary, whichever licence it is,
   and stretches that share passages with licences' terms.
2. Each block is compressed alone and with every licence's templates as a zstandard
   raw dictionary. The licences that shrink it most are its winners.
3. A winner is confirmed where the block has all words of one of its templates in
   order. What is left of the block is ranked again, so every licence of a passage
   is a statement of its own.

Altered terms, and other sentences that mention a licence, are ``unknown``; they are
reported with the licence that shrinks them most and the words that differ.

Defined cases: a NULL text has no statements; a title or notice just before altered
terms of the same licence belongs to them and confirms nothing; ``-only``,
``-or-later``, ``+`` and exceptions of SPDX identifiers are left out of the
licence's name; repeated rows are judged alike; an empty table gives an empty table;
columns besides ``keys`` and the text are left out, whatever their names.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text_tasks import map_texts

# Licence names as statements have them, by SPDX identifier.
LICENSES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["CC0 1.0"],
}
FRAMES = ("Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.")
# Other usual wordings. Words in brackets may be missing.
NOTICES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache License Version 2"],
    "MIT": ["Licensed under MIT"],
    "ISC": ["Licensed under ISC"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License [version] 2.0", "Mozilla Public License v. 2.0", "Mozilla Public License v2.0"],
    "CC-BY-4.0": ["creativecommons.org/licenses/by/4.0"],
    "CC-BY-SA-4.0": ["creativecommons.org/licenses/by-sa/4.0"],
    "CC-BY-NC-4.0": ["creativecommons.org/licenses/by-nc/4.0"],
    "CC0-1.0": ["creativecommons.org/publicdomain/zero/1.0"],
}
for _key, _name, _short, _n in (("GPL-2.0", "General", "GPL", 2), ("GPL-3.0", "General", "GPL", 3),
                                ("LGPL-3.0", "Lesser General", "LGPL", 3), ("AGPL-3.0", "Affero General", "AGPL", 3)):
    NOTICES[_key] = [f"{name} {v}" for v in (_n, f"{_n}.0", f"v{_n}", f"v{_n}.0") for name in (
        f"GNU {_name} Public License [as published by the Free Software Foundation] [either] [version]",
        f"GNU {_short} [version]", f"{_short} [version]")]
    NOTICES[_key] += [f"{_short}v{_n}", f"version {_n} of the GNU {_name} Public License"]
# Licences whose whole text is at hand, as heading, terms and what follows them.
TEXTS = ("Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0",
         "CC-BY-SA-4.0", "CC0-1.0")

# A document without any of these has no statement; it is not looked at further.
CUES = ("licen", "released under", "cc by", "cc-by", "ccby", "cc0", "cc 0", "cc-0", "all rights reserved", "gpl",
        "creativecommons", "creative commons", "redistribut", "permission", "warrant")
MENTION = re.compile(r"(?i)licen[sc]e|released under|\bCC[ -]?(?:BY|0)\b|all rights reserved")
WORD = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")
SAME = {"https": "http", "licence": "license", "licences": "licenses", "licenced": "licensed"}
SPLIT = {"noninfringement": "non ?infringement", "sublicense": "sub ?license"}
LEAD = re.compile(r"(?: this \S+ is)? (?:licensed|released|distributed|available) under(?: the| an?)?$")
AGAIN = re.compile(r" received a copy of the gnu (?:lesser |affero )?general public license ")
SENTENCE = re.compile(r"\S.*?(?:[.;!?](?=\s)|$)")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*((?:\(\s?)*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
SPDX_ID = re.compile(r"(?i)(?:\b(AND|OR|WITH)[ \t]+)?\(*([\w.+-]+)")
CUE = re.compile("licens|gpl|^cc|^creative")  # in a word of every template
# Licences of the greatest reduction, and those equal to the last of them. Four GNU licences differ
# by a word or a digit only; a few bytes cannot always tell which is meant, the wording can.
WINNERS = 4
RUN = 5  # words in a row that mark a passage of a licence's terms
LEAST_SHARE = 0.2  # of a licence's terms; less is a quotation or a notice
HELD_CHARS = 32 << 20
GAP = 40  # words between two passages of the same terms, or between a title and its terms
FOUND = "array<struct<license:string,nearest:string,reduction:double,differences:array<string>,begin:int,end:int>>"


def words(text: str) -> list[str]:
    found = [w.lower() for w in WORD.findall(text)]
    return [SAME.get(w, w) for w in found]


def pattern(template: str) -> tuple[str, re.Pattern]:
    """The first words of a template and an expression for all of it, over words
    with a space around each. ``[...]`` may be missing, ``<...>`` is any name."""
    parts = re.split(r"(\[[^\]]*\]|<[^>]*>)", template)
    plain = ["".join(" " + w for w in words(p)) for p in parts]
    out = ""
    for p, w in zip(parts, plain):
        w = re.sub("|".join(SPLIT), lambda m: SPLIT[m[0]], re.escape(w).replace("\\ ", " "))
        out += r"(?: \S+){1,15}?" if p[:1] == "<" else f"(?:{w})?" if p[:1] == "[" else w
    return next(w for p, w in zip(parts, plain) if w and p[:1] not in "[<"), re.compile(out + "(?= )")


def spelled(template: str) -> str:
    """A template's words, those that may be missing included."""
    return " ".join(words(re.sub(r"<[^>]*>", " ", template)))


def license_text(key: str) -> tuple[str, str]:
    """The terms of a licence, and its whole text."""
    text = pkgutil.get_data("gridcast.llm", f"license_texts/{key}.txt").decode()
    return text.split("\n=====\n")[1], text


def differences(name: list[str], block: list[str]) -> list[str]:
    """Words to take from (-) or add to (+) the block's nearest passage to have ``name``."""
    n = len(name)
    best = min((block[k:k + n] for k in range(max(1, len(block) - n + 1))),
               key=lambda w: (-sum(m.size for m in SequenceMatcher(None, name, w, False).get_matching_blocks()),
                              w[:1] != name[:1]))
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, best, name, False).get_opcodes():
        if kind != "equal":
            out += [f"-{w}" for w in best[a:b]] + [f"+{w}" for w in name[c:d]]
    return out


def text_differences(terms: list[str], block: list[str]) -> list[str]:
    """Words to take from (-) or add to (+) ``block`` to have all ``terms``."""
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, block, terms, len(terms) > 1000).get_opcodes():
        if kind != "equal":
            out += [f"-{w}" for w in block[a:b]] + [f"+{w}" for w in terms[c:d]]
    return out


class Matcher:
    """Finds the licence statements of a text; what was measured is kept for repeated ones."""

    def __init__(self, licenses: dict[str, list[str]], limit: int = 100_000):
        import zstandard as z

        plain = {"level": 19, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0, "format": z.FORMAT_ZSTD1_MAGICLESS}
        make = lambda **more: z.ZstdCompressor(compression_params=z.ZstdCompressionParameters.from_level(
            plain["level"], **{k: v for k, v in plain.items() if k != "level"}), **more)
        self.alone = make()
        known = lambda text: make(dict_data=z.ZstdCompressionDict(text.encode(), dict_type=z.DICT_TYPE_RAWCONTENT))
        self.names = licenses
        texts = {k: license_text(k) for k in TEXTS if k in licenses}
        notices = {k: [*names, *NOTICES.get(k, [])] for k, names in licenses.items()}
        frames = {k: [f.format(n) for n in names for f in FRAMES] for k, names in licenses.items()}
        self.known = {False: {k: known("\n".join(map(spelled, frames[k] + notices[k]))) for k in licenses},
                      True: {k: known(spelled(terms)) for k, (terms, _) in texts.items()}}
        self.templates = {False: {k: [pattern(n) for n in notices[k]] for k in licenses},
                          True: {k: [pattern(terms)] for k, (terms, _) in texts.items()}}
        self.vocabulary = {w for k in licenses for n in frames[k] + notices[k] for w in words(n)}
        self.terms = {k: words(terms) for k, (terms, _) in texts.items()}
        self.wording = {k: f" {' '.join(words(text))} " for k, (_, text) in texts.items()}
        self.runs = {" ".join(t[i:i + RUN]) for t in self.terms.values() for i in range(len(t) - RUN + 1)}
        self.least = LEAST_SHARE * min(map(len, self.terms.values()), default=0)
        self.ids = {k.lower(): k for k in licenses}
        self.seen: dict[tuple, dict] = {}
        self.limit, self.held = limit, 0

    def __call__(self, text: str | None) -> list[dict]:
        low = (text or "").lower()
        if not any(c in low for c in CUES):
            return []
        places, have = [m.span() for m in WORD.finditer(text)], words(text)
        plain, starts, at = f" {' '.join(have)} ", [], 1
        for w in have:
            starts.append(at)
            at += len(w) + 1

        out, covered = [], []
        for m in SPDX.finditer(text):
            covered.append(m.span())
            for one in SPDX_ID.finditer(text, *m.span(1)):
                if (one[1] or "").upper() != "WITH":
                    name = one[2].rstrip(".")
                    key = self.ids.get(re.sub(r"(?i)(?:-only|-or-later|\+)$", "", name).lower())
                    out.append(self.judge(name, key) | dict(begin=one.start(2), end=one.start(2) + len(name)))
        runs = [i for i in range(len(have) - RUN + 1) if " ".join(have[i:i + RUN]) in self.runs]
        confirmed = self.confirmed(have, plain, starts, runs)
        if covered:
            confirmed = [c for c in confirmed if not any(places[c[0]][0] < e and b < places[c[1] - 1][1] for b, e in covered)]

        exact = [c[:2] for c in confirmed if c[3]]
        for near in self.passages([i for i in runs if not any(a - RUN < i < b for a, b in exact)]):
            a, b = near[0], near[-1] + RUN
            begin, end = places[a][0], places[b - 1][1]
            found = self.judge(text[begin:end], None, whole=True)
            if len(near) < LEAST_SHARE * len(self.terms[found["nearest"]]):
                continue
            out.append(found | dict(begin=begin, end=end))
            covered.append((begin, end))
            # Titles of these terms, and names that are part of their wording, confirm nothing.
            same = lambda c: c[2] == found["nearest"] and a - GAP <= c[1] and c[0] < b
            for c in [c for c in confirmed if not c[3] and (same(c) or any(c[0] - RUN < h < c[1] for h in near))]:
                confirmed.remove(c)
                covered.append((places[c[0]][0], places[c[1] - 1][1]))
        for a, b, key, whole in confirmed:
            begin, end = places[a][0], places[b - 1][1]
            end += text[end:end + 1] == "."
            out.append(self.judge(text[begin:end], key, whole) | dict(begin=begin, end=end))
            covered.append((begin, end))

        stated = {s["license"] for s in out} | {s["nearest"] for s in out if s["end"] - s["begin"] > 500}
        for begin, end in mentions(text, sorted(covered)):
            rest = f" {' '.join(words(text[begin:end]))} "
            if covered and (rest.count(" ") < 4 or AGAIN.search(rest) or any(rest in self.wording.get(k, "") for k in stated)):
                continue  # goes with a statement that was found
            out.append(self.judge(text[begin:end], None) | dict(begin=begin, end=end))
        return sorted(out, key=lambda s: (s["begin"], s["end"]))

    def confirmed(self, have: list[str], plain: str, starts: list[int], runs: list[int]) -> list[tuple[int, int, str, bool]]:
        """First and last word, licence and kind of every template of a winner that its
        block has in full; of overlapping ones the first, then the longest."""
        blocks = [(a, b, False) for a, b in self.named(have)]
        blocks += [(max(0, g[0] - GAP), min(len(have), g[-1] + RUN + GAP), True) for g in self.passages(runs)]
        found = []
        while blocks:
            a, b, whole = blocks.pop()
            if b - a < self.least if whole else not any(map(CUE.search, have[a:b])):
                continue
            begin, end = starts[a] - 1, starts[b] if b < len(have) else len(plain)
            best = None
            for key in self.winners(" ".join(have[a:b]), whole):
                for first, full in self.templates[whole][key]:
                    m = plain.find(first, begin, end) >= 0 and full.search(plain, begin, end)
                    if m:
                        best = min(best or (m.start(), -m.end(), key), (m.start(), -m.end(), key))
            if best:
                at, to, key = best[0], -best[1], best[2]
                lead = None if whole else LEAD.search(plain[max(0, at - 60):at])
                first, last = (bisect_left(starts, k) for k in (at + 1, to))
                found.append((bisect_left(starts, at + 1 - (len(lead[0]) if lead else 0)), last, key, whole))
                blocks += [(a, first, whole), (last, b, whole)]
        kept, last = [], 0
        for one in sorted(found, key=lambda f: (f[0], -f[1])):
            if one[0] >= last:
                kept.append(one)
                last = one[1]
        return kept

    def named(self, have: list[str]):
        """Stretches of words that licences' names and notices consist of."""
        begin = None
        for i, w in enumerate([*have, ""]):
            if w in self.vocabulary:
                begin = i if begin is None else begin
            elif begin is not None:
                yield begin, i
                begin = None

    def passages(self, runs: list[int]):
        """Groups of the places ``runs`` that lie close together, if they make up enough
        of some licence's terms."""
        group: list[int] = []
        for i in runs:
            if group and i - group[-1] > GAP + RUN:
                if len(group) >= self.least:
                    yield group
                group = []
            group.append(i)
        if group and len(group) >= self.least:
            yield group

    def remember(self, asked: tuple, make, size) -> object:
        if asked not in self.seen:
            found = make()
            self.held += len(asked[0]) + size(found)
            if len(self.seen) >= self.limit or self.held > HELD_CHARS:
                self.seen.clear()
                self.held = 0
            self.seen[asked] = found
        return self.seen[asked]

    def reductions(self, block: str, whole: bool) -> dict[str, float]:
        """By how much each licence's dictionary shrinks a block, greatest first."""

        def make():
            data = block.encode()
            size = len(self.alone.compress(data))
            found = {k: 1 - len(c.compress(data)) / size for k, c in self.known[whole].items()}
            return dict(sorted(found.items(), key=lambda f: (-f[1], f[0])))

        return self.remember((block, whole), make, len)

    def winners(self, block: str, whole: bool) -> list[str]:
        found = self.reductions(block, whole)
        least = list(found.values())[:WINNERS][-1] if found else 0
        return [k for k, r in found.items() if r >= least]

    def judge(self, block: str, key: str | None, whole: bool = False) -> dict:
        """A statement of ``key``, or an unknown one with the nearest licence."""
        return self.remember((block, key, whole), lambda: self.measure(block, key, whole),
                             lambda found: sum(map(len, found["differences"])))

    def measure(self, block: str, key: str | None, whole: bool) -> dict:
        have = words(block)
        reduction = self.reductions(" ".join(have), whole)
        if key:
            return dict(license=key, nearest=key, reduction=reduction[key], differences=[])
        nearest = next(iter(reduction))
        off = text_differences(self.terms[nearest], have) if whole else min(
            (differences(words(n), have) for n in self.names[nearest]), key=len)
        return dict(license="unknown", nearest=nearest, reduction=reduction[nearest], differences=off)


def mentions(text: str, covered: list[tuple[int, int]]):
    """Places outside ``covered`` (in order) where sentences mention a licence. A
    sentence may run over several lines that all do."""
    begin = end = at = k = 0
    for line in text.split("\n"):
        if MENTION.search(line):
            for m in SENTENCE.finditer(line):
                # What is left of the sentence between covered places.
                a, stop = at + m.start(), at + m.end()
                while k < len(covered) and covered[k][1] <= a:
                    k += 1
                rest, n = [], k
                while n < len(covered) and covered[n][0] < stop:
                    rest.append((a, covered[n][0]))
                    a = max(a, covered[n][1])
                    n += 1
                for a, b in [*rest, (a, stop)]:
                    a += len(text[a:b]) - len(text[a:b].lstrip())
                    if a < b and MENTION.search(text, a, b):
                        if end and (text[end - 1] in ".;!?" or text[end:a].strip() or text.count("\n", end, a) != 1):
                            yield begin, end
                            end = 0
                        begin, end = (begin if end else a), b
        at += len(line) + 1
    if end:
        yield begin, end


def scan_licenses(docs: DataFrame, keys: list[str], text: str = "text",
                  licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """``keys`` of every document with its confirmed ``licenses`` (sorted,
    distinct) and all ``statements``: licence or ``unknown``, nearest template,
    size reduction, differing words, and begin and end in the text."""

    def prepare():
        match = Matcher(licenses or LICENSES)
        kind = pa.list_(pa.struct([("license", pa.string()), ("nearest", pa.string()), ("reduction", pa.float64()),
                                   ("differences", pa.list_(pa.string())), ("begin", pa.int32()), ("end", pa.int32())]))
        return lambda texts: [pa.array([match(t) for t in texts], kind)]

    found = map_texts(docs, keys, text, f"statements {FOUND}", prepare)
    sure = F.filter("statements", lambda s: s["license"] != "unknown")
    return found.select(*keys, F.array_sort(F.array_distinct(F.transform(sure, lambda s: s["license"]))).alias("licenses"),
                        "statements")

"""Fill-in-the-middle: training texts whose middle comes last.

A text is cut into a prefix, a middle and a suffix, which are written in another
order behind marks. Texts may be longer than a task should hold twice, so they
travel as pieces: each document becomes rows of some thousand units, keyed by
document and place in the output. One shuffle by document and a sort by place (what
``repartitionAndSortWithinPartitions`` does for key-value data) make every document's
pieces follow each other, and whatever reads them needs one piece at a time.
``joined`` puts documents together. ``restored`` reads the marks in the pieces of the
output and sorts them back into the first order, within the partitions that they lie
in. ``round_trip`` does both and returns digests.

A unit is a word with the white space before it, or white space at a text's end.

Defined cases: a NULL text counts as empty and stays plain, as does one that
contains a mark; rows that repeat a key and text give as many equal results; columns
besides ``keys`` and ``text`` are left out, whatever their names; an empty table gives
an empty table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.llm.text_tasks import map_arrow_texts
from gridcast.llm.word_table import byte_set

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order of the parts (0 prefix, 1 middle, 2 suffix) and their marks by form.
ORDERS = {"plain": [(0, b"")], "psm": [(0, PREFIX), (2, SUFFIX), (1, MIDDLE)],
          "spm": [(2, SUFFIX), (0, PREFIX), (1, MIDDLE)]}
PART_OF = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
WHITE = b" \t\n\v\f\r"
PIECE_UNITS = 1024
SEAL = 1 << 60
PIECES = "array<struct<place:int,piece:binary>>"


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where each unit of a text (its bytes) ends."""
    white = byte_set(WHITE)[text]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def signs(text: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def arrange(text: bytes, dice: dict, fim_percent: int, spm_percent: int) -> tuple:
    """Units, form, signs of prefix and middle, and the pieces of the output."""
    raw = np.frombuffer(text, np.uint8)
    ends = np.append(0, unit_ends(raw))
    n = len(ends) - 1
    cuts = sorted((dice["first"] % (n + 1), dice["second"] % (n + 1)))
    if not text or re.search(b"<[PSM]>", text) or dice["form"] % 100 >= fim_percent:
        form, parts, sizes = "plain", [(0, n)], (None, None)
    else:
        form = "spm" if dice["order"] % 100 < spm_percent else "psm"
        parts = [(0, cuts[0]), (cuts[0], cuts[1]), (cuts[1], n)]
        sizes = tuple(signs(raw[ends[a]:ends[b]]) for a, b in parts[:2])
    pieces = []
    for part, mark in ORDERS[form]:
        first, last = parts[part]
        stops = [*range(first, last, PIECE_UNITS), last]
        # A part without units still has its mark.
        for k, (a, b) in enumerate(zip(stops, stops[1:] or stops)):
            pieces.append({"place": len(pieces), "piece": (b"" if k else mark) + text[ends[a]:ends[b]]})
    return n, form, *sizes, pieces


def rearranged(docs: DataFrame, keys: list[str], dice: Column, text: str = "text",
               fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """The output of every document as pieces: ``document`` (a struct of ``keys``,
    ``text_sha256``, ``n`` units, ``form``, ``prefix_chars`` and ``middle_chars``), ``place``
    and ``piece``, with each document's pieces in one partition and in order.

    ``dice`` is a struct of four random numbers: ``first`` and ``second`` choose the cuts,
    ``form`` whether a text is rearranged (``fim_percent`` of texts) and ``order`` whether its
    suffix comes first (``spm_percent`` of these)."""
    def prepare():
        def run(texts: pa.Array) -> list[pa.Array]:
            inner, random = texts.flatten()
            rows = [arrange(t, d, fim_percent, spm_percent)
                    for t, d in zip(inner.cast(pa.binary()).to_pylist(), random.to_pylist())]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(),
                     pa.list_(pa.struct([("place", pa.int32()), ("piece", pa.binary())]))]
            return [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]

        return run

    given = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(*keys, F.sha2(given, 256).alias("text_sha256"), F.struct(given.alias("text"), dice.alias("dice")).alias("_given"))
    added = f"n long, form string, prefix_chars long, middle_chars long, pieces {PIECES}"
    made = map_arrow_texts(source, [*keys, "text_sha256"], "_given", added, prepare)
    document = F.struct(*keys, "text_sha256", "n", "form", "prefix_chars", "middle_chars")
    return in_order(made.select(document.alias("document"), F.inline("pieces")).repartition("document"))


def in_order(pieces: DataFrame) -> DataFrame:
    return pieces.sortWithinPartitions("document", "place")


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int, list[bytes]]]:
    """Documents with place and bytes of each piece, and how many equal rows have it."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(k).to_pylist() for k in range(3)))

    for (document, place), same in groupby(rows(), lambda r: r[:2]):
        yield document, place, [piece for *_, piece in same]


def restored(pieces: DataFrame, sealed: bool = False) -> DataFrame:
    """The pieces of the original texts, from ``rearranged`` pieces alone: marks tell
    which part follows. Nothing is shuffled, as a document's pieces lie together.

    With ``sealed``, a last row at place ``SEAL`` has the SHA-256 of the output."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for document, own in groupby(walk(batches), lambda r: r[0]):
            part, digest = 0, hashlib.sha256()
            for _, place, same in own:
                piece = same[0]
                digest.update(piece)
                if document["form"] != "plain" and piece[:3] in PART_OF:
                    part, piece = PART_OF[piece[:3]], piece[3:]
                # Places count up within a part, and parts follow each other.
                out += [(document, (part << 40) + place, piece)] * len(same)
                size += len(piece) * len(same) + 200
                if size > 4 << 20:
                    yield batch_of(out, schema)
                    out, size = [], 0
            if sealed:
                out += [(document, SEAL, digest.digest())] * len(same)
        if out:
            yield batch_of(out, schema)

    schema = StructType([pieces.schema["document"], *StructType.fromDDL("place long, piece binary").fields])
    return in_order(pieces.mapInArrow(run, schema))


def batch_of(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)


def per_document(pieces: DataFrame, added: str, start: Callable, add: Callable, finish: Callable) -> DataFrame:
    """One row for each document of ordered ``pieces``: its columns and those of ``added``,
    which ``finish`` makes of a state that ``start`` opens and ``add`` extends by a piece and
    its place."""
    document = pieces.schema["document"].dataType
    schema = StructType([*document.fields, *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for document, own in groupby(walk(batches), lambda r: r[0]):
            state = start()
            for _, place, same in own:
                add(state, place, same[0])
            out += [(*document.values(), *finish(state))] * len(same)
            if len(out) > 10_000:
                yield batch_of(out, schema)
                out = []
        if out:
            yield batch_of(out, schema)

    return pieces.mapInArrow(run, schema)


def joined(pieces: DataFrame, name: str = "text") -> DataFrame:
    """The text of every document as the column ``name``."""
    return per_document(pieces, f"{name} string", list, lambda parts, _, piece: parts.append(piece),
                        lambda parts: (b"".join(parts).decode(),))


def round_trip(pieces: DataFrame) -> DataFrame:
    """The SHA-256 of every output and of the text restored from it, as ``output_sha256``
    and ``restored_sha256``. No text is held whole, whatever its length."""
    def start() -> dict:
        return {"output": None, "text": hashlib.sha256()}

    def add(state: dict, place: int, piece: bytes) -> None:
        if place == SEAL:
            state["output"] = piece.hex()
        else:
            state["text"].update(piece)

    return per_document(restored(pieces, sealed=True), "output_sha256 string, restored_sha256 string", start, add,
                        lambda state: (state["output"], state["text"].hexdigest()))

"""Token ids as packed binary files.

A file holds the ids of consecutive documents at the fewest bits that the
vocabulary needs, in blocks, so that a reader can fetch and unpack any block
with a few vector operations:

    blocks   ``block_ids`` ids each (the last may be shorter): groups of eight
             ids in ``bits`` bytes, low bits first
    footer   an Arrow table of the documents (keys, ``n_tokens``) with ``bits``,
             ``block_ids`` and ``n_ids`` in its schema's metadata
    end      footer length, 8 bytes little-endian, then ``PACKIDS1``

Block ``k`` starts at byte ``k * block_ids // 8 * bits``.

Defined cases: a NULL text is encoded as empty, so that the document has its end
id alone; documents are ordered by key with NULL first, and repeated rows all
stay; an empty table gives no files and no rows.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridcast.llm.shared_files import file_system
from gridcast.llm.text_tasks import slices
from gridcast.llm.token_counts import load_tokenizer
from gridcast.llm.word_table import WordTable, add_neighbours, between_neighbours, byte_set
from gridcast.session import scratch_path

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 17


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Eight ids in ``bits`` bytes; the last group is filled up with zeros."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        moved = rows[:, k] << np.uint64(shift)
        for b in range(byte, (k * bits + bits + 7) // 8):
            out[:, b] |= (moved >> np.uint64(8 * (b - byte))).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for b in range(byte, (k * bits + bits + 7) // 8):
            value |= rows[:, b].astype(np.uint64) << np.uint64(8 * (b - byte))
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:n]


# A sign that texts hardly have, and that no token joins to another over a space.
BETWEEN = "\x01"
WORDS_AT_ONCE = 200
WHITE = b" \t\n\v\f\r"


def word_neighbours(special: list[str]) -> np.ndarray:
    """Bytes that may stand in one token, for tokenizers that drop white space and cut
    text into runs of letters, digits and runs of other signs, but keep ``'s`` and the like
    together. Signs beyond ASCII may join any but white space."""
    code = np.arange(256)
    white, digit, high = byte_set(WHITE), byte_set(b"0123456789"), code >= 128
    letter = byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    sign = ~(white | digit | high | letter)
    joined = np.zeros((256, 256), bool)
    for first, second in ((letter, letter), (sign, sign), (byte_set(b"'"), letter), (high, ~white), (~white, high), (white, code >= 0)):
        joined |= first[:, None] & second
    for token in special:
        add_neighbours(joined, token.encode())
    return joined


class BulkEncoder:
    """Ids of many words at a time, for tokenizers as in ``word_neighbours`` that mark
    the tokens that end a word.

    Words of plain letters follow each other, as each has one such token. Others may
    have several, so that a sign with one id stands between them."""

    def __init__(self, definition: str):
        self.tokenizer, model = load_tokenizer(definition), json.loads(definition)
        suffix = model["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for entry, i in self.tokenizer.get_vocab().items() if entry.endswith(suffix)]] = True
        self.between = self.ids(BETWEEN)[0]

    def ids(self, word: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)

    def joined(self, words: list[str], sign: str) -> list[bytes]:
        parts = [words[k:k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        out = []
        for part, found in zip(parts, self.tokenizer.encode_batch_fast([sign.join(p) for p in parts], add_special_tokens=False)):
            flat = np.array(found.ids, np.uint32)
            if sign == " ":
                stops = np.flatnonzero(self.ends[flat]) + 1
                starts = np.append(0, stops[:-1])
            else:
                at = np.flatnonzero(flat == self.between)
                starts, stops = np.append(0, at + 1), np.append(at, len(flat))
            data = flat.tobytes()
            if len(stops) == len(part):
                out += [data[a:b] for a, b in zip((4 * starts).tolist(), (4 * stops).tolist())]
            else:  # a word has the sign itself
                out += [self.ids(w).tobytes() for w in part]
        return out

    def __call__(self, words: list[bytes]) -> list[bytes]:
        plain = [w.strip().isalpha() for w in words]
        texts = [w.decode("utf-8", "replace") for w in words]
        letters = iter(self.joined([t for t, p in zip(texts, plain) if p], " "))
        others = iter(self.joined([t for t, p in zip(texts, plain) if not p], f" {BETWEEN} "))
        return [next(letters if p else others) for p in plain]


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordTable:
    """One table for all tasks that a Python worker runs."""
    encoder = BulkEncoder(definition)
    return WordTable(encoder, between_neighbours(word_neighbours(encoder.special)))


def ended_ids(words: WordTable, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts``, each followed by ``end_id``, and their number by text."""
    ids, counts = words.ids(texts)
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1


def write_token_files(docs: DataFrame, key: str, folder: str, tokenizer_file: str, end_id: int,
                      text: str = "text") -> DataFrame:
    """Encode ``docs`` in ascending order of ``key`` into files under ``folder``.

    Returns the manifest, which is stored beside the files as ``manifest``: ``part``
    (files in order), ``path``, ``n_docs`` and ``n_ids``. A task that runs again writes a
    new file; only the files in the manifest count."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    bits = bits_for(max(load_tokenizer(definition).get_vocab_size(), end_id + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, store, out = word_ids(definition), None, None
        rest, tables, n_ids = np.empty(0, np.uint32), [], 0
        for whole in batches:
            for batch in slices(whole, whole.column(1)):
                if out is None:
                    store, root = file_system(folder)
                    store.create_dir(root, recursive=True)
                    path = f"{root}/{uuid.uuid4().hex}.ids"
                    out = store.open_output_stream(path)
                ids, counts = ended_ids(words, batch.column(1), end_id)
                tables.append(pa.table({"key": batch.column(0), "n_tokens": pa.array(counts, pa.int64())}))
                n_ids += len(ids)
                rest = np.concatenate((rest, ids))
                full = len(rest) // BLOCK_IDS * BLOCK_IDS
                out.write(pack(rest[:full], bits))
                rest = rest[full:]
        if out is None:
            return
        out.write(pack(rest, bits))
        about = {"bits": bits, "block_ids": BLOCK_IDS, "n_ids": n_ids}
        table = pa.concat_tables(tables).replace_schema_metadata({"packing": json.dumps(about)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as w:
            w.write_table(table)
        footer = sink.getvalue().to_pybytes()
        out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
            (TaskContext.get().partitionId(), pa.int64()), (path, pa.string()),
            (table.num_rows, pa.int64()), (n_ids, pa.int64()))], ["part", "path", "n_docs", "n_ids"])

    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange(F.col("key"), F.xxhash64("text"))
               .sortWithinPartitions(F.col("key"), F.xxhash64("text")))
    ordered.mapInArrow(run, "part long, path string, n_docs long, n_ids long").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_footer(source) -> tuple[pa.Table, dict]:
    """The documents of an open token file, and how its ids are packed."""
    size = source.size()
    tail = source.read_at(16, size - 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a packed token file")
    length = int.from_bytes(tail[:8], "little")
    table = pa.ipc.open_stream(source.read_at(length, size - 16 - length)).read_all()
    return table, json.loads(table.schema.metadata[b"packing"])


def read_ids(source, about: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of an open token file, reading only their blocks."""
    per, bits = about["block_ids"], about["bits"]
    first = start // per * per
    end = min(-(-stop // per) * per, about["n_ids"])
    data = source.read_at(-(-(end - first) // 8) * bits, first // 8 * bits)
    return unpack(data, bits, end - first)[start - first:stop - first]


def read_token_files(manifest: DataFrame, folder: str, key: StructField,
                     at_once: int = 8 * BLOCK_IDS) -> DataFrame:
    """One row for each document of the files in ``manifest``: its key,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit integers).

    About ``at_once`` ids are in memory at a time; a longer document is read in
    steps."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
             .select("path", "before").repartition(max(1, manifest.count()), "path"))
    schema = StructType([key, *StructType.fromDDL("start long, n_tokens long, ids_crc32 long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(path) as source:
                    table, about = read_footer(source)
                    counts = table["n_tokens"].to_numpy()
                    stops = np.cumsum(counts)
                    sums, have, base = np.empty(len(counts), np.int64), np.empty(0, np.uint32), 0
                    for k, (a, b) in enumerate(zip((stops - counts).tolist(), stops.tolist())):
                        crc = 0
                        while a < b:
                            if a >= base + len(have):
                                base, have = a, read_ids(source, about, a, min(a + at_once, about["n_ids"]))
                            part = have[a - base:b - base]
                            crc = zlib.crc32(part.astype("<u4", copy=False), crc)
                            a += len(part)
                        sums[k] = crc
                    result = pa.table([table["key"], pa.array(stops - counts + first), pa.array(counts), pa.array(sums)],
                                      names=schema.names)
                    yield from result.combine_chunks().to_batches(max_chunksize=50_000)

    return files.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, key: str, tokenizer_file: str, end_id: int, text: str = "text",
                   folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, then read the files back: one row for each
    document, as ``read_token_files`` gives it. ``folder`` must be new; without it the
    files are kept in shared scratch storage until the process ends."""
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    manifest = write_token_files(docs, key, folder, tokenizer_file, end_id, text)
    return read_token_files(manifest, folder, docs.schema[key])

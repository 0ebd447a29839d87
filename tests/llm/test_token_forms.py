"""Fill-in-the-middle, SentencePiece ids and token alignment against plain versions, on
small made-up rows with NULLs, empty, long and repeated texts, marks and odd signs."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.middle_fill import PIECE_UNITS, joined, rearranged, restored, round_trip
from gridcast.llm.piece_codec import encode_pieces
from gridcast.llm.token_alignment import align_tokens, score_links

SCHEMA = "doc_id long, text string, n long, document string"
TEXTS = [None, "", " ", "one", "  two words\n", "a <P> mark", "é　ü x\x00y", "▁ sign▁s", "漢字 かな \U0001f600", "a    b  \t c",
         "<s> </s> <0x41> <|endoftext|>", "don't I'LL 12³   x", "=" * 300, " " * 70 + "x",
         " ".join(f"w{k % 977} é{k}" for k in range(3 * PIECE_UNITS)), "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 5, "old") for k, t in enumerate(TEXTS)] + [(None, "no id at all", 5, "old")] * 2 + [(3, "one", 5, "old")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("form", ["plain", "psm", "spm"])
def test_rearranged_texts_and_back(docs, form):
    first, second = 7, 23
    dice = F.struct(*[F.lit(v).cast("long").alias(k) for k, v in
                      (("first", first), ("second", second), ("form", 0), ("order", 0))])
    pieces = rearranged(docs, ["doc_id"], dice, fim_percent=0 if form == "plain" else 100, spm_percent=100 if form == "spm" else 0)
    made = sorted(joined(pieces, "output").collect(), key=str)
    back = sorted(joined(restored(pieces)).collect(), key=str)
    digests = sorted(round_trip(pieces).collect(), key=str)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in back) == sorted(
        (r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect())
    texts = {r.doc_id: r.text for r in back}
    for r, d in zip(made, digests):
        t = texts[r.doc_id]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", t)
        a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        parts = p, m, s = ["".join(u) for u in (units[:a], units[a:b], units[b:])]
        want = {"plain": t, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}
        kind = "plain" if not t or "<P>" in t else form
        sizes = (None, None) if kind == "plain" else (len(parts[0]), len(parts[1]))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), kind, *sizes, want[kind])
        assert (d.output_sha256, d.restored_sha256, d.text_sha256) == (sha(want[kind]), sha(t), sha(t))
    assert round_trip(rearranged(docs.limit(0), ["doc_id"], dice)).count() == 0


def test_piece_ids_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    rows = encode_pieces(docs, ["doc_id"], file).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = TEXTS[r.doc_id] or "" if r.doc_id is not None else "no id at all"
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r.decoded == model.decode(ids)
    assert encode_pieces(docs.limit(0), ["doc_id"], file).count() == 0


def test_alignment_equals_brute_force(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    one, other = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    signs = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def tokens(text):
        a = [(i, bytes(signs[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, other.id_to_piece(i)) for i in other.encode(text))]
        same = text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode()
        return (a, b) if same else ([], [])

    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    links, written = [], []
    for _, text in rows:
        sides = tokens(text)
        ends = [np.cumsum([len(t) for _, t in s]).tolist() for s in sides]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, after = [[[], []] for _ in cuts], {cut: n for n, cut in enumerate(cuts, 1)}
        for side in (0, 1):
            n = 0
            for (i, _), end in zip(sides[side], ends[side]):
                groups[n][side].append(i)
                n = after.get(end, n)
        links.append(Counter((a, b) for x, y in groups for a in x for b in y))
        written.append((len(sides[0]), len(sides[1]), len(groups), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)))
    held = Counter(p for of in links for p in of)
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = [(k, *w[:3], sum(of.values()), w[3], sum(n for p, n in of.items() if held[p] == best[p[0]]),
             sum(n * held[p] for p, n in of.items())) for (k, _), of, w in zip(rows, links, written)]
    for table_pairs in (500_000, 100, 0):
        got = score_links(align_tokens(docs, ["doc_id"], *files), table_pairs).drop("n_overlaps").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert score_links(align_tokens(docs.limit(0), ["doc_id"], *files)).count() == 0


@pytest.mark.parametrize("after", [[], [None], [""], ["two"]])
def test_alignment_keeps_a_text_that_ends_in_a_space(spark, after):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["one ", *after])], "doc_id long, text string").coalesce(1)
    first = align_tokens(docs, ["doc_id"], *files).filter("doc_id = 0").first()
    assert (first.n_a, first.n_b, first.n_groups) == (2, 2, 2)

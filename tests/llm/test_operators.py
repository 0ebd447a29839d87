"""Each corpus operator against a plain version on small made-up rows, with NULLs,
empty and repeated texts, ties, an empty table and extra columns."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.decontamination import find_contamination
from gridcast.llm.language_id import UNKNOWN, predict_languages
from gridcast.llm.license_scan import LICENSES, NOTICES, TEXTS, Matcher, license_text, scan_licenses
from gridcast.llm.quality_rules import score_quality
from gridcast.llm.shingle_join import near_duplicates
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.token_files import pack, pack_documents, unpack
from gridcast.llm.url_filter import judge_urls, rules_table
from gridcast.llm.warc_archive import archive_pages

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, place double"


def prose(seed: int, n: int, words: str = "alpha beta gamma delta epsilon zeta eta theta iota kappa") -> list[str]:
    r = random.Random(seed)
    return [r.choice(words.split()) + str(r.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 120)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(5, 110, 7)]
    chain = [" ".join(base[k:] + prose(k, k)) for k in (4, 8, 12, 16)]
    long = " ".join(prose(2, 30_000))
    return [None, "", "   \n\t ", "one", "Two words", " ".join(base), " ".join(base).upper(), *near, *chain, long, long + " x",
            "same same same same same same same same same same same same", "a b c d e\na b c d e\n" + " ".join(prose(3, 40)),
            "<|endoftext|> 12³ don't I'LL  \n\n x　y é é \U0001f600", *[" ".join(prose(k, 60)) for k in range(20, 40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 5, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def test_quality_statistics_and_verdicts(docs, texts):
    rows = {r.doc_id: r for r in score_quality(docs, ["doc_id"]).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert rows[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (rows[i].base_failed and rows[i].kept)
    assert rows[5].kept
    assert score_quality(docs.limit(0), ["doc_id"]).count() == 0


def test_mixture_follows_its_weights(spark):
    rows = [(k, "w " * 20, "big" if k < 3000 else "small" if k < 3400 else None) for k in range(3500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mix_copy", F.lit("old"))
    taken = mix_sources(docs, ["doc_id"], evenness=0.9, max_copies=6, block_tokens=500).cache()
    got = {r.source: r for r in taken.groupBy("source").agg(F.count("*").alias("n"), F.first("mix_weight").alias("w")).collect()}
    assert sum(r.w for r in got.values()) == pytest.approx(1)
    for r in got.values():
        assert r.n == pytest.approx(r.w * 3500, abs=2)
    assert got[None].n <= 600 and got["small"].n > 400
    assert taken.groupBy("doc_id", "mix_copy").count().filter("count > 1").count() == 0
    assert mix_sources(docs.limit(0), ["doc_id"]).count() == 0


def test_scripts_without_spaces_get_a_fair_share(spark):
    rows = [(k, "today we read a book" if k % 2 else "今天看書了", "spaced" if k % 2 else "unspaced") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix_sources(docs, ["doc_id"], evenness=0.0, max_copies=100)
    assert {(r.source, r.mix_weight, r.n) for r in taken.groupBy("source", "mix_weight").agg(F.count("*").alias("n")).collect()} == {
        ("spaced", 0.5, 200), ("unspaced", 0.5, 200)}


def test_contamination_in_one_and_several_parts(spark, docs, texts):
    w = texts[5].split()
    items = [(1, " ".join(w[10:30]).upper()), (2, "Two, words!"), (3, None), (4, "..."), (5, " ".join(w[60:73]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    runs = {}
    for i, t in items:
        v = plain(t)
        for k in range(max(1, len(v) - 12) if v else 0):
            runs.setdefault(tuple(v[k:k + 13]), set()).add(str(i))
    for limit in (10**7, 50):
        rows = {r.doc_id: r for r in find_contamination(docs, bench, ["doc_id"], max_chars=limit).collect()}
        for i, t in enumerate(texts):
            v, hit, of = plain(t), set(), set()
            for n in {len(r) for r in runs}:
                for k in range(len(v) - n + 1):
                    if tuple(v[k:k + n]) in runs:
                        hit |= set(range(k, k + n))
                        of |= runs[tuple(v[k:k + n])]
            r = rows[i]
            assert (r.n_words, r.n_hit, set(r["items"])) == (len(v), len(hit), of)
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(v))


def test_archive_reads_back_what_it_wrote(spark):
    big, other = "é" * 800, "x" * 1000
    pages = [(1, "http://A.example/x", big), (2, "http://b.example/?q=1\n2", big), (3, None, big), (4, "no url", other),
             (5, "http://a.example/x", "short"), (6, "http://a.example/x", "short"), (7, "http://ü.example/", None), (8, "", other)]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id").collect()}
    refers = {1: 3, 2: 3, 4: 8}
    for i, _, html in pages:
        data = (html or "").encode()
        assert tuple(got[i]) == (i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if i in refers else "response", refers.get(i))
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), "page_id").count() == 0


def test_captures_with_one_url_and_key_keep_their_payloads(spark):
    pages = [(None, "http://a.example/", "one"), (None, "http://a.example/", "two"), (1, "http://a.example/", "x" * 1000),
             (1, "http://a.example/", "y" * 2000), (1, "http://a.example/", "y" * 2000)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("another column"))
    got = Counter((r.page_id, r.payload_digest, r.record_type) for r in archive_pages(docs, "page_id").collect())
    assert got == Counter((i, hashlib.sha1(html.encode()).hexdigest(), "response") for i, _, html in pages)


def test_token_counts_and_files_equal_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")]
    encode = [lambda t, k=Tokenizer.from_file(f): k.encode(t or "", add_special_tokens=False).ids for f in files]
    counts = {r.doc_id: r for r in count_tokens(docs, ["doc_id"], files[0], table_size=100).collect()}
    for i, t in enumerate(texts):
        n = len(encode[0](t))
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len((t or "").encode()), n, n > 512)
    start = 0
    for i, r in enumerate(sorted(pack_documents(docs, "doc_id", files[1], 2).collect())):
        ids = [*encode[1](texts[i]), 2]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits, len(ids)) == ids).all()


def test_licences_are_confirmed_by_wording(spark):
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0.\nMore."), (2, "Released under CC BY-NC 4.0."),
            (3, "Licensed under the Apache License, Version 1.1."), (4, None), (5, "Nothing here.")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert [got[i].licenses for i in range(1, 6)] == [["Apache-2.0"], ["CC-BY-NC-4.0"], [], [], []]
    assert got[3].statements[0].nearest == "Apache-2.0" and set(got[3].statements[0].differences) == {"-1.1", "+2.0"}
    s = got[1].statements[0]
    assert rows[0][1][s.begin:s.end] == "Licensed under the Apache License, Version 2.0."


def test_every_licence_of_a_passage_is_found(spark):
    mit, apache = "Licensed under the MIT License", "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"{mit} or the Apache License, Version 2.0."), (2, f"{mit}.\n{apache}"), (3, f"Some words. {mit}. Others follow. {apache} End."),
            (4, f"{mit}.\nLicensed under the Apache License, Version 1.1.")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    places = {i: [t[s.begin:s.end] for s in got[i].statements] for i, t in rows}
    assert [got[i].licenses for i in range(1, 5)] == [["Apache-2.0", "MIT"]] * 3 + [["MIT"]]
    assert places[1] == [mit, "Apache License, Version 2.0."] and places[2] == places[3] == [f"{mit}.", apache]
    assert [s.license for s in got[4].statements] == ["MIT", "unknown"] and places[4][1].endswith("1.1.")


def test_licences_are_known_by_notice_identifier_and_terms():
    match = Matcher(LICENSES)
    found = lambda text: {s["license"] for s in match(text)}
    gpl = """it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
    apache = license_text("Apache-2.0")[1].rpartition("Licensed under the")
    assert found(gpl) == {"GPL-3.0"} and found("".join(apache[1:])) == {"Apache-2.0"}
    assert found("// SPDX-License-Identifier: MIT") == {"MIT"}
    assert found("SPDX-License-Identifier: (GPL-2.0-or-later WITH Some-exception OR ISC)") == {"GPL-2.0", "ISC"}
    for key in TEXTS:
        terms = re.sub(r"[\[\]<>]", "", license_text(key)[0])
        assert found(terms) == {key}
        # Made-up terms: the licence's own with a few words put in.
        half = terms.index(" ", len(terms) // 3)
        altered = f"{LICENSES[key][0]}\n\nCopyright 2020 Somebody\n\n{terms[:half]} except on Sundays{terms[half:]}"
        assert found(altered) == {"unknown"}
        assert {"-except", "-on", "-sundays"} <= set(match(altered)[0]["differences"])


def test_compression_chooses_the_licence():
    match = Matcher(LICENSES)
    for key, names in LICENSES.items():
        for name in [*names, *NOTICES.get(key, [])]:
            text = f"Some text about a house. {re.sub(r'[][]', '', name)}, and more about a garden."
            assert [s["license"] for s in match(text)] == [key], name
    blind = Matcher(LICENSES)
    blind.known[False]["MIT"] = blind.alone  # shrinks nothing, so it never wins
    assert [[s["license"] for s in m("Licensed under the MIT License.")] for m in (match, blind)] == [["MIT"], ["unknown"]]


def test_languages_of_held_out_documents(spark):
    samples = {"en": "the house and that which was there with thing", "de": "der und die nicht eine schule auch für zwischen",
               "fr": "les dans une être avec pour quelle où français"}
    rows = [(k, " ".join(prose(k, 40, samples[l])), l) for k, l in enumerate(list(samples) * 20)]
    rows += [(100, None, None), (101, "12 345 !", "en"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict_languages(docs, ["doc_id"], F.col("doc_id") % 4 == 2).collect()}
    assert all(got[i].lang_pred == l for i, _, l in rows[:60])
    assert all((got[i].lang_pred, got[i].score) == (UNKNOWN, 0) for i in (100, 101, 102))
    assert predict_languages(docs, ["doc_id"], F.lit(True)).filter("lang_pred <> 'und'").count() == 0


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
            for w in ([x.encode().lower() for x in words(t)] for t in texts)]
    group = list(range(len(sets)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    for rounds in (1, 3):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, "doc_id", rounds=rounds).collect()}
        assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_when_a_round_finds_no_pair(spark):
    # The longest texts, first and last in every shingle's group, hide the link between 1 and 2.
    base = prose(0, 24)
    hidden = [base + prose(1, 7), base, base[:-1] + ["changed"], base + prose(2, 7)]
    other = prose(50, 40)
    groups = lambda rows: {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string"), "doc_id", n_frequent=0).collect()}
    assert groups([]) == {}
    assert groups([prose(k, 30) for k in (60, 61, 62)]) == {0: 0, 1: 1, 2: 2}
    assert groups(hidden) == {0: 0, 1: 1, 2: 1, 3: 3}
    assert groups([*hidden, other, other[:-1] + ["changed"]]) == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (1, 0)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


def test_rules_and_links_judge_urls(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/">go</a>' for h in hosts)
    pages = [(1, "http://Sub.Bad.example/a?b", link("bad.example")), (2, "http://bad.example/ok/x", None), (3, None, "x"), (4, "none", ""),
             (5, "http://farm.test/", link("sub.bad.example")), (6, "http://nice.test#f", link("good.example")),
             (7, "http://good.example/", link("nice.test")), (8, "http://alone.test/", '<a href="/x">x</a>')]
    rules = rules_table(spark, ["bad.example/"], ["bad.example/ok/", "good.example/"])
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, ["page_id"]).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 9)] == [
        ("sub.bad.example", "/a", "bad.example/", "block"), ("bad.example", "/ok/x", "bad.example/ok/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("farm.test", "/", None, "block"), ("nice.test", "", None, "allow"),
        ("good.example", "/", "good.example/", "allow"), ("alone.test", "/", None, "allow")]


def test_one_bad_link_among_many_blocks_no_host(spark):
    link = lambda host, n=1: f'<a href="https://{host}/">go</a>' * n
    pages = [(1, "http://bad.example/", None), (2, "http://clean.test/", link("bad.example") + link("other.test", 99)),
             (3, "http://fan.test/", link("clean.test", 5)), (4, "http://farm.test/", link("bad.example", 3) + link("other.test", 2)),
             (5, "http://other.test/", None)]
    rules = rules_table(spark, ["bad.example/"], [])
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, ["page_id"]).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}

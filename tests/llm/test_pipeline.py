"""Each stage of the corpus pipeline on small made-up documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from gridcast.llm.queries import END_ID, tokenizer
from tests.llm.test_operators import SCHEMA, prose

COPIED = " ".join(prose(90, 40))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", COPIED), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, texts, source=lambda i: "web"):
    return spark.createDataFrame([(i, t, "en", source(i), 1, 0.5) for i, t in texts], SCHEMA)


def test_quality_stage_decides_by_row(spark, data_dir):
    good = [" ".join(prose(k, 80)) for k in range(20)]
    docs = table(spark, [*enumerate(good), (None, good[0]), (None, "too short"), (30, None), (31, "")])
    kept = pipeline.keep_good_quality(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([*enumerate(good), (None, good[0])])


def test_duplicate_stage_keeps_one_of_each_group(spark, data_dir):
    base = prose(1, 100)
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (20, 50)]
    docs = table(spark, [(5, " ".join(base)), (7, near[0]), (6, near[1]), (8, " ".join(prose(2, 100))), (9, ""), (10, ""), (None, "x")])
    kept = pipeline.keep_one_of_duplicates(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([5, 8, 9, 10, None])


def test_decontamination_stage_drops_copies_of_items(spark, data_dir):
    clean = " ".join(prose(3, 100))
    docs = table(spark, [(1, clean), (2, f"{clean} {COPIED.upper()}"), (3, COPIED), (4, None), (None, COPIED), (None, clean)])
    kept = pipeline.drop_benchmark_copies(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, clean), (4, None), (None, clean)])


def test_mixture_reaches_the_token_files_in_its_order(spark, data_dir):
    from tokenizers import Tokenizer

    docs = table(spark, [(k, " ".join(prose(k, 20))) for k in range(300)], lambda i: "small" if i < 20 else "big")
    mixed = pipeline.mix_to_target_weights(spark, docs, data_dir)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    taken = Counter(r.doc_id for r in rows)
    assert min(taken[k] for k in range(20)) > 1 and max(taken.values()) <= 4
    packed = sorted(pipeline.write_token_ids(spark, mixed, data_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in packed] == [r.doc_id for r in rows]
    encode, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode, 0
    for r, doc in zip(packed, rows):
        ids = np.array([*encode(doc.text, add_special_tokens=False).ids, END_ID], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_stages_run_over_an_empty_table(spark, data_dir):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0

"""From raw documents to training files, in five stages.

Each stage takes what the one before kept and is stored before the next begins, so
that executors lost in a stage cost no work of earlier ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import find_contamination
from gridcast.llm.quality_rules import score_quality
from gridcast.llm.queries import END_ID, tokenizer
from gridcast.llm.shingle_join import near_duplicates
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.token_files import pack_documents
from gridcast.session import discard, materialize, output_dir, scratch_folders
from gridcast.sources.tables import read_table


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as a struct beside its text, so that decisions apply to rows, not ids."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose posterior quality is good enough."""
    return score_quality(whole_rows(docs), ["row"]).filter("kept").select("row.*")


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; documents
    without an id stay."""
    dropped = near_duplicates(docs, "doc_id").filter("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without more than a trace of benchmark items."""
    found = find_contamination(whole_rows(docs), read_table(spark, data_dir, "benchmark"), ["row"])
    return found.filter("not contaminated").select("row.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' target weights and in the order of
    the mixture; a document that is taken more than once has as many rows, far apart."""
    return mix_sources(docs, ["doc_id"]).orderBy("mix_order", "mix_copy", "doc_id").select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token files of the documents as they lie, in a new folder of the session's
    output folder, with a row for each document in them."""
    folder = output_dir(spark, f"token_files/{uuid.uuid4().hex}")
    placed = docs.select(F.struct(F.monotonically_increasing_id().alias("place"), "doc_id").alias("key"), "text")
    packed = pack_documents(placed, "key", tokenizer("word_bpe_49k.json"), END_ID, folder=folder)
    return packed.select("key.doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_target_weights),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        before = scratch_folders()
        done = materialize(stage(spark, docs, data_dir))
        discard(docs, *(scratch_folders() - before - {done._gridcast_path}))
        docs = done
    return docs

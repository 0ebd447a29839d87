"""The operators applied to whole tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import find_contamination
from gridcast.llm.language_id import predict_languages
from gridcast.llm.license_scan import scan_licenses
from gridcast.llm.middle_fill import rearranged, round_trip
from gridcast.llm.piece_codec import encode_pieces
from gridcast.llm.quality_rules import score_quality
from gridcast.llm.shingle_join import near_duplicates
from gridcast.llm.source_mixing import mix_sources
from gridcast.llm.token_alignment import align_tokens, score_links
from gridcast.llm.token_counts import count_tokens
from gridcast.llm.token_files import pack_documents
from gridcast.llm.url_filter import judge_urls, rules_table
from gridcast.llm.warc_archive import archive_pages
from gridcast.sources.tables import read_table

END_ID = 2


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, base limits and posterior quality of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), ["doc_id"])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus remixed to even source weights: every document that is taken,
    once for each copy."""
    return mix_sources(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "source", "mix_copy", "mix_weight", "mix_order")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"), ["doc_id"])
    items = F.sha2(F.array_join(F.array_sort("items"), ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated", "spans")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its WARC record has it, found through the capture index."""
    return archive_pages(read_table(spark, data_dir, "pages"), "page_id")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), ["doc_id"], tokenizer("byte_bpe_50k.json"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return predict_languages(read_table(spark, data_dir, "documents"), ["doc_id"], held_out)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), "doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every web page, by URL rules and the link graph."""
    rules = rules_table(spark, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])
    return judge_urls(read_table(spark, data_dir, "pages"), rules, ["page_id"])


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed token files, described as read back."""
    return pack_documents(read_table(spark, data_dir, "documents"), "doc_id", tokenizer("word_bpe_49k.json"), END_ID)


def middle_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, or left plain, and
    restored again. A document's id decides its cuts and form."""
    seed = F.sha2(F.concat(F.lit("42:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    dice = F.struct(*[F.conv(F.substring(seed, 1 + 8 * k, 8), 16, 10).cast("long").alias(name)
                      for k, name in enumerate(("first", "second", "form", "order"))])
    pieces = rearranged(read_table(spark, data_dir, "documents"), ["doc_id"], dice)
    return round_trip(pieces).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                     "restored_sha256", "text_sha256")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and what they decode to, as digests."""
    coded = encode_pieces(read_table(spark, data_dir, "documents"), ["doc_id"], tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two tokenizers with the same text in every document, and how common
    these pairs are in the corpus."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), ["doc_id"], tokenizer("byte_bpe_50k.json"),
                           tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")

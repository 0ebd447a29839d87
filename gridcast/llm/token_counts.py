"""Token counts without token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
inside each one, so a text's token count is the sum over its pre-tokens. Each
task counts the pieces of a distinct pre-token once, keeps the counts in a
bounded table and joins them to the pre-token frequencies of every document.
Nothing is shuffled: frequencies are as large as the text itself, whereas the
table refills in seconds on any executor.

Defined cases: a NULL text counts as empty and has no tokens; repeated rows are
counted alike; texts of any length are counted whole.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text_tasks import map_texts

# How byte-level BPE cuts text: contractions, then letters, digits or other
# signs with one space before them, then white space.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class PieceCounts(dict):
    """Pieces by pre-token; a new pre-token is counted when first asked for."""

    def __init__(self, tokenizer, limit: int):
        self.tokenizer, self.limit = tokenizer, limit

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        n = self[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        return n


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def count_tokens(docs: DataFrame, keys: list[str], tokenizer_file: str, text: str = "text",
                 max_tokens: int = 512, table_size: int = 1_000_000) -> DataFrame:
    """``keys`` of every document with ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``max_tokens``).

    ``tokenizer_file`` is a byte-level BPE definition of the tokenizers library,
    read where this is called and sent to the executors. Its special tokens
    count as one token where they stand in a text, as the library has it."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]

    def prepare():
        counts = PieceCounts(load_tokenizer(definition), table_size)
        find = regex.compile(PRE_TOKEN).findall
        between = regex.compile("|".join(regex.escape(s) for s in special) or r"(?!)")

        def tokens(t: str | None) -> int:
            if not t:
                return 0
            parts = between.split(t) if any(s in t for s in special) else [t]
            return len(parts) - 1 + sum(n * counts[p] for part in parts
                                        for p, n in Counter(find(part)).items())

        return lambda texts: [pa.array([tokens(t) for t in texts], pa.int64())]

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    return (map_texts(sized, [*keys, "n_bytes"], text, "n_tokens long", prepare)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))

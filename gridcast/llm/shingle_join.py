"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their shingle sets' intersection is at least
``percent`` of their union. Such a pair must share a shingle among the first few
of both sets, in any order of shingles that all documents keep; with rare
shingles first, few others share one. So:

1. Equal sets become one class, and shingles that many documents share are
   counted; the most frequent go last in the order.
2. Each set's prefix is dealt out by shingle. Within a shingle's group, all
   members are first compared to the group's smallest document, not to each
   other: large groups of copies link up in one round.
3. Pairs must pass the filters on length, position and the sets' parts, then are
   verified on the texts, once per pair.
4. Only members that are still in different components are compared further,
   first to one more document, at last with all others. So no link between
   components is lost, and no group emits all its pairs.

Defined cases: a text without words, or NULL, has an empty set and links with
nothing; rows of one key count as one document; rows without a key are returned
with no component of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridcast.llm.components import connected_components
from gridcast.llm.shingles import Shingler, mix
from gridcast.llm.text_tasks import slices
from gridcast.session import discard, materialize

PARTS = 32  # equal ranges of hashes by which sets are compared before their texts
FLUSH = 4_000_000
SLICE = 512 << 10
ID_BITS = 1 << 23


def describe_sets(docs: DataFrame, size: int, often: int) -> DataFrame:
    """A row for each document (``doc``, ``n`` shingles, digest ``x``, ``y``,
    ``parts``) and, with ``doc`` NULL, rows of shingles ``x`` that ``n`` documents
    (at least ``often``) of a stretch of the input share."""
    kind = docs.schema["doc"]
    schema = StructType([kind, *StructType.fromDDL("n long, x long, y long, parts array<int>, shared boolean").fields])

    def run(batches):
        shingler, kept, total = Shingler(size), [], 0

        def frequent():
            # Sorted in place: a worker holds these hashes once, not several times over.
            values = np.concatenate(kept)
            kept.clear()
            values.sort()
            last = values[often - 1:]
            shared = np.unique(last[last == values[:len(last)]])
            counts = np.searchsorted(values, shared, "right") - np.searchsorted(values, shared)
            values = shared
            return pa.RecordBatch.from_arrays([
                pa.nulls(len(values), key_type), pa.array(counts.astype(np.int64)), pa.array(values.view(np.int64)),
                pa.nulls(len(values), pa.int64()), pa.nulls(len(values), pa.list_(pa.int32())),
                pa.array(np.ones(len(values), bool))], schema.names)

        for whole in batches:
            key_type = whole.column(0).type
            for batch in slices(whole, whole.column(1), SLICE):
                sets = shingler.sets(batch.column(1).to_pylist())
                digest = lambda salt: pa.array(np.array([mix(s + np.uint64(salt)).sum(dtype=np.uint64) for s in sets],
                                                        np.uint64).view(np.int64))
                parts = [np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=PARTS) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()), digest(0), digest(1 << 40),
                    pa.array(parts, pa.list_(pa.int32())), pa.array(np.zeros(len(sets), bool))], schema.names)
                kept += sets
                total += sum(map(len, sets))
                if total > FLUSH:
                    yield frequent()
                    total = 0
        if kept:
            yield frequent()

    return docs.mapInArrow(run, schema)


def prefixes(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """The first shingles of each set, rare ones first: ``shingle``, ``doc``,
    ``n`` and ``place`` (from 0). ``frequent`` has the shingles that go last."""
    schema = StructType([StructField("shingle", StructType.fromDDL("x long")["x"].dataType), docs.schema["doc"],
                         *StructType.fromDDL("n int, place int").fields])
    order = np.argsort(frequent)
    known = frequent[order]

    def first(s: np.ndarray) -> np.ndarray:
        n = len(s)
        length = n - -(-percent * n // 100) + 1
        if len(known):
            at = np.minimum(np.searchsorted(known, s), len(known) - 1)
            late = known[at] == s
            if late.any():
                rare = s[~late]
                if len(rare) >= length:
                    return rare[:length]
                return np.concatenate((rare, s[late][np.argsort(order[at[late]])]))[:length]
        return s[:length]

    def run(batches):
        shingler = Shingler(size)
        for whole in batches:
            for batch in slices(whole, whole.column(1), SLICE):
                sets = shingler.sets(batch.column(1).to_pylist())
                heads = [first(s) if len(s) else s for s in sets]
                lengths = np.array([len(h) for h in heads])
                rows = np.repeat(np.arange(len(sets)), lengths)
                place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(heads).view(np.int64)), batch.column(0).take(pa.array(rows)),
                    pa.array(np.array([len(s) for s in sets], np.int32)[rows]), pa.array(place.astype(np.int32))],
                    schema.names)

    return docs.mapInArrow(run, schema)


def may_link(a: str, b: str, percent: int) -> Column:
    """Length and position filters for two members (n, place) of a shingle's group."""
    na, nb, pa_, pb = (F.col(f"{x}.{y}") for y in ("n", "place") for x in (a, b))
    lengths = 100 * F.least(na, nb) >= percent * F.greatest(na, nb)
    # If this is their first shared shingle, they share no more than what follows.
    return lengths & ((100 + percent) * F.least(na - pa_, nb - pb) >= percent * (na + nb))


def star_pairs(members: DataFrame, smallest: bool, percent: int) -> DataFrame:
    """One document of each shingle's group with every member of other components."""
    pick = F.min if smallest else F.max
    lead = members.groupBy("shingle").agg(
        pick(F.struct("component", "doc", "at")).alias("lead"),
        F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("shingle", "lead")
    return (members.join(lead, "shingle").filter(F.col("component") != F.col("lead.component"))
            .filter(may_link("at", "lead.at", percent))
            .select(F.least("doc", "lead.doc").alias("a"), F.greatest("doc", "lead.doc").alias("b")))


def rest_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of a shingle's group that lie in different components. Pairs are
    sought from the members outside the group's largest component, so that its
    members never meet each other."""
    largest = (members.groupBy("shingle", "component").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("different"))
               .filter("different > 1").select("shingle", F.col("most.component").alias("largest")))
    opened = members.join(largest, "shingle")
    outside = opened.filter("component <> largest").select(
        "shingle", F.col("doc").alias("other"), F.col("at").alias("other_at"), F.col("component").alias("other_component"))
    return (outside.join(opened, "shingle").filter("component <> other_component and (component = largest or doc < other)")
            .filter(may_link("at", "other_at", percent))
            .select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")))


def similar_parts(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: what two sets share is at most what each part of them can share."""
    of = lambda x: classes.select(F.col("class").alias(x), F.col("parts").alias(f"parts_{x}"), F.col("n").alias(f"n_{x}"))
    common = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, n: s + n)
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .filter((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b").distinct())


def some_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc`` is in ``ids``, and a few others: a bit map of
    fixed size spares shuffling all texts to find them."""
    bit = F.pmod(F.xxhash64("doc"), F.lit(ID_BITS))
    marked = (ids.select(bit.alias("bit")).groupBy((F.col("bit") / 32).cast("int").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 32))")).alias("bits")).toPandas())
    words = np.zeros(ID_BITS // 32, np.uint32)
    words[marked["word"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        for batch in batches:
            bits = batch.column(2).to_numpy()
            keep = (shared.value[bits // 32] >> (bits % 32).astype(np.uint32)) & 1
            yield batch.select([0, 1]).filter(pa.array(keep.astype(bool)))

    return docs.withColumn("bit", bit).mapInArrow(run, docs.schema)


def verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that link, by the shingles of their texts."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    texts = materialize(some_texts(docs, ids))
    both = (pairs.join(texts.withColumnsRenamed({"doc": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"doc": "a", "text": "text_a"}), "a").select("a", "b", "text_a", "text_b"))

    def run(batches):
        shingler, last, known = Shingler(size), None, None
        for whole in batches:
            for batch in slices(whole, whole.column(3), SLICE):
                texts_a = batch.column(2).to_pylist()
                keep = []
                for t, s in zip(texts_a, shingler.sets(batch.column(3).to_pylist())):
                    if t != last:  # joined rows come in order of a
                        last, known = t, shingler.sets([t])[0]
                    n = len(np.intersect1d(known, s, assume_unique=True))
                    keep.append(100 * n >= percent * (len(known) + len(s) - n) > 0)
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    links = materialize(both.mapInArrow(run, pairs.schema))
    discard(texts)
    return links


def near_duplicates(docs: DataFrame, key: str, text: str = "text", size: int = 5, percent: int = 80,
                    n_frequent: int = 100_000, rounds: int = 3) -> DataFrame:
    """``key`` of every document with ``n_shingles`` and ``component_id``, the
    smallest key that its links reach (its own if it has none).

    ``n_frequent`` shingles at most are put last in the order, which costs time
    but no links if there are more. In the last of ``rounds`` all remaining
    pairs are compared, in the others pairs with one document of a group."""
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = materialize(describe_sets(docs, size, often=4))
    sets = found.filter("not shared").drop("shared")
    top = (found.filter("shared").groupBy("x").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "x").limit(n_frequent)
           .toPandas().sort_values(["n", "x"]))
    frequent = top["x"].to_numpy(np.int64).view(np.uint64)

    # Classes of equal sets, named by their smallest document; from here on only these are compared.
    classes = materialize(sets.filter("n > 0 and doc is not null").groupBy("n", "x", "y")
                          .agg(F.min("doc").alias("class"), F.first("parts").alias("parts")))
    heads = prefixes(docs.filter("doc is not null"), size, percent, frequent)
    shared = heads.groupBy("shingle").agg(F.count("*").alias("members")).filter("members > 1")
    groups = materialize(heads.join(shared, "shingle").join(classes.select(F.col("class").alias("doc")).distinct(), "doc")
                         .select("shingle", "doc", F.struct("n", "place").alias("at")))

    links = components = tried = None
    for k in range(rounds):
        members = groups.withColumn("component", F.col("doc")) if components is None else (
            groups.join(components.withColumnRenamed("node", "doc"), "doc", "left")
            .withColumn("component", F.coalesce("component", "doc")))
        pairs = star_pairs(members, k % 2 == 0, percent) if k < rounds - 1 else rest_pairs(members, percent)
        pairs = similar_parts(pairs.distinct(), classes, percent)
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        if not pairs.head(1):
            discard(pairs)  # later rounds compare other members
            continue
        found_now = verify(pairs, docs, size, percent)
        tried = pairs if tried is None else tried.union(pairs)
        links = found_now if links is None else links.union(found_now)
        components = materialize(connected_components(links))
    discard(groups)
    named = sets.join(classes.drop("parts"), ["n", "x", "y"], "left")
    if components is not None:
        named = named.join(components.withColumnRenamed("node", "class"), "class", "left")
    else:
        named = named.withColumn("component", F.col("class"))
    return named.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                        F.coalesce("component", "class", "doc").alias("component_id"))

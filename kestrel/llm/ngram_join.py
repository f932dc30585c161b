"""Near-duplicate documents: an exact Jaccard join on word shingles by grouped prefixes.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 80 per cent.  Such sets share a shingle within their
*prefixes*: the first fifth of each set when all sets are sorted in one common
order, rare shingles first.  So only documents with a common prefix shingle
are compared.

- The order comes from a table of fixed size: how often each of ``BUCKETS``
  hash buckets was hit.  Any common order gives exact results; this one keeps
  widespread passages out of the prefixes.
- Documents with equal sets are one *class*, and classes with equal prefixes
  and sizes form one *group*; groups are paired first and then expanded.
- A large group of near copies is not compared pair by pair.  Its members are
  first compared with a few hubs.  What these links join needs no further
  comparison; all pairs left between different components are compared.
- A pair is dropped unread if too few shingles are left after the first that both
  share, or if the signatures of the sets differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.text_batches import Words, scrambled, text_slices, window_hashes, with_columns
from kestrel.operators.components import connected_components
from kestrel.session import ScratchTables, broadcast_or_merge
from kestrel.sources.tables import load_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 80  # per cent
BUCKETS = 1 << 18
#: Hubs that each member of a crowd is compared with at most, for any number of shared shingles.
HUB_CHOICES = 8
#: Words of 64 bits in a set's signature.
SIGNATURE_WORDS = 32
#: Words it is folded into where it travels with every shingle.
FOLDED_WORDS = 8


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text in turn, and where each text's begin.

    A text with fewer words than a shingle has one, of all its words.
    """
    words = Words(texts, lower_case=True)
    hashes = words.hashes()
    shingles = window_hashes(hashes, size)
    at = np.flatnonzero(words.row[: len(shingles)] == words.row[size - 1 :][: len(shingles)])
    rows, values = words.row[at], shingles[at]
    short = [
        (r, window_hashes(hashes[words.first[r] : words.first[r + 1]], int(n))[0] ^ np.uint64(n))
        for r, n in enumerate(words.count.tolist()) if 0 < n < size
    ]
    if short:
        rows = np.concatenate([rows, [r for r, _ in short]])
        values = np.concatenate([values, np.array([v for _, v in short], dtype=np.uint64)])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    rows, values = rows[new], values[new]
    return values, np.searchsorted(rows, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per set, for each of 64 * SIGNATURE_WORDS bits, whether an odd number of its shingles fall on it.

    Two sets differ in at least as many shingles as their signatures in bits.
    """
    width, out = 64 * SIGNATURE_WORDS, []
    for at in range(0, len(first) - 1, 1000):
        borders = first[at : at + 1001]
        row = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        bit = (shingles[borders[0] : borders[-1]] >> np.uint64(40)).astype(np.int64) % width
        odd = np.bincount(row * width + bit, minlength=(len(borders) - 1) * width) & 1
        out.append(np.packbits(odd.astype(bool).reshape(-1, width), axis=1).view(np.int64))
    return np.concatenate(out)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)) % np.uint64(BUCKETS)


def bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many (document, shingle) pairs fall into each bucket, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            texts = batch.column(0)
            sizes = pa.compute.binary_length(texts).fill_null(0).to_pylist()
            for start, stop in text_slices(sizes):
                shingles, _ = shingle_sets(texts.slice(start, stop - start))
                counts += np.bincount(_bucket(shingles).astype(np.int64), minlength=BUCKETS)
        hit = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(hit, pa.int32()), pa.array(counts[hit])], ["bucket", "hits"])

    found = docs.select(F.col(f"`{text}`")).mapInArrow(count, "bucket int, hits long")
    total = found.groupBy("bucket").agg(F.sum("hits").alias("hits")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[total["bucket"].to_numpy()] = total["hits"].to_numpy()
    return counts


def prefix_length(size: np.ndarray, similarity: int = MIN_SIMILARITY) -> np.ndarray:
    """Shingles of a set of which one at least is shared with any similar set."""
    return size - (similarity * size + 99) // 100 + 1


def with_prefixes(docs: DataFrame, counts: np.ndarray, text: str, keep: list[str], similarity: int) -> DataFrame:
    """Add set size, a key of the set, a key of its prefix, and the prefix itself, with common shingles marked."""
    hits = docs.sparkSession.sparkContext.broadcast(counts)
    common = 2 * int(counts.mean()) + 100

    def sort_sets(texts: pa.Array) -> dict[str, object]:
        shingles, first = shingle_sets(texts)
        sizes = np.diff(first)
        frequency = hits.value[_bucket(shingles).astype(np.int64)]
        row = np.repeat(np.arange(len(texts)), sizes)
        order = np.lexsort((shingles, frequency, row))
        lengths = np.where(sizes > 0, prefix_length(sizes, similarity), 0)
        inside = np.arange(len(shingles)) - np.repeat(first[:-1], sizes) < np.repeat(lengths, sizes)
        chosen = order[inside]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        tokens = shingles[chosen].view(np.int64)
        digest = lambda values, borders: [xxhash.xxh3_128_digest(values[a:b].tobytes()) for a, b in zip(borders[:-1], borders[1:])]
        place = np.arange(len(chosen), dtype=np.int32) - np.repeat(ends[:-1], lengths).astype(np.int32)
        prefix = pa.StructArray.from_arrays([pa.array(tokens), pa.array(place), pa.array(frequency[chosen] > common)], ["token", "at", "common"])
        return {
            "n_shingles": sizes, "signature": pa.array(list(signatures(shingles, first)), pa.list_(pa.int64())),
            "set_key": pa.array(digest(shingles, first), pa.binary()),
            "prefix_key": pa.array(digest(tokens, ends), pa.binary()),
            "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), prefix),
        }

    fields = "n_shingles long, signature array<long>, set_key binary, prefix_key binary, prefix array<struct<token:long, at:int, common:boolean>>"
    return with_columns(docs, sort_sets, fields, text, keep)


def _enough_left(n: str, i: str, m: str, j: str, similarity: int) -> str:
    """Whether sets of sizes n and m can be similar enough if the first shingle they share is at places i and j.

    All shared shingles then stand from there on.  A similar pair passes at its
    first shared shingle, so it is not lost when it fails at later ones.
    """
    return f"{100 + similarity} * least({n} - {i}, {m} - {j}) >= {similarity} * ({n} + {m})"


def _may_be_similar(n: str, m: str, x: list[str], y: list[str], similarity: int) -> str:
    """Whether sets of sizes n and m can be similar enough, given the words of their signatures."""
    bits = " + ".join(f"bit_count({a} ^ {b})" for a, b in zip(x, y))
    return f"{100 - similarity} * ({n} + {m}) >= {100 + similarity} * ({bits})"


class SetComparison:
    """Compares the shingle sets of given pairs of documents, reading only the texts it needs."""

    def __init__(self, docs: DataFrame, members: DataFrame, similarity: int, scratch: ScratchTables):
        self.docs, self.members, self.similarity, self.scratch = docs, members, similarity, scratch

    def linked(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that are similar enough.  Signatures rule out most others before any text is read."""
        side = lambda *names: self.members.select(*[F.col(c).alias(n) for c, n in zip(("class", "n", "signature"), names)])
        words = lambda column: [f"{column}[{i}]" for i in range(SIGNATURE_WORDS)]
        likely = (
            pairs.join(side("a", "n", "s"), "a").join(side("b", "m", "t"), "b")
            .where(_may_be_similar("n", "m", words("s"), words("t"), self.similarity)).select("a", "b")
        )
        likely = self.scratch.store(likely, f"{name}-likely")
        needed = self.scratch.store(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), f"{name}-ids")
        texts = self.docs.join(broadcast_or_merge(needed), "id", "left_semi")

        def list_sets(column: pa.Array) -> dict[str, object]:
            shingles, first = shingle_sets(column)
            return {"shingles": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))}

        sets = self.scratch.store(with_columns(texts, list_sets, "shingles array<long>", "text", ["id"]), f"{name}-sets")
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        common, both = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
        similar = likely.join(left, "a").join(right, "b").where(100 * common >= self.similarity * (both - common))
        return self.scratch.store(similar.select("a", "b"), name)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that a chain of links leads to, the
    document's own included.  Documents without words (null, empty or blank
    texts) are linked with nothing.  ``doc_id`` must be unique and not null.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    scratch = ScratchTables(docs.sparkSession, "ngram-join")
    prefixes = with_prefixes(docs, bucket_counts(docs, "text"), "text", ["id"], similarity)

    # Documents by class (equal sets) and group (equal prefixes and sizes), each named by its smallest id.
    keys = scratch.store(prefixes.select("id", "n_shingles", "signature", "set_key", "prefix_key"), "keys")
    classes = keys.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("class"), F.first("n_shingles").alias("n"), F.first("prefix_key").alias("prefix_key"),
        F.first("signature").alias("signature"),
    )
    groups = classes.groupBy("prefix_key", "n").agg(F.min("class").alias("group"))
    members = scratch.store(classes.join(groups, ["prefix_key", "n"]).select("class", "group", "n", "signature"), "members")

    # Prefix shingles that more than one group has.  Rare ones are few enough to be looked at side by side.
    postings = prefixes.select("id", F.explode("prefix").alias("p")).select("id", "p.*")
    beside = Window.partitionBy("token", F.when(F.col("common"), F.col("id"))).orderBy("id")
    repeated = postings.select("id", "token", "at", "common", F.lag("id").over(beside).alias("p"), F.lead("id").over(beside).alias("q"))
    leaders = members.where("class = group").select(F.col("group").alias("id"), "n")
    postings = scratch.store(
        repeated.where("common or p is not null or q is not null").join(leaders, "id").select("id", "n", "token", "at"), "postings"
    )
    # Members of a group share all of its prefix, so the group itself counts as one more common shingle.
    crowds = members.groupBy("group").agg(F.count("*").alias("c")).where("c > 1").select("group")
    compare = SetComparison(docs, members, similarity, scratch)

    # First comparisons: members with the first of their group, groups with a few hubs per crowd.
    choice = F.pmod("token", F.lit(HUB_CHOICES))
    hubs = postings.groupBy("token").agg(F.min(F.struct(F.xxhash64("id", choice).alias("h"), "id", "n", "at")).alias("hub"))
    to_hubs = (
        postings.join(hubs, "token").where("id <> hub.id").where(_enough_left("n", "at", "hub.n", "hub.at", similarity))
        .select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b"))
    )
    in_group = members.where("class <> group").select(F.col("class").alias("a"), F.col("group").alias("b"))
    links = compare.linked(to_hubs.unionByName(in_group).distinct(), "links")

    # All comparisons left: between components that share a shingle, each member of one with each of the other.
    joined = connected_components(links, "a", "b")
    # Several words of a signature folded into one: still a bound, and short enough to travel with each shingle.
    s, t = [f"s{k}" for k in range(FOLDED_WORDS)], [f"t{k}" for k in range(FOLDED_WORDS)]
    folded = [F.expr(" ^ ".join(f"signature[{i}]" for i in range(k, SIGNATURE_WORDS, FOLDED_WORDS))).alias(name) for k, name in enumerate(s)]
    columns = ["token", "at", "class", "n", "component", *s]
    place = members.join(joined, members["class"] == joined["node"], "left").select(
        "class", "group", "n", F.coalesce("component", "class").alias("component"), *folded
    )
    by_token = postings.select("token", "at", F.col("id").alias("group")).join(place, "group")
    by_group = place.join(crowds, "group").withColumns({"token": F.xxhash64("group"), "at": F.lit(0)})
    listed = by_token.select(*columns).unionByName(by_group.select(*columns))
    mixed = listed.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("token")
    listed = scratch.store(listed.join(mixed, "token").select(*columns), "unjoined")
    left, right = listed.toDF("token", "i", "a", "n", "component", *s), listed.toDF("token", "j", "b", "m", "other", *t)
    between = (
        # All of this is part of the join condition, so only likely pairs leave the join.
        left.join(right, "token").where("component < other").where(_enough_left("n", "i", "m", "j", similarity))
        .where(_may_be_similar("n", "m", s, t, similarity)).select("a", "b").distinct()
    )
    links = links.unionByName(compare.linked(between, "more-links"))
    final = connected_components(links, "a", "b")
    labels = scratch.store(
        classes.select("set_key", "class").join(final.withColumnRenamed("node", "class"), "class", "left")
        .select("set_key", F.coalesce("component", "class").alias("component")), "labels",
    )
    scratch.drop(*scratch.names - {"keys", "labels"})
    return keys.join(labels, "set_key", "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every row of ``documents``."""
    return near_duplicates(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))

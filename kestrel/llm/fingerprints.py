"""SimHash fingerprints of documents, and the search for all fingerprints within a few bits.

Every term of a text, a word with the one after it, votes on each bit of the
fingerprint: for 1 if its hash has the bit set and for 0 if not, with as many
votes as the word has characters.  Texts that share most terms agree in most votes, and
so the share of equal bits measures how alike they are.

Two fingerprints that differ in at most ``radius`` bits agree in whole blocks:
cut into ``radius + 2`` blocks, at least two are the same in both.  So there is
one table for each choice of two blocks, with those blocks moved to the front
as its key, and a search looks only at the rows with an equal key.

All work is done by built-in functions, without Python workers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.sources.tables import load_table

#: Bits of a fingerprint: two 64-bit words.
BITS = 128


def add_fingerprints(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns with the fingerprint of their texts, as a pair of 64-bit words ``f0`` and ``f1``.

    The keys must tell the rows apart.  Texts without words (null, empty or
    blank) get a fingerprint without any bit set.  A table that is dealt out by
    one of the keys is not shuffled again.
    """
    columns = [F.col(f"`{k}`") for k in keys]
    words = F.filter(F.split(F.lower(F.col(f"`{text}`")), r"[ \t-\r]+"), lambda w: w != "")
    # Each word with the one after it; the last stands alone.
    pairs = F.arrays_zip(F.col("__words").alias("word"), F.slice("__words", 2, F.greatest(F.size("__words"), F.lit(0))).alias("following"))
    terms = df.select(*columns, words.alias("__words")).select(*columns, F.explode_outer(pairs).alias("__term"))
    hashed = terms.select(
        *columns, F.xxhash64("__term.word", "__term.following").alias("h0"), F.xxhash64("__term.following", "__term.word", F.lit(1)).alias("h1"),
        F.coalesce(F.length("__term.word"), F.lit(0)).cast("long").alias("weight"),
    )
    # One sum counts the votes for two bits, i and i + 32, in the halves of a long: half the sums, and short enough to compile.
    votes = [
        F.expr(f"sum((shiftrightunsigned(h{n}, {i}) & {1 << 32 | 1}L) * weight)").alias(f"v{n}_{i}") for n in (0, 1) for i in range(32)
    ]
    counted = hashed.groupBy(*columns).agg(F.sum("weight").alias("all"), *votes)
    bit = lambda count, i: f"IF(2 * ({count}) > all, {1 << i if i < 63 else -(1 << 63)}L, 0L)"
    word = lambda n: " | ".join(bit(f"v{n}_{i} & {(1 << 32) - 1}L", i) + " | " + bit(f"shiftrightunsigned(v{n}_{i}, 32)", i + 32) for i in range(32))
    return counted.select(*columns, F.expr(word(0)).alias("f0"), F.expr(word(1)).alias("f1"))


def as_text(f0: str | Column, f1: str | Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(w), 16, "0") for w in (f0, f1)]))


def _distance(a: str, b: str) -> str:
    return f"bit_count({a}0 ^ {b}0) + bit_count({a}1 ^ {b}1)"


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints, given the names of their words without the digit."""
    return F.expr(f"1 - ({_distance(a, b)}) / {BITS}D")


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(id, other, distance): for each query, every row whose fingerprint differs in at most ``radius`` bits.

    Both tables have the columns ``id``, ``f0`` and ``f1``.  No pair is missed,
    and each comes once.  Rows with a null id or fingerprint find nothing.
    """
    blocks = radius + 2
    borders = [BITS * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> str:
        parts = []
        for word in (0, 1):
            low, high = max(borders[i], 64 * word) - 64 * word, min(borders[i + 1], 64 * word + 64) - 64 * word
            if low < high:
                parts.append(f"shiftrightunsigned(shiftleft(f{word}, {64 - high}), {64 - high + low})")
        return ", ".join(parts)

    tables = list(combinations(range(blocks), 2))
    keys = F.expr("array(" + ", ".join(f"struct({n} as t, xxhash64({n}, {block(a)}, {block(b)}) as key)" for n, (a, b) in enumerate(tables)) + ")")

    def permuted(df: DataFrame, prefix: str) -> DataFrame:
        listed = df.where("id is not null and f0 is not null and f1 is not null").select("id", "f0", "f1", F.explode(keys).alias("k"))
        return listed.select("k.t", "k.key", *[F.col(c).alias(f"{prefix}{c}") for c in ("id", "f0", "f1")])

    distance = F.expr(_distance("af", "bf"))
    found = permuted(queries, "a").join(permuted(fingerprints, "b"), ["t", "key"]).where((distance <= radius) & F.expr("aid <> bid"))
    return found.select(F.col("aid").alias("id"), F.col("bid").alias("other"), distance.cast("int").alias("distance")).distinct()


def _range_ends(docs: DataFrame) -> list[int]:
    """The greatest id of each of some ranges that hold about as many documents, one for each shuffle partition."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts + 1)])
    found = docs.agg(F.percentile_approx("id", shares, 10 * parts).alias("ends"), F.max("id").alias("last")).first()
    return sorted({*(found.ends or ()), found.last} - {None}) or [0]


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How far each document's fingerprint moves when half its text is replaced, beside its distance to another text.

    The last half of the text (rounded down) gives way to as many first
    characters of the next document in falling order of ids, or to all it has;
    the first document follows the last.  Returns the id, ``n_chars``, the
    ``edited_sha256`` of the edited text, both fingerprints, ``near_edited`` and
    ``near_next``, the share of bits equal to the edited text's and to the next
    document's.

    Ids are integers.  A null text counts as empty.  Rows that share an id follow
    each other in the order of their texts, and rows without one come last.

    The texts are shuffled once, by ranges of ids.  The greatest id of a range
    is the next document of the range above, so its text goes there too.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    ends = _range_ends(docs)
    listed = "cast(split('" + ",".join(map(str, ends)) + "', ',') as array<bigint>)"
    # Ranges that end below the id, counted by halving steps.
    steps = ", ".join(str(1 << i) for i in range(len(ends).bit_length() - 1, -1, -1))
    place = f"aggregate(array({steps}), 0, (n, s) -> IF(n + s <= {len(ends)} AND try_element_at({listed}, n + s) < id, n + s, n))"
    own, above = "struct(false as again, place as part)", f"struct(true as again, (place + 1) % {len(ends)} as part)"
    dealt = docs.withColumn("place", F.expr(place)).select(
        "id", "text", F.expr(f"inline(IF(try_element_at({listed}, place + 1) <=> id, array({own}, {above}), array({own})))")
    )
    in_order = Window.partitionBy("part").orderBy("again", F.desc("id"), "text")
    neighbours = dealt.select(
        "part", "again", "id", "text", F.row_number().over(in_order).alias("at"), F.lead("text", 1, "").over(in_order).alias("following"),
        F.char_length("text").cast("long").alias("n_chars"),
    )
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), substring(following, 1, int(n_chars div 2)))")
    row = ["part", "at", "again", "id", "n_chars", "edited_sha256"]
    versions = neighbours.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256)).select(
        *row, F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    pick = lambda version, word: F.max(F.when(F.col("version") == version, F.col(word)))
    both = add_fingerprints(versions, "text", [*row, "version"]).groupBy(*row).agg(
        pick(0, "f0").alias("f0"), pick(0, "f1").alias("f1"), pick(1, "f0").alias("e0"), pick(1, "f1").alias("e1")
    )
    following = Window.partitionBy("part").orderBy("at")
    return both.withColumns({"n0": F.lead("f0").over(following), "n1": F.lead("f1").over(following)}).where("not again").select(
        F.col("id").alias(doc_id), "n_chars", "edited_sha256", as_text("f0", "f1").alias("fingerprint"),
        as_text("e0", "e1").alias("edited_fingerprint"), likeness("f", "e").alias("near_edited"), likeness("f", "n").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents`` and of its half-replaced text."""
    return edit_sensitivity(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))

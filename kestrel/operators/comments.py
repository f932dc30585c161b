"""Scores of comments relative to their group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import normalized_words
from kestrel.operators.relational import count_pairs
from kestrel.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, checkpointed


def group_average(df: DataFrame, key: str = "subreddit", value: str = "score",
                  nulls_as_zero: bool = False) -> DataFrame:
    """(key, average): mean of the non-null values per key, as a double.

    With ``nulls_as_zero`` a null value weighs as zero instead of being skipped.
    """
    v = F.coalesce(F.col(value), F.lit(0)) if nulls_as_zero else F.col(value)
    return df.groupBy(key).agg(F.avg(v).cast("double").alias("average"))


def positive_means(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """(key, mean) for groups whose mean of non-null values is positive."""
    means = df.groupBy(key).agg(F.avg(value).alias("mean"))
    return means.where(F.col("mean") > 0)


def relative_score(
    df: DataFrame,
    broadcast: bool = False,
    key: str = "subreddit",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """(relative_score, author): each score over its group's positive mean, sorted descending.

    Groups whose mean is null, zero or negative are dropped.  With
    ``broadcast`` the (size-checked) table of means is shipped to every task so
    the comments are never shuffled by group; a group holding a large share
    of the comments then costs nothing extra.  Without it the planner picks the
    strategy and adaptive execution splits skewed partitions.  The means are
    checkpointed before they are counted and shipped, so the comments are
    aggregated once and a lost executor does not recompute them.
    """
    scored = df.where(F.col("score").isNotNull()).select(key, "score", "author")
    means = positive_means(scored, key)
    if broadcast:
        means, _ = broadcast_if_small(checkpointed(means), max_broadcast_rows)
    joined = scored.join(means, key)
    return joined.select(
        (F.col("score") / F.col("mean")).alias("relative_score"), "author"
    ).orderBy(F.col("relative_score").desc())


def split_by_sign(df: DataFrame, contains: str = "e") -> DataFrame:
    """(subreddit, score, author, side) for groups whose name contains the text.

    Rows with a null score are dropped; ``side`` is ``positive`` for score > 0
    and ``negative`` otherwise (zero included).
    """
    kept = df.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
    return kept.select(
        "subreddit",
        "score",
        "author",
        F.when(F.col("score") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("side"),
    )


def distinct_comments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per comment id.

    Rows sharing an id are copies of one comment, so a plain ``distinct`` over
    the selected columns keeps one row per id.  It plans as a hash aggregate
    combined map-side, where ``dropDuplicates(["id"])`` would need a sort-based
    aggregate to carry the other string columns.
    """
    return df.select("id", *[c for c in columns if c != "id"]).distinct()


def author_summary(df: DataFrame) -> DataFrame:
    """(author, comments, average_score, subreddits) over distinct comments."""
    unique = distinct_comments(df, ["author", "score", "subreddit"])
    return unique.groupBy("author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg("score").cast("double").alias("average_score"),
        F.countDistinct("subreddit").alias("subreddits"),
    )


def top_relative_comments(df: DataFrame) -> DataFrame:
    """Per group with a positive mean, every comment at the group's highest score.

    Means and maxima come from one partial aggregate; comments are matched
    back on (group, score), which spreads a hot group over many tasks.
    """
    unique = distinct_comments(df, ["subreddit", "author", "score"])
    stats = (
        unique.groupBy("subreddit")
        .agg(F.avg("score").alias("mean"), F.max("score").alias("score"))
        .where(F.col("mean") > 0)
    )
    return unique.join(stats, ["subreddit", "score"]).select(
        "subreddit", "id", "author", "score", (F.col("score") / F.col("mean")).alias("relative_score")
    )


def epoch_day(created_utc: str = "created_utc"):
    """UTC calendar day of whole epoch seconds held as text; null when not an integer."""
    text = F.col(created_utc)
    seconds = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    # A day number beyond the calendar of four-digit years is no creation date.
    day = F.floor(seconds / F.lit(86400))
    return F.when(day.between(-719162, 2932896), F.date_from_unix_date(day.try_cast("int")))


def epoch_hour_of_day(created_utc: str = "created_utc"):
    """UTC hour of day (0-23) of whole epoch seconds held as text; null when not an integer."""
    text = F.col(created_utc)
    seconds = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return F.pmod(F.floor(seconds / F.lit(3600)), F.lit(24)).cast("int")


def hourly_activity(df: DataFrame) -> DataFrame:
    """(subreddit, hour, comments): distinct comments per subreddit and UTC hour of day."""
    unique = distinct_comments(df, ["subreddit", "created_utc"])
    return unique.groupBy("subreddit", epoch_hour_of_day().alias("hour")).agg(F.count(F.lit(1)).alias("comments"))


def daily_activity(df: DataFrame) -> DataFrame:
    """(day, comments, authors, total_score) per UTC day of creation, over distinct comments."""
    unique = distinct_comments(df, ["created_utc", "author", "score"])
    named = F.when(F.col("author") != F.lit("[deleted]"), F.col("author"))
    return unique.groupBy(epoch_day().alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct(named).alias("authors"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
    )


def thread_activity(df: DataFrame) -> DataFrame:
    """(link_id, comments, authors, top_level) per thread, over distinct comments.

    ``authors`` counts named authors (not null, not ``[deleted]``);
    ``top_level`` counts comments replying to the post itself rather than to
    another comment.
    """
    unique = distinct_comments(df, ["link_id", "parent_id", "author"])
    named = F.when(F.col("author") != F.lit("[deleted]"), F.col("author"))
    return unique.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct(named).alias("authors"),
        F.sum(F.when(F.col("parent_id") == F.col("link_id"), 1).otherwise(0)).cast("bigint").alias("top_level"),
    )


def reply_depth(df: DataFrame) -> DataFrame:
    """(id, link_id, depth): how many comments lie on the path from each comment up to its post.

    A comment replying to the post has depth 1, a reply to it depth 2, and
    so on; a chain that reaches a comment missing from the table, or loops
    without reaching a post, gives a null depth.

    Depths are found by pointer jumping: every comment keeps a pointer to an
    ancestor and the number of steps to it, and each round replaces the
    pointer by that ancestor's own pointer.  Pointers double in length, so
    ``ceil(log2(depth))`` self-joins suffice however deep the threads are.
    A pointer that comes back to its own comment closes the chain as a loop
    at once; any other loop is closed when its pointer grows longer than the
    number of comments.  Each round is written as a table in the shared
    checkpoint folder and read back, which cuts lineage and gives the next
    round's planner the real size instead of an estimate compounded by the
    self-joins.
    """
    from functools import reduce

    from kestrel.session import scratch_path

    spark = df.sparkSession
    base = scratch_path(spark, "reply-depth")
    unique = distinct_comments(df, ["name", "parent_id", "link_id"])
    is_open = ~F.col("done") & ~F.col("broken")

    def written(frame: DataFrame, round_no: int) -> DataFrame:
        path = f"{base}/round={round_no}"
        frame.write.parquet(path)
        return spark.read.parquet(path)

    first = written(
        unique.select(
            "id", "name", "link_id",
            F.col("parent_id").alias("anc"),
            F.lit(1).cast("bigint").alias("hops"),
            F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).alias("done"),
            # A comment that names no parent, or itself, never reaches its post.
            (F.col("parent_id").isNull() | F.col("parent_id").eqNullSafe(F.col("name"))).alias("broken"),
        ),
        0,
    )
    total = first.count()
    closed = [first.where(~is_open)]
    open_rows = first.where(is_open)
    round_no, length = 0, 1
    while not open_rows.isEmpty():
        round_no += 1
        length *= 2
        # Every comment's current pointer: closed rows' pointers are final.
        pointers = reduce(DataFrame.unionByName, closed, open_rows).select(
            F.col("name").alias("p_name"), F.col("anc").alias("p_anc"), F.col("hops").alias("p_hops"),
            F.col("done").alias("p_done"), F.col("broken").alias("p_broken"),
        )
        stepped = open_rows.join(pointers, open_rows["anc"] == pointers["p_name"], "left").select(
            "id", "name", "link_id",
            F.coalesce(F.col("p_anc"), F.col("anc")).alias("anc"),
            (F.col("hops") + F.coalesce(F.col("p_hops"), F.lit(0))).alias("hops"),
            F.coalesce(F.col("p_done"), F.lit(False)).alias("done"),
            (
                F.col("p_name").isNull()
                | F.coalesce(F.col("p_broken"), F.lit(False))
                | (~F.coalesce(F.col("p_done"), F.lit(False)) & (F.col("p_anc") == F.col("name")))
            ).alias("broken"),
        )
        if length > total:
            # Still open after following more links than there are comments: the chain loops.
            stepped = stepped.withColumn("broken", F.col("broken") | ~F.col("done"))
        stepped = written(stepped, round_no)
        closed.append(stepped.where(~is_open))
        open_rows = stepped.where(is_open)
    state = reduce(DataFrame.unionByName, closed)
    return state.select(
        "id", "link_id",
        F.when(F.col("done") & ~F.col("broken"), F.col("hops")).cast("int").alias("depth"),
    )


def subreddit_overlap(df: DataFrame) -> DataFrame:
    """(subreddit_a, subreddit_b, shared_authors, jaccard) of every two subreddits with an author in common.

    Null and ``[deleted]`` authors are left out.  Each author's subreddits form
    one set, in which all pairs are counted; the sets of very active authors are
    split (see :func:`kestrel.operators.relational.count_pairs`).
    """
    members = df.where("author is not null and author <> '[deleted]' and subreddit is not null").select("subreddit", "author").distinct()
    sets = members.groupBy("author").agg(F.array_sort(F.collect_set("subreddit")).alias("subreddits"))
    shared = count_pairs(sets, "subreddits", ("subreddit_a", "subreddit_b"))
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    side = lambda name, authors: sizes.select(F.col("subreddit").alias(name), F.col("authors").alias(authors))
    joined = shared.join(side("subreddit_a", "in_a"), "subreddit_a").join(side("subreddit_b", "in_b"), "subreddit_b")
    return joined.select(
        "subreddit_a", "subreddit_b", F.col("n").alias("shared_authors"), (F.col("n") / (F.col("in_a") + F.col("in_b") - F.col("n"))).alias("jaccard")
    )


def subreddit_keywords(df: DataFrame, k: int = 10, tolerance: float = 1e-9) -> DataFrame:
    """(subreddit, word, count, weight, rank): the ``k`` words that set each subreddit apart, ties kept.

    A word's weight is its count times ``ln(N / n)``, where ``n`` of the ``N``
    subreddits with any word use it; a word that all use weighs nothing.  The rank
    of a word is one more than the number of words that weigh more by over
    ``tolerance``, relatively, so that rounding never parts equal words.
    Rows with equal ids are copies; null and ``[deleted]`` bodies have no words.
    """
    comments = distinct_comments(df, ["id", "subreddit", "body"]).where("body is not null and body <> '[deleted]'")
    words = comments.select("subreddit", F.explode(normalized_words(F.col("body"))).alias("word"))
    counts = checkpointed(words.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("count")))
    groups = counts.select("subreddit").distinct().count()
    users = counts.groupBy("word").agg(F.count(F.lit(1)).alias("users"))
    weighed = counts.join(users, "word").withColumn("weight", F.col("count") * F.log(F.lit(float(groups)) / F.col("users")))
    # On a logarithmic scale a relative difference is a plain one.  Words of no weight come after all others.
    steps = 1000 / tolerance
    weighed = weighed.withColumn("place", F.when(F.col("weight") > 0, F.round(-F.log("weight") * steps)).otherwise(F.lit(1e6 * steps)).cast("long"))

    def best(rows: DataFrame, *groups: Column | str) -> DataFrame:
        heavier = Window.partitionBy(*groups).orderBy("place").rangeBetween(Window.unboundedPreceding, -1000)
        return rows.withColumn("rank", (F.count(F.lit(1)).over(heavier) + 1).cast("int")).where(F.col("rank") <= k)

    # A word among the best of its subreddit is among the best of any part of it.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = best(best(weighed, "subreddit", F.pmod(F.xxhash64("word"), F.lit(parts))), "subreddit")
    return chosen.select("subreddit", "word", "count", "weight", "rank")

"""Declared schemas of the raw inputs.  Every field is nullable: readers do not
enforce non-nullability, so declaring it would only mislead."""

from pyspark.sql import types as T

# The 21 fields of a comment record in a JSON-lines dump.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("archived", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("downs", T.LongType()),
        T.StructField("edited", T.StringType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("ups", T.LongType()),
    ]
)

# One line of an hourly page-count file: five space-separated fields.
PAGECOUNT_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("size", T.LongType()),
    ]
)

# A headerless daily-observation CSV; value is in tenths of a unit.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
    ]
)

# A headerless CSV of daily maxima with site coordinates.
DAILY_TMAX_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("elevation", T.FloatType()),
        T.StructField("tmax", T.FloatType()),
    ]
)

# A headerless CSV of human colour judgements.
COLOUR_SCHEMA = T.StructType(
    [
        T.StructField("R", T.IntegerType()),
        T.StructField("G", T.IntegerType()),
        T.StructField("B", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("confidence", T.StringType()),
    ]
)

# Messages as a topic source delivers them (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

"""Fixed schemas of the tables the jobs read, and batch readers for them.

Every table is read with an explicit schema so a reader never infers types,
and Catalyst prunes the columns a job does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POST_PLACE = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)

STORED_TOKEN = T.StructType(
    [T.StructField("partOfSpeech", T.StringType()), T.StructField("content", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    # Raw feed as landed: one JSON record per line.
    "feed_records": T.StructType(
        [T.StructField("value", T.StringType()), T.StructField("received_at", T.TimestampType())]
    ),
    # Message topic between collector and enricher.
    "post_messages": T.StructType(
        [
            T.StructField("message_id", T.StringType()),
            T.StructField("data", T.StringType()),
            T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
            T.StructField("publish_time", T.TimestampType()),
        ]
    ),
    # Enriched table in the flat four-column layout.
    "enriched_posts": T.StructType(
        [
            T.StructField("tweet_object", T.StringType()),
            T.StructField("polarity", T.DoubleType()),
            T.StructField("magnitude", T.DoubleType()),
            T.StructField("syntax", T.StringType()),
        ]
    ),
    # Tagging, lemmas and sentiment weights.
    "lexicon": T.StructType(
        [
            T.StructField("word", T.StringType()),
            T.StructField("pos", T.StringType()),
            T.StructField("lemma", T.StringType()),
            T.StructField("weight", T.IntegerType()),
        ]
    ),
    # Entity aliases.
    "gazetteer": T.StructType(
        [
            T.StructField("alias", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        ]
    ),
    # Candidate labelling.
    "topic_aliases": T.StructType(
        [T.StructField("alias", T.StringType()), T.StructField("topic", T.StringType())]
    ),
    # Feed keywords.
    "track_terms": T.StructType([T.StructField("term", T.StringType())]),
}


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before heavy per-row work.

    A Parquet file written as one row group scans as one partition, which
    would leave every core but one idle while JSON is parsed and text is
    tokenised.  Scans that already have enough splits - the normal case for
    large tables - are returned unchanged, so this adds no shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one named table from ``folder`` with its fixed schema.

    Ask for ``spread_rows`` only for a small table kept as a single file, whose
    text takes long to parse: it may shuffle the whole table (see ``spread``).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return spread(df) if spread_rows else df

"""Feature extraction for classifying the columns of a feed.

A column's features are the frequencies of its format *patterns* (``999-99-9999``, ``AA99999999``) and two-character
prefixes. Prefixes distinguish a licence from a policy number that has the same pattern but a fixed prefix.
Features are hashed into buckets, so neither they nor a model trained on them contain field values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.operators.feeds import Feeds

NOT_SENSITIVE = "none"

NUM_FEATURE_BUCKETS = 4096
# Each feature is repeated _RESOLUTION * sqrt(relative frequency) times, so that less common formats still count.
_RESOLUTION = 4


def extract_column_features(feeds: Feeds) -> DataFrame:
    """Return the ``label`` (from the first rule) and features (``traits``) per ``file_id`` and ``col_position``."""
    column_key = ("file_id", "col_position")
    fields = feeds.rows().select(
        "file_id",
        F.posexplode(F.slice("fields", 1, F.col("width"))).alias("index", "field"),
    )
    buckets = F.explode_outer(_feature_buckets(F.trim("field")))
    # After aggregation, each window partition has at most one row per bucket, regardless of file size.
    frequency = F.try_divide(
        "fields", F.sum("fields").over(Window.partitionBy(*column_key))
    )
    features = (
        fields.select(
            "file_id",
            (F.col("index") + 1).alias("col_position"),
            buckets.alias("bucket"),
        )
        .groupBy(*column_key, "bucket")
        .agg(F.count("bucket").alias("fields"))
        .withColumn(
            "traits",
            F.array_repeat(
                "bucket", F.rint(F.sqrt(frequency) * _RESOLUTION).cast("int")
            ),
        )
        .groupBy(*column_key)
        .agg(F.flatten(F.collect_list("traits")).alias("traits"))
    )
    rules = feeds.layout.select(
        "file_id", F.col("col_position").alias("ruled"), "tokengroup"
    )
    token_group = F.get(
        "tokengroup", (F.array_position("ruled", F.col("col_position")) - 1).cast("int")
    )
    label = F.coalesce(token_group, F.lit(NOT_SENSITIVE))
    return features.join(rules, "file_id").select(
        *column_key, label.alias("label"), "traits"
    )


def _feature_buckets(field: Column) -> Column:
    """Hash a field's pattern and prefix into feature buckets, or return null for an empty field."""
    pattern = F.mask(field, F.lit("A"), F.lit("A"), F.lit("9"))
    prefix = F.mask(
        F.substring(field, 1, 2), F.lit(None).cast("string"), F.lit("a"), F.lit("9")
    )
    hashes = [F.hash(pattern), F.hash(prefix, F.lit("opening"))]
    return F.when(
        field != "",
        F.array(
            *[F.pmod(feature_hash, NUM_FEATURE_BUCKETS) for feature_hash in hashes]
        ),
    )

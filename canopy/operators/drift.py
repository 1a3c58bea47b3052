"""How the stream differs from the training side: label shares and feature shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_drift(train_labels: DataFrame, stream_labels: DataFrame) -> DataFrame:
    """Class shares on both sides; a side without a code has n 0 and share 0.

    Both inputs have one column ``cover_type``; nulls are ignored.
    """
    def shares(df: DataFrame, side: str) -> DataFrame:
        counts = df.where(F.col("cover_type").isNotNull()).groupBy("cover_type").agg(F.count(F.lit(1)).alias(f"{side}_n"))
        return counts.withColumn(f"{side}_share", F.col(f"{side}_n") / F.sum(f"{side}_n").over(Window.partitionBy()))

    both = shares(train_labels, "train").join(shares(stream_labels, "stream"), "cover_type", "full")
    out = both.select(
        F.col("cover_type").cast("int"),
        F.coalesce("train_n", F.lit(0)).cast("long").alias("train_n"),
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        F.coalesce("stream_n", F.lit(0)).cast("long").alias("stream_n"),
        F.coalesce("stream_share", F.lit(0.0)).alias("stream_share"),
    )
    return out.withColumn("share_diff", F.col("stream_share") - F.col("train_share")).orderBy("cover_type")


def feature_drift(stats: DataFrame, vectors: DataFrame, vector: str = "features") -> DataFrame:
    """Per feature: training mean and scale against the stream's mean and population std.

    ``stats`` is a scaler table (pos, feature, mean, scale); ``vectors`` holds
    unscaled feature vectors of stream records.
    """
    pairs = vectors.select(F.posexplode(vector).alias("pos", "x")).where(F.col("x").isNotNull())
    stream = pairs.groupBy("pos").agg(
        F.count(F.lit(1)).alias("stream_n"), F.avg("x").alias("stream_mean"), F.stddev_pop("x").alias("stream_std")
    )
    return (
        stats.select(F.col("pos").cast("int"), "feature", F.col("mean").alias("train_mean"), F.col("scale").alias("train_scale"))
        .join(stream, "pos", "left")
        .select(
            "pos", "feature", "train_mean", "train_scale",
            F.coalesce("stream_n", F.lit(0)).cast("long").alias("stream_n"),
            "stream_mean", "stream_std",
            ((F.col("stream_mean") - F.col("train_mean")) / F.col("train_scale")).alias("mean_shift"),
        )
        .orderBy("pos")
    )


def hourly_label_drift(train_labels: DataFrame, stream_records: DataFrame, width: str = "1 hour") -> DataFrame:
    """Class shares of stream records per window of producer time against the training shares.

    ``stream_records`` has ``timestamp`` and ``y_true``; one row per window and
    class occurring in it. The training shares are one row per class and are
    joined with a broadcast; the window totals come from a window over the
    (windows x classes) count table.
    """
    train = train_labels.where(F.col("cover_type").isNotNull()).groupBy("cover_type").agg(F.count(F.lit(1)).alias("_n"))
    train_shares = train.select(
        F.col("cover_type").cast("int").alias("cover_type"),
        (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("train_share"),
    )
    counts = (
        stream_records.where(F.col("y_true").isNotNull())
        .groupBy(F.window("timestamp", width).alias("w"), F.col("y_true").cast("int").alias("cover_type"))
        .agg(F.count(F.lit(1)).alias("stream_n"))
    )
    shares = counts.withColumn("stream_share", F.col("stream_n") / F.sum("stream_n").over(Window.partitionBy("w")))
    return shares.join(F.broadcast(train_shares), "cover_type", "left").select(
        F.col("w.start").alias("window_start"),
        "cover_type",
        "stream_n",
        "stream_share",
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        (F.col("stream_share") - F.coalesce("train_share", F.lit(0.0))).alias("share_diff"),
    )

"""All online stages side by side, until told to stop.

Each stage is a streaming query of its own that picks up what the one before it
has committed. Offsets, state and outputs are kept below one folder, so a new
run continues where the last one stopped, whatever ended it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions import payloads as P
from canopy.operators import messages
from canopy.operators.scaler import Scaler
from canopy.operators.trees import TreeEnsemble
from canopy.sources.topics import TOPIC_SCHEMA
from canopy.streaming import stages
from canopy.streaming.monitor import Monitor
from canopy.workspace import make_folder

SINK_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("kind", T.StringType())])


class OnlineJob:
    """Standardises, scores and monitors a raw topic.

    ``raw`` gives the topic as a stream, from Kafka or from files. With
    ``on_invalid='skip'`` invalid messages are kept aside with their reason; with
    ``'fail'`` the first one ends the job with an error.
    """

    def __init__(
        self, spark: SparkSession, raw: Callable[[], DataFrame], scaler: Scaler, model: TreeEnsemble, base: str,
        on_invalid: str = "skip", interval: str = "1 second",
    ):
        if on_invalid not in ("skip", "fail"):
            raise ValueError(f"on_invalid is 'skip' or 'fail', not {on_invalid!r}")
        self.spark, self.raw, self.scaler, self.model, self.base = spark, raw, scaler, model, base
        self.on_invalid, self.interval = on_invalid, interval
        self.processed, self.results = posixpath.join(base, "processed_data"), posixpath.join(base, "ml_results")
        self.monitor = Monitor(spark, posixpath.join(base, "monitor"), allow_null=True)
        self.queries = []

    def start(self) -> None:
        """Start all stages; they run until ``stop``, or until one of them fails."""
        for folder in (self.processed, self.results):
            make_folder(self.spark, folder)
        standardised = stages.standardize(self.raw(), self.scaler)
        if self.on_invalid == "fail":
            message = F.concat_ws(" ", F.lit("invalid message"), "partition", "offset", "reason")
            standardised = standardised.withColumn("kind", F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.raise_error(message)))
        committed = lambda folder, kind: stages.read_sink_stream(self.spark, folder, kind, SINK_SCHEMA)
        to_files = lambda df, folder: stages.run_to_files(df, folder, f"{folder}_checkpoint", ["kind"], once=False, interval=self.interval)
        self.queries = [
            to_files(standardised, self.processed),
            to_files(stages.score(committed(self.processed, "processed"), self.model, allow_null=True), self.results),
            *self.monitor.start(lambda: committed(self.results, "scored"), self.interval),
        ]

    def drain(self) -> None:
        """Wait until all stages, one after another, have taken in what is there now."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def run(self, stopped: Callable[[], bool], seconds: float = 1.0) -> None:
        """Run until ``stopped()`` is true; an error of one stage stops all and is raised."""
        self.start()
        try:
            while not stopped():
                for query in self.queries:
                    query.awaitTermination(seconds / len(self.queries))
        finally:
            self.stop()

    def account(self, raw: DataFrame) -> DataFrame:
        """One row per message of ``raw``, the same topic as a table: how far it came, and how well it was predicted.

        Invalid messages have a reason and no rows in any stage.
        """
        identity = ["partition", "offset"]
        arrived = messages.decode_raw_messages(raw).select(*identity, "key", "reason", F.size("records").alias("n_raw"))
        vectors = F.from_json(F.col("value").cast("string"), "normalized_features array<array<double>>")["normalized_features"]
        processed = stages.read_sink(self.spark, self.processed, "processed").select(*identity, F.size(vectors).alias("n_processed"))
        scored = messages.decode_result_messages(stages.read_sink(self.spark, self.results, "scored"), dedupe=False, allow_null=True)
        scored = scored.select(*identity, F.col("n").alias("n_results"), P.labelled(F.col("y_true")).alias("n_labelled"), F.col("correct").alias("n_correct"))
        joined = arrived.join(processed, identity, "left").join(scored, identity, "left")
        counts = ["n_raw", "n_processed", "n_results", "n_labelled", "n_correct"]
        return joined.select(*identity, "key", "reason", *[F.coalesce(F.greatest(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in counts])

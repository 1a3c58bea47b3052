"""What large tables depend on: few shuffles, and even work for tasks."""

from __future__ import annotations

from pyspark.sql import functions as F
from canopy.operators import messages
from canopy.operators.sequence import number_rows, range_bucket
from canopy.operators.split import assign_parts
from canopy.plans.context import Folder
from canopy.plans.messages import profile_stream_features
from canopy.plans.scoring import accuracy_on_unseen_samples


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_split_is_one_scan_without_a_shuffle(spark, sf0001):
    plan = plan_of(assign_parts(Folder(spark, sf0001).samples))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_only_messages_stored_twice_are_shuffled(spark, sf0001):
    topic = Folder(spark, sf0001).topic("raw_messages").dropDuplicates(messages.MESSAGE_ID).cache()
    n = topic.count()
    assert "Exchange" not in plan_of(messages.decode_raw_messages(topic)).split("InMemoryRelation")[0]
    doubled = topic.unionByName(topic.where("offset % 3 = 0"))
    once = messages.distinct_messages(doubled)
    assert doubled.count() > n and once.count() == n
    assert sorted(once.select("partition", "offset", "value").collect()) == sorted(topic.select("partition", "offset", "value").collect())
    topic.unpersist()


def test_ranges_stay_even_with_equal_and_extreme_times(spark):
    # Made up: half of all rows share one time, one lies far in the future, and some have none.
    time = F.when(F.col("id") == 1, 10**15).when(F.col("id") % 2 == 0, 5000).when(F.col("id") % 7 != 0, F.col("id"))
    rows = spark.range(20_000).select(time.alias("t"), ((F.col("id") * 7919) % 20_011).alias("offset"))
    order = [F.col("t"), F.col("offset")]
    bucket = range_bucket(rows, order, rows_per_bucket=1000)
    sizes = [r["count"] for r in rows.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 2000
    numbered = number_rows(rows, order, bucket).select("t", "offset", "ordinal").collect()
    in_order = sorted(numbered, key=lambda r: (r["t"] is not None, r["t"] or 0, r["offset"]))
    assert [r["ordinal"] for r in in_order] == list(range(20_000))


def test_payloads_are_not_parsed_again_by_filters(spark, sf0001):
    """A filter on decoded columns stays above the decoding."""
    topic = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    for rows in (
        messages.explode_raw_messages(topic("raw_messages")), messages.explode_feature_messages(topic("feature_messages")),
        messages.explode_result_messages(topic("result_messages")),
    ):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
        assert filters and not any("from_json" in line for line in filters)


def test_plain_payloads_are_judged_as_others(spark):
    """Made-up payloads: the short way for plain ones gives the reasons of the full reading."""
    results = {
        '{"y_pred": [1, 2], "y_true": [1, 2]}': None, ' {"y_true":[1],"y_pred":[2.0]}\n': None, '{"y_pred": [], "y_true": []}': "empty",
        '{"y_pred": [1], "y_true": [1, 2]}': "length_mismatch", '{"y_pred": [1], "y_true": [1]} x': "not_json", '{"y_pred": [1,, 2], "y_true": [1, 2]}': "not_json",
        '{"y_pred": [1], "y_true": [1]},{"y_pred": [1]}': "not_json", '{"y_pred": [1], "y_pred": [1]}': "missing_field", '{"y_pred": [1.5], "y_true": [1]}': "not_int_array",
    }
    raw = {'[{"elevation": 1}]': None, '[{"elevation": 1}] x': "not_json", '[{"elevation": tru}]': "not_json", '[]': "empty", '[{"other": [1]}]': None, '[1]': "bad_record"}
    for expected, decode in ((results, messages.decode_result_messages), (raw, messages.decode_raw_messages)):
        rows = [(None, bytearray(text, "utf-8"), "made-up", 0, i) for i, text in enumerate(expected)]
        topic = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn("timestamp", F.current_timestamp())
        assert [r.reason for r in decode(topic).orderBy("offset").collect()] == list(expected.values())


def test_a_profile_reads_its_input_once(spark, sf0001):
    """All figures come from the written counts of distinct values."""
    assert "from_json" not in profile_stream_features(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def test_feature_values_of_all_samples_are_not_sent_to_every_task(spark, sf0001):
    """Values seen in training are as many as the samples, so they meet by a shuffle."""
    plan = plan_of(accuracy_on_unseen_samples(spark, sf0001))
    assert "SortMergeJoin [values" in plan

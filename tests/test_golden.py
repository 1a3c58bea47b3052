"""Small hand-built cases with known answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.functions.features import FEATURES
from canopy.operators import messages, metrics, monitoring
from canopy.operators.scaler import Scaler, fit_scaler
from canopy.operators.sequence import number_rows, rolling_mean
from canopy.operators.split import class_quotas, stratified_split
from canopy.sources.topics import TOPIC_SCHEMA


def test_scaler_population_std_and_constant_scale(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5)], "a int, b int")
    stats = fit_scaler(df, ["a", "b"])
    rows = {r["feature"]: r for r in stats.collect()}
    assert rows["a"]["mean"] == 2.5 and rows["a"]["scale"] == pytest.approx(1.118034, abs=1e-6)
    assert rows["b"]["mean"] == 5 and rows["b"]["scale"] == 1.0
    scaler = Scaler.from_stats(stats)
    out = spark.createDataFrame([(4, 7)], "a int, b int").select(scaler.vector_from_columns().alias("v")).first()["v"]
    assert out[0] == pytest.approx(1.341641, abs=1e-6) and out[1] == 2.0


def test_quotas_by_largest_remainder(spark):
    counts = spark.createDataFrame([(1, 11), (2, 7), (3, 3)], "cover_type int, _nc long")
    quotas = {r["cover_type"]: r["_q"] for r in class_quotas(counts, 0.2).collect()}
    assert quotas == {1: 2, 2: 2, 3: 1}


def test_split_is_exact_and_ignores_partitioning(spark):
    rows = [(i, 1) for i in range(11)] + [(100 + i, 2) for i in range(7)] + [(200 + i, 3) for i in range(3)]
    rows.append((999, None))  # an unlabelled row is left out
    df = spark.createDataFrame(rows, "sample_id long, cover_type int")
    a = {r["sample_id"]: r["is_test"] for r in stratified_split(df).collect()}
    b = {r["sample_id"]: r["is_test"] for r in stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 21 and sum(a.values()) == 5
    per_class = {}
    for sid, is_test in a.items():
        per_class.setdefault(sid // 100, 0)
        per_class[sid // 100] += int(is_test)
    assert per_class == {0: 2, 1: 2, 2: 1}


def test_batching_and_round_trip(spark):
    cols = ["sample_id"] + FEATURES + ["cover_type"]
    data = [tuple([i] + [i % 5] * len(FEATURES) + [None if i == 3 else 1 + i % 7]) for i in range(130)]
    df = spark.createDataFrame(data, ", ".join(f"{c} long" if c == "sample_id" else f"{c} int" for c in cols))
    out = messages.batch_rows_into_messages(df, "producer_0", 64, rows_per_bucket=17).orderBy("seq").collect()
    assert [r["n_rows"] for r in out] == [64, 64, 2]
    decoded = [rec for r in out for rec in json.loads(r["value"])]
    assert len(decoded) == 130 and decoded[3]["cover_type"] is None
    assert list(decoded[0].keys()) == FEATURES + ["cover_type"]
    assert [d["elevation"] for d in decoded] == [i % 5 for i in range(130)]


def _topic(spark, payloads, topic="ml_results"):
    """Topic rows made up for the test: (key, value, partition, offset, seconds)."""
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode(), topic, p, o, base + dt.timedelta(seconds=s))
        for k, v, p, o, s in payloads
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


GOLDEN_RESULTS = [
    ("producer_0", '{"y_true":[1,1,1,1],"y_pred":[1,1,1,2]}', 0, 0, 1),
    ("producer_1", '{"y_true":[4,2],"y_pred":[2,2]}', 1, 0, 2),
    ("producer_0", '{"y_true":[2,2],"y_pred":[2,3]}', 0, 1, 3),
]


def test_message_metrics_and_running_totals(spark):
    decoded = messages.decode_result_messages(_topic(spark, GOLDEN_RESULTS))
    hist = monitoring.metric_history(decoded).orderBy("ordinal").collect()
    assert [r["accuracy"] for r in hist] == [0.75, 0.5, 0.5]
    assert [r["micro_f1"] for r in hist] == [0.75, 0.5, 0.5]
    assert [r["running_rows"] for r in hist] == [4, 6, 8]
    cum = monitoring.cumulative_accuracy(monitoring.metric_history(decoded)).orderBy("ordinal").collect()
    assert [round(r["cumulative_accuracy"], 6) for r in cum] == [0.75, 0.666667, 0.625]


def test_classification_report_golden(spark):
    decoded = messages.decode_result_messages(_topic(spark, GOLDEN_RESULTS))
    counts = metrics.pair_counts(messages.explode_result_rows(decoded))
    report = {r["label"]: r for r in metrics.classification_report(counts).collect()}
    assert (report["1"]["precision"], report["1"]["recall"], round(report["1"]["f1"], 6), report["1"]["support"]) == (1.0, 0.75, 0.857143, 4)
    assert (report["3"]["precision"], report["3"]["recall"], report["3"]["f1"], report["3"]["support"]) == (0, 0, 0, 0)
    assert report["accuracy"]["f1"] == 0.625 and report["accuracy"]["support"] == 8
    macro, weighted = report["macro avg"], report["weighted avg"]
    assert (round(macro["precision"], 6), round(macro["recall"], 6), round(macro["f1"], 6)) == (0.375, 0.354167, 0.357143)
    assert (round(weighted["precision"], 6), round(weighted["recall"], 6), round(weighted["f1"], 6)) == (0.6875, 0.625, 0.642857)
    classes = spark.createDataFrame([(c, f"c{c}") for c in range(1, 8)], "code int, name string")
    cells = {(r["y_true"], r["y_pred"]): r["n"] for r in metrics.confusion_matrix(counts, classes).collect()}
    assert len(cells) == 49 and sum(cells.values()) == 8
    assert {k: v for k, v in cells.items() if v} == {(1, 1): 3, (1, 2): 1, (2, 2): 2, (2, 3): 1, (4, 2): 1}


def test_result_message_reasons(spark):
    # Payloads made up for the test, one per failure kind.
    cases = [
        (None, "null_value"),
        ('{"y_true":[1', "not_json"),
        ("[]", "not_object"),
        ("{}", "missing_field"),
        ('{"y_true":[1]}', "missing_field"),
        ('{"y_true":[1,null],"y_pred":[1,2]}', "not_int_array"),
        ('{"y_true":[1.5],"y_pred":[1]}', "not_int_array"),
        ('{"y_true":["1"],"y_pred":[1]}', "not_int_array"),
        ('{"y_true":[],"y_pred":[]}', "empty"),
        ('{"y_true":[1,2],"y_pred":[1]}', "length_mismatch"),
        ('{"y_true":[9],"y_pred":[0]}', None),
    ]
    topic = _topic(spark, [("k", v, 0, i, i) for i, (v, _) in enumerate(cases)])
    got = {r["offset"]: r["reason"] for r in messages.validate_result_messages(topic).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]


def test_raw_message_reasons_and_records(spark):
    record = {f: 1 for f in FEATURES} | {"cover_type": 2, "Unnamed: 0": 7}
    misspelt = {("slop" if f == "slope" else f): 2.0 for f in FEATURES} | {"cover_type": 3.0}
    # Payloads made up for the test.
    cases = [
        (None, "null_value"),
        ('[{"elevation": 1', "not_json"),
        (json.dumps(record), "not_array"),
        ("[]", "empty"),
        ("[1, 2]", "bad_record"),
        (json.dumps([record, None]), "bad_record"),
        (json.dumps([record, misspelt]).replace("2.0", "NaN", 1), None),
    ]
    topic = _topic(spark, [("producer_0", v, 0, i, i) for i, (v, _) in enumerate(cases)], "raw_data")
    decoded = {r["offset"]: r for r in messages.decode_raw_messages(topic).collect()}
    assert [decoded[i]["reason"] for i in range(len(cases))] == [reason for _, reason in cases]
    recs = messages.explode_raw_messages(topic).orderBy("pos").collect()
    assert len(recs) == 2
    assert recs[0]["features"] == [1.0] * len(FEATURES) and recs[0]["y_true"] == 2
    assert recs[1]["features"][0] is None and recs[1]["features"][2] is None and recs[1]["y_true"] == 3


def test_duplicate_rows_count_once(spark):
    rows = GOLDEN_RESULTS + [GOLDEN_RESULTS[0]]
    decoded = messages.decode_result_messages(_topic(spark, rows))
    assert messages.message_metrics(decoded).count() == 3


def test_bucketed_numbering_equals_row_number(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1000).alias("t"), F.col("id").alias("x")
    )
    bucket = F.floor(F.col("t") / 50)
    got = number_rows(df, [F.col("t"), F.col("x")], bucket, partition_by=["g"], running=["x"])
    w = Window.partitionBy("g").orderBy("t", "x")
    want = df.withColumn("ordinal", F.row_number().over(w) - 1).withColumn(
        "running_x", F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sorted(got.select("x", "ordinal", "running_x").collect()) == sorted(want.select("x", "ordinal", "running_x").collect())


def test_rolling_mean_with_small_blocks(spark):
    df = spark.range(0, 300).select((F.col("id") % 2).alias("g"), (F.col("id") / 2).cast("long").alias("seq"), (F.col("id") % 7).cast("double").alias("v"))
    got = rolling_mean(df, "v", "seq", 5, partition_by=["g"], rows_per_bucket=11)
    w = Window.partitionBy("g").orderBy("seq").rowsBetween(-4, 0)
    want = df.withColumn("rolling", F.avg("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_csv_export_with_index_column_and_na(spark, tmp_path):
    from canopy.sources.tables import read_samples_csv

    header = ",".join(["", "sample_id"] + FEATURES + ["cover_type"])
    # Two rows made up for the test: a leftover index column, 'NA' and an empty field.
    first = ",".join(["0", "7"] + ["1"] * len(FEATURES) + ["2"])
    second = ",".join(["1", "8"] + ["NA"] + [""] + ["0"] * (len(FEATURES) - 2) + ["NA"])
    path = tmp_path / "part.csv"
    path.write_text("\n".join([header, first, second]) + "\n")
    rows = {r["sample_id"]: r for r in read_samples_csv(spark, str(path)).collect()}
    assert rows[7]["elevation"] == 1 and rows[7]["cover_type"] == 2
    assert rows[8]["elevation"] is None and rows[8]["aspect"] is None and rows[8]["cover_type"] is None

"""Inputs as other writers leave them: integer columns with gaps, and JSON that is almost right."""

from __future__ import annotations

from pyspark.sql import functions as F

from canopy.functions import payloads
from canopy.operators import messages, metrics
from canopy.sources.tables import SAMPLES_SCHEMA, read_samples_csv


def test_csv_with_integral_floats(spark, tmp_path):
    """A column with gaps is written as floats; the other values here are made up."""
    names = [f.name for f in SAMPLES_SCHEMA.fields]
    (tmp_path / "samples.csv").write_text(
        ",".join(names) + "\n" + ",".join(["13.0"] * len(names)) + "\n" + ",".join(["7"] + ["1.5"] + ["NA"] * (len(names) - 2)) + "\n"
    )
    first, second = read_samples_csv(spark, str(tmp_path / "samples.csv")).orderBy(F.desc("sample_id")).collect()
    assert set(first) == {13} and second[0] == 7 and set(second[1:]) == {None}


def test_single_quotes_are_not_json(spark):
    texts = spark.createDataFrame([("""{"y_pred": [1], "y_true": [1]}""",), ("""{'y_pred': [1], 'y_true': [1]}""",)], "s string")
    parsed = texts.select(payloads.parse(F.col("s"), payloads.RESULT_PAYLOAD).alias("p")).select("p.y_true")
    assert [r.y_true for r in parsed.collect()] == [[1.0], None]


def test_only_whole_json_is_valid(spark):
    """Payloads are made up, some of them broken on purpose."""
    good = b'{"y_pred": [1, 2], "y_true": [1, 3]}'
    cases = {
        good: None,
        b"\n\t " + good + b" \r\n": None,
        good + b"xyz": "not_json",
        good + b"}": "not_json",
        good + b"]": "not_json",
        good + b", 1": "not_json",
        good + b', "a": 1': "not_json",
        good + b'], "a": [1': "not_json",
        good + b', "end": true}': "not_json",
        b'{"name": "\xff", ' + good[1:]: "not_json",
        good.replace(b'"', b"'"): "not_json",
        b"": "not_json",
        b"[]": "not_object",
        b"NaN": "not_object",
        b'{"y_pred": [1, "2"], "y_true": [1, 3]}': "not_int_array",
    }
    assert reasons(spark, cases, payloads.parse_results, payloads.result_reason) == list(cases.values())


def test_whole_number_payloads_are_read_as_such_only_if_nothing_is_lost(spark):
    """Payloads are made up, some of them broken on purpose; what is not read here takes the general way."""
    payload = lambda pred, true="1, -3": f'{{"y_pred": [{pred}], "y_true": [{true}]}}'.encode()
    cases = {
        payload("1, 2"): True, payload("", ""): True, payload("1.0, 2"): False, payload("null, 2"): False, payload("01, 2"): False,
        payload("1 2"): False, payload("2147483648, 2"): False, payload("-2147483648, 2"): False, payload("1, 2") + b"]": False,
        b'{"y_pred": [1], "y_pred": [1]}': False, b"": False,
    }
    rows = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(cases)], "i int, value binary")
    found = rows.withColumn("codes", payloads.parse_codes(F.col("value"))).select("i", payloads.all_codes(F.col("codes")))
    assert [r[1] for r in found.orderBy("i").collect()] == list(cases.values())


def test_feature_payloads_take_nan_as_a_number_only(spark):
    row = ", ".join(["0.5"] * 53)
    cases = {
        f'{{"normalized_features": [[NaN, {row}]], "y_true": [1]}}'.encode(): None,
        f'{{"normalized_features": [["NaN", {row}]], "y_true": [1]}}'.encode(): "bad_type",
        f'{{"normalized_features": [[NaN, {row}]], "y_true": [1]}}]'.encode(): "not_json",
    }
    assert reasons(spark, cases, payloads.parse_features, payloads.feature_reason) == list(cases.values())


def test_raw_payloads_are_whole_arrays(spark):
    cases = {b'\n[{"slope": NaN}]': None, b'[{"slope": 1}]]': "not_json", b'[{"slope": 1}] [': "not_json", b"[{'slope': 1}]": "not_json", b"[1]": "bad_record"}
    assert reasons(spark, cases, payloads.parse_raw, payloads.raw_reason) == list(cases.values())


def reasons(spark, cases, parse, reason):
    values = spark.createDataFrame([(i, bytearray(value)) for i, value in enumerate(cases)], "i int, value binary")
    checked = values.select("i", reason(F.col("value"), parse(F.col("value"))).alias("reason"))
    return [row.reason for row in checked.orderBy("i").collect()]


def test_unlabelled_positions_do_not_count_as_misses(spark):
    row = spark.range(1).select(F.array(F.lit(1), F.lit(None), F.lit(2)).alias("t"), F.array(*map(F.lit, (1, 1, 3))).alias("p"))
    assert tuple(row.select(payloads.labelled(F.col("t")), payloads.micro_f1(F.col("t"), F.col("p"))).first()) == (2, 0.5)


def test_white_space_before_json(spark):
    assert spark.range(1).select(payloads.first_char(F.lit("\n\t [1]"))).first()[0] == "["


def test_accuracy_without_rows(spark):
    counts = spark.createDataFrame([], "y_true int, y_pred int, n long")
    assert metrics.accuracy_summary(counts).first().accuracy is None


def test_arrival_lag_across_ranges_of_offsets(spark):
    sent = [(0, "10:00"), (1, "10:05"), (2, "10:03"), (3, "10:04")]
    rows = spark.createDataFrame([("t", 0, offset, f"2026-05-04 {time}:00") for offset, time in sent], "topic string, partition int, offset long, at string")
    rows = rows.select("topic", "partition", "offset", F.to_timestamp("at").alias("timestamp"))
    for width in (1, 2, 100):
        found = messages.with_arrival_lag(rows, offsets_per_bucket=width).orderBy("offset").collect()
        assert [row.lag for row in found] == [0, 0, 120, 60]

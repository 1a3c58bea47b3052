"""Decoding and validation of JSON message payloads as column expressions.

Payloads are parsed with ``from_json`` and a declared schema (the happy path
is one parse); only messages that fail it are parsed again to name the
reason. The parser accepts NaN as a number, as Python's JSON writer emits it.
All checks are per row, so they work the same on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.features import FEATURES, LABEL

JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
JSON_SPACE = " \t\r\n"
END_MARK = T.StructType([T.StructField("end", T.BooleanType())])
# The number parser also takes these words when they are quoted.
QUOTED_NUMBER_WORD = r'"[+-]?(?:NaN|INF|Infinity)"'

# Payloads as producers usually write them. No text but white space follows their last bracket,
# so one that also parses in full is one whole JSON value, and needs no further reading.
_SPACE, _FIELD = r"[ \t\r\n]*", r'"(?:normalized_features|y_pred|y_true)"'
_ARRAY_FIELD, _CODES_FIELD = (rf"{_SPACE}{_FIELD}{_SPACE}:{_SPACE}\[{x}*\]{_SPACE}" for x in (r'[^"{}:]', r"[-0-9, \t\r\n]"))
PLAIN_OBJECT = rf"\A{_SPACE}\{{{_ARRAY_FIELD},{_ARRAY_FIELD}\}}{_SPACE}\z"
PLAIN_CODES = rf"\A{_SPACE}\{{{_CODES_FIELD},{_CODES_FIELD}\}}{_SPACE}\z"
PLAIN_RECORDS = rf"\A{_SPACE}\[[^\[\]]*\]{_SPACE}\z"

# A raw record: the 54 features and the label, all read as numbers.
RAW_RECORD = T.StructType([T.StructField(f, T.DoubleType(), True) for f in FEATURES + [LABEL]])
RAW_PAYLOAD = T.ArrayType(RAW_RECORD, True)

FEATURE_PAYLOAD = T.StructType(
    [
        T.StructField("normalized_features", T.ArrayType(T.ArrayType(T.DoubleType(), True), True), True),
        T.StructField("y_true", T.ArrayType(T.DoubleType(), True), True),
    ]
)
RESULT_PAYLOAD = T.StructType(
    [
        T.StructField("y_pred", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("y_true", T.ArrayType(T.DoubleType(), True), True),
    ]
)
RESULT_CODES = T.StructType([T.StructField(f.name, T.ArrayType(T.IntegerType(), True), True) for f in RESULT_PAYLOAD])


def text(value: Column) -> Column:
    """UTF-8 text of a binary key or value."""
    return value.cast("string")


def parse(s: Column, schema: T.DataType) -> Column:
    return F.from_json(s, schema, JSON_OPTIONS)


def is_whole_json(s: Column) -> Column:
    """True when the text is one JSON value in valid UTF-8 with nothing after it.

    ``from_json`` ignores what follows a complete value. So the text is read
    once as a member of an object and once as an element of an array, each
    with a mark behind it: no trailing text lets both readings reach the mark.
    """
    return is_whole_member(s) & _reaches_end('{"v":[', s, '],"end":true}')


def is_whole_member(s: Column) -> Column:
    """The first of the two readings; it lets pass further members that follow the value."""
    return F.is_valid_utf8(s) & _reaches_end('{"v":', s, ',"end":true}')


def _reaches_end(before: str, s: Column, after: str) -> Column:
    return F.coalesce(parse(F.concat(F.lit(before), s, F.lit(after)), END_MARK)["end"], F.lit(False))


def first_char(s: Column) -> Column:
    return F.substring(F.ltrim(s, F.lit(JSON_SPACE)), 1, 1)


def json_kind(s: Column) -> Column:
    """'array', 'object', 'scalar' or null (not JSON). Only used on failures."""
    as_array = parse(s, T.ArrayType(T.StringType()))
    as_object = parse(s, T.MapType(T.StringType(), T.StringType()))
    # Scalars: re-check with NaN-like tokens replaced, since the variant parser rejects them.
    scalar = F.try_parse_json(F.regexp_replace(s, r"(?<![\w.])-?(NaN|Infinity)(?![\w.])", "0"))
    return (
        F.when(as_array.isNotNull(), F.lit("array"))
        .when(as_object.isNotNull(), F.lit("object"))
        .when(scalar.isNotNull(), F.lit("scalar"))
    )


def integral(x: Column) -> Column:
    """The int value of a number with no fractional part, else null (NaN too)."""
    v = F.nanvl(x, F.lit(None).cast("double"))
    return F.when(
        (v == F.floor(v)) & (F.abs(v) <= F.lit(2147483647.0)), v.cast("int")
    )


def all_integral(arr: Column, allow_null: bool = False) -> Column:
    """True when every element is a number without fractional part.

    With ``allow_null`` a null element passes too (labels this pipeline
    carries through as unknown).
    """
    if allow_null:
        return ~F.exists(arr, lambda x: x.isNotNull() & integral(x).isNull())
    return ~F.exists(arr, lambda x: integral(x).isNull())


def as_int_array(arr: Column) -> Column:
    return F.transform(arr, integral)


# ---- raw_data payloads ---------------------------------------------------

def parse_raw(value: Column) -> Column:
    return parse(text(value), RAW_PAYLOAD)


def raw_reason(value: Column, typed: Column) -> Column:
    """Why a raw message cannot be processed, or null when it is valid.

    Valid: a JSON array (NaN allowed) of at least one element, every element
    an object. Checked in order: null_value, not_json, not_array, empty,
    bad_record.
    """
    s = text(value)
    happy = (first_char(s) == "[") & typed.isNotNull() & (F.size(typed) > 0) & ~F.exists(typed, lambda r: r.isNull())
    elems = parse(s, T.ArrayType(T.StringType()))
    kind = json_kind(s)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(happy & s.rlike(PLAIN_RECORDS) & is_whole_member(s), F.lit(None).cast("string"))
        .when(~is_whole_json(s), F.lit("not_json"))
        .when(happy, F.lit(None).cast("string"))
        .when(kind.isNull(), F.lit("not_json"))
        .when(kind != "array", F.lit("not_array"))
        .when(F.size(elems) == 0, F.lit("empty"))
        .when(F.exists(elems, lambda e: e.isNull() | (first_char(e) != "{")), F.lit("bad_record"))
        .otherwise(F.lit("bad_record"))
    )


def raw_records(typed: Column) -> Column:
    """``array<struct<features: array<double>, y_true: int>>`` of a valid raw message.

    Fields are matched by exact name; a missing field, null, NaN or
    non-numeric value gives null. The label is null when it has a fraction.
    """
    return F.transform(
        typed,
        lambda r: F.struct(
            F.array(*[F.nanvl(r[f], F.lit(None).cast("double")) for f in FEATURES]).alias("features"),
            integral(r[LABEL]).alias("y_true"),
        ),
    )


# ---- processed_data payloads ---------------------------------------------

def parse_features(value: Column) -> Column:
    return parse(F.regexp_replace(text(value), QUOTED_NUMBER_WORD, '"text"'), FEATURE_PAYLOAD)


def feature_reason(value: Column, typed: Column, n_features: int = len(FEATURES), allow_null: bool = False) -> Column:
    """Why a feature message cannot be scored, or null when it is valid.

    Checked in order: null_value, not_json, not_object, missing_field,
    bad_type, empty, length_mismatch, ragged_row. With ``allow_null``, null
    features and labels (as this pipeline writes unknown values) are accepted.
    """
    s = text(value)
    rows, labels = typed["normalized_features"], typed["y_true"]
    keys = parse(s, T.MapType(T.StringType(), T.StringType()))
    kind = json_kind(s)
    if allow_null:
        rows_ok = rows.isNotNull() & ~F.exists(rows, lambda r: r.isNull())
    else:
        rows_ok = rows.isNotNull() & ~F.exists(rows, lambda r: r.isNull() | F.exists(r, lambda x: x.isNull()))
    labels_ok = labels.isNotNull() & all_integral(labels, allow_null)
    happy = (first_char(s) == "{") & rows_ok & labels_ok
    shape = (
        F.when(F.size(rows) == 0, F.lit("empty"))
        .when(F.size(rows) != F.size(labels), F.lit("length_mismatch"))
        .when(F.exists(rows, lambda r: F.size(r) != n_features), F.lit("ragged_row"))
    )
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(happy & s.rlike(PLAIN_OBJECT), shape)
        .when(~is_whole_json(s), F.lit("not_json"))
        .when(~happy & kind.isNull(), F.lit("not_json"))
        .when(~happy & (kind != "object"), F.lit("not_object"))
        .when(
            ~happy & ~(F.map_contains_key(keys, "normalized_features") & F.map_contains_key(keys, "y_true")),
            F.lit("missing_field"),
        )
        .when(~happy, F.lit("bad_type"))
        .otherwise(shape)
    )


def feature_rows(typed: Column) -> Column:
    """The feature matrix of a valid feature message, NaN turned into null."""
    rows = typed["normalized_features"]
    return F.transform(rows, lambda r: F.transform(r, lambda x: F.nanvl(x, F.lit(None).cast("double"))))


def feature_labels(typed: Column) -> Column:
    return as_int_array(typed["y_true"])


# ---- ml_results payloads -------------------------------------------------

def parse_results(value: Column) -> Column:
    return parse(text(value), RESULT_PAYLOAD)


def parse_codes(value: Column) -> Column:
    """A result payload read as whole numbers, if it holds nothing else, as most do."""
    return F.when(text(value).rlike(PLAIN_CODES), parse(text(value), RESULT_CODES))


def all_codes(codes: Column) -> Column:
    """True when both arrays of ``parse_codes`` were read in full.

    This takes no look at each element: the search for the one int that is no
    code gives null where an element is null.
    """
    y_pred, y_true = (~F.array_contains(codes[f.name], F.lit(-2147483648)) for f in RESULT_CODES)
    return F.coalesce(y_pred & y_true, F.lit(False))


def result_shape(true: Column, pred: Column) -> Column:
    return F.when((F.size(true) == 0) & (F.size(pred) == 0), F.lit("empty")).when(F.size(true) != F.size(pred), F.lit("length_mismatch"))


def result_reason(value: Column, typed: Column, allow_null: bool = False) -> Column:
    """Why a result message is unusable for monitoring, or null when it is valid.

    Checked in order: null_value, not_json, not_object, missing_field,
    not_int_array, empty, length_mismatch. Any integer code is valid. With
    ``allow_null``, null labels (unknown true classes) are accepted.
    """
    s = text(value)
    pred, true = typed["y_pred"], typed["y_true"]
    keys = parse(s, T.MapType(T.StringType(), T.StringType()))
    kind = json_kind(s)
    happy = (
        (first_char(s) == "{")
        & pred.isNotNull()
        & true.isNotNull()
        & all_integral(pred, allow_null)
        & all_integral(true, allow_null)
    )
    shape = result_shape(true, pred)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(happy & s.rlike(PLAIN_OBJECT), shape)
        .when(~is_whole_json(s), F.lit("not_json"))
        .when(~happy & kind.isNull(), F.lit("not_json"))
        .when(~happy & (kind != "object"), F.lit("not_object"))
        .when(~happy & ~(F.map_contains_key(keys, "y_true") & F.map_contains_key(keys, "y_pred")), F.lit("missing_field"))
        .when(~happy, F.lit("not_int_array"))
        .otherwise(shape)
    )


def result_arrays(typed: Column) -> tuple[Column, Column]:
    """(y_true, y_pred) as ``array<int>`` of a valid result message."""
    return as_int_array(typed["y_true"]), as_int_array(typed["y_pred"])


# ---- per-message metrics -------------------------------------------------

def hits(y_true: Column, y_pred: Column) -> Column:
    """Positions where the two aligned arrays agree (a null never agrees)."""
    return F.aggregate(
        F.zip_with(y_true, y_pred, lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x
    )


def labelled(y_true: Column) -> Column:
    """Number of positions with a known true label."""
    return F.size(F.filter(y_true, lambda x: x.isNotNull()))


def micro_f1(y_true: Column, y_pred: Column) -> Column:
    """Micro-averaged F1 of one message: 2TP / (2TP + FP + FN) over its labels.

    With one label per position every mismatch is one false positive (for the
    predicted label) and one false negative (for the true label). Positions
    without a true label do not count.
    """
    return micro_f1_of_counts(hits(y_true, y_pred), labelled(y_true))


def micro_f1_of_counts(tp: Column, n_labelled: Column) -> Column:
    return F.try_divide(2 * tp, 2 * tp + 2 * (n_labelled - tp))

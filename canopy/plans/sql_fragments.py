"""SQL (DuckDB dialect) stating what the jobs compute, over tables registered
under their own names. Tests run these statements over the same Parquet
files and compare the rows with the Spark jobs' results.

This module holds the pieces several statements share.
"""

from canopy.functions.features import FEATURES, QUANTITATIVE

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_DOUBLES = ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)


def split_ctes(source: str = "cover_samples", fraction: str = "0.2", salt: str = "42:", name: str = "split") -> str:
    """CTEs ending in ``<name>``: the labelled rows of ``source`` with ``is_test``."""
    return f"""
{name}_lab AS (SELECT * FROM {source} WHERE cover_type IS NOT NULL),
{name}_cls AS (SELECT cover_type, COUNT(*) AS nc FROM {name}_lab GROUP BY cover_type),
{name}_tot AS (SELECT CAST(SUM(nc) AS HUGEINT) AS n, CAST(CEIL({fraction} * SUM(nc)) AS HUGEINT) AS t FROM {name}_cls),
{name}_q0 AS (
  SELECT c.cover_type, (CAST(c.nc AS HUGEINT) * t.t) // t.n AS q0, (CAST(c.nc AS HUGEINT) * t.t) % t.n AS rem, t.t AS t
  FROM {name}_cls c, {name}_tot t),
{name}_quota AS (
  SELECT cover_type,
         q0 + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, cover_type) <= t - SUM(q0) OVER () THEN 1 ELSE 0 END AS q
  FROM {name}_q0),
{name}_ranked AS (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.cover_type
                                 ORDER BY md5('{salt}' || CAST(l.sample_id AS VARCHAR)), l.sample_id) AS rk
  FROM {name}_lab l),
{name} AS (SELECT r.* EXCLUDE (rk), r.rk <= q.q AS is_test FROM {name}_ranked r JOIN {name}_quota q USING (cover_type))
"""


def scaler_ctes(train: str = "split_train") -> str:
    """CTE ``stats`` (pos, feature, n, mean, scale) from the rows of ``train``."""
    names = ", ".join(f"'{f}'" for f in FEATURES)
    return f"""
long_train AS (
  SELECT UNNEST(range(0, {len(FEATURES)})) AS pos, UNNEST([{FEATURE_DOUBLES}]) AS x FROM {train}),
stats AS (
  SELECT CAST(pos AS INTEGER) AS pos, [{names}][pos + 1] AS feature, COUNT(x) AS n, AVG(x) AS mean,
         CASE WHEN COUNT(x) = 0 OR MIN(x) = MAX(x) THEN 1.0 ELSE STDDEV_POP(x) END AS scale
  FROM long_train GROUP BY pos)
"""


def scaled_ctes(rows: str, name: str = "scaled") -> str:
    """CTE ``<name>`` (sample_id, cover_type, features) scaled with ``stats``."""
    return f"""
{name}_long AS (
  SELECT sample_id, cover_type, UNNEST(range(0, {len(FEATURES)})) AS pos, UNNEST([{FEATURE_DOUBLES}]) AS x FROM {rows}),
{name} AS (
  SELECT l.sample_id, ANY_VALUE(l.cover_type) AS cover_type,
         LIST((l.x - s.mean) / s.scale ORDER BY l.pos) AS features
  FROM {name}_long l JOIN stats s USING (pos) GROUP BY l.sample_id)
"""


def tree_scores_ctes(scaled: str = "scaled", model: str = "'cover_gbt_a'", name: str = "scores") -> str:
    """CTE ``<name>`` (sample_id, class_code, score) of a stored model, and ``<name>_pred``."""
    return f"""
{name}_leaf AS (
  SELECT s.sample_id, m.tree,
         SUM(CASE WHEN s.features[m.feature_pos + 1] > m.threshold THEN (1 << m.level) ELSE 0 END) AS leaf
  FROM {scaled} s JOIN model_splits m ON m.model_id = {model}
  GROUP BY s.sample_id, m.tree),
{name} AS (
  SELECT t.sample_id, v.class_code, SUM(v.value) AS score
  FROM {name}_leaf t JOIN model_leaves v ON v.model_id = {model} AND v.tree = t.tree AND v.leaf = t.leaf
  GROUP BY t.sample_id, v.class_code),
{name}_pred AS (
  SELECT sample_id, class_code AS y_pred FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY score DESC, class_code) AS rk FROM {name}) WHERE rk = 1)
"""


def result_messages_ctes(source: str = "result_messages", name: str = "res") -> str:
    """CTE ``<name>`` with validity, reason, label lists and per-message counts."""

    def bad(path: str) -> str:
        """True when ``path`` is not an array of integral numbers."""
        d = "CAST(e AS DOUBLE)"
        integral = (
            f"json_type(e) IN ('UBIGINT', 'BIGINT') OR (json_type(e) = 'DOUBLE' AND NOT isnan({d}) "
            f"AND {d} = floor({d}) AND abs({d}) <= 2147483647)"
        )
        elems = f"json_extract(s, '{path}[*]')"
        return f"(json_type(s, '{path}') <> 'ARRAY' OR len(list_filter({elems}, lambda e: NOT ({integral}))) > 0)"

    def ints(path: str) -> str:
        return f"list_transform(json_extract(s, '{path}[*]'), lambda e: CAST(CAST(e AS DOUBLE) AS INTEGER))"

    return f"""
{name}_m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM {source}),
{name}_t AS (
  SELECT topic, partition, "offset", CAST(key AS VARCHAR) AS key_raw, decode(key) AS key, timestamp,
         value IS NULL AS no_value, CASE WHEN value IS NOT NULL THEN decode(value) END AS s
  FROM {name}_m),
{name}_c AS (
  SELECT *,
    CASE
      WHEN no_value THEN 'null_value'
      WHEN NOT json_valid(s) THEN 'not_json'
      WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
      WHEN json_extract(s, '$.y_true') IS NULL OR json_extract(s, '$.y_pred') IS NULL THEN 'missing_field'
      WHEN {bad('$.y_true')} OR {bad('$.y_pred')} THEN 'not_int_array'
      WHEN json_array_length(s, '$.y_true') = 0 AND json_array_length(s, '$.y_pred') = 0 THEN 'empty'
      WHEN json_array_length(s, '$.y_true') <> json_array_length(s, '$.y_pred') THEN 'length_mismatch'
    END AS reason
  FROM {name}_t),
{name} AS (
  SELECT topic, partition, "offset", key, timestamp, reason, reason IS NULL AS valid,
         CASE WHEN reason IS NULL THEN {ints('$.y_true')} END AS y_true,
         CASE WHEN reason IS NULL THEN {ints('$.y_pred')} END AS y_pred
  FROM {name}_c),
{name}_msg AS (
  SELECT topic, partition, "offset", key, timestamp, CAST(len(y_true) AS INTEGER) AS n_rows,
         CAST(len(list_filter(list_zip(y_true, y_pred), lambda z: z[1] = z[2])) AS BIGINT) AS correct
  FROM {name} WHERE valid),
{name}_rows AS (
  SELECT partition, "offset", key, timestamp, CAST(UNNEST(range(0, len(y_true))) AS INTEGER) AS pos,
         UNNEST(y_true) AS y_true, UNNEST(y_pred) AS y_pred
  FROM {name} WHERE valid)
"""


QUANT_LIST = ", ".join(f"'{f}'" for f in QUANTITATIVE)


def _number(e: str) -> str:
    """A JSON number as DOUBLE (NaN -> NULL); any other JSON value -> NULL."""
    d = f"CAST({e} AS DOUBLE)"
    return f"CASE WHEN json_type({e}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan({d}) THEN {d} END"


def _is_integral(e: str) -> str:
    """True when a JSON value is a number without fractional part that fits an INTEGER."""
    d = f"CAST({e} AS DOUBLE)"
    return (
        f"(json_type({e}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan({d}) AND {d} = floor({d}) "
        f"AND abs({d}) <= 2147483647)"
    )


def _integral(e: str) -> str:
    """A JSON number without fractional part as INTEGER, else NULL."""
    return f"CASE WHEN {_is_integral(e)} THEN CAST(CAST({e} AS DOUBLE) AS INTEGER) END"


def raw_messages_ctes(source: str = "raw_messages", name: str = "raw") -> str:
    """CTEs ``<name>`` (one row per message with reason) and ``<name>_rec`` (records of valid messages)."""
    fields = ", ".join(_number(f"json_extract(rec, '$.\"{f}\"')") for f in FEATURES)
    return f"""
{name}_m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM {source}),
{name}_t AS (
  SELECT topic, partition, "offset", decode(key) AS key, timestamp, value IS NULL AS no_value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS s
  FROM {name}_m),
{name} AS (
  SELECT *,
    CASE
      WHEN no_value THEN 'null_value'
      WHEN NOT json_valid(s) THEN 'not_json'
      WHEN json_type(s) <> 'ARRAY' THEN 'not_array'
      WHEN json_array_length(s) = 0 THEN 'empty'
      WHEN len(list_filter(json_extract(s, '$[*]'), lambda e: json_type(e) <> 'OBJECT')) > 0 THEN 'bad_record'
    END AS reason
  FROM {name}_t),
{name}_el AS (
  SELECT partition, "offset", key, timestamp, CAST(UNNEST(range(0, CAST(json_array_length(s) AS BIGINT))) AS INTEGER) AS pos,
         UNNEST(json_extract(s, '$[*]')) AS rec
  FROM {name} WHERE reason IS NULL),
{name}_rec AS (
  SELECT partition, "offset", key, timestamp, pos, [{fields}] AS features,
         {_integral("json_extract(rec, '$.cover_type')")} AS y_true
  FROM {name}_el)
"""


def feature_messages_ctes(source: str = "feature_messages", name: str = "fm", n_features: int = 54) -> str:
    """CTEs ``<name>`` (messages with reason) and ``<name>_rows`` (rows of valid messages)."""
    not_num = "json_type(x) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    bad_rows = (
        f"len(list_filter(json_extract(s, '$.normalized_features[*]'), lambda r: json_type(r) <> 'ARRAY' "
        f"OR len(list_filter(json_extract(r, '$[*]'), lambda x: {not_num})) > 0)) > 0"
    )
    bad_labels = f"len(list_filter(json_extract(s, '$.y_true[*]'), lambda x: NOT {_is_integral('x')})) > 0"
    row_values = f"list_transform(json_extract(r, '$[*]'), lambda x: {_number('x')})"
    return f"""
{name}_m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM {source}),
{name}_t AS (
  SELECT topic, partition, "offset", decode(key) AS key, timestamp, value IS NULL AS no_value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS s
  FROM {name}_m),
{name} AS (
  SELECT *,
    CASE
      WHEN no_value THEN 'null_value'
      WHEN NOT json_valid(s) THEN 'not_json'
      WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
      WHEN json_extract(s, '$.normalized_features') IS NULL OR json_extract(s, '$.y_true') IS NULL THEN 'missing_field'
      WHEN json_type(s, '$.normalized_features') <> 'ARRAY' OR json_type(s, '$.y_true') <> 'ARRAY'
           OR {bad_rows} OR {bad_labels} THEN 'bad_type'
      WHEN json_array_length(s, '$.normalized_features') = 0 THEN 'empty'
      WHEN json_array_length(s, '$.normalized_features') <> json_array_length(s, '$.y_true') THEN 'length_mismatch'
      WHEN len(list_filter(json_extract(s, '$.normalized_features[*]'), lambda r: json_array_length(r) <> {n_features})) > 0
           THEN 'ragged_row'
    END AS reason
  FROM {name}_t),
{name}_el AS (
  SELECT partition, "offset", key, CAST(UNNEST(range(0, CAST(json_array_length(s, '$.y_true') AS BIGINT))) AS INTEGER) AS pos,
         UNNEST(json_extract(s, '$.normalized_features[*]')) AS r, UNNEST(json_extract(s, '$.y_true[*]')) AS y
  FROM {name} WHERE reason IS NULL),
{name}_rows AS (
  SELECT partition, "offset", key, pos, {row_values} AS features, {_integral("y")} AS y_true FROM {name}_el)
"""


def record_scores_ctes(records: str, scaled: bool, model: str = "'cover_gbt_a'") -> str:
    """CTE ``rec_pred`` (partition, offset, pos, y_pred): a stored model applied to record vectors.

    ``records`` has (partition, offset, pos, features); unless ``scaled`` its
    features are standardised with the CTE ``stats`` first.
    """
    value = "(r.x - s.mean) / s.scale" if not scaled else "r.x"
    join = "JOIN stats s ON s.pos = r.f" if not scaled else ""
    return f"""
rec_long AS (
  SELECT partition, "offset", pos, UNNEST(range(0, len(features))) AS f, UNNEST(features) AS x FROM {records}),
rec_scaled AS (SELECT r.partition, r."offset", r.pos, r.f, {value} AS xs FROM rec_long r {join}),
rec_leaf AS (
  SELECT s.partition, s."offset", s.pos, m.tree,
         SUM(CASE WHEN s.xs > m.threshold THEN (1 << m.level) ELSE 0 END) AS leaf
  FROM rec_scaled s JOIN model_splits m ON m.model_id = {model} AND m.feature_pos = s.f
  GROUP BY s.partition, s."offset", s.pos, m.tree),
rec_score AS (
  SELECT l.partition, l."offset", l.pos, v.class_code, SUM(v.value) AS score
  FROM rec_leaf l JOIN model_leaves v ON v.model_id = {model} AND v.tree = l.tree AND v.leaf = l.leaf
  GROUP BY l.partition, l."offset", l.pos, v.class_code),
rec_pred AS (
  SELECT partition, "offset", pos, class_code AS y_pred FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY partition, "offset", pos ORDER BY score DESC, class_code) AS rk
    FROM rec_score) WHERE rk = 1)
"""

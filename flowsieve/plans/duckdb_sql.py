"""DuckDB statements that state what the jobs return, as a check independent of Spark.

Each statement runs over views named after the tables of a data folder (``flows_day1``,
``flows_day2``, ``syn_training``, ``run_log``). The cleaning steps that most jobs share are
written once, as common table expressions built from the column roles in
``flowsieve.schema``, and each statement adds its own final query.

DuckDB differs from Spark in a few places the statements account for: its integer sums are
HUGEINT (cast to BIGINT), its NaN is not NULL (checked with ``isnan``), and ``trim`` takes
the characters to remove, so only U+0020 is removed, as in Spark.
"""

from __future__ import annotations

from flowsieve.schema import FLOW_FIELDS, IDENTIFIER_COLUMNS, RAW_LABEL, TIDY_LABELS

_NUMERIC = ("int", "float")
COLUMNS = [name for name, _ in FLOW_FIELDS]
FEATURES = [name for name, kind in FLOW_FIELDS if kind in _NUMERIC and name not in IDENTIFIER_COLUMNS]
FLOATS = [name for name, kind in FLOW_FIELDS if kind == "float"]


def _q(name: str) -> str:
    return '"' + name + '"'


def _wrap_int32(x: str) -> str:
    low = f"((({x}) % 4294967296) + 4294967296) % 4294967296"
    return f"CAST(CASE WHEN {low} >= 2147483648 THEN {low} - 4294967296 ELSE {low} END AS INTEGER)"


def _ingest_expr(name: str, kind: str) -> str:
    c = _q(name)
    if name == "fwd_header_length":
        return f"CAST({c} AS BIGINT) AS {c}"
    if name == "fwd_act_data_packets":
        return f"{_wrap_int32(f'CAST({c} AS BIGINT)')} AS {c}"
    if kind == "int":
        return f"CAST({c} AS BIGINT) AS {c}"
    if kind == "float":
        return f"CAST({c} AS DOUBLE) AS {c}"
    return c


def _all(preds: list[str], joiner: str) -> str:
    return "(" + f" {joiner} ".join(preds) + ")"


def _complete(cols: list[str], floats: list[str]) -> str:
    return _all([f"{_q(c)} IS NOT NULL" for c in cols] + [f"NOT isnan({_q(c)})" for c in floats], "AND")


def _u(purpose: str, key: str = "flow_id") -> str:
    return f"(CAST('0x' || substr(md5('{purpose}:42:' || {key}), 1, 8) AS BIGINT) / 4294967296.0)"


_SELECT_INGEST = ", ".join(_ingest_expr(n, k) for n, k in FLOW_FIELDS)
_NO_LABEL = ", ".join(_q(c) for c in COLUMNS if c != RAW_LABEL)
_ATTACK_TYPE = f"lower(trim({_q(RAW_LABEL)}, ' '))"
_LABEL = f"CAST(CASE WHEN {_ATTACK_TYPE} = 'benign' THEN 0 ELSE 1 END AS INTEGER)"
_FINITE = _all([f"NOT isinf({_q(c)})" for c in FLOATS], "AND")
_HITS = (
    "(CAST(syn_flag_count > 0 AS INTEGER) + CAST(total_backward_packets = 0 AS INTEGER)"
    " + CAST(flow_duration < 1000 AS INTEGER) + CAST(init_bwd_win_bytes <= 0 AS INTEGER))"
)

# Ingested, complete, deduplicated, cleaned (with and without the raw label) and finite flows,
# then the rule detector's scores and the split side of every cleaned flow.
CLEANED_FLOWS = f"""WITH ingested AS (
  SELECT {_SELECT_INGEST} FROM flows_day1
  UNION ALL
  SELECT {_SELECT_INGEST} FROM flows_day2
),
complete AS (SELECT * FROM ingested WHERE {_complete(COLUMNS, FLOATS)}),
deduplicated AS (SELECT DISTINCT * FROM complete),
cleaned_raw AS (SELECT *, {_ATTACK_TYPE} AS attack_type, {_LABEL} AS label FROM deduplicated),
cleaned AS (SELECT {_NO_LABEL}, attack_type, label FROM cleaned_raw),
finite AS (SELECT * FROM cleaned WHERE {_FINITE}),
scored AS (
  SELECT *, {_HITS} AS hits, {_HITS} / 4.0 AS score,
         CAST(CASE WHEN {_HITS} >= 2 THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM cleaned
),
with_split AS (
  SELECT *, CASE WHEN {_u('split')} < 0.8 THEN 'train' ELSE 'test' END AS split FROM cleaned
)
"""

# Per-class precision, recall and f1 of the rule detector over all cleaned flows; classes are
# the union of actual and predicted values.
_CLASS_STATS = """,
classes AS (SELECT label AS class FROM scored UNION SELECT prediction FROM scored),
per_class AS (
  SELECT c.class,
         CAST((SELECT count(*) FROM scored WHERE label = c.class AND prediction = c.class) AS BIGINT) AS tp,
         CAST((SELECT count(*) FROM scored WHERE label = c.class) AS BIGINT) AS support,
         CAST((SELECT count(*) FROM scored WHERE prediction = c.class) AS BIGINT) AS predicted
  FROM classes c
),
stats AS (
  SELECT class, tp, support, predicted,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
         CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0.0 END AS f1
  FROM per_class
),
headline AS (
  SELECT sum(tp) / sum(support) AS accuracy,
         sum(precision * support) / sum(support) AS weighted_precision,
         sum(recall * support) / sum(support) AS weighted_recall,
         sum(f1 * support) / sum(support) AS weighted_f1
  FROM stats
)
"""

# Distinct scores with their positives and negatives, inclusive running counts in descending
# score order, and the counts at the next lower score.
_ROC = """,
counts AS (
  SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM scored GROUP BY score
),
running AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         lead(pos) OVER (ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (ORDER BY score DESC) AS next_neg,
         row_number() OVER (ORDER BY score DESC) AS i,
         sum(pos) OVER () AS p_total, sum(neg) OVER () AS n_total
  FROM counts
)
"""


def _features_list(table_cols: list[str]) -> str:
    return ", ".join(_q(c) for c in table_cols)


def _stat_rows(source: str) -> str:
    parts = [
        f"SELECT {i + 1} AS position, '{c}' AS feature, avg(CAST({_q(c)} AS DOUBLE)) AS mean, "
        f"coalesce(stddev_samp(CAST({_q(c)} AS DOUBLE)), 0.0) AS std FROM {source}"
        for i, c in enumerate(FEATURES)
    ]
    return "\nUNION ALL\n".join(parts)


def _day1_drop_missing() -> str:
    return f"SELECT * FROM flows_day1 WHERE {_complete(COLUMNS, FLOATS)}"


def _quality(source: str) -> str:
    untidy = ", ".join(f"'{v}'" for v in TIDY_LABELS)
    any_null = _all([f"{_q(c)} IS NULL" for c in COLUMNS], "OR")
    any_nan = _all([f"isnan({_q(c)})" for c in FLOATS], "OR")
    any_inf = _all([f"isinf({_q(c)})" for c in FLOATS], "OR")
    return f"""SELECT '{source}' AS source,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE coalesce({any_nan}, false)) AS BIGINT) AS nan_rows,
  CAST(count(*) FILTER (WHERE coalesce({any_inf}, false)) AS BIGINT) AS infinite_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE {_q(RAW_LABEL)} IS NOT NULL AND {_q(RAW_LABEL)} NOT IN ({untidy})) AS BIGINT) AS untidy_labels
FROM {source}"""


_TYPE_NAMES = (
    ("TINYINT", "tinyint", 1), ("SMALLINT", "smallint", 2), ("INTEGER", "int", 3), ("BIGINT", "bigint", 4),
    ("FLOAT", "float", 5), ("DOUBLE", "double", 6), ("VARCHAR", "string", None),
    ("TIMESTAMP", "timestamp_ntz", None), ("TIMESTAMP WITH TIME ZONE", "timestamp", None),
)


def _schema_report() -> str:
    """Stored and target types and a status per capture file and column, from DuckDB's
    DESCRIBE, with DuckDB type names mapped to Spark's."""
    names = " ".join(f"WHEN '{d}' THEN '{sp}'" for d, sp, _ in _TYPE_NAMES)
    ranks = " ".join(f"WHEN '{d}' THEN {r}" for d, _, r in _TYPE_NAMES if r is not None)
    by_rank = " ".join(f"WHEN {r} THEN '{sp}'" for _, sp, r in _TYPE_NAMES if r is not None)
    expected = ", ".join(f"({i}, '{n}', '{k}')" for i, (n, k) in enumerate(FLOW_FIELDS))
    return f"""WITH described AS (
  SELECT 'flows_day1' AS source, 1 AS file_order, column_name AS col, column_type AS t FROM (DESCRIBE flows_day1)
  UNION ALL
  SELECT 'flows_day2', 2, column_name, column_type FROM (DESCRIBE flows_day2)
),
typed AS (
  SELECT source, file_order, col, lower(col) AS k, CASE t {names} ELSE lower(t) END AS stored,
         CASE t {ranks} END AS rank
  FROM described
),
expected AS (SELECT * FROM (VALUES {expected}) e(i, name, kind)),
targets AS (
  SELECT e.name, e.kind,
         CASE WHEN e.name = 'fwd_header_length' THEN 'bigint'
              WHEN e.name = 'fwd_act_data_packets' THEN 'int'
              WHEN e.kind IN ('int', 'float') AND count(t.stored) > 0 AND count(t.stored) = count(t.rank)
                THEN CASE max(t.rank) {by_rank} END
              ELSE arg_min(t.stored, t.file_order) END AS target
  FROM expected e LEFT JOIN typed t ON t.k = lower(e.name)
  GROUP BY e.name, e.kind
),
present AS (
  SELECT t.source, t.col AS "column", t.stored AS stored_type, g.target AS target_type,
         CASE WHEN g.name IS NULL THEN 'unexpected'
              WHEN (g.kind IN ('int', 'float') AND t.rank IS NULL)
                OR (g.kind = 'string' AND t.stored <> 'string')
                OR (g.kind = 'time' AND t.stored NOT IN ('timestamp_ntz', 'timestamp')) THEN 'incompatible'
              WHEN t.stored = g.target THEN 'ok'
              WHEN g.kind IN ('int', 'float') THEN 'cast'
              ELSE 'incompatible' END AS status
  FROM typed t LEFT JOIN targets g ON lower(g.name) = t.k
),
missing AS (
  SELECT s.source, g.name AS "column", CAST(NULL AS VARCHAR) AS stored_type, g.target AS target_type, 'missing' AS status
  FROM (SELECT DISTINCT source FROM typed) s CROSS JOIN targets g
  WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.source = s.source AND t.k = lower(g.name))
)
SELECT * FROM present UNION ALL SELECT * FROM missing"""


CLASS_COUNTS_SQL = CLEANED_FLOWS + "SELECT label, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY label"

def _drift() -> str:
    """Kolmogorov-Smirnov distance between the two days for every feature."""
    day = "SELECT DISTINCT {columns} FROM flows_day{n} WHERE {complete}"
    days = ", ".join(
        f"day{n} AS (SELECT * FROM ({day.format(columns=_SELECT_INGEST, n=n, complete=_complete(COLUMNS, FLOATS))}) WHERE {_FINITE})" for n in (1, 2)
    )
    values = " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS feature, {n} AS day, CAST(CAST({_q(c)} AS {'FLOAT' if c in FLOATS else 'DOUBLE'}) AS DOUBLE) AS value FROM day{n}"
        for i, c in enumerate(FEATURES, 1) for n in (1, 2)
    )
    return f"""WITH {days}, vals AS ({values}),
counts AS (SELECT position, feature, value, count_if(day = 1) AS a, count_if(day = 2) AS b FROM vals GROUP BY ALL),
shares AS (
  SELECT *, sum(a) OVER w / sum(a) OVER (PARTITION BY position) AS share_a, sum(b) OVER w / sum(b) OVER (PARTITION BY position) AS share_b
  FROM counts WINDOW w AS (PARTITION BY position ORDER BY value)
)
SELECT position, feature, sum(value * a) / sum(a) AS mean_day1, sum(value * b) / sum(b) AS mean_day2, max(abs(share_a - share_b)) AS drift
FROM shares GROUP BY position, feature"""


def _blocklist() -> str:
    """Day-1 attackers by their attacks, with the share of day 2 that comes from them and all before them."""
    days = " UNION ALL ".join(
        f"SELECT source_ip, {_LABEL} AS label, {n} AS day FROM (SELECT DISTINCT {_SELECT_INGEST} FROM flows_day{n} WHERE {_complete(COLUMNS, FLOATS)})"
        for n in (1, 2)
    )
    return f"""WITH flows AS ({days}),
sources AS (
  SELECT source_ip, count_if(day = 1 AND label = 1) AS day1_attacks, count_if(day = 1 AND label = 0) AS day1_benign,
         count_if(day = 2 AND label = 1) AS day2_attacks, count_if(day = 2 AND label = 0) AS day2_benign
  FROM flows GROUP BY source_ip
),
later AS (SELECT sum(day2_attacks) AS attacks, sum(day2_benign) AS benign FROM sources)
SELECT row_number() OVER w AS position, source_ip, day1_attacks, day1_benign, day2_attacks, day2_benign,
       sum(day2_attacks) OVER w / nullif(attacks, 0) AS stopped_share,
       sum(day2_benign) OVER w / nullif(benign, 0) AS lost_share
FROM sources, later WHERE day1_attacks > 0
WINDOW w AS (ORDER BY day1_attacks DESC, source_ip)"""


def _correlation() -> str:
    """Pearson's correlation of every two features' mean ranks."""
    ranks = ", ".join(f"rank() OVER (ORDER BY {_q(c)}) + (count(*) OVER (PARTITION BY {_q(c)}) - 1) / 2.0 AS {_q(c)}" for c in FEATURES)
    pairs = ", ".join(
        f"{{'feature_a': '{a}', 'feature_b': '{b}', 'r': CASE WHEN stddev_pop({_q(a)}) > 0 AND stddev_pop({_q(b)}) > 0 THEN round(corr({_q(a)}, {_q(b)}), 6) END}}"
        for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:]
    )
    return CLEANED_FLOWS + f""", ranked AS (SELECT {ranks} FROM finite), pairs AS (SELECT unnest([{pairs}]) AS pair FROM ranked)
SELECT pair.feature_a AS feature_a, pair.feature_b AS feature_b, pair.r AS correlation FROM pairs"""


SQL = {
    "scan_flow_file": "SELECT * FROM flows_day1",
    "harmonize_types": (
        "SELECT * REPLACE (CAST(fwd_header_length AS BIGINT) AS fwd_header_length, "
        f"{_wrap_int32('CAST(fwd_act_data_packets AS BIGINT)')} AS fwd_act_data_packets) FROM flows_day1"
    ),
    "union_by_name": "SELECT * FROM flows_day1 UNION ALL BY NAME SELECT * FROM flows_day2",
    "ingest_flow_captures": CLEANED_FLOWS + "SELECT * FROM ingested",
    "drop_missing": _day1_drop_missing(),
    "drop_duplicates": "SELECT DISTINCT * FROM flows_day1",
    "normalize_label": f"SELECT flow_id, flow_start, class_label, {_ATTACK_TYPE} AS attack_type FROM flows_day1",
    "encode_attack_label": f"SELECT flow_id, flow_start, {_ATTACK_TYPE} AS attack_type, {_LABEL} AS label FROM flows_day2",
    "encode_one_vs_rest": (
        "SELECT class_label AS raw_label, CAST(CASE WHEN class_label = 'Syn' THEN 1 ELSE 0 END AS INTEGER) AS label "
        "FROM syn_training"
    ),
    "clean_flows": CLEANED_FLOWS + "SELECT * FROM cleaned",
    "select_features": (
        "SELECT CAST(position AS INTEGER) AS position, feature FROM (VALUES "
        + ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(FEATURES))
        + ") t(position, feature)"
    ),
    "project_training_columns": CLEANED_FLOWS + f"SELECT flow_id, label, {_features_list(FEATURES)} FROM cleaned",
    "row_counts": CLEANED_FLOWS + f"""SELECT 'loaded' AS stage, CAST(count(*) AS BIGINT) AS n FROM ingested
UNION ALL SELECT 'complete', CAST(count(*) AS BIGINT) FROM complete
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT) FROM deduplicated
UNION ALL SELECT 'train', CAST(count(*) AS BIGINT) FROM deduplicated WHERE {_u('split')} < 0.8
UNION ALL SELECT 'test', CAST(count(*) AS BIGINT) FROM deduplicated WHERE {_u('split')} >= 0.8""",
    "distinct_labels": (
        "SELECT class_label, CAST(count(*) AS BIGINT) AS n FROM "
        "(SELECT class_label FROM flows_day1 UNION ALL SELECT class_label FROM flows_day2) GROUP BY class_label"
    ),
    "class_counts": CLASS_COUNTS_SQL,
    "class_share": CLEANED_FLOWS + """, c AS (SELECT label, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY label)
SELECT label, CASE label WHEN 0 THEN 'Normal' WHEN 1 THEN 'Attack' END AS class_name, n,
       round(100.0 * n / sum(n) OVER (), 1) AS pct FROM c""",
    "attack_type_counts": CLEANED_FLOWS + "SELECT attack_type, label, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY attack_type, label",
    "train_test_split": CLEANED_FLOWS + "SELECT flow_id, flow_start, label, split FROM with_split",
    "sample_fraction": CLEANED_FLOWS + f"SELECT flow_id, flow_start, label FROM cleaned WHERE {_u('sample')} < 0.3",
    "cap_split_rows": CLEANED_FLOWS + f""", ranked AS (
  SELECT flow_id, flow_start, label, split,
         row_number() OVER (PARTITION BY split ORDER BY CAST('0x' || substr(md5('cap:42:' || flow_id), 1, 8) AS BIGINT),
                                                       flow_id, flow_start, label) AS r
  FROM with_split
)
SELECT flow_id, flow_start, label, split FROM ranked
WHERE (split = 'train' AND r <= 15000) OR (split = 'test' AND r <= 5000)""",
    "class_balance_by_split": CLEANED_FLOWS + """, c AS (SELECT split, label, CAST(count(*) AS BIGINT) AS n FROM with_split GROUP BY split, label)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c""",
    "capture_quality_report": _quality("flows_day1") + "\nUNION ALL\n" + _quality("flows_day2"),
    "label_conflicts": CLEANED_FLOWS + f"""SELECT flow_id, flow_start, CAST(count(*) AS BIGINT) AS n, list_sort(list(DISTINCT class_label)) AS labels
FROM cleaned_raw GROUP BY {_NO_LABEL}
HAVING min(label) <> max(label)""",
    "quarantine_bad_flows": CLEANED_FLOWS + f""", marked AS (
  SELECT *, CASE WHEN NOT {_all([f"{_q(c)} IS NOT NULL" for c in COLUMNS], "AND")} THEN 'null'
                 WHEN NOT {_all([f"NOT isnan({_q(c)})" for c in FLOATS], "AND")} THEN 'nan' END AS early
  FROM ingested
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_q(c) for c in COLUMNS)}) AS copy
  FROM marked WHERE early IS NULL
)
SELECT flow_id, flow_start, class_label, early AS reason FROM marked WHERE early IS NOT NULL
UNION ALL
SELECT flow_id, flow_start, class_label, 'duplicate' FROM numbered WHERE copy > 1
UNION ALL
SELECT flow_id, flow_start, class_label, 'infinite' FROM numbered WHERE copy = 1 AND NOT {_FINITE}""",
    "accuracy": CLEANED_FLOWS + _CLASS_STATS + "SELECT accuracy FROM headline",
    "weighted_precision": CLEANED_FLOWS + _CLASS_STATS + "SELECT weighted_precision FROM headline",
    "weighted_recall": CLEANED_FLOWS + _CLASS_STATS + "SELECT weighted_recall FROM headline",
    "weighted_f1": CLEANED_FLOWS + _CLASS_STATS + "SELECT weighted_f1 FROM headline",
    "confusion_matrix": CLEANED_FLOWS + _CLASS_STATS + """SELECT a.class AS label, p.class AS prediction,
       CAST((SELECT count(*) FROM scored s WHERE s.label = a.class AND s.prediction = p.class) AS BIGINT) AS n
FROM classes a CROSS JOIN classes p""",
    "classification_report": CLEANED_FLOWS + _CLASS_STATS + """SELECT CAST(class AS VARCHAR) AS row, precision, recall, f1, support FROM stats
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT accuracy FROM headline), (SELECT CAST(sum(support) AS BIGINT) FROM stats)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM stats
UNION ALL SELECT 'weighted avg', weighted_precision, weighted_recall, weighted_f1, (SELECT CAST(sum(support) AS BIGINT) FROM stats) FROM headline""",
    "metrics_summary": CLEANED_FLOWS + _CLASS_STATS + """SELECT metric, round(value, 4) AS value FROM (
  SELECT 'accuracy' AS metric, accuracy AS value FROM headline
  UNION ALL SELECT 'weighted_precision', weighted_precision FROM headline
  UNION ALL SELECT 'weighted_recall', weighted_recall FROM headline
  UNION ALL SELECT 'weighted_f1', weighted_f1 FROM headline)""",
    "roc_curve": CLEANED_FLOWS + _ROC + """SELECT CAST('Infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score AS threshold, fp / n_total AS fpr, tp / p_total AS tpr FROM running
WHERE i = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg""",
    "roc_auc": CLEANED_FLOWS + _ROC + """SELECT CASE WHEN max(p_total) > 0 AND max(n_total) > 0
            THEN sum(neg * (2.0 * tp - pos)) / (2.0 * max(p_total) * max(n_total)) END AS auc FROM running""",
    "recall_by_attack_type": CLEANED_FLOWS + """SELECT attack_type, label, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(prediction) AS BIGINT) AS flagged, sum(prediction) / count(*) AS flagged_share
FROM scored GROUP BY attack_type, label""",
    "attack_score": CLEANED_FLOWS + "SELECT flow_id, label, score FROM scored",
    "probability_string": CLEANED_FLOWS + (
        "SELECT flow_id, '[' || CAST(1.0 - score AS VARCHAR) || ',' || CAST(score AS VARCHAR) || ']' AS probability_str FROM scored"
    ),
    "export_predictions_csv": CLEANED_FLOWS + f"""SELECT label, CAST(prediction AS DOUBLE) AS prediction,
       '[' || CAST(1.0 - score AS VARCHAR) || ',' || CAST(score AS VARCHAR) || ']' AS probability_str
FROM scored WHERE {_u('split')} >= 0.8""",
    "assemble_features": CLEANED_FLOWS + (
        "SELECT flow_id, label, [" + ", ".join(f"CAST({_q(c)} AS DOUBLE)" for c in FEATURES) + "] AS unscaled_features FROM cleaned"
    ),
    "fit_scaler": CLEANED_FLOWS + _stat_rows("finite"),
    "attack_episodes": CLEANED_FLOWS + """, attacks AS (
  SELECT *, flow_start - lag(flow_start) OVER (PARTITION BY destination_ip, attack_type ORDER BY flow_start) > INTERVAL 60 SECONDS AS quiet
  FROM cleaned WHERE label = 1
),
numbered AS (
  SELECT *, count_if(coalesce(quiet, false)) OVER (PARTITION BY destination_ip, attack_type ORDER BY flow_start) AS episode FROM attacks
)
SELECT destination_ip, attack_type, min(flow_start) AS first_start, max(flow_start) AS last_start, count(*) AS flows,
       count(DISTINCT source_ip) AS sources, CAST(sum(total_fwd_packets) AS BIGINT) AS fwd_packets
FROM numbered GROUP BY destination_ip, attack_type, episode""",
    "validate_capture_schemas": _schema_report(),
    "speedup_efficiency": """WITH runs AS (SELECT DISTINCT * FROM run_log),
b AS (SELECT *, first_value(seconds) OVER (PARTITION BY experiment ORDER BY fraction, run_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS base FROM runs)
SELECT run_id, experiment, fraction, cores, seconds, base / seconds AS speedup, base / seconds / cores AS efficiency FROM b""",
}


def duckdb_statements() -> dict[str, str]:
    """Query name to DuckDB statement, for the jobs whose result SQL can state exactly."""
    return dict(SQL)

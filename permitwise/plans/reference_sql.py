"""Reference SQL (DuckDB dialect) stating what the permit jobs return.

Each constant is a standalone query over the tables registered as views under
their own names. The tests run them in DuckDB and compare with the Spark jobs;
they are specifications, so they favour plainness over speed.
"""

from __future__ import annotations

from permitwise.schema import (
    CURRENCY_COLS,
    DATE_COLS,
    FLAG_COLS,
    NA_TOKENS,
    NUMERIC_COLS,
    TEXT_COLS,
    WORK_FLAGS,
)

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_WS = r"[\s\x0b\x1c-\x1f\x85\pZ]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _na(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_NA_LIST}) THEN NULL ELSE {c} END)"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{_NUM}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def _currency(c: str) -> str:
    return _num(f"regexp_replace({_na(c)}, '[\\$,]|{_WS}', '', 'g')")


def _date(c: str) -> str:
    v = _na(c)
    iso = f"split_part({v}, '/', 3) || '-' || lpad(split_part({v}, '/', 1), 2, '0') || '-' || lpad(split_part({v}, '/', 2), 2, '0')"
    return f"(CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END)"


def _flag(c: str) -> str:
    return f"coalesce({c} IN ('Y', 'y'), false)"


_TYPED_COLS = ",\n  ".join(
    ["permit_id"]
    + [f"{_na(c)} AS {c}" for c in TEXT_COLS]
    + [f"{_date(c)} AS {c}" for c in DATE_COLS]
    + [f"{_flag(c)} AS {c}" for c in FLAG_COLS]
    + [f"{_currency(c)} AS {c}" for c in CURRENCY_COLS]
    + [f"{_num(_na(c))} AS {c}" for c in NUMERIC_COLS]
)

# Typed export plus wait columns; `clean` keeps rows that cleaning keeps.
CLEAN_PERMITS_CTE = f"""
typed AS (
  SELECT
  {_TYPED_COLS}
  FROM permit_exports
),
waits AS (
  SELECT *, CAST(issuedate - createddate AS INTEGER) AS wait_days_raw FROM typed
),
clean AS (
  SELECT *,
    wait_days_raw AS wait_days,
    CAST(coalesce(wait_days_raw = 0, false) AS INTEGER) AS is_fast_track,
    CAST(year(createddate) AS INTEGER) AS filed_year,
    CAST(month(createddate) AS INTEGER) AS filed_month,
    CAST(isodow(createddate) - 1 AS INTEGER) AS filed_dow
  FROM waits
  WHERE NOT coalesce(wait_days_raw < 0, false) AND issuedate IS NOT NULL
)"""

REGION_SQL = (
    "coalesce(CASE WHEN regexp_matches(coalesce({a}, {b}), '/\\s*([^/]+?)\\s*[0-9]{{5}}') "
    "THEN regexp_extract(coalesce({a}, {b}), '/\\s*([^/]+?)\\s*[0-9]{{5}}', 1) END, 'Unknown')"
)

PARSED_CURRENCY_COLUMNS = f"WITH {CLEAN_PERMITS_CTE} SELECT permit_id, {', '.join(CURRENCY_COLS)} FROM typed"
PARSED_DATE_COLUMNS = f"WITH {CLEAN_PERMITS_CTE} SELECT permit_id, {', '.join(DATE_COLS)} FROM typed"
PARSED_FLAG_COLUMNS = f"WITH {CLEAN_PERMITS_CTE} SELECT permit_id, {', '.join(FLAG_COLS)} FROM typed"
PARSED_NUMERIC_COLUMNS = f"WITH {CLEAN_PERMITS_CTE} SELECT permit_id, {', '.join(NUMERIC_COLS)} FROM typed"

WAIT_TARGETS = f"""WITH {CLEAN_PERMITS_CTE}
SELECT permit_id, wait_days_raw,
  CAST(coalesce(wait_days_raw = 0, false) AS INTEGER) AS is_fast_track,
  CASE WHEN wait_days_raw >= 0 THEN ln(1 + wait_days_raw) END AS log_target,
  NOT coalesce(wait_days_raw < 0, false) AND issuedate IS NOT NULL AS kept
FROM waits"""

FILING_CALENDAR = f"""WITH {CLEAN_PERMITS_CTE}
SELECT permit_id, CAST(year(createddate) AS INTEGER) AS filed_year,
  CAST(month(createddate) AS INTEGER) AS filed_month,
  CAST(isodow(createddate) - 1 AS INTEGER) AS filed_dow
FROM typed"""

REGION_OF_EXPORTS = f"""WITH {CLEAN_PERMITS_CTE}
SELECT permit_id, {REGION_SQL.format(a='jobaddress', b='joblocation')} AS region FROM typed"""

CLEANING_AUDIT = f"""WITH {CLEAN_PERMITS_CTE}
SELECT count(*) AS n_raw,
  count(*) FILTER (WHERE wait_days_raw < 0) AS n_negative,
  count(*) FILTER (WHERE NOT coalesce(wait_days_raw < 0, false) AND issuedate IS NULL) AS n_never_issued,
  (count(*) FILTER (WHERE NOT coalesce(wait_days_raw < 0, false) AND issuedate IS NULL)) / count(*) AS never_issued_share,
  (SELECT count(*) FROM clean) AS n_clean
FROM waits"""

WAIT_PROFILE = f"""WITH {CLEAN_PERMITS_CTE}
SELECT count(*) AS n_rows, count(wait_days) AS n_with_wait, min(wait_days) AS min_wait,
  quantile_cont(wait_days, 0.5) AS median_wait, avg(wait_days) AS mean_wait,
  quantile_cont(wait_days, 0.9) AS p90_wait, max(wait_days) AS max_wait,
  sum(is_fast_track) / count(*) AS fast_track_share
FROM clean"""

WAIT_PROFILE_BY_CLASS_YEAR = f"""WITH {CLEAN_PERMITS_CTE}
SELECT commercialresidential, filed_year, count(*) AS n_rows, count(wait_days) AS n_with_wait,
  quantile_cont(wait_days, 0.5) AS median_wait, avg(wait_days) AS mean_wait,
  sum(is_fast_track) / count(*) AS fast_track_share
FROM clean GROUP BY ALL"""

WAIT_PROFILE_BY_REGION = f"""WITH {CLEAN_PERMITS_CTE}
SELECT {REGION_SQL.format(a='jobaddress', b='joblocation')} AS region, count(*) AS n_rows,
  count(wait_days) AS n_with_wait, quantile_cont(wait_days, 0.5) AS median_wait,
  sum(is_fast_track) / count(*) AS fast_track_share
FROM clean GROUP BY ALL"""

_FLAG_UNION = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS n_rows,
  CASE WHEN count(*) FILTER (WHERE {f}) > 0 THEN sum(is_fast_track) FILTER (WHERE {f}) / count(*) FILTER (WHERE {f}) END AS fast_track_share,
  quantile_cont(wait_days, 0.5) FILTER (WHERE {f} AND is_fast_track = 0) AS median_review_wait
FROM clean"""
    for f in WORK_FLAGS
)
FAST_TRACK_RATE_BY_FLAG = f"WITH {CLEAN_PERMITS_CTE}\n{_FLAG_UNION}"

_SPLIT = "CASE WHEN filed_year <= 2022 THEN 'train' WHEN filed_year = 2023 THEN 'validation' WHEN filed_year >= 2024 THEN 'test' END"

TRAINABLE_SPLIT_COUNTS = f"""WITH {CLEAN_PERMITS_CTE},
s AS (SELECT *, {_SPLIT} AS split FROM clean WHERE createddate IS NOT NULL AND wait_days IS NOT NULL)
SELECT split, count(*) AS n_rows, sum(is_fast_track) AS n_fast_track, sum(wait_days) AS sum_wait,
  count(*) FILTER (WHERE is_fast_track = 0) AS n_review
FROM s WHERE split IS NOT NULL GROUP BY split"""


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_RAW = _na("contractor")
_PRESENT = f"({_RAW} IS NOT NULL AND {_strip(_RAW)} <> '')"
_FIRST = _strip(f"split_part({_RAW}, chr(10), 1)")
_PRIMARY_RAW = f"regexp_replace(regexp_replace({_FIRST}, '(?is)\\s+c/o:.*$', ''), '[\\s*]+$', '')"
_PRIMARY = f"(CASE WHEN {_PRESENT} AND upper({_PRIMARY_RAW}) NOT IN ('NONE', 'N/A', '') THEN {_PRIMARY_RAW} END)"
_LIC_RE = "(?i)State\\s+Lic:\\s*([A-Za-z0-9]+)"
_ID_RE = "(?i)\\bID:\\s*([0-9]+)"
_LICENCE = f"(CASE WHEN {_PRESENT} AND regexp_matches({_RAW}, '{_LIC_RE}') THEN regexp_extract({_RAW}, '{_LIC_RE}', 1) END)"
_CID = f"(CASE WHEN {_PRESENT} AND regexp_matches({_RAW}, '{_ID_RE}') THEN regexp_extract({_RAW}, '{_ID_RE}', 1) END)"


def _trade(c: str) -> str:
    v = _strip(_na(c))
    return f"(CASE WHEN {v} NOT IN ('NONE', '') THEN {v} END)"


# Contractor parts per clean row; `hist` adds the strict as-of history by an
# inequality self-join (quadratic per key: a specification, not a plan).
CONTRACTOR_CTE = f"""{CLEAN_PERMITS_CTE},
keyed AS (
  SELECT *, {_PRIMARY} AS primary_name, {_LICENCE} AS licence, {_CID} AS contractor_id,
    coalesce({_PRIMARY}, {_trade('contractorelectrical')}, {_trade('contractorplumbing')}) AS name,
    coalesce({_LICENCE}, CASE WHEN {_PRIMARY} IS NOT NULL THEN {_CID} END) AS contractor_key
  FROM (SELECT * REPLACE (contractor AS contractor) FROM clean)
),
outcomes AS (
  SELECT contractor_key, issuedate, wait_days FROM keyed
  WHERE contractor_key IS NOT NULL AND issuedate IS NOT NULL AND wait_days IS NOT NULL
),
hist AS (
  SELECT k.permit_id, k.contractor_key, k.createddate, k.filed_year,
    count(o.wait_days) AS volume, avg(o.wait_days) AS avg_wait, max(o.issuedate) AS last_issue
  FROM keyed k LEFT JOIN outcomes o
    ON o.contractor_key = k.contractor_key AND k.createddate IS NOT NULL AND o.issuedate < k.createddate
  GROUP BY k.permit_id, k.contractor_key, k.createddate, k.filed_year
),
hist2 AS (
  SELECT *, CASE WHEN last_issue IS NOT NULL THEN least(greatest((createddate - last_issue) / 365.25, 0), 10) END AS years_since
  FROM hist
),
fit AS (
  SELECT * FROM hist2 WHERE contractor_key IS NOT NULL AND createddate IS NOT NULL
    AND (filed_year <= 2022 OR NOT EXISTS (
      SELECT 1 FROM hist2 WHERE contractor_key IS NOT NULL AND createddate IS NOT NULL AND filed_year <= 2022))
),
scale AS (
  SELECT count(avg_wait) AS n_fit, quantile_cont(avg_wait, 0.05) AS p5, quantile_cont(avg_wait, 0.95) AS p95,
    greatest(quantile_cont(avg_wait, 0.95) - quantile_cont(avg_wait, 0.05), 1) AS spread
  FROM fit
),
scores AS (
  SELECT h.permit_id, h.contractor_key, CAST(h.volume AS INTEGER) AS volume, h.avg_wait, h.years_since,
    CASE WHEN h.contractor_key IS NULL OR h.createddate IS NULL OR h.volume = 0 THEN 50.0
         WHEN s.p5 IS NULL THEN NULL
         ELSE 100 * (0.55 * (1 - least(greatest((h.avg_wait - s.p5) / s.spread, 0), 1))
                   + 0.25 * least(1, ln(1 + h.volume) / ln(501))
                   + 0.20 * (1 - h.years_since / 10)) END AS contractor_score
  FROM hist2 h, scale s
)"""

PARSED_CONTRACTORS = f"""WITH {CONTRACTOR_CTE}
SELECT permit_id, name, licence, contractor_id, primary_name, contractor_key FROM keyed"""

CONTRACTOR_HISTORY_ASOF = f"""WITH {CONTRACTOR_CTE}
SELECT permit_id, contractor_key, volume, avg_wait, last_issue, years_since FROM hist2"""

CONTRACTOR_QUANTILE_SCALE = f"""WITH {CONTRACTOR_CTE}
SELECT n_fit, CASE WHEN n_fit > 0 THEN p5 END AS p5, CASE WHEN n_fit > 0 THEN p95 END AS p95,
  CASE WHEN n_fit > 0 THEN spread END AS spread FROM scale"""

CONTRACTOR_SCORES = f"""WITH {CONTRACTOR_CTE}
SELECT * FROM scores"""

CONTRACTOR_SCORE_PROFILE = f"""WITH {CONTRACTOR_CTE}
SELECT count(contractor_score) AS n, avg(contractor_score) AS mean, stddev_samp(contractor_score) AS stddev,
  min(contractor_score) AS min, quantile_cont(contractor_score, 0.25) AS q1,
  quantile_cont(contractor_score, 0.5) AS median, quantile_cont(contractor_score, 0.75) AS q3,
  max(contractor_score) AS max
FROM scores"""

CONTRACTOR_YEAR_PROFILE = f"""WITH {CONTRACTOR_CTE}
SELECT contractor_key, filed_year, count(*) AS n_permits, sum(is_fast_track) AS n_fast_track, avg(wait_days) AS mean_wait
FROM keyed WHERE contractor_key IS NOT NULL AND filed_year IS NOT NULL GROUP BY ALL"""

TOP_CONTRACTORS_BY_VOLUME = f"""WITH {CONTRACTOR_CTE},
p AS (
  SELECT contractor_key, filed_year, count(*) AS n_permits, avg(wait_days) AS mean_wait
  FROM keyed WHERE contractor_key IS NOT NULL AND filed_year IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY filed_year ORDER BY n_permits DESC, contractor_key ASC) AS INTEGER) AS rank FROM p
)
SELECT filed_year, rank, contractor_key, n_permits, mean_wait FROM r WHERE rank <= 10"""

ORDINAL_VOCABULARY = f"""WITH {CLEAN_PERMITS_CTE},
t AS (SELECT * FROM clean WHERE filed_year <= 2022),
v AS (
  SELECT DISTINCT 'buildingpermittype' AS "column", coalesce(buildingpermittype, 'Unknown') AS value FROM t
  UNION
  SELECT DISTINCT 'commercialresidential' AS "column", coalesce(commercialresidential, 'Unknown') AS value FROM t
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM v"""

MEDIAN_IMPUTE = f"""WITH {CLEAN_PERMITS_CTE}
SELECT quantile_cont(estimatedvalueofwork, 0.5) FILTER (WHERE filed_year <= 2022) AS median_value,
  count(estimatedvalueofwork) FILTER (WHERE filed_year <= 2022) AS n_fit,
  count(*) FILTER (WHERE estimatedvalueofwork IS NULL) AS n_filled
FROM clean"""

_SPLIT_CTE = f"""{CLEAN_PERMITS_CTE},
s AS (SELECT *, {_SPLIT} AS split FROM clean WHERE createddate IS NOT NULL AND wait_days IS NOT NULL)"""

WINSORIZED_TARGET = f"""WITH {_SPLIT_CTE},
q AS (SELECT quantile_cont(wait_days, 0.995) AS cap FROM s WHERE split = 'train')
SELECT permit_id, split, wait_days, least(CAST(wait_days AS DOUBLE), cap) AS capped_wait,
  ln(1 + least(CAST(wait_days AS DOUBLE), cap)) AS target
FROM s, q WHERE split IN ('train', 'validation')"""

_VOCAB_CTE = f"""{CLEAN_PERMITS_CTE},
t AS (SELECT * FROM clean WHERE filed_year <= 2022),
v AS (
  SELECT DISTINCT 'buildingpermittype' AS col, coalesce(buildingpermittype, 'Unknown') AS value FROM t
  UNION
  SELECT DISTINCT 'commercialresidential' AS col, coalesce(commercialresidential, 'Unknown') AS value FROM t
),
vocab AS (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS code FROM v),
med AS (SELECT quantile_cont(estimatedvalueofwork, 0.5) AS m FROM t)"""

FEATURE_TABLE = f"""WITH {_VOCAB_CTE}
SELECT c.permit_id, c.buildingpermitno, c.createddate,
  CAST(coalesce(v1.code, -1) AS DOUBLE) AS buildingpermittype,
  CAST(coalesce(v2.code, -1) AS DOUBLE) AS commercialresidential,
  coalesce(c.estimatedvalueofwork, med.m) AS estimatedvalueofwork,
  {", ".join(f"CAST(c.{f} AS INTEGER) AS {f}" for f in WORK_FLAGS)},
  c.wait_days, c.wait_days_raw, c.is_fast_track
FROM clean c
LEFT JOIN vocab v1 ON v1.col = 'buildingpermittype' AND v1.value = coalesce(c.buildingpermittype, 'Unknown')
LEFT JOIN vocab v2 ON v2.col = 'commercialresidential' AND v2.value = coalesce(c.commercialresidential, 'Unknown')
CROSS JOIN med"""

# Fixed model outputs against clean test-year permits.
_SCORED_CTE = f"""{CLEAN_PERMITS_CTE},
known AS (SELECT * FROM clean WHERE createddate IS NOT NULL AND wait_days IS NOT NULL),
scored AS (
  SELECT k.permit_id, k.filed_year, k.wait_days, k.is_fast_track, m.p_fast, m.log_wait
  FROM known k JOIN model_scores m USING (permit_id) WHERE k.filed_year >= 2024
),
review AS (SELECT *, greatest(0, exp(log_wait) - 1) AS pred FROM scored WHERE is_fast_track = 0),
train_review AS (SELECT wait_days FROM known WHERE filed_year <= 2022 AND is_fast_track = 0)"""

SCORED_FORECASTS = """SELECT permit_id,
  (1 - p_fast) * greatest(0, exp(log_wait) - 1) AS expected_wait_days,
  (1 - p_fast) * (exp(greatest(0, log_wait - 0.5)) - 1) AS ci_low,
  (1 - p_fast) * greatest(0, exp(log_wait + 0.5) - 1) AS ci_high,
  CASE WHEN (1 - p_fast) * greatest(0, exp(log_wait) - 1) < 7 THEN 'Fast'
       WHEN (1 - p_fast) * greatest(0, exp(log_wait) - 1) < 60 THEN 'Normal'
       WHEN (1 - p_fast) * greatest(0, exp(log_wait) - 1) < 180 THEN 'Slow'
       ELSE 'High-risk' END AS risk_band
FROM model_scores"""

RISK_BAND_MIX = f"""WITH {CLEAN_PERMITS_CTE}, f AS ({SCORED_FORECASTS})
SELECT c.filed_year, f.risk_band, count(*) AS n_rows, avg(f.expected_wait_days) AS mean_expected,
  avg(c.wait_days) AS mean_actual, sum(c.is_fast_track) / count(*) AS share_fast_track
FROM f JOIN clean c USING (permit_id) GROUP BY ALL"""

TOP_IMPORTANCES = """SELECT stage, rank, feature, importance FROM (
  SELECT stage, feature, importance,
    CAST(row_number() OVER (PARTITION BY stage ORDER BY importance DESC, position ASC) AS INTEGER) AS rank
  FROM feature_importance) WHERE rank <= 10"""

TOP_FACTORS = """WITH r AS (
  SELECT stage, feature, round(importance, 4) AS imp,
    row_number() OVER (PARTITION BY stage ORDER BY importance DESC, position ASC) AS rk
  FROM feature_importance
),
a AS (SELECT feature, imp AS a, rk AS ra FROM r WHERE stage = 'classifier' AND rk <= 6),
b AS (SELECT feature, imp AS b, rk AS rb FROM r WHERE stage = 'regressor' AND rk <= 6),
m AS (
  SELECT coalesce(a.feature, b.feature) AS feature, coalesce(a.a, 0) AS a, coalesce(b.b, 0) AS b,
    coalesce(a.ra, b.rb + 6) AS ord
  FROM a FULL OUTER JOIN b ON a.feature = b.feature
),
w AS (
  SELECT s.permit_id, m.feature, round(s.p_fast * m.a + (1 - s.p_fast) * m.b, 4) AS weight, m.ord
  FROM model_scores s CROSS JOIN m
)
SELECT permit_id, rank, feature, weight FROM (
  SELECT permit_id, feature, weight,
    CAST(row_number() OVER (PARTITION BY permit_id ORDER BY weight DESC, ord ASC) AS INTEGER) AS rank
  FROM w) WHERE rank <= 8"""

ROC_AUC = f"""WITH {_SCORED_CTE},
c AS (SELECT count(*) FILTER (WHERE is_fast_track = 1) AS n_pos, count(*) FILTER (WHERE is_fast_track = 0) AS n_neg FROM scored),
pairs AS (
  SELECT sum(CASE WHEN a.p_fast > b.p_fast THEN 1.0 WHEN a.p_fast = b.p_fast THEN 0.5 ELSE 0 END) AS wins
  FROM scored a, scored b WHERE a.is_fast_track = 1 AND b.is_fast_track = 0
)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS roc_auc FROM c, pairs"""

AVERAGE_PRECISION = f"""WITH {_SCORED_CTE},
c AS (SELECT count(*) FILTER (WHERE is_fast_track = 1) AS n_pos, count(*) FILTER (WHERE is_fast_track = 0) AS n_neg FROM scored),
t AS (SELECT p_fast AS th, count(*) FILTER (WHERE is_fast_track = 1) AS pos_at FROM scored GROUP BY p_fast),
pr AS (
  SELECT t.th, t.pos_at, count(*) FILTER (WHERE s.is_fast_track = 1) AS tp, count(*) AS pp
  FROM t JOIN scored s ON s.p_fast >= t.th GROUP BY t.th, t.pos_at
)
SELECT n_pos, CASE WHEN n_pos > 0 AND n_neg > 0 THEN (SELECT sum(pos_at / n_pos * tp / pp) FROM pr) END AS average_precision
FROM c"""

DURATION_ERRORS = f"""WITH {_SCORED_CTE}
SELECT count(*) AS n, avg(abs(pred - wait_days)) AS mae, quantile_cont(abs(pred - wait_days), 0.5) AS median_ae,
  avg(pred - wait_days) AS bias FROM review"""

CONSTANT_BASELINES = f"""WITH {_SCORED_CTE},
k AS (SELECT avg(wait_days) AS mean_days, quantile_cont(wait_days, 0.5) AS median_days FROM train_review),
e AS (
  SELECT avg(abs(wait_days - k.mean_days)) AS mean_mae, avg(abs(wait_days - k.median_days)) AS median_mae,
    avg(abs(pred - wait_days)) AS model_mae FROM review, k
)
SELECT k.mean_days, k.median_days, e.mean_mae, e.median_mae,
  CASE WHEN e.median_mae < e.mean_mae THEN 'median' WHEN e.mean_mae IS NOT NULL THEN 'mean' END AS best,
  e.model_mae, e.model_mae < least(e.mean_mae, e.median_mae) AS model_better
FROM k, e"""

MAE_BY_YEAR = f"""WITH {_SCORED_CTE}
SELECT filed_year, count(*) AS n, avg(abs(pred - wait_days)) AS mae FROM review GROUP BY filed_year"""

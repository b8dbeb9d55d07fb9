"""Plain SQL statements of what the census statistics jobs return.

Written for DuckDB over the Parquet tables registered as views under their
table names.  They compute every result the textbook way (window sums,
-sum p ln p, row numbers for nearest-rank cuts), independently of the Spark
plans, so tests can compare the two.
"""

from __future__ import annotations

# Labelled rows, exact nearest-rank quartile cuts of the binned columns over
# them, and the binned table.
_BINNED = """
WITH lab AS (
  SELECT * FROM respondents WHERE income IS NOT NULL AND income <> ''
),
cut_vals AS (
  SELECT f, v FROM (
    SELECT 'age' AS f, age AS v FROM lab
    UNION ALL SELECT 'fnlwgt', fnlwgt FROM lab
    UNION ALL SELECT 'hours_per_week', hours_per_week FROM lab
  ) WHERE v IS NOT NULL
),
ranked AS (
  SELECT f, v, row_number() OVER (PARTITION BY f ORDER BY v) - 1 AS i,
         count(*) OVER (PARTITION BY f) AS n
  FROM cut_vals
),
cuts AS (
  SELECT f,
         max(v) FILTER (WHERE i = floor(n * 0.25)) AS q1,
         max(v) FILTER (WHERE i = floor(n * 0.5)) AS q2,
         max(v) FILTER (WHERE i = floor(n * 0.75)) AS q3
  FROM ranked GROUP BY f
),
binned AS (
  SELECT l.*,
    CASE WHEN l.age IS NULL THEN NULL WHEN l.age < a.q1 THEN '0' WHEN l.age < a.q2 THEN '1'
         WHEN l.age < a.q3 THEN '2' ELSE '3' END AS b_age,
    CASE WHEN l.fnlwgt IS NULL THEN NULL WHEN l.fnlwgt < w.q1 THEN '0' WHEN l.fnlwgt < w.q2 THEN '1'
         WHEN l.fnlwgt < w.q3 THEN '2' ELSE '3' END AS b_fnlwgt,
    CASE WHEN l.hours_per_week IS NULL THEN NULL WHEN l.hours_per_week < h.q1 THEN '0'
         WHEN l.hours_per_week < h.q2 THEN '1' WHEN l.hours_per_week < h.q3 THEN '2' ELSE '3' END AS b_hours
  FROM lab l
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'age') a ON TRUE
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'fnlwgt') w ON TRUE
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'hours_per_week') h ON TRUE
)
"""

# The count table and scores over the binned labelled rows.
_BINNED_LABELLED = _BINNED + """,
long AS (
  SELECT 'age' AS feature, 0 AS position, b_age AS value, income AS label FROM binned
  UNION ALL SELECT 'workclass', 1, workclass, income FROM binned
  UNION ALL SELECT 'fnlwgt', 2, b_fnlwgt, income FROM binned
  UNION ALL SELECT 'education', 3, education, income FROM binned
  UNION ALL SELECT 'marital_status', 4, marital_status, income FROM binned
  UNION ALL SELECT 'occupation', 5, occupation, income FROM binned
  UNION ALL SELECT 'relationship', 6, relationship, income FROM binned
  UNION ALL SELECT 'race', 7, race, income FROM binned
  UNION ALL SELECT 'sex', 8, sex, income FROM binned
  UNION ALL SELECT 'hours_per_week', 9, b_hours, income FROM binned
  UNION ALL SELECT 'native_country', 10, native_country, income FROM binned
),
counts AS (
  SELECT feature, position, value, label, count(*) AS n FROM long GROUP BY feature, position, value, label
),
tot AS (SELECT count(*) AS big_n FROM binned),
h AS (
  SELECT -sum(p * ln(p)) AS label_h FROM (
    SELECT count(*)::DOUBLE / (SELECT big_n FROM tot) AS p FROM binned GROUP BY income)
),
value_entropy AS (
  SELECT feature, position, value, n_v,
         -sum((n::DOUBLE / n_v) * ln(n::DOUBLE / n_v)) AS ent
  FROM (SELECT c.*, sum(n) OVER (PARTITION BY feature, value) AS n_v FROM counts c)
  GROUP BY feature, position, value, n_v
),
feature_scores AS (
  SELECT feature, position,
         sum(n_v::DOUBLE / big_n * ent) AS cond_entropy,
         -sum((n_v::DOUBLE / big_n) * ln(n_v::DOUBLE / big_n)) + 0.0 AS split_info,
         min(n_v) AS min_branch
  FROM value_entropy, tot GROUP BY feature, position
),
scores AS (
  SELECT feature, position, cond_entropy, label_h - cond_entropy AS gain, split_info,
         CASE WHEN split_info = 0 THEN 0.0 ELSE (label_h - cond_entropy) / split_info END AS gain_ratio
  FROM feature_scores, h
)
"""

CLASS_DISTRIBUTION_SQL = """
SELECT income AS label, count(*) AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS prob
FROM respondents WHERE income IS NOT NULL AND income <> '' GROUP BY income
"""

LABEL_ENTROPY_SQL = """
SELECT sum(n)::BIGINT AS n_rows, -sum(n::DOUBLE / t * ln(n::DOUBLE / t)) + 0.0 AS entropy
FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS t FROM respondents
      WHERE income IS NOT NULL AND income <> '' GROUP BY income)
"""

MAJORITY_LABEL_SQL = """
SELECT income AS label, count(*) AS n FROM respondents
WHERE income IS NOT NULL AND income <> ''
GROUP BY income ORDER BY n DESC, label LIMIT 1
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT person_id, received_at,
       CASE WHEN CAST('0x' || substr(md5('1:' || CAST(person_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM respondents
"""

CENSUS_SPLIT_SUMMARY_SQL = """
WITH s AS (
  SELECT income, CASE WHEN CAST('0x' || substr(md5('1:' || CAST(person_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
                      THEN 'train' ELSE 'test' END AS split
  FROM respondents WHERE income IS NOT NULL AND income <> ''
)
SELECT k.split, count(s.split)::BIGINT AS n_rows, (count(*) FILTER (WHERE s.income = '>50K'))::BIGINT AS n_positive
FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN s ON s.split = k.split GROUP BY k.split
"""

SELECT_FEATURES_SQL = """
SELECT person_id, age, workclass, fnlwgt, education, marital_status, occupation, relationship,
       race, sex, hours_per_week, native_country, income
FROM respondents
"""

BRANCH_ROWS_SQL = """
SELECT person_id, received_at, income FROM respondents
WHERE marital_status = 'married-civilian' AND education = 'bachelors' AND sex = 'male'
"""

_ALL_ROW_CUTS = """
WITH cut_vals AS (
  SELECT f, v FROM (
    SELECT 'age' AS f, age AS v FROM respondents
    UNION ALL SELECT 'fnlwgt', fnlwgt FROM respondents
    UNION ALL SELECT 'hours_per_week', hours_per_week FROM respondents
  ) WHERE v IS NOT NULL
),
ranked AS (
  SELECT f, v, row_number() OVER (PARTITION BY f ORDER BY v) - 1 AS i, count(*) OVER (PARTITION BY f) AS n
  FROM cut_vals
),
cuts AS (
  SELECT f, max(n) AS n,
         max(v) FILTER (WHERE i = floor(n * 0.25)) AS q1,
         max(v) FILTER (WHERE i = floor(n * 0.5)) AS q2,
         max(v) FILTER (WHERE i = floor(n * 0.75)) AS q3
  FROM ranked GROUP BY f
),
binned AS (
  SELECT r.person_id, r.received_at,
    CASE WHEN r.age IS NULL THEN NULL WHEN r.age < a.q1 THEN '0' WHEN r.age < a.q2 THEN '1'
         WHEN r.age < a.q3 THEN '2' ELSE '3' END AS age,
    CASE WHEN r.fnlwgt IS NULL THEN NULL WHEN r.fnlwgt < w.q1 THEN '0' WHEN r.fnlwgt < w.q2 THEN '1'
         WHEN r.fnlwgt < w.q3 THEN '2' ELSE '3' END AS fnlwgt,
    CASE WHEN r.hours_per_week IS NULL THEN NULL WHEN r.hours_per_week < h.q1 THEN '0'
         WHEN r.hours_per_week < h.q2 THEN '1' WHEN r.hours_per_week < h.q3 THEN '2' ELSE '3' END AS hours_per_week
  FROM respondents r
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'age') a ON TRUE
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'fnlwgt') w ON TRUE
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'hours_per_week') h ON TRUE
)
"""

QUARTILE_CUTS_SQL = _ALL_ROW_CUTS + """
SELECT f AS feature, n::BIGINT AS n, q1::BIGINT AS q1, q2::BIGINT AS q2, q3::BIGINT AS q3 FROM cuts
"""

QUARTILE_BUCKETIZE_SQL = _ALL_ROW_CUTS + "SELECT * FROM binned"

BUCKET_COUNTS_SQL = _ALL_ROW_CUTS + """
SELECT feature, bucket, count(*) AS n FROM (
  SELECT 'age' AS feature, age AS bucket FROM binned
  UNION ALL SELECT 'fnlwgt', fnlwgt FROM binned
  UNION ALL SELECT 'hours_per_week', hours_per_week FROM binned
) GROUP BY feature, bucket
"""

FEATURE_LABEL_COUNTS_SQL = _BINNED_LABELLED + "SELECT feature, value, label, n FROM counts"

PARTITION_SIZES_SQL = _BINNED_LABELLED + """
SELECT feature, value, sum(n)::BIGINT AS n FROM counts GROUP BY feature, value
"""

GROUPED_ENTROPY_SQL = _BINNED_LABELLED + """
SELECT feature, value, n_v::BIGINT AS n, ent + 0.0 AS entropy FROM value_entropy
"""

CONDITIONAL_ENTROPY_SQL = _BINNED_LABELLED + "SELECT feature, cond_entropy FROM scores"

INFORMATION_GAIN_SQL = _BINNED_LABELLED + "SELECT feature, gain FROM scores"

SPLIT_INFORMATION_SQL = _BINNED_LABELLED + "SELECT feature, split_info FROM scores"

GAIN_RATIO_SQL = _BINNED_LABELLED + """
SELECT feature, cond_entropy, gain, split_info, gain_ratio FROM scores
"""

MIN_LEAF_CHECK_SQL = _BINNED_LABELLED + """
SELECT feature, min_branch::BIGINT AS min_branch_rows, min_branch < 1 AS too_small FROM feature_scores
"""

RANK_FEATURES_SQL = _BINNED_LABELLED + """
SELECT feature, cond_entropy,
       CAST(row_number() OVER (ORDER BY round(cond_entropy, 12) DESC, position) AS INTEGER) AS rank
FROM scores
"""

BEST_SPLIT_SQL = _BINNED_LABELLED + """
SELECT feature, gain_ratio, cond_entropy FROM scores
ORDER BY round(gain_ratio, 12) DESC, round(cond_entropy, 12) DESC, position LIMIT 1
"""

GAIN_RATIO_BY_STATE_SQL = _BINNED + """,
located AS (
  SELECT t.state, b.* FROM binned b LEFT JOIN tracts t ON b.tract_id = t.tract_id
),
long AS (
  SELECT state, 'age' AS feature, 0 AS position, b_age AS value, income AS label FROM located
  UNION ALL SELECT state, 'workclass', 1, workclass, income FROM located
  UNION ALL SELECT state, 'fnlwgt', 2, b_fnlwgt, income FROM located
  UNION ALL SELECT state, 'education', 3, education, income FROM located
  UNION ALL SELECT state, 'marital_status', 4, marital_status, income FROM located
  UNION ALL SELECT state, 'occupation', 5, occupation, income FROM located
  UNION ALL SELECT state, 'relationship', 6, relationship, income FROM located
  UNION ALL SELECT state, 'race', 7, race, income FROM located
  UNION ALL SELECT state, 'sex', 8, sex, income FROM located
  UNION ALL SELECT state, 'hours_per_week', 9, b_hours, income FROM located
  UNION ALL SELECT state, 'native_country', 10, native_country, income FROM located
),
counts AS (
  SELECT state, feature, position, value, label, count(*) AS n FROM long GROUP BY ALL
),
tot AS (SELECT state, count(*) AS big_n FROM located GROUP BY state),
h AS (
  SELECT state, -sum(p * ln(p)) AS label_h FROM (
    SELECT l.state, count(*)::DOUBLE / any_value(t.big_n) AS p
    FROM located l JOIN tot t ON l.state IS NOT DISTINCT FROM t.state GROUP BY l.state, l.income)
  GROUP BY state
),
value_entropy AS (
  SELECT state, feature, position, value, n_v,
         -sum((n::DOUBLE / n_v) * ln(n::DOUBLE / n_v)) AS ent
  FROM (SELECT c.*, sum(n) OVER (PARTITION BY state, feature, value) AS n_v FROM counts c)
  GROUP BY state, feature, position, value, n_v
),
feature_scores AS (
  SELECT v.state, feature, position,
         sum(n_v::DOUBLE / big_n * ent) AS cond_entropy,
         -sum((n_v::DOUBLE / big_n) * ln(n_v::DOUBLE / big_n)) + 0.0 AS split_info
  FROM value_entropy v JOIN tot t ON v.state IS NOT DISTINCT FROM t.state GROUP BY v.state, feature, position
),
scores AS (
  SELECT f.state, feature, position, cond_entropy, greatest(label_h - cond_entropy, 0.0) AS gain, split_info,
         CASE WHEN split_info = 0 THEN 0.0 ELSE greatest(label_h - cond_entropy, 0.0) / split_info END AS gain_ratio
  FROM feature_scores f JOIN h ON f.state IS NOT DISTINCT FROM h.state
)
SELECT state, feature, cond_entropy, gain, split_info, gain_ratio,
       CAST(row_number() OVER (PARTITION BY state ORDER BY round(gain_ratio, 12) DESC,
                                                       round(cond_entropy, 12) DESC, position) AS INTEGER) AS rank
FROM scores
"""

TRACT_LABEL_ENTROPY_SQL = """
WITH c AS (
  SELECT tract_id, income, count(*) AS n FROM respondents
  WHERE income IS NOT NULL AND income <> '' GROUP BY tract_id, income
)
SELECT tract_id, sum(n)::BIGINT AS n_rows,
       (coalesce(sum(n) FILTER (WHERE income = '>50K'), 0))::BIGINT AS n_positive,
       count(*) AS n_labels,
       -sum(n::DOUBLE / t * ln(n::DOUBLE / t)) + 0.0 AS entropy
FROM (SELECT c.*, sum(n) OVER (PARTITION BY tract_id) AS t FROM c)
GROUP BY tract_id
"""

DUPLICATE_PERSON_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM respondents GROUP BY ALL)
SELECT person_id, sum(c)::BIGINT AS n_rows, count(*) AS n_versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM v GROUP BY person_id HAVING sum(c) > 1
"""

FEATURE_VALUE_PROFILE_SQL = """
WITH long AS (
  SELECT 'age' AS feature, CAST(age AS VARCHAR) AS value FROM respondents
  UNION ALL SELECT 'workclass', workclass FROM respondents
  UNION ALL SELECT 'fnlwgt', CAST(fnlwgt AS VARCHAR) FROM respondents
  UNION ALL SELECT 'education', education FROM respondents
  UNION ALL SELECT 'marital_status', marital_status FROM respondents
  UNION ALL SELECT 'occupation', occupation FROM respondents
  UNION ALL SELECT 'relationship', relationship FROM respondents
  UNION ALL SELECT 'race', race FROM respondents
  UNION ALL SELECT 'sex', sex FROM respondents
  UNION ALL SELECT 'hours_per_week', CAST(hours_per_week AS VARCHAR) FROM respondents
  UNION ALL SELECT 'native_country', native_country FROM respondents
  UNION ALL SELECT 'income', income FROM respondents
),
vc AS (SELECT feature, value, count(*) AS c FROM long GROUP BY feature, value),
top AS (
  SELECT feature, value AS top_value FROM (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) AS r
    FROM vc WHERE value IS NOT NULL) WHERE r = 1
)
SELECT vc.feature, sum(c)::BIGINT AS n_rows,
       (coalesce(sum(c) FILTER (WHERE value IS NULL), 0))::BIGINT AS n_null,
       (coalesce(sum(c) FILTER (WHERE value = '?'), 0))::BIGINT AS n_unknown,
       count(value) AS n_distinct, any_value(top.top_value) AS top_value
FROM vc LEFT JOIN top ON vc.feature = top.feature GROUP BY vc.feature
"""

QUARTILE_CUTS_BY_STATE_SQL = """
WITH r AS (
  SELECT t.state, x.* FROM respondents x LEFT JOIN tracts t ON x.tract_id = t.tract_id
),
cut_vals AS (
  SELECT state, f, v FROM (
    SELECT state, 'age' AS f, age AS v FROM r
    UNION ALL SELECT state, 'fnlwgt', fnlwgt FROM r
    UNION ALL SELECT state, 'hours_per_week', hours_per_week FROM r
  ) WHERE v IS NOT NULL
),
ranked AS (
  SELECT state, f, v, row_number() OVER (PARTITION BY state, f ORDER BY v) - 1 AS i,
         count(*) OVER (PARTITION BY state, f) AS n
  FROM cut_vals
)
SELECT state, f AS feature, max(n)::BIGINT AS n,
       (max(v) FILTER (WHERE i = floor(n * 0.25)))::BIGINT AS q1,
       (max(v) FILTER (WHERE i = floor(n * 0.5)))::BIGINT AS q2,
       (max(v) FILTER (WHERE i = floor(n * 0.75)))::BIGINT AS q3
FROM ranked GROUP BY state, f
"""


def all_sql() -> dict[str, str]:
    """SQL statements keyed by the name each job is registered under."""
    return {
        "class_distribution": CLASS_DISTRIBUTION_SQL,
        "label_entropy": LABEL_ENTROPY_SQL,
        "majority_label": MAJORITY_LABEL_SQL,
        "train_test_split": TRAIN_TEST_SPLIT_SQL,
        "census_split_summary": CENSUS_SPLIT_SUMMARY_SQL,
        "select_features": SELECT_FEATURES_SQL,
        "branch_rows": BRANCH_ROWS_SQL,
        "quartile_cuts": QUARTILE_CUTS_SQL,
        "quartile_bucketize": QUARTILE_BUCKETIZE_SQL,
        "bucket_counts": BUCKET_COUNTS_SQL,
        "feature_label_counts": FEATURE_LABEL_COUNTS_SQL,
        "partition_sizes": PARTITION_SIZES_SQL,
        "grouped_entropy": GROUPED_ENTROPY_SQL,
        "conditional_entropy": CONDITIONAL_ENTROPY_SQL,
        "information_gain": INFORMATION_GAIN_SQL,
        "split_information": SPLIT_INFORMATION_SQL,
        "gain_ratio": GAIN_RATIO_SQL,
        "min_leaf_check": MIN_LEAF_CHECK_SQL,
        "rank_features": RANK_FEATURES_SQL,
        "best_split": BEST_SPLIT_SQL,
        "tract_label_entropy": TRACT_LABEL_ENTROPY_SQL,
        "duplicate_person_report": DUPLICATE_PERSON_REPORT_SQL,
        "feature_value_profile": FEATURE_VALUE_PROFILE_SQL,
        "quartile_cuts_by_state": QUARTILE_CUTS_BY_STATE_SQL,
        "gain_ratio_by_state": GAIN_RATIO_BY_STATE_SQL,
    }

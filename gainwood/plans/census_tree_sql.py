"""A plain SQL statement of the census tree, for DuckDB over ``respondents``.

The statement grows the depth-7 gain-ratio tree on the training rows level by
level, one block of CTEs per depth, written out from one template: collapse
identical (features, label) rows, count (node, feature, value, label) cells,
score every open feature of every node, pick the best, decide the split, and
move the rows of splitting nodes to their children.  It learns the tree from
the rows alone, so comparing its nodes with the Spark fit checks the fit.
"""

from __future__ import annotations

import hashlib

from gainwood.plans.census_lines_sql import CENSUS_CSV_LOAD_SQL
from gainwood.plans.census_sql import _BINNED

# Features of the census tree in tie-breaking order, with the binned table's column of each.
_FEATURE_COLUMNS = [
    ("age", "b_age"), ("workclass", "workclass"), ("fnlwgt", "b_fnlwgt"), ("education", "education"),
    ("marital_status", "marital_status"), ("occupation", "occupation"), ("relationship", "relationship"),
    ("race", "race"), ("sex", "sex"), ("hours_per_week", "b_hours"), ("native_country", "native_country"),
]
_MAX_DEPTH = 7
_N = len(_FEATURE_COLUMNS)


def _level(d: int, max_depth: int = _MAX_DEPTH, tag: str = "", min_leaf: int = 1,
           features=_FEATURE_COLUMNS) -> str:
    names = ", ".join(f"'{name}'" for name, _ in features)
    n_feat = len(features)
    return f"""
cells{tag}{d} AS (
  SELECT path, pos, vals[pos + 1] AS value, label, sum(w) AS n
  FROM (SELECT *, unnest(generate_series(0, {n_feat - 1})) AS pos FROM rows{tag}{d} WHERE NOT leaf)
  WHERE NOT list_contains(used, pos)
  GROUP BY path, pos, vals[pos + 1], label
),
labels{tag}{d} AS (
  SELECT path, any_value(n_open) AS n_open, label, sum(w) AS n FROM rows{tag}{d} GROUP BY path, label
),
summary{tag}{d} AS (
  SELECT path, any_value(n_open) AS n_open, sum(n) AS n_rows, count(*) AS n_labels,
         arg_min(label, row(-n, label)) AS prediction,
         greatest(ln(sum(n)) - sum(n * ln(n)) / sum(n), 0.0) AS entropy
  FROM labels{tag}{d} GROUP BY path
),
vs{tag}{d} AS (
  SELECT path, pos, value, sum(n) AS n_v, sum(n * ln(n)) AS s_vl, count(*) AS n_lab
  FROM cells{tag}{d} GROUP BY path, pos, value
),
ss{tag}{d} AS (
  SELECT path, pos, sum(n_v * ln(n_v)) AS s_v, sum(s_vl) AS s_vl, min(n_v) AS min_branch,
         count(*) AS n_values, max(n_lab) = 1 AS pure
  FROM vs{tag}{d} GROUP BY path, pos
),
raw{tag}{d} AS (
  SELECT s.path, s.pos, s.min_branch, s.pure, m.entropy,
         CASE WHEN s.pure THEN 0.0 ELSE greatest((s.s_v - s.s_vl) / m.n_rows, 0.0) END AS cond,
         CASE WHEN s.n_values = 1 THEN 0.0 ELSE greatest(ln(m.n_rows) - s.s_v / m.n_rows, 0.0) END AS split_info
  FROM ss{tag}{d} s JOIN summary{tag}{d} m ON s.path IS NOT DISTINCT FROM m.path
),
ratios{tag}{d} AS (
  SELECT path, pos, min_branch, pure,
         round(cond, 12) + 0.0 AS cond,
         round(CASE WHEN split_info = 0 THEN 0.0 ELSE greatest(entropy - cond, 0.0) / split_info END, 12)
           + 0.0 AS ratio
  FROM raw{tag}{d}
),
best{tag}{d} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY ratio DESC, cond DESC, pos) AS r FROM ratios{tag}{d})
  WHERE r = 1
),
decided{tag}{d} AS (
  SELECT m.path, m.n_open, m.n_rows, m.prediction, m.n_labels, b.pos, b.ratio, b.pure,
         coalesce(b.min_branch >= {min_leaf} AND b.ratio > 0 AND ({d} < {max_depth} OR m.n_open = 1 OR b.pure), false)
           AS split
  FROM summary{tag}{d} m LEFT JOIN best{tag}{d} b ON m.path IS NOT DISTINCT FROM b.path
),
nodes{tag}{d} AS (
  SELECT path, {d} AS depth,
         CASE WHEN split THEN [{names}][pos + 1] END AS split_feature,
         CASE WHEN split THEN ratio END AS gain_ratio,
         n_rows, prediction, n_labels, CASE WHEN split THEN pos END AS split_pos
  FROM decided{tag}{d}
),
rows{tag}{d + 1} AS (
  SELECT list_append(r.path, r.vals[x.pos + 1]) AS path, list_append(r.used, x.pos) AS used,
         (x.n_open = 1 OR x.pure) AS leaf, r.vals, r.label, r.w, x.n_open - 1 AS n_open
  FROM rows{tag}{d} r JOIN decided{tag}{d} x ON r.path IS NOT DISTINCT FROM x.path
  WHERE x.split
)"""


def _tree_sql(binned: str = _BINNED, max_depth: int = _MAX_DEPTH, tag: str = "", prefix: bool = True,
              min_leaf: int = 1, features=_FEATURE_COLUMNS) -> str:
    """CTEs growing one tree; ``tree<tag>`` holds its nodes and ``tree<tag>_labels`` their label counts."""
    vals = ", ".join(f"CAST({col} AS VARCHAR)" for _, col in features)
    base = f""",
train{tag} AS (
  SELECT * FROM binned
  WHERE CAST('0x' || substr(md5('1:' || CAST(person_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
),
rows{tag}0 AS (
  SELECT CAST([] AS VARCHAR[]) AS path, CAST([] AS INTEGER[]) AS used, false AS leaf,
         [{vals}] AS vals, income AS label, count(*) AS w, {len(features)} AS n_open
  FROM train{tag} GROUP BY [{vals}], income
),"""
    levels = ",".join(_level(d, max_depth, tag, min_leaf, features) for d in range(max_depth + 2))
    union = "\nUNION ALL ".join(f"SELECT * FROM nodes{tag}{d}" for d in range(max_depth + 2))
    label_union = "\nUNION ALL ".join(
        f"SELECT path, {d} AS depth, label, n FROM labels{tag}{d}" for d in range(max_depth + 2))
    name = "tree" + tag
    return ((binned if prefix else "") + base + levels
            + f",\n{name} AS (\n{union}\n),\n{name}_labels AS (\n{label_union}\n)\n")


def _walk_sql(source: str = "binned", keep: tuple[str, ...] = ("person_id", "received_at", "tract_id"),
              with_label: bool = True, name: str = "walk", tree: str = "tree", features=_FEATURE_COLUMNS) -> str:
    """Rows of ``source`` walked down the tree: one join to the node and one to the child per level.

    Ends with the CTE ``<name>ed``: the ``keep`` columns (and ``actual`` and ``split`` for labelled
    rows), ``cur`` (the node where the walk stops), ``fell`` and ``predicted``.
    """
    vals = ", ".join(f"CAST({col} AS VARCHAR)" for _, col in features)
    carried = list(keep) + (["actual", "split"] if with_label else [])
    labelled = """, income AS actual,
         CASE WHEN CAST('0x' || substr(md5('1:' || CAST(person_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
              THEN 'train' ELSE 'test' END AS split""" if with_label else ""
    w_cols = ", ".join(f"w.{c}" for c in carried)
    parts = [f""",
{name}0 AS (
  SELECT {", ".join(keep)}{labelled},
         [{vals}] AS vals, CAST([] AS VARCHAR[]) AS cur, false AS done, false AS fell
  FROM {source}
)"""]
    for d in range(_MAX_DEPTH + 2):
        parts.append(f""",
{name}{d + 1} AS (
  SELECT {w_cols}, w.vals,
         CASE WHEN NOT w.done AND c.path IS NOT NULL THEN c.path ELSE w.cur END AS cur,
         w.done OR n.split_feature IS NULL OR c.path IS NULL AS done,
         w.fell OR (NOT w.done AND n.split_feature IS NOT NULL AND c.path IS NULL) AS fell
  FROM {name}{d} w
  LEFT JOIN {tree} n ON n.path IS NOT DISTINCT FROM w.cur
  LEFT JOIN {tree} c ON NOT w.done AND n.split_feature IS NOT NULL
                  AND c.path IS NOT DISTINCT FROM list_append(w.cur, w.vals[n.split_pos + 1])
)""")
    last = _MAX_DEPTH + 2
    parts.append(f""",
{name}ed AS (
  SELECT {w_cols}, w.cur, w.fell, n.prediction AS predicted
  FROM {name}{last} w JOIN {tree} n ON n.path IS NOT DISTINCT FROM w.cur
)
""")
    return "".join(parts)


# New responses binned with the cuts of the labelled respondents.
_RESPONSES_BINNED = """,
responses_binned AS (
  SELECT r.response_id, r.submitted_at, r.tract_id,
    CASE WHEN r.age IS NULL THEN NULL WHEN r.age < a.q1 THEN '0' WHEN r.age < a.q2 THEN '1'
         WHEN r.age < a.q3 THEN '2' ELSE '3' END AS b_age,
    r.workclass,
    CASE WHEN r.fnlwgt IS NULL THEN NULL WHEN r.fnlwgt < w.q1 THEN '0' WHEN r.fnlwgt < w.q2 THEN '1'
         WHEN r.fnlwgt < w.q3 THEN '2' ELSE '3' END AS b_fnlwgt,
    r.education, r.marital_status, r.occupation, r.relationship, r.race, r.sex,
    CASE WHEN r.hours_per_week IS NULL THEN NULL WHEN r.hours_per_week < h.q1 THEN '0'
         WHEN r.hours_per_week < h.q2 THEN '1' WHEN r.hours_per_week < h.q3 THEN '2' ELSE '3' END AS b_hours,
    r.native_country
  FROM new_responses r
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'age') a ON TRUE
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'fnlwgt') w ON TRUE
  LEFT JOIN (SELECT * FROM cuts WHERE f = 'hours_per_week') h ON TRUE
)"""


# All nodes of the depth-7 census tree (path, depth, split_feature, gain_ratio, n_rows, prediction,
# n_labels, split_pos) and their training label counts (path, depth, label, n).
CENSUS_TREE_NODES = _tree_sql()

# The tree, then every labelled row walked down it: walked(person_id, received_at, tract_id, actual,
# split, cur, fell, predicted).
CENSUS_TREE_WALK = CENSUS_TREE_NODES.rstrip() + _walk_sql()

# The tree, then every new response binned with the respondents' cuts and walked down it:
# responses_walked(response_id, submitted_at, tract_id, cur, fell, predicted).
RESPONSES_TREE_WALK = (CENSUS_TREE_NODES.rstrip() + _RESPONSES_BINNED
                       + _walk_sql("responses_binned", ("response_id", "submitted_at", "tract_id"), False,
                                   "responses_walk"))

_METRICS = """
SELECT split, tp, fp, fn, tn,
       tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       tp::DOUBLE / nullif(tp + fn, 0) AS recall,
       (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS accuracy,
       2.0 * (tp::DOUBLE / nullif(tp + fp, 0)) * (tp::DOUBLE / nullif(tp + fn, 0))
         / nullif(tp::DOUBLE / nullif(tp + fp, 0) + tp::DOUBLE / nullif(tp + fn, 0), 0) AS f1
FROM cells
"""

_CELLS = """
  count(*) FILTER (WHERE actual = predicted AND actual = '>50K')::BIGINT AS tp,
  count(*) FILTER (WHERE actual <> predicted AND predicted = '>50K')::BIGINT AS fp,
  count(*) FILTER (WHERE actual <> predicted AND predicted = '<=50K')::BIGINT AS fn,
  count(*) FILTER (WHERE actual = predicted AND actual = '<=50K')::BIGINT AS tn
"""

TREE_FIT_SQL = CENSUS_TREE_NODES + """
SELECT 0 AS tree_id, path, depth, split_feature, gain_ratio, n_rows, prediction FROM tree
"""

TREE_FEATURE_USAGE_SQL = CENSUS_TREE_NODES + """
SELECT split_feature AS feature, count(*) AS n_nodes, sum(n_rows)::BIGINT AS n_rows, min(depth) AS min_depth
FROM tree WHERE split_feature IS NOT NULL GROUP BY split_feature
"""

TREE_DEPTH_PROFILE_SQL = CENSUS_TREE_NODES + """
SELECT 0 AS tree_id, depth, count(*) AS n_nodes,
       count(*) FILTER (WHERE split_feature IS NULL) AS n_leaves,
       count(*) FILTER (WHERE split_feature IS NULL AND n_labels = 1) AS n_pure_leaves,
       coalesce(sum(n_rows) FILTER (WHERE split_feature IS NULL), 0)::BIGINT AS n_leaf_rows,
       sum(n_rows)::BIGINT AS n_rows
FROM tree GROUP BY depth
"""


TREE_REPORT_SQL = CENSUS_TREE_NODES + """
SELECT 0 AS tree_id, l.path, l.depth, t.split_feature, l.label, l.n::BIGINT AS n, l.n::DOUBLE / t.n_rows AS prob
FROM tree_labels l JOIN tree t ON l.path IS NOT DISTINCT FROM t.path
"""

TREE_PREDICT_SQL = CENSUS_TREE_WALK + """
SELECT person_id, received_at, split, actual, predicted FROM walked
"""

CENSUS_TRAIN_EVALUATE_TREE_SQL = CENSUS_TREE_WALK + """,
cells AS (
  SELECT k.split,""" + _CELLS + """
  FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN walked w ON w.split = k.split GROUP BY k.split
)""" + _METRICS

UNSEEN_BRANCH_FALLBACKS_SQL = CENSUS_TREE_WALK + """
SELECT 0 AS tree_id, w.cur AS path, any_value(t.split_feature) AS split_feature, count(*) AS n_rows
FROM walked w JOIN tree t ON w.cur IS NOT DISTINCT FROM t.path
WHERE w.split = 'test' AND w.fell GROUP BY w.cur
"""

JOIN_PREDICTIONS_SQL = CENSUS_TREE_WALK + """
SELECT a.person_id, a.actual, p.predicted
FROM (SELECT person_id, actual FROM walked) a JOIN (SELECT person_id, predicted FROM walked) p
  ON a.person_id = p.person_id
"""

METRICS_BY_STATE_SQL = CENSUS_TREE_WALK + """,
located AS (
  SELECT t.state AS split, w.actual, w.predicted
  FROM walked w LEFT JOIN tracts t ON w.tract_id = t.tract_id WHERE w.split = 'test'
),
cells AS (SELECT split,""" + _CELLS + """ FROM located GROUP BY split)
""" + _METRICS


# The same tree and walk over the typed rows parsed from the export lines.
_PARSED_BINNED = _BINNED.replace(
    "SELECT * FROM respondents WHERE", "SELECT * FROM (" + CENSUS_CSV_LOAD_SQL + ") parsed WHERE", 1)
PARSED_TREE_WALK = _tree_sql(_PARSED_BINNED).rstrip() + _walk_sql("binned", ("person_id",))

CENSUS_CSV_TRAIN_EVALUATE_SQL = PARSED_TREE_WALK + """,
cells AS (
  SELECT k.split,""" + _CELLS + """
  FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN walked w ON w.split = k.split GROUP BY k.split
)""" + _METRICS

NEW_RESPONSES_BATCH_SCORE_SQL = RESPONSES_TREE_WALK + """
SELECT DISTINCT response_id, predicted FROM responses_walked
"""

NEW_RESPONSES_STATE_OUTLOOK_SQL = RESPONSES_TREE_WALK + """,
one AS (SELECT DISTINCT response_id, tract_id, predicted FROM responses_walked)
SELECT t.state, count(*) AS n_responses, count(*) FILTER (WHERE o.predicted = '>50K') AS n_positive,
       (count(*) FILTER (WHERE o.predicted = '>50K'))::DOUBLE / count(*) AS positive_share
FROM one o LEFT JOIN tracts t ON o.tract_id = t.tract_id GROUP BY t.state
"""


def _sweep_sql(column: str, settings, tree_params) -> str:
    """One tree grown and walked per setting, then confusion counts and metrics per setting and split."""
    parts = [_BINNED.rstrip()]
    for v in settings:
        parts.append(_tree_sql(tag=f"_s{v}", prefix=False, **tree_params(v)).rstrip())
        parts.append(_walk_sql("binned", ("person_id",), True, f"walk_s{v}", f"tree_s{v}").rstrip())
    cells = "\nUNION ALL ".join(
        f"SELECT {v} AS {column}, (SELECT count(*) FROM tree_s{v}) AS n_nodes, k.split,"
        + _CELLS + f" FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN walk_s{v}ed w ON w.split = k.split"
        + " GROUP BY k.split"
        for v in settings)
    metrics = _METRICS.replace("SELECT split,", f"SELECT {column}, n_nodes, split,")
    return "\n".join(parts) + f",\ncells AS (\n{cells}\n)" + metrics


DEPTH_SWEEP_METRICS_SQL = _sweep_sql("max_depth", range(_MAX_DEPTH + 1), lambda d: {"max_depth": d})

MIN_LEAF_SWEEP_METRICS_SQL = _sweep_sql("min_samples_leaf", (1, 10, 100, 1000), lambda m: {"min_leaf": m})


def _subspace(t: int, k: int = 3, seed: int = 1):
    """Tree t's features: the census features ordered by the hex md5 of '<seed>:<t>:<name>', first k."""
    ranked = sorted((hashlib.md5(f"{seed}:{t}:{name}".encode()).hexdigest(), i) for i, (name, _) in
                    enumerate(_FEATURE_COLUMNS))
    return [_FEATURE_COLUMNS[i] for _, i in ranked[:k]]


def _forest_sql(trees=range(1, 10), max_depth: int = 5) -> str:
    """Nine trees grown separately; each walks its distinct feature values, rows join back on them."""
    parts = [_BINNED.rstrip()]
    joins, votes = [], []
    for t in trees:
        feats = _subspace(t)
        cols = tuple(dict.fromkeys(col for _, col in feats))
        parts.append(_tree_sql(max_depth=max_depth, tag=f"_f{t}", prefix=False, features=feats).rstrip())
        parts.append(f""",
combos_f{t} AS (SELECT DISTINCT {", ".join(cols)} FROM binned)""")
        parts.append(_walk_sql(f"combos_f{t}", cols, False, f"walk_f{t}", f"tree_f{t}", feats).rstrip())
        cond = " AND ".join(f"v{t}.{c} IS NOT DISTINCT FROM b.{c}" for c in cols)
        joins.append(f"LEFT JOIN walk_f{t}ed v{t} ON {cond}")
        votes.append(f"v{t}.predicted")
    pos = " + ".join(f"CAST({v} = '>50K' AS INTEGER)" for v in votes)
    neg = " + ".join(f"CAST({v} = '<=50K' AS INTEGER)" for v in votes)
    return "\n".join(parts) + f""",
forest_votes AS (
  SELECT b.person_id, b.received_at, b.income AS actual,
         CASE WHEN CAST('0x' || substr(md5('1:' || CAST(b.person_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80
              THEN 'train' ELSE 'test' END AS split,
         {pos} AS n_positive, {neg} AS n_negative
  FROM binned b
  {chr(10).join(joins)}
),
forest_scored AS (
  SELECT *, CASE WHEN n_positive > n_negative THEN '>50K' ELSE '<=50K' END AS predicted FROM forest_votes
)
"""


# Every labelled row with the nine forest trees' votes and the two-class vote:
# forest_scored(person_id, received_at, actual, split, n_positive, n_negative, predicted).
FOREST_SCORED = _forest_sql()

FOREST_FIT_SQL = FOREST_SCORED + "\nUNION ALL ".join(
    f"SELECT {t} AS tree_id, path, depth, split_feature, gain_ratio, n_rows, prediction FROM tree_f{t}"
    for t in range(1, 10)) + "\n"

FOREST_VOTE_COUNTS_SQL = FOREST_SCORED + """
SELECT person_id, received_at, n_positive, n_negative, 9 - n_positive - n_negative AS n_other FROM forest_scored
"""

FOREST_PREDICT_SQL = FOREST_SCORED + """
SELECT person_id, received_at, split, actual, predicted FROM forest_scored
"""

CENSUS_TRAIN_EVALUATE_FOREST_SQL = FOREST_SCORED + """,
cells AS (
  SELECT k.split,""" + _CELLS + """
  FROM (VALUES ('train'), ('test')) k(split) LEFT JOIN forest_scored w ON w.split = k.split GROUP BY k.split
)""" + _METRICS


def all_sql() -> dict[str, str]:
    """SQL statements keyed by the name each job is registered under."""
    return {
        "forest_fit": FOREST_FIT_SQL,
        "forest_vote_counts": FOREST_VOTE_COUNTS_SQL,
        "forest_predict": FOREST_PREDICT_SQL,
        "census_train_evaluate_forest": CENSUS_TRAIN_EVALUATE_FOREST_SQL,
        "depth_sweep_metrics": DEPTH_SWEEP_METRICS_SQL,
        "min_leaf_sweep_metrics": MIN_LEAF_SWEEP_METRICS_SQL,
        "census_csv_train_evaluate": CENSUS_CSV_TRAIN_EVALUATE_SQL,
        "new_responses_batch_score": NEW_RESPONSES_BATCH_SCORE_SQL,
        "new_responses_state_outlook": NEW_RESPONSES_STATE_OUTLOOK_SQL,
        "tree_report": TREE_REPORT_SQL,
        "tree_predict": TREE_PREDICT_SQL,
        "census_train_evaluate_tree": CENSUS_TRAIN_EVALUATE_TREE_SQL,
        "unseen_branch_fallbacks": UNSEEN_BRANCH_FALLBACKS_SQL,
        "join_predictions": JOIN_PREDICTIONS_SQL,
        "metrics_by_state": METRICS_BY_STATE_SQL,
        "tree_fit": TREE_FIT_SQL,
        "tree_feature_usage": TREE_FEATURE_USAGE_SQL,
        "tree_depth_profile": TREE_DEPTH_PROFILE_SQL,
    }

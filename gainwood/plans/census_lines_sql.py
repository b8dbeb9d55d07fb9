"""Plain SQL statements of what the export-line jobs return, for DuckDB over ``census_lines``.

The fields of a line are found by one pattern per field: after each comma,
either a field that starts with a double quote (running to the next quote,
then on to the next comma), an unterminated quoted field (to the end of the
line), or plain text up to the next comma; the two quotes are then removed.
"""

from __future__ import annotations

# Lines with their text (trailing carriage return removed), fields, kind and first bad numeric field.
_CLASSIFIED = r"""
WITH t AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM census_lines
),
f AS (
  SELECT *, list_transform(
              regexp_extract_all(',' || text, ',("[^"]*"[^,]*|"[^"]*$|[^,]*)', 1),
              lambda x: regexp_replace(x, '^"([^"]*)"?', '\1')) AS fields
  FROM t
),
c AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(trim(fields[1]), '-?[0-9]+') AND TRY_CAST(trim(fields[1]) AS BIGINT) IS NOT NULL, false) THEN 'id'
      WHEN NOT coalesce(regexp_full_match(trim(fields[2]), '-?[0-9]+') AND TRY_CAST(trim(fields[2]) AS INTEGER) IS NOT NULL, false) THEN 'age'
      WHEN NOT coalesce(regexp_full_match(trim(fields[4]), '-?[0-9]+') AND TRY_CAST(trim(fields[4]) AS INTEGER) IS NOT NULL, false) THEN 'fnlwgt'
      WHEN NOT coalesce(regexp_full_match(trim(fields[6]), '-?[0-9]+') AND TRY_CAST(trim(fields[6]) AS INTEGER) IS NOT NULL, false) THEN 'education-num'
      WHEN NOT coalesce(regexp_full_match(trim(fields[12]), '-?[0-9]+') AND TRY_CAST(trim(fields[12]) AS INTEGER) IS NOT NULL, false) THEN 'capital-gain'
      WHEN NOT coalesce(regexp_full_match(trim(fields[13]), '-?[0-9]+') AND TRY_CAST(trim(fields[13]) AS INTEGER) IS NOT NULL, false) THEN 'capital-loss'
      WHEN NOT coalesce(regexp_full_match(trim(fields[14]), '-?[0-9]+') AND TRY_CAST(trim(fields[14]) AS INTEGER) IS NOT NULL, false) THEN 'hours-per-week'
    END AS first_bad
  FROM f
),
k AS (
  SELECT *,
    CASE
      WHEN text = 'id,age,workclass,fnlwgt,education,education-num,marital-status,occupation,relationship,race,sex,capital-gain,capital-loss,hours-per-week,native-country,income' THEN 'header'
      WHEN text = '' THEN 'empty'
      WHEN len(fields) <> 16 THEN 'bad'
      WHEN first_bad IS NOT NULL THEN 'bad'
      ELSE 'good'
    END AS kind
  FROM c
)
"""

CENSUS_CSV_LOAD_SQL = _CLASSIFIED + """
SELECT line_id,
       CAST(trim(fields[1]) AS BIGINT) AS person_id, CAST(trim(fields[2]) AS INTEGER) AS age,
       fields[3] AS workclass, CAST(trim(fields[4]) AS INTEGER) AS fnlwgt, fields[5] AS education,
       CAST(trim(fields[6]) AS INTEGER) AS education_num, fields[7] AS marital_status, fields[8] AS occupation,
       fields[9] AS relationship, fields[10] AS race, fields[11] AS sex,
       CAST(trim(fields[12]) AS INTEGER) AS capital_gain, CAST(trim(fields[13]) AS INTEGER) AS capital_loss,
       CAST(trim(fields[14]) AS INTEGER) AS hours_per_week, fields[15] AS native_country, fields[16] AS income
FROM k WHERE kind = 'good'
"""

MALFORMED_LINE_REPORT_SQL = _CLASSIFIED + """
SELECT line_id, file_name, line_no,
       CASE WHEN len(fields) <> 16 THEN 'field_count' ELSE 'bad_number' END AS reason,
       CASE WHEN len(fields) <> 16 THEN NULL ELSE first_bad END AS bad_field
FROM k WHERE kind = 'bad'
"""

EXTRACT_FILE_SUMMARY_SQL = _CLASSIFIED + """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_header,
       count(*) FILTER (WHERE kind = 'empty') AS n_empty,
       count(*) FILTER (WHERE kind = 'good') AS n_good,
       count(*) FILTER (WHERE kind = 'bad') AS n_bad,
       coalesce(bool_or(line_no = 1 AND kind = 'header'), false) AS has_header_first
FROM k GROUP BY file_name
"""


def all_sql() -> dict[str, str]:
    """SQL statements keyed by the name each job is registered under."""
    return {
        "census_csv_load": CENSUS_CSV_LOAD_SQL,
        "malformed_line_report": MALFORMED_LINE_REPORT_SQL,
        "extract_file_summary": EXTRACT_FILE_SUMMARY_SQL,
    }

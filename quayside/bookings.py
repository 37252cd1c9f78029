"""The booking check suite and the per-query compositions over the staging layer."""

from __future__ import annotations

from quayside.config import APPROVED_TYPES
from quayside.operators.quality import ERROR, WARN, Check
from quayside.plans.staging import BUILD_STAGING_AUDIT_SQL, BUILD_STAGING_SQL, CLEANED_RAW_SQL

# The staging suite. Severities follow the stricter of the two suites the pipeline has always run:
# an unapproved type and a negative price block publishing; missing and out-of-range ratings warn.
STAGING_SUITE = (
    Check("not_null_booking_id", "not_null", ERROR, "booking_id"),
    Check("not_null_type", "not_null", ERROR, "type"),
    Check("not_null_location", "not_null", ERROR, "location"),
    Check("not_null_price", "not_null", ERROR, "price"),
    Check("not_null_rating", "not_null", WARN, "rating"),
    Check("unique_booking_id", "unique", ERROR, "booking_id"),
    Check("rating_in_range", "range", WARN, "rating", lo=0.0, hi=5.0),
    Check("price_non_negative", "non_negative", ERROR, "price"),
    Check("accepted_type", "accepted", ERROR, "type", values=APPROVED_TYPES),
    Check("not_empty", "not_empty", ERROR),
)

# Columns the not-NULL check covers, with their severities.
NOT_NULL_SEVERITIES = {c.column: c.severity for c in STAGING_SUITE if c.kind == "not_null"}


# --- DuckDB statements of the staging checks (used by the tests) -------------------------------


_APPROVED_LIST = ", ".join(f"'{t}'" for t in APPROVED_TYPES)

CHECK_NOT_NULL_SQL = f"""
WITH s AS ({BUILD_STAGING_SQL})
SELECT 'booking_id' AS column_name, 'error' AS severity, count(*) FILTER (WHERE booking_id IS NULL) AS null_rows FROM s
UNION ALL SELECT 'type', 'error', count(*) FILTER (WHERE type IS NULL) FROM s
UNION ALL SELECT 'location', 'error', count(*) FILTER (WHERE location IS NULL) FROM s
UNION ALL SELECT 'price', 'error', count(*) FILTER (WHERE price IS NULL) FROM s
UNION ALL SELECT 'rating', 'warn', count(*) FILTER (WHERE rating IS NULL) FROM s
"""

CHECK_UNIQUE_IDS_SQL = f"""
SELECT booking_id, count(*) AS cnt FROM ({CLEANED_RAW_SQL})
WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
"""

CHECK_RATING_RANGE_SQL = f"""
SELECT booking_id, rating FROM ({BUILD_STAGING_SQL}) WHERE rating < 0 OR rating > 5 OR isnan(rating)
"""

CHECK_NEGATIVE_PRICE_SQL = f"SELECT booking_id, price FROM ({BUILD_STAGING_AUDIT_SQL}) WHERE price < 0"

CHECK_ACCEPTED_TYPES_SQL = f"SELECT DISTINCT type FROM ({BUILD_STAGING_SQL}) WHERE type NOT IN ({_APPROVED_LIST})"

CHECK_NOT_EMPTY_SQL = f"SELECT count(*) AS row_count, count(*) > 0 AS passed FROM ({BUILD_STAGING_SQL})"

QUALITY_REPORT_SQL = f"""
WITH s AS ({BUILD_STAGING_SQL}),
f AS (
  SELECT 'not_null_booking_id' AS check_name, 'error' AS severity, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM s
  UNION ALL SELECT 'not_null_type', 'error', count(*) FILTER (WHERE type IS NULL) FROM s
  UNION ALL SELECT 'not_null_location', 'error', count(*) FILTER (WHERE location IS NULL) FROM s
  UNION ALL SELECT 'not_null_price', 'error', count(*) FILTER (WHERE price IS NULL) FROM s
  UNION ALL SELECT 'not_null_rating', 'warn', count(*) FILTER (WHERE rating IS NULL) FROM s
  UNION ALL SELECT 'unique_booking_id', 'error',
      (SELECT count(*) FROM (SELECT booking_id FROM s WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'rating_in_range', 'warn', count(*) FILTER (WHERE rating < 0 OR rating > 5 OR isnan(rating)) FROM s
  UNION ALL SELECT 'price_non_negative', 'error', count(*) FILTER (WHERE price < 0) FROM s
  UNION ALL SELECT 'accepted_type', 'error', count(DISTINCT type) FILTER (WHERE type NOT IN ({_APPROVED_LIST})) FROM s
  UNION ALL SELECT 'not_empty', 'error', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM s
)
SELECT check_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM f
"""

GATE_DECISION_SQL = f"""
WITH r AS ({QUALITY_REPORT_SQL})
SELECT count(*) FILTER (WHERE severity = 'error' AND status = 'fail') = 0 AS publish,
       COALESCE(list_sort(list(check_name) FILTER (WHERE severity = 'error' AND status = 'fail')), []) AS blocking_checks,
       count(*) FILTER (WHERE status = 'warn') AS warnings
FROM r
"""

"""Queries that explain the layers: histories, profiles, drift, cohorts and the catalogue.

Each takes a folder of tables, as in ``rowgate.plans.queries``, and has its reference SQL
(DuckDB dialect) beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.columns import month_key
from rowgate.operators import audit, forecast, history, marts
from rowgate.operators.checks import check_from_spec
from rowgate.operators.history import version_history
from rowgate.operators.keyed import dedup_latest
from rowgate.operators.profiling import batch_drift, column_profile
from rowgate.operators.rules import classify
from rowgate.plans import oracle, retail
from rowgate.plans.queries import bronze, load_specs, read, silver, valid_silver


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each transaction when, and what each correction changed."""
    return version_history(bronze(spark, folder), retail.RAW_COLUMNS)


_VALUES = retail.RAW_COLUMNS[1:]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)
TRANSACTION_HISTORY_SQL = f"""
WITH counted AS (
  SELECT * FROM ({oracle._latest('bronze_transactions', scope=', _ingestion_timestamp')}) l WHERE transaction_id IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w AS place, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
  FROM counted WINDOW w AS (PARTITION BY transaction_id ORDER BY _ingestion_timestamp)),
versions AS (SELECT * FROM compared WHERE place = 1 OR len(changed) > 0)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(_VALUES)},
  _ingestion_timestamp AS valid_from, lead(_ingestion_timestamp) OVER w AS valid_to,
  lead(_ingestion_timestamp) OVER w IS NULL AS is_current,
  CASE WHEN place = 1 THEN [] ELSE changed END AS changed_columns
FROM versions WINDOW w AS (PARTITION BY transaction_id ORDER BY _ingestion_timestamp)
"""


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, frequent values, bounds and percentiles of every raw Bronze column."""
    return column_profile(bronze(spark, folder).select(*retail.RAW_COLUMNS))


def _profile_sql(name: str, kind: str) -> str:
    text = f"""count(*) FILTER (WHERE trim({name}, ' ') = ''), (SELECT coalesce(list(v ORDER BY n DESC, v), []) FROM (
      SELECT {name} AS v, count(*) AS n FROM bronze_transactions WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 10) t)"""
    finite = f"FILTER (WHERE NOT isnan(CAST({name} AS DOUBLE)))"
    number = f"count(*) FILTER (WHERE {name} > 0), " + ", ".join(
        f"CAST({f} {finite} AS DOUBLE)"
        for f in (f"min({name})", f"quantile_disc({name}, 0.01)", f"quantile_disc({name}, 0.99)", f"max({name})")
    )
    parts = [text if kind == "string" else "NULL, NULL", number if kind in ("int", "double") else "NULL, NULL, NULL, NULL, NULL"]
    return f"SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}), {', '.join(parts)} FROM bronze_transactions"


COLUMN_PROFILE_SQL = (
    "SELECT * FROM ("
    + "\nUNION ALL ".join(_profile_sql(f.name, f.dataType.simpleString()) for f in retail.RAW_SCHEMA.fields)
    + ") p(column_name, row_count, null_count, distinct_count, blank_count, top_values, positive_count, min_value, p01, p99, max_value)"
)


def bronze_drift(spark: SparkSession, folder: str, suite: str = "config") -> DataFrame:
    """Delivery batches whose size or check results stray from the 28 batches before."""
    checks = [check_from_spec(s) for s in load_specs(spark, folder) if s["suite"] == suite]
    return batch_drift(bronze(spark, folder), checks)


BATCH_DRIFT_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS rid, * FROM bronze_transactions),
sizes AS (SELECT _batch_id, count(*) AS t, max(_ingestion_timestamp) AS ingested FROM bronze_transactions GROUP BY 1),
long AS ({oracle._long('b', 'bronze_transactions', retail.RAW_COLUMNS, extra='_batch_id, ')}),
specs AS (SELECT * FROM check_specs WHERE suite = 'config'),
matches AS (
  SELECT l._batch_id, s.position, s.check_type || '_' || s.column_name AS measure, {oracle._SPEC_MATCH} AS m
  FROM specs s JOIN long l ON l.column_name = s.column_name
  GROUP BY l._batch_id, s.position, s.check_type, s.column_name, s.min_value, s.max_value, s.allowed_values),
measures AS (
  SELECT _batch_id, ingested, 0 AS position, 'row_count' AS measure, CAST(t AS DOUBLE) AS value FROM sizes
  UNION ALL SELECT _batch_id, ingested, position, measure, m / t FROM matches JOIN sizes USING (_batch_id)),
compared AS (
  SELECT *, CASE WHEN count(*) OVER w = 28 THEN avg(value) OVER w END AS expected, stddev_pop(value) OVER w AS spread
  FROM measures
  WINDOW w AS (PARTITION BY position ORDER BY ingested, _batch_id ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT _batch_id AS batch_id, CAST(position AS INTEGER) AS position, measure, value, expected,
  coalesce(abs(value - expected) > 3 * spread + 0.000000001, false) AS strays
FROM compared
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who order again, and their revenue, per month since their first order."""
    return marts.cohort_retention(valid_silver(spark, folder))


COHORT_RETENTION_SQL = f"""
WITH orders AS (
  SELECT *, strftime(timezone('UTC', order_timestamp), '%Y-%m') AS month
  FROM silver_transactions WHERE dq_status = 'VALID' AND order_timestamp IS NOT NULL),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM orders),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM placed GROUP BY 1),
months AS (
  SELECT cohort_month, month, count(DISTINCT customer_id) AS active, sum({oracle.CENTS}) AS c FROM placed GROUP BY 1, 2)
SELECT cohort_month,
  CAST(12 * (CAST(month[:4] AS INT) - CAST(cohort_month[:4] AS INT)) + CAST(month[6:] AS INT) - CAST(cohort_month[6:] AS INT) AS INTEGER)
    AS months_since,
  size AS cohort_size, active AS active_customers, {oracle._ratio('active', 'size', 2, 100)} AS retention_rate, {oracle._money('c')} AS revenue
FROM months JOIN sizes USING (cohort_month)
"""


def catalogue_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose Silver rows disagree with the catalogue in name or category."""
    return marts.catalogue_conformance(silver(spark, folder), read(spark, folder, "catalogue"))


CATALOGUE_CONFORMANCE_SQL = """
WITH joined AS (
  SELECT s.*, c.product_id IS NOT NULL AS listed,
    coalesce(s.product_name = c.product_name, false) AS name_agrees, coalesce(s.category = c.category, false) AS category_agrees
  FROM silver_transactions s LEFT JOIN catalogue c ON s.product_id = c.product_id)
SELECT product_id, bool_or(listed) AS in_catalogue, count(*) AS row_count,
  CASE WHEN bool_or(listed) THEN count(*) FILTER (WHERE NOT name_agrees) END AS name_mismatches,
  CASE WHEN bool_or(listed) THEN count(*) FILTER (WHERE NOT category_agrees) END AS category_mismatches,
  count(DISTINCT {'n': product_name, 'c': category}) FILTER (WHERE dq_status = 'VALID') AS mart_rows
FROM joined GROUP BY product_id
HAVING NOT bool_or(listed) OR NOT bool_and(name_agrees AND category_agrees)
"""

def month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's revenue has moved since its books were closed, and why."""
    versions = dedup_latest(bronze(spark, folder).filter("transaction_id is not null"), scope=["_ingestion_timestamp"])
    judged = classify(versions, retail.verdict_rules()).select(
        "transaction_id", "_ingestion_timestamp", "total_amount", month_key("order_date").alias("order_month"),
        (F.col("dq_status") == retail.VALID).alias("counts"),
    )
    return history.month_restatement(judged)


_STATES = ("closed", "final", "late")
_DIFFERENCE = "coalesce(final_c, 0) - coalesce(closed_c, 0) - coalesce(late_c, 0)"
MONTH_RESTATEMENT_SQL = f"""
WITH months AS (
  SELECT DISTINCT order_month, CAST(order_month || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS close
  FROM ({oracle._enrich('SELECT *, NULL AS dq_status FROM bronze_transactions')}) e WHERE order_month IS NOT NULL),
seen AS (
  SELECT m.order_month AS of_month, b.* FROM bronze_transactions b JOIN months m ON b._ingestion_timestamp < timezone('UTC', m.close)),
closed_rows AS (
  SELECT s.of_month AS order_month, s.total_amount FROM (SELECT *, row_number() OVER (PARTITION BY of_month, transaction_id ORDER BY {oracle._TIES}) AS rn
    FROM seen WHERE transaction_id IS NOT NULL) s
  WHERE rn = 1 AND {oracle.STATUS_CASE} = 'VALID' AND {oracle._parsed('order_date')} IS NOT NULL AND substr(order_date, 1, 7) = of_month),
final_rows AS (
  SELECT e.order_month, e.total_amount, NOT EXISTS (
    SELECT 1 FROM bronze_transactions b WHERE b.transaction_id = e.transaction_id AND b._ingestion_timestamp < timezone('UTC', m.close)) AS late
  FROM ({oracle.ENRICHED_SQL}) e JOIN months m USING (order_month) WHERE dq_status = 'VALID'),
states AS (
  SELECT order_month, total_amount, 'closed' AS state FROM closed_rows
  UNION ALL SELECT order_month, total_amount, 'final' FROM final_rows
  UNION ALL SELECT order_month, total_amount, 'late' FROM final_rows WHERE late),
sums AS (
  SELECT order_month, {', '.join(f"count(*) FILTER (WHERE state = '{s}') AS {s}_orders, sum({oracle.CENTS}) FILTER (WHERE state = '{s}') AS {s}_c" for s in _STATES)}
  FROM states GROUP BY order_month)
SELECT order_month, closed_orders, final_orders, late_orders,
  {', '.join(f"coalesce(CAST({s}_c AS DOUBLE), 0) / 100 AS {s}_revenue" for s in _STATES)}, CAST({_DIFFERENCE} AS DOUBLE) / 100 AS corrected_revenue
FROM sums
"""


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that were probably charged twice under different transaction ids."""
    return audit.double_charges(silver(spark, folder))


DOUBLE_CHARGES_SQL = f"""
WITH orders AS (
  SELECT *, {oracle.CENTS} AS c FROM silver_transactions
  WHERE product_id IS NOT NULL AND order_timestamp IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)),
pairs AS (
  SELECT *, lag(transaction_id) OVER w AS previous_id, epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER w) AS gap
  FROM orders WINDOW w AS (PARTITION BY customer_id, product_id, currency, c ORDER BY order_timestamp, transaction_id))
SELECT transaction_id, previous_id, gap // 1000000 AS seconds_between, customer_id, product_id, currency, {oracle._money('c')} AS amount
FROM pairs WHERE gap <= 600000000
"""


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's expected orders and revenue in the 90 days after the newest order."""
    valid = valid_silver(spark, folder)
    return forecast.forecast_revenue(valid, forecast.newest_order(valid))


def _cell_sql(orders: str, last: str, now: str) -> str:
    bands = [" + ".join(f"CAST({v} >= {b} AS INT)" for b in bounds) for v, bounds in (
        (f"({now} - {last}) / {forecast.DAY}", forecast.DAY_BOUNDS), (orders, forecast.ORDER_BOUNDS))]
    return f"CASE WHEN {orders} > 0 THEN ({bands[0]}) * {len(forecast.ORDER_BOUNDS) + 1} + {bands[1]} ELSE -1 END"


CUSTOMER_VALUE_FORECAST_SQL = f"""
WITH valid AS (SELECT *, epoch_us(order_timestamp) AS t FROM silver_transactions WHERE dq_status = 'VALID'),
clock AS (SELECT max(t) AS now, max(t) - 90 * {forecast.DAY} AS start FROM valid WHERE order_timestamp <= _ingestion_timestamp),
customers AS (
  SELECT customer_id, any_value(now) AS now, any_value(start) AS start, count(*) AS n, max(t) AS last,
    count(*) FILTER (WHERE t <= start) AS n0, max(t) FILTER (WHERE t <= start) AS last0, coalesce(sum({oracle.CENTS}), 0) / 100 AS spent
  FROM valid, clock WHERE t <= now GROUP BY customer_id),
usual AS (SELECT sum(n - n0) FILTER (WHERE n0 > 0) / count(*) FILTER (WHERE n0 > 0) AS rate, sum(spent) / sum(n) AS value FROM customers),
cells AS (SELECT {_cell_sql('n0', 'last0', 'start')} AS cell, count(*) AS members, sum(n - n0) AS following FROM customers GROUP BY 1),
expected AS (
  SELECT c.*, (coalesce(following, 0) + {forecast.USUAL_CUSTOMERS} * rate) / (coalesce(members, 0) + {forecast.USUAL_CUSTOMERS}) AS orders,
    (spent + {forecast.USUAL_ORDERS} * value) / (n + {forecast.USUAL_ORDERS}) AS order_value
  FROM customers c CROSS JOIN usual LEFT JOIN cells ON cell = {_cell_sql('n', 'last', 'now')})
SELECT customer_id, n AS total_orders, make_timestamptz(last) AS last_order, orders AS expected_orders,
  order_value AS expected_order_value, orders * order_value AS expected_revenue
FROM expected
"""

REFERENCE_SQL = {
    transaction_history: TRANSACTION_HISTORY_SQL,
    bronze_profile: COLUMN_PROFILE_SQL,
    bronze_drift: BATCH_DRIFT_SQL,
    cohort_retention: COHORT_RETENTION_SQL,
    catalogue_conformance: CATALOGUE_CONFORMANCE_SQL,
    month_restatement: MONTH_RESTATEMENT_SQL,
    double_charges: DOUBLE_CHARGES_SQL,
    customer_value_forecast: CUSTOMER_VALUE_FORECAST_SQL,
}

"""Reference SQL (DuckDB dialect) stating what the query functions return.

Each constant is a complete query over views named after the tables. Tests run them in
DuckDB and compare with the Spark results. They mirror the semantics, not the Spark plans:
money is summed in whole cents and rounded half-up from integers, exactly as the Spark
operators do.
"""

from __future__ import annotations

RAW = (
    "transaction_id, customer_id, product_id, product_name, category, quantity, unit_price, "
    "total_amount, currency, payment_method, country, order_date, is_returned"
)
BRONZE_COLS = RAW + ", _source_file, _ingestion_timestamp, _batch_id"
SILVER_COLS = (
    "transaction_id, customer_id, product_id, product_name, category, quantity, unit_price, total_amount, "
    "currency, payment_method, country, is_returned, _ingestion_timestamp, dq_status, order_timestamp, "
    "order_date_key, order_month, country_clean, payment_clean, quantity_abs, _processed_at"
)
AS_OF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

_TIES = """_ingestion_timestamp DESC NULLS LAST, _source_file DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST,
             category DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             total_amount DESC NULLS LAST, currency DESC NULLS LAST, payment_method DESC NULLS LAST,
             country DESC NULLS LAST, order_date DESC NULLS LAST, is_returned DESC NULLS LAST,
             _batch_id DESC NULLS LAST"""


def _latest(source: str, scope: str = "") -> str:
    """Latest row per transaction id (per ``scope`` too); every NULL-id row kept."""
    return f"""
SELECT {BRONZE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id{scope} ORDER BY {_TIES}) AS rn
  FROM {source} WHERE transaction_id IS NOT NULL) t
WHERE rn = 1
UNION ALL
SELECT {BRONZE_COLS} FROM {source} WHERE transaction_id IS NULL
"""


LATEST_BRONZE_SQL = _latest("bronze_transactions")

REASON_CASE = """CASE
  WHEN transaction_id IS NULL THEN 'transaction_id_null'
  WHEN customer_id IS NULL THEN 'customer_id_null'
  WHEN quantity <= 0 THEN 'quantity_not_positive'
  WHEN total_amount <= 0 THEN 'total_amount_not_positive'
  WHEN payment_method = '' THEN 'payment_empty'
  WHEN payment_method IS NULL THEN 'payment_null'
  WHEN country IS NULL THEN 'country_null'
  ELSE 'none' END"""

STATUS_CASE = """CASE
  WHEN transaction_id IS NULL OR customer_id IS NULL OR quantity <= 0 OR total_amount <= 0 THEN 'REJECTED'
  WHEN payment_method IS NULL OR payment_method = '' OR country IS NULL THEN 'FLAGGED'
  ELSE 'VALID' END"""


def _classified(latest: str) -> str:
    return f"SELECT *, {STATUS_CASE} AS dq_status FROM ({latest}) d"


CLASSIFIED_SQL = _classified(LATEST_BRONZE_SQL)

REJECTED_SQL = f"SELECT * FROM ({CLASSIFIED_SQL}) c WHERE dq_status = 'REJECTED'"
ACCEPTED_SQL = f"SELECT * FROM ({CLASSIFIED_SQL}) c WHERE dq_status IN ('VALID', 'FLAGGED')"
VALID_SILVER_SQL = f"SELECT {SILVER_COLS} FROM silver_transactions WHERE dq_status = 'VALID'"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?$"


def _parsed(col: str) -> str:
    """Order date text to TIMESTAMPTZ in UTC, NULL when it does not parse."""
    base = (
        f"try_strptime(CASE WHEN length({col}) = 10 THEN {col} || ' 00:00:00' "
        f"ELSE replace(substr({col}, 1, 19), 'T', ' ') END, '%Y-%m-%d %H:%M:%S')"
    )
    micros = f"CAST(rpad(COALESCE(NULLIF(substr({col}, 21, 6), ''), '0'), 6, '0') AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({col}, '{DATE_PATTERN}') THEN "
        f"timezone('UTC', {base} + to_microseconds({micros})) END"
    )


PARSED_ORDER_DATES_SQL = f"""
SELECT order_date, {_parsed('order_date')} AS order_timestamp
FROM (SELECT DISTINCT order_date FROM bronze_transactions) d
"""
ORDER_DAY_KEYS_SQL = f"""
SELECT order_date, CASE WHEN {_parsed('order_date')} IS NOT NULL THEN substr(order_date, 1, 10) END AS order_date_key
FROM (SELECT DISTINCT order_date FROM bronze_transactions) d
"""
ORDER_MONTH_KEYS_SQL = f"""
SELECT order_date, CASE WHEN {_parsed('order_date')} IS NOT NULL THEN substr(order_date, 1, 7) END AS order_month
FROM (SELECT DISTINCT order_date FROM bronze_transactions) d
"""
CLEAN_COUNTRIES_SQL = """
SELECT country, upper(trim(country, ' ')) AS country_clean FROM (SELECT DISTINCT country FROM bronze_transactions) d
"""
CLEAN_PAYMENTS_SQL = """
SELECT payment_method, CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'unknown'
  ELSE payment_method END AS payment_clean
FROM (SELECT DISTINCT payment_method FROM bronze_transactions) d
"""
ABSOLUTE_QUANTITIES_SQL = """
SELECT quantity, CAST(abs(quantity) AS INTEGER) AS quantity_abs FROM (SELECT DISTINCT quantity FROM bronze_transactions) d
"""
BATCH_CLOCK_SQL = f"SELECT DISTINCT _batch_id, {AS_OF} AS _processed_at FROM bronze_transactions"

def _enrich(accepted: str) -> str:
    return f"""
SELECT transaction_id, customer_id, product_id, product_name, category, quantity, unit_price, total_amount,
  currency, payment_method, country, is_returned, _ingestion_timestamp, dq_status,
  {_parsed('order_date')} AS order_timestamp,
  CASE WHEN {_parsed('order_date')} IS NOT NULL THEN substr(order_date, 1, 10) END AS order_date_key,
  CASE WHEN {_parsed('order_date')} IS NOT NULL THEN substr(order_date, 1, 7) END AS order_month,
  upper(trim(country, ' ')) AS country_clean,
  CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'unknown' ELSE payment_method END AS payment_clean,
  CAST(abs(quantity) AS INTEGER) AS quantity_abs,
  {AS_OF} AS _processed_at
FROM ({accepted}) a
"""


ENRICHED_SQL = _enrich(ACCEPTED_SQL)

CENTS = "CAST(TRY_CAST(total_amount AS DECIMAL(18,2)) * 100 AS BIGINT)"


def _money(cents_sum: str) -> str:
    return f"CAST({cents_sum} AS DOUBLE) / 100"


def _half_up(num: str, den: str) -> str:
    """round(num / den) half away from zero for integers, den > 0."""
    return f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))"


def _mean(cents_sum: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST({_half_up(cents_sum, n)} AS DOUBLE) / 100 END"


def _ratio(part: str, whole: str, places: int, scale: int = 1) -> str:
    unit = 10**places
    return f"CASE WHEN {whole} > 0 THEN CAST({_half_up(f'({part}) * {scale * unit}', whole)} AS DOUBLE) / {unit} ELSE 0.0 END"


PRODUCT_MONEY_SQL = f"""
SELECT product_id, CAST(n AS BIGINT) AS amounts, {_money('s')} AS sum_amount, {_mean('s', 'n')} AS mean_amount
FROM (SELECT product_id, count({CENTS}) AS n, CAST(sum({CENTS}) AS BIGINT) AS s
      FROM bronze_transactions GROUP BY product_id) g
"""
BATCH_RETURN_RATES_SQL = f"""
SELECT _batch_id, rows, returns, {_ratio('returns', 'rows', 2, 100)} AS return_rate
FROM (SELECT _batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS returns
      FROM bronze_transactions GROUP BY _batch_id) g
"""
CATEGORY_REVENUE_SQL = f"""
SELECT category, {_money('s')} AS revenue, CAST({_half_up('s', '100')} AS DOUBLE) AS revenue_rounded
FROM (SELECT category, CAST(sum({CENTS}) AS BIGINT) AS s FROM bronze_transactions GROUP BY category) g
"""


def _daily_revenue(valid: str) -> str:
    return f"""
SELECT order_date_key, country_clean, category, {_money('s')} AS total_revenue, order_count,
  {_mean('s', 'n')} AS avg_order_value, unique_customers, {AS_OF} AS calculated_at
FROM (SELECT order_date_key, country_clean, category, CAST(sum({CENTS}) AS BIGINT) AS s, count({CENTS}) AS n,
        CAST(count(*) AS BIGINT) AS order_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
      FROM ({valid}) v GROUP BY order_date_key, country_clean, category) g
"""


DAILY_REVENUE_SQL = _daily_revenue(VALID_SILVER_SQL)
TRUSTED_DAILY_REVENUE_SQL = _daily_revenue(f"SELECT * FROM ({ENRICHED_SQL}) e WHERE dq_status = 'VALID'")

def _product_performance(valid: str) -> str:
    return f"""
SELECT product_id, product_name, category, times_sold, {_money('s')} AS total_revenue,
  {_mean('s', 'n')} AS avg_sale_value, unique_buyers, return_count,
  {_ratio('return_count', 'times_sold', 2, 100)} AS return_rate,
  CAST({_half_up('s', '100')} AS DOUBLE) AS rank_by_revenue
FROM (SELECT product_id, product_name, category, CAST(count(*) AS BIGINT) AS times_sold,
        CAST(sum({CENTS}) AS BIGINT) AS s, count({CENTS}) AS n,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_buyers,
        CAST(count(*) FILTER (WHERE is_returned) AS BIGINT) AS return_count
      FROM ({valid}) v GROUP BY product_id, product_name, category) g
"""


PRODUCT_PERFORMANCE_SQL = _product_performance(VALID_SILVER_SQL)

SEGMENT_CASE = """CASE WHEN s > 500000 THEN 'VIP' WHEN s > 100000 THEN 'Regular'
  WHEN s > 20000 THEN 'Occasional' ELSE 'One-time' END"""

def _customer_ltv(valid: str) -> str:
    return f"""
SELECT customer_id, country_clean, total_orders, {_money('s')} AS lifetime_value,
  {_mean('s', 'n')} AS avg_order_value, first_order, last_order, categories_bought,
  {SEGMENT_CASE} AS customer_segment
FROM (SELECT customer_id, country_clean, CAST(count(*) AS BIGINT) AS total_orders,
        CAST(sum({CENTS}) AS BIGINT) AS s, count({CENTS}) AS n,
        min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
        CAST(count(DISTINCT category) AS BIGINT) AS categories_bought
      FROM ({valid}) v GROUP BY customer_id, country_clean) g
"""


CUSTOMER_LTV_SQL = _customer_ltv(VALID_SILVER_SQL)
CUSTOMER_SEGMENTS_SQL = f"SELECT customer_id, country_clean, lifetime_value, customer_segment FROM ({CUSTOMER_LTV_SQL}) l"

PRODUCT_COLS = (
    "product_id, product_name, category, times_sold, total_revenue, avg_sale_value, unique_buyers, "
    "return_count, return_rate, rank_by_revenue"
)
PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST,
  product_name ASC NULLS LAST, category ASC NULLS LAST) AS BIGINT) AS position, {PRODUCT_COLS}
FROM ({PRODUCT_PERFORMANCE_SQL}) p
"""
TOP_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCTS_BY_REVENUE_SQL}) r WHERE position <= 10"
CUSTOMERS_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id ASC NULLS LAST,
  country_clean ASC NULLS LAST) AS BIGINT) AS position,
  customer_id, country_clean, total_orders, lifetime_value, avg_order_value, first_order, last_order,
  categories_bought, customer_segment
FROM ({CUSTOMER_LTV_SQL}) c
"""

STATUS_DISTRIBUTION_SQL = f"SELECT dq_status, CAST(count(*) AS BIGINT) AS count FROM ({CLASSIFIED_SQL}) c GROUP BY dq_status"
SEGMENT_DISTRIBUTION_SQL = (
    f"SELECT customer_segment, CAST(count(*) AS BIGINT) AS count FROM ({CUSTOMER_LTV_SQL}) c GROUP BY customer_segment"
)
DUPLICATES_REMOVED_SQL = """
SELECT rows_before, rows_after, rows_before - rows_after AS duplicates_removed
FROM (SELECT CAST(count(*) AS BIGINT) AS rows_before,
        CAST(count(*) FILTER (WHERE transaction_id IS NULL) + count(DISTINCT transaction_id) AS BIGINT) AS rows_after
      FROM bronze_transactions) t
"""
LAYER_ROW_COUNTS_SQL = f"""
SELECT 'landing' AS layer, CAST(count(*) AS BIGINT) AS row_count
  FROM landing_lines l JOIN landing_files f USING (file_id) WHERE l.line_no > 1 AND l.line <> ''
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM bronze_transactions
UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM quarantine_transactions
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver_transactions
UNION ALL SELECT 'daily_revenue', CAST(count(*) AS BIGINT) FROM ({DAILY_REVENUE_SQL}) d
"""
VERDICT_REASONS_SQL = f"""
SELECT {REASON_CASE} AS reason, dq_status, CAST(count(*) AS BIGINT) AS count
FROM ({CLASSIFIED_SQL}) c GROUP BY ALL
"""
REDELIVERED_KEYS_SQL = f"""
SELECT transaction_id, batches, deliveries, first_batch, last_batch, versions, versions > 1 AS changed FROM (
  SELECT transaction_id, CAST(count(DISTINCT _batch_id) AS BIGINT) AS batches, CAST(count(*) AS BIGINT) AS deliveries,
    min(_batch_id) AS first_batch, max(_batch_id) AS last_batch,
    CAST(count(DISTINCT struct_pack({RAW})) AS BIGINT) AS versions
  FROM bronze_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id) g
WHERE batches >= 2
"""
STALE_SILVER_KEYS_SQL = f"""
SELECT s.transaction_id, s._ingestion_timestamp AS silver_ingested_at, r._ingestion_timestamp AS bronze_ingested_at,
  s.dq_status AS silver_status, r.reason
FROM silver_transactions s
JOIN (SELECT *, {REASON_CASE} AS reason FROM ({REJECTED_SQL}) x) r USING (transaction_id)
"""
LAYER_RECONCILIATION_SQL = f"""
SELECT b AS bronze_rows, b - d AS duplicates, rj AS rejected, v + f AS accepted, v AS valid, f AS flagged,
  b = (b - d) + rj + v + f AS balanced
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM bronze_transactions) AS b,
        CAST(count(*) AS BIGINT) AS d,
        CAST(count(*) FILTER (WHERE dq_status = 'REJECTED') AS BIGINT) AS rj,
        CAST(count(*) FILTER (WHERE dq_status = 'VALID') AS BIGINT) AS v,
        CAST(count(*) FILTER (WHERE dq_status = 'FLAGGED') AS BIGINT) AS f
      FROM ({CLASSIFIED_SQL}) c) t
"""
SILVER_MONTH_SIZES_SQL = """
SELECT order_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE dq_status = 'VALID') AS BIGINT) AS valid_rows,
  CAST(count(*) FILTER (WHERE dq_status = 'FLAGGED') AS BIGINT) AS flagged_rows,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM silver_transactions GROUP BY order_month
"""
BRONZE_BATCH_INVENTORY_SQL = """
SELECT _batch_id, CAST(count(DISTINCT _source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
  min(_ingestion_timestamp) AS first_ingested, max(_ingestion_timestamp) AS last_ingested,
  CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_ids
FROM bronze_transactions GROUP BY _batch_id
"""
QUARANTINE_SUMMARY_SQL = f"""
SELECT _batch_id, CASE
    WHEN transaction_id IS NULL THEN 'transaction_id_null'
    WHEN customer_id IS NULL THEN 'customer_id_null'
    WHEN quantity <= 0 THEN 'quantity_not_positive'
    WHEN total_amount <= 0 THEN 'total_amount_not_positive'
    ELSE 'none' END AS reason,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT struct_pack({BRONZE_COLS}, dq_status)) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT transaction_id) AS BIGINT) AS keys
FROM quarantine_transactions GROUP BY ALL
"""
LATE_DELIVERIES_SQL = f"""
SELECT _batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(lag) AS BIGINT) AS dated_rows,
  CAST(count(*) FILTER (WHERE lag > 7.0) AS BIGINT) AS late_rows, CAST(floor(max(lag)) AS BIGINT) AS max_lag_days
FROM (SELECT _batch_id,
        (epoch_us(_ingestion_timestamp) - epoch_us({_parsed('order_date')})) / 86400000000 AS lag
      FROM bronze_transactions) t
GROUP BY _batch_id
"""
CUSTOMER_ID_VARIANTS_SQL = """
SELECT upper(trim(customer_id, ' ')) AS customer_key, CAST(count(DISTINCT customer_id) AS BIGINT) AS variants,
  CAST(count(*) AS BIGINT) AS rows, min(customer_id) AS first_variant, max(customer_id) AS last_variant
FROM bronze_transactions WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""
SILVER_TABLE_SQL = f"SELECT {SILVER_COLS} FROM silver_transactions"


def _check_rows(table: str, checks: list[tuple[int, str, str, float, str, str]], group: str | None = None) -> str:
    """One result row per (position, type, column, threshold, matching aggregate, word),
    per value of ``group`` when given (the table is then named by that value)."""
    aggs = ", ".join(f"CAST({m} AS BIGINT) AS m{p}" for p, _, _, _, m, _ in checks)
    lead = f"{group}, " if group else ""
    name = group if group else f"'{table}'"
    parts = []
    for p, kind, col, thr, _, word in checks:
        m, t = f"m{p}", "t"
        pct = f"CASE WHEN t > 0 THEN {_half_up(f'{m} * 10000', 't')} ELSE 0 END"
        parts.append(
            f"SELECT {lead}CAST({p} AS INTEGER) AS position, '{kind}_{col}' AS check_name, {name} AS \"table\", "
            f"CASE WHEN {t} > 0 THEN CAST({m} AS DOUBLE) / CAST({t} AS DOUBLE) >= {thr!r} ELSE 0.0 >= {thr!r} END AS passed, "
            f"{_ratio(m, t, 4)} AS metric, CAST({thr!r} AS DOUBLE) AS threshold, "
            f"'{col}: ' || CAST({m} AS VARCHAR) || '/' || CAST({t} AS VARCHAR) || ' {word} (' || "
            f"CAST(({pct}) // 100 AS VARCHAR) || '.' || lpad(CAST(({pct}) % 100 AS VARCHAR), 2, '0') || '%)' AS details "
            f"FROM a"
        )
    grouping = f" GROUP BY {group}" if group else ""
    return f"WITH a AS (SELECT {lead}CAST(count(*) AS BIGINT) AS t, {aggs} FROM {table}{grouping})\n" + "\nUNION ALL\n".join(
        parts
    )


def _in(col: str, values: list[str]) -> str:
    return f"count(*) FILTER (WHERE {col} IN ({', '.join(repr(v) for v in values)}))"


_RAW_NAMES = [c.strip() for c in RAW.split(",")]
NOT_NULL_SCORES_SQL = _check_rows(
    "bronze_transactions",
    [(i + 1, "not_null", c, 0.99, f"count({c})", "non-null") for i, c in enumerate(_RAW_NAMES)],
)
UNIQUE_SCORES_SQL = _check_rows(
    "bronze_transactions",
    [
        (i + 1, "unique", c, 0.98, f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)", "unique")
        for i, c in enumerate(["transaction_id", "customer_id", "product_id"])
    ],
)
POSITIVE_SCORES_SQL = _check_rows(
    "bronze_transactions",
    [
        (i + 1, "positive", c, 0.95, f"count(*) FILTER (WHERE {c} > 0)", "positive")
        for i, c in enumerate(["quantity", "unit_price", "total_amount"])
    ],
)
IN_SET_SCORES_SQL = _check_rows(
    "bronze_transactions",
    [
        (1, "values_in_set", "payment_method", 0.95,
         _in("payment_method", ["credit_card", "paypal", "bank_transfer", "crypto"]), "valid"),
        (2, "values_in_set", "currency", 0.95, _in("currency", ["EUR", "USD", "GBP", "MAD"]), "valid"),
        (3, "values_in_set", "country", 0.95, _in("country", ["FR", "MA", "US", "UK", "DE", "ES"]), "valid"),
    ],
)
RANGE_SCORES_SQL = _check_rows(
    "bronze_transactions",
    [
        (1, "range", "unit_price", 0.95, "count(*) FILTER (WHERE unit_price >= 0.01 AND unit_price <= 10000.0)",
         "in [0.01, 10000.0]"),
        (2, "range", "total_amount", 0.95, "count(*) FILTER (WHERE total_amount >= 0.01 AND total_amount <= 10000.0)",
         "in [0.01, 10000.0]"),
        (3, "range", "quantity", 0.95, "count(*) FILTER (WHERE quantity >= 1.0 AND quantity <= 10.0)",
         "in [1.0, 10.0]"),
    ],
)
_DEFAULT_CHECKS = [
        (1, "not_null", "transaction_id", 0.99, "count(transaction_id)", "non-null"),
        (2, "not_null", "customer_id", 0.99, "count(customer_id)", "non-null"),
        (3, "not_null", "product_id", 0.99, "count(product_id)", "non-null"),
        (4, "not_null", "country", 0.9, "count(country)", "non-null"),
        (5, "unique", "transaction_id", 0.98,
         "count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END)", "unique"),
        (6, "positive", "quantity", 0.95, "count(*) FILTER (WHERE quantity > 0)", "positive"),
        (7, "positive", "total_amount", 0.95, "count(*) FILTER (WHERE total_amount > 0)", "positive"),
        (8, "values_in_set", "payment_method", 0.95,
         _in("payment_method", ["credit_card", "paypal", "bank_transfer", "crypto"]), "valid"),
        (9, "values_in_set", "currency", 0.95, _in("currency", ["EUR", "USD", "GBP", "MAD"]), "valid"),
        (10, "range", "unit_price", 0.95, "count(*) FILTER (WHERE unit_price >= 0.01 AND unit_price <= 10000.0)",
         "in [0.01, 10000.0]"),
]
DEFAULT_SUITE_SQL = _check_rows("bronze_transactions", _DEFAULT_CHECKS)


_SILVER_NAMES = [c.strip() for c in SILVER_COLS.split(",")]
_NUMERIC = {"quantity", "unit_price", "total_amount", "quantity_abs"}


def _long(table: str, tag: str, names: list[str], extra: str = "") -> str:
    """One row per (row, column): the value as text and, for numbers, as a double."""
    parts = []
    for c in names:
        num = f"CAST({c} AS DOUBLE)" if c in _NUMERIC else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{tag}' AS tbl, rid, {extra}'{c}' AS column_name, CAST({c} AS VARCHAR) AS t, {num} AS d FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_SPEC_MATCH = """CASE s.check_type
    WHEN 'not_null' THEN count(l.t)
    WHEN 'unique' THEN count(DISTINCT l.t) + COALESCE(max(CASE WHEN l.t IS NULL THEN 1 ELSE 0 END), 0)
    WHEN 'positive' THEN count(*) FILTER (WHERE l.d > 0)
    WHEN 'values_in_set' THEN count(*) FILTER (WHERE list_contains(s.allowed_values, l.t))
    ELSE count(*) FILTER (WHERE l.d >= s.min_value AND l.d <= s.max_value) END"""

_WORD = """CASE check_type WHEN 'not_null' THEN 'non-null' WHEN 'unique' THEN 'unique' WHEN 'positive' THEN 'positive'
    WHEN 'values_in_set' THEN 'valid'
    ELSE 'in [' || CAST(min_value AS VARCHAR) || ', ' || CAST(max_value AS VARCHAR) || ']' END"""


def _scored(source: str, keys: str, table_expr: str) -> str:
    """Shared result rules over (keys, position, check_type, column_name, threshold, m, t)."""
    pct = f"CASE WHEN t > 0 THEN {_half_up('m * 10000', 't')} ELSE 0 END"
    return f"""
SELECT {keys}CAST(position AS INTEGER) AS position, check_type || '_' || column_name AS check_name, {table_expr} AS "table",
  CASE WHEN t > 0 THEN CAST(m AS DOUBLE) / CAST(t AS DOUBLE) >= threshold ELSE 0.0 >= threshold END AS passed,
  {_ratio('m', 't', 4)} AS metric, threshold,
  column_name || ': ' || CAST(m AS VARCHAR) || '/' || CAST(t AS VARCHAR) || ' ' || {_WORD} || ' (' ||
  CAST(({pct}) // 100 AS VARCHAR) || '.' || lpad(CAST(({pct}) % 100 AS VARCHAR), 2, '0') || '%)' AS details
FROM ({source}) x"""


CONFIGURED_RESULTS_SQL = _scored(
    f"""
WITH b AS (SELECT row_number() OVER () AS rid, * FROM bronze_transactions),
     sv AS (SELECT row_number() OVER () AS rid, * FROM silver_transactions),
     long AS ({_long('b', 'bronze_transactions', _RAW_NAMES)}
              UNION ALL {_long('sv', 'silver_transactions', _SILVER_NAMES)}),
     totals AS (SELECT 'bronze_transactions' AS tbl, count(*) AS t FROM bronze_transactions
                UNION ALL SELECT 'silver_transactions', count(*) FROM silver_transactions),
     specs AS (SELECT *, CASE WHEN suite = 'silver_audit' THEN 'silver_transactions' ELSE 'bronze_transactions' END AS tbl
               FROM check_specs)
SELECT s.suite, s.position, s.check_type, s.column_name, s.threshold, s.min_value, s.max_value, s.tbl,
  CAST({_SPEC_MATCH} AS BIGINT) AS m, CAST(max(tt.t) AS BIGINT) AS t
FROM specs s JOIN long l ON l.tbl = s.tbl AND l.column_name = s.column_name JOIN totals tt ON tt.tbl = s.tbl
GROUP BY s.suite, s.position, s.check_type, s.column_name, s.threshold, s.min_value, s.max_value, s.tbl,
  s.allowed_values""",
    "suite, ",
    "tbl",
)

SUITE_SCORECARD_SQL = f"""
SELECT suite, "table", p AS passed_checks, t - p AS failed_checks, t AS total_checks,
  {_ratio('p', 't', 2, 100)} AS score,
  CASE WHEN t - p = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN t > 0 AND p * 10 >= t * 9 THEN 'green' WHEN t > 0 AND p * 10 >= t * 7 THEN 'amber' ELSE 'red' END AS band
FROM (SELECT suite, "table", CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS p, CAST(count(*) AS BIGINT) AS t
      FROM ({CONFIGURED_RESULTS_SQL}) r GROUP BY suite, "table") g
"""

SUITE_REPORT_SQL = f"""
SELECT suite, position, CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END AS status, check_name, metric, threshold, details,
  CASE WHEN NOT passed THEN details END AS failure_details
FROM ({CONFIGURED_RESULTS_SQL}) r
"""

BATCH_QUALITY_REPORT_SQL = _scored(
    f"""
WITH b AS (SELECT row_number() OVER () AS rid, * FROM bronze_transactions),
     long AS ({_long('b', 'bronze_transactions', _RAW_NAMES, extra='_batch_id, ')}),
     totals AS (SELECT _batch_id, count(*) AS t FROM bronze_transactions GROUP BY _batch_id),
     specs AS (SELECT * FROM check_specs WHERE suite = 'config')
SELECT l._batch_id, s.position, s.check_type, s.column_name, s.threshold, s.min_value, s.max_value,
  CAST({_SPEC_MATCH} AS BIGINT) AS m, CAST(max(tt.t) AS BIGINT) AS t
FROM specs s JOIN long l ON l.column_name = s.column_name JOIN totals tt ON tt._batch_id = l._batch_id
GROUP BY l._batch_id, s.position, s.check_type, s.column_name, s.threshold, s.min_value, s.max_value, s.allowed_values""",
    "_batch_id AS batch_id, ",
    "_batch_id",
)


# Landing lines split at commas outside double quotes (a quoted field may hold commas and
# doubled quotes), then typed strictly; empty fields, quoted or not, are NULL.
_TOKENS = """regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""


def _text(i: int) -> str:
    raw = f"tok[{i}]"
    return (
        f"NULLIF(CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') "
        f"ELSE {raw} END, '')"
    )


_INT_RE = "[+-]?[0-9]+"
_DOUBLE_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed(i: int, name: str) -> str:
    v = _text(i)
    if name == "quantity":
        return f"CASE WHEN regexp_full_match({v}, '{_INT_RE}') THEN TRY_CAST({v} AS INTEGER) END"
    if name in ("unit_price", "total_amount"):
        return (
            f"CASE WHEN {v} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({v}, '{_DOUBLE_RE}') THEN TRY_CAST({v} AS DOUBLE) END"
        )
    if name == "is_returned":
        return f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return v


_RAW_TYPED = ", ".join(f"{_typed(i + 1, c)} AS {c}" for i, c in enumerate(_RAW_NAMES))
_LANDING_TOKENS = f"""
SELECT lf.file_id, lf.file_name, lf.batch_id, lf.feeder, lf.delivered_at, l.line_no, l.line, {_TOKENS} AS tok
FROM landing_lines l JOIN landing_files lf USING (file_id)
WHERE l.line_no > 1 AND l.line <> ''
"""
PARSED_LANDING_SQL = f"SELECT file_name, line_no, {_RAW_TYPED} FROM ({_LANDING_TOKENS}) x"
STAMPED_LANDING_SQL = (
    f"SELECT {_RAW_TYPED}, file_name AS _source_file, {AS_OF} AS _ingestion_timestamp, batch_id AS _batch_id "
    f"FROM ({_LANDING_TOKENS}) x"
)
_NEW_BATCH = "batch_id NOT IN (SELECT DISTINCT _batch_id FROM bronze_transactions)"
BRONZE_JOB_SQL = f"SELECT * FROM ({STAMPED_LANDING_SQL.replace(') x', f') x WHERE {_NEW_BATCH}', 1)})"
# Every landing file as <file_id>.csv in one batch.
FOLDER_LOAD_SQL = STAMPED_LANDING_SQL.replace("file_name AS _source_file", "CAST(file_id AS VARCHAR) || '.csv' AS _source_file").replace(
    "batch_id AS _batch_id", "'batch_001' AS _batch_id"
)
BRONZE_STREAM_SQL = (
    f"SELECT {_RAW_TYPED}, file_name AS _source_file, delivered_at AS _ingestion_timestamp, batch_id AS _batch_id "
    f"FROM ({_LANDING_TOKENS}) x WHERE {_NEW_BATCH}"
)
APPEND_EVOLVING_SQL = f"""
SELECT {BRONZE_COLS}, CAST(NULL AS VARCHAR) AS coupon_code FROM bronze_transactions
UNION ALL
SELECT {_RAW_TYPED}, file_name AS _source_file, {AS_OF} AS _ingestion_timestamp, batch_id AS _batch_id,
  {_text(14)} AS coupon_code
FROM ({_LANDING_TOKENS}) x WHERE feeder = 'shopfeed-v2' AND {_NEW_BATCH}
"""
_BAD = ", ".join(
    f"CASE WHEN {_text(i + 1)} IS NOT NULL AND ({_typed(i + 1, c)}) IS NULL THEN '{c}' END"
    for i, c in enumerate(_RAW_NAMES)
    if c in ("quantity", "unit_price", "total_amount", "is_returned")
)
MALFORMED_LINES_SQL = f"""
WITH h AS (
  SELECT lf.file_name, CAST(len({_TOKENS}) AS INTEGER) AS expected_fields
  FROM landing_lines l JOIN landing_files lf USING (file_id) WHERE l.line_no = 1)
SELECT file_name, line_no, field_count, expected_fields, bad_columns, line FROM (
  SELECT x.file_name, x.line_no, CAST(len(x.tok) AS INTEGER) AS field_count, h.expected_fields,
    list_filter([{_BAD}], lambda c: c IS NOT NULL) AS bad_columns, x.line
  FROM ({_LANDING_TOKENS}) x LEFT JOIN h USING (file_name)) y
WHERE field_count <> COALESCE(expected_fields, -1) OR len(bad_columns) > 0
"""
LANDING_CHECKS_SQL = (
    "SELECT file_name, position, check_name, \"table\", passed, metric, threshold, details FROM ("
    + _check_rows(f"({PARSED_LANDING_SQL}) p", _DEFAULT_CHECKS, group="file_name")
    + ") r"
)


def _upsert(source: str) -> str:
    """Silver rows whose key the source lacks, plus every source row."""
    return f"""
SELECT {SILVER_COLS} FROM silver_transactions s
WHERE NOT EXISTS (SELECT 1 FROM ({source}) n WHERE n.transaction_id = s.transaction_id)
UNION ALL
SELECT {SILVER_COLS} FROM ({source}) n
"""


def _accepted(classified: str) -> str:
    return f"SELECT * FROM ({classified}) c WHERE dq_status IN ('VALID', 'FLAGGED')"


# Written tables read back: Silver created from Bronze, the merged Silver, the marts.
UPSERTED_SILVER_SQL = _upsert(ENRICHED_SQL)
_UNSEEN = """(SELECT * FROM bronze_transactions WHERE _batch_id IN (
  SELECT _batch_id FROM bronze_transactions WHERE _ingestion_timestamp > coalesce(
    (SELECT max(_ingestion_timestamp) FROM silver_transactions), TIMESTAMPTZ '0001-01-01 00:00:00+00')))"""
INCREMENTED_SILVER_SQL = _upsert(_enrich(_accepted(_classified(_latest(_UNSEEN + " u")))))


def _erased(layer: str, rows: str) -> str:
    return f"SELECT '{layer}' AS layer, count(*) AS rows_before, count(*) FILTER (WHERE NOT gone) AS rows_after FROM {rows} x"


def _erased_groups(layer: str, keys: str) -> str:
    groups = f"(SELECT bool_and(gone) AS gone FROM ({_GONE.format('silver_transactions')}) s WHERE dq_status = 'VALID' GROUP BY {keys})"
    return _erased(layer, groups)


_GONE = "SELECT *, coalesce(lower(trim(customer_id, ' ')) = 'c900000001', false) AS gone FROM {}"
ERASED_CUSTOMERS_SQL = "\nUNION ALL ".join(
    [_erased(name, f"({_GONE.format(name + '_transactions')})") for name in ("bronze", "quarantine", "silver")]
    + [
        _erased_groups("daily_revenue", "order_date_key, country_clean, category"),
        _erased_groups("product_performance", "product_id, product_name, category"),
        _erased_groups("customer_ltv", "customer_id, country_clean"),
    ]
)
REPAIRED_PRODUCTS_SQL = f"""
WITH names AS (
  SELECT lower(trim(product_name, ' ')) AS name, min(product_id) AS id FROM catalogue GROUP BY 1 HAVING count(*) = 1),
found AS (
  SELECT s.*, coalesce(s.product_id, n.id) AS id FROM silver_transactions s
  LEFT JOIN names n ON s.product_id IS NULL AND n.name = lower(trim(s.product_name, ' ')))
SELECT {SILVER_COLS.replace('product_id, product_name, category', """
  CASE WHEN c.product_id IS NOT NULL THEN f.id ELSE f.product_id END AS product_id,
  CASE WHEN c.product_id IS NOT NULL THEN c.product_name ELSE f.product_name END AS product_name,
  CASE WHEN c.product_id IS NOT NULL THEN c.category ELSE f.category END AS category""")}
FROM found f LEFT JOIN catalogue c ON c.product_id = f.id
"""

_BAD = "_batch_id LIKE 'batch\\_202511%' ESCAPE '\\'"
_RESTORED = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT v.*, row_number() OVER (PARTITION BY v.transaction_id ORDER BY v._ingestion_timestamp DESC) AS place
  FROM ({_accepted(_classified(_latest(f'(SELECT * FROM bronze_transactions WHERE NOT ({_BAD})) g', scope=', _ingestion_timestamp')))}) v
  JOIN hit h ON h.transaction_id = v.transaction_id AND v._ingestion_timestamp < h._ingestion_timestamp) r
WHERE place = 1"""
ROLLED_BACK_SILVER_SQL = f"""
WITH loaded AS ({UPSERTED_SILVER_SQL}),
hit AS (
  SELECT transaction_id, _ingestion_timestamp FROM loaded
  WHERE (transaction_id, _ingestion_timestamp) IN (SELECT (transaction_id, _ingestion_timestamp) FROM bronze_transactions WHERE {_BAD}))
SELECT {SILVER_COLS} FROM loaded WHERE transaction_id NOT IN (SELECT transaction_id FROM hit)
UNION ALL {_enrich(_RESTORED)}
"""
QUARANTINE_AFTER_APPEND_SQL = f"""
SELECT {BRONZE_COLS}, dq_status FROM quarantine_transactions
UNION ALL
(SELECT {BRONZE_COLS}, dq_status FROM ({REJECTED_SQL}) r
 EXCEPT ALL SELECT {BRONZE_COLS}, dq_status FROM quarantine_transactions)
"""
_CENTS_OF = "CAST(TRY_CAST({c} AS DECIMAL(18,2)) * 100 AS BIGINT)"


def _mart_total(name: str, sql: str, column: str) -> str:
    cents_col = _CENTS_OF.format(c=column)
    return (
        f"SELECT '{name}' AS mart, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(COALESCE(sum({cents_col}), 0) AS DOUBLE) / 100 AS total_revenue FROM ({sql}) m"
    )


MART_TOTALS_SQL = "\nUNION ALL\n".join(
    [
        _mart_total("daily_revenue", DAILY_REVENUE_SQL, "total_revenue"),
        _mart_total("product_performance", PRODUCT_PERFORMANCE_SQL, "total_revenue"),
        _mart_total("customer_ltv", CUSTOMER_LTV_SQL, "lifetime_value"),
    ]
)

# Quarantined rows after the standard repair, deduplicated and re-classified; those now
# accepted are merged unless Silver holds the key from a later ingestion.
_REPAIRED = f"""(SELECT transaction_id, customer_id, product_id, product_name, category,
  CASE WHEN quantity < 0 THEN -quantity ELSE quantity END AS quantity, unit_price,
  CASE WHEN total_amount < 0 THEN -total_amount ELSE total_amount END AS total_amount,
  currency, payment_method, country, order_date, is_returned, _source_file, _ingestion_timestamp, _batch_id
  FROM quarantine_transactions) q"""
_REPLAYED = _enrich(_accepted(_classified(_latest(_REPAIRED))))
REPLAYED_SILVER_SQL = _upsert(
    f"""SELECT e.* FROM ({_REPLAYED}) e LEFT JOIN silver_transactions s ON s.transaction_id = e.transaction_id
WHERE s.transaction_id IS NULL OR s._ingestion_timestamp <= e._ingestion_timestamp"""
)

# Bronze applied batch by batch: per key, the accepted winner of the latest batch.
_BATCH_WINNERS = _classified(_latest("bronze_transactions", scope=", _batch_id"))
_LAST_ACCEPTED = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingestion_timestamp DESC, _batch_id DESC) AS r2
  FROM ({_accepted(_BATCH_WINNERS)}) a) x
WHERE r2 = 1
"""
STREAMED_SILVER_SQL = _upsert(_enrich(_LAST_ACCEPTED))
STREAMED_DAILY_REVENUE_SQL = _daily_revenue(f"SELECT * FROM ({STREAMED_SILVER_SQL}) s WHERE dq_status = 'VALID'")


# One run from landing to the marts: Bronze gains the new batches, the quarantine the
# missing rejects, Silver the accepted rows; the marts are rebuilt over the new Silver.
_RUN_BRONZE = f"(SELECT {BRONZE_COLS} FROM bronze_transactions UNION ALL {BRONZE_JOB_SQL}) nb"
_RUN_CLASSIFIED = _classified(_latest(_RUN_BRONZE))
_RUN_SILVER = _upsert(_enrich(_accepted(_RUN_CLASSIFIED)))
_RUN_VALID = f"SELECT * FROM ({_RUN_SILVER}) s WHERE dq_status = 'VALID'"
END_TO_END_SQL = f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM {_RUN_BRONZE}
UNION ALL SELECT 'quarantine', CAST(count(*) AS BIGINT) FROM (
  SELECT {BRONZE_COLS}, dq_status FROM quarantine_transactions
  UNION ALL
  (SELECT {BRONZE_COLS}, dq_status FROM ({_RUN_CLASSIFIED}) c WHERE dq_status = 'REJECTED'
   EXCEPT ALL SELECT {BRONZE_COLS}, dq_status FROM quarantine_transactions)) q
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM ({_RUN_SILVER}) s
UNION ALL SELECT 'daily_revenue', CAST(count(*) AS BIGINT) FROM ({_daily_revenue(_RUN_VALID)}) d
UNION ALL SELECT 'product_performance', CAST(count(*) AS BIGINT) FROM ({_product_performance(_RUN_VALID)}) p
UNION ALL SELECT 'customer_ltv', CAST(count(*) AS BIGINT) FROM ({_customer_ltv(_RUN_VALID)}) c
"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "dedup_latest": LATEST_BRONZE_SQL,
        "classify_rows": CLASSIFIED_SQL,
        "rejected_rows": REJECTED_SQL,
        "accepted_rows": ACCEPTED_SQL,
        "valid_rows": VALID_SILVER_SQL,
        "enrich_rows": ENRICHED_SQL,
        "parse_order_timestamp": PARSED_ORDER_DATES_SQL,
        "day_key": ORDER_DAY_KEYS_SQL,
        "month_key": ORDER_MONTH_KEYS_SQL,
        "normalize_country": CLEAN_COUNTRIES_SQL,
        "fill_blank_payment": CLEAN_PAYMENTS_SQL,
        "absolute_quantity": ABSOLUTE_QUANTITIES_SQL,
        "audit_timestamp": BATCH_CLOCK_SQL,
        "round_money": PRODUCT_MONEY_SQL,
        "return_rate": BATCH_RETURN_RATES_SQL,
        "rounded_revenue": CATEGORY_REVENUE_SQL,
        "segment_customers": CUSTOMER_SEGMENTS_SQL,
        "daily_revenue": DAILY_REVENUE_SQL,
        "product_performance": PRODUCT_PERFORMANCE_SQL,
        "customer_ltv": CUSTOMER_LTV_SQL,
        "products_by_revenue": PRODUCTS_BY_REVENUE_SQL,
        "customers_by_value": CUSTOMERS_BY_VALUE_SQL,
        "top_products": TOP_PRODUCTS_SQL,
        "trusted_daily_revenue": TRUSTED_DAILY_REVENUE_SQL,
        "status_distribution": STATUS_DISTRIBUTION_SQL,
        "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
        "duplicates_removed": DUPLICATES_REMOVED_SQL,
        "layer_row_counts": LAYER_ROW_COUNTS_SQL,
        "verdict_reasons": VERDICT_REASONS_SQL,
        "redelivered_keys": REDELIVERED_KEYS_SQL,
        "stale_silver_keys": STALE_SILVER_KEYS_SQL,
        "layer_reconciliation": LAYER_RECONCILIATION_SQL,
        "silver_month_sizes": SILVER_MONTH_SIZES_SQL,
        "bronze_batch_inventory": BRONZE_BATCH_INVENTORY_SQL,
        "quarantine_summary": QUARANTINE_SUMMARY_SQL,
        "table_scan": SILVER_TABLE_SQL,
        "late_deliveries": LATE_DELIVERIES_SQL,
        "create_partitioned": ENRICHED_SQL,
        "csv_scan": PARSED_LANDING_SQL,
        "ingest_lineage": STAMPED_LANDING_SQL,
        "malformed_lines": MALFORMED_LINES_SQL,
        "bronze_job": BRONZE_JOB_SQL,
        "csv_folder_load": FOLDER_LOAD_SQL,
        "append_evolving": APPEND_EVOLVING_SQL,
        "overwrite_table": PRODUCT_PERFORMANCE_SQL,
        "overwrite_partitioned": DAILY_REVENUE_SQL,
        "zorder_write": SILVER_TABLE_SQL,
        "upsert_by_key": UPSERTED_SILVER_SQL,
        "silver_job": UPSERTED_SILVER_SQL,
        "silver_increment": INCREMENTED_SILVER_SQL,
        "erase_customers": ERASED_CUSTOMERS_SQL,
        "product_repair": REPAIRED_PRODUCTS_SQL,
        "batch_rollback": ROLLED_BACK_SILVER_SQL,
        "quarantine_sink": QUARANTINE_AFTER_APPEND_SQL,
        "gold_job": MART_TOTALS_SQL,
        "quarantine_replay": REPLAYED_SILVER_SQL,
        "customer_id_variants": CUSTOMER_ID_VARIANTS_SQL,
    }

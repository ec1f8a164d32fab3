"""Every query with reference SQL returns exactly what the SQL returns in DuckDB."""

import pytest

from table_helpers import data_dir, duck, rows_of
from rowgate.plans.oracle import oracle_queries
from rowgate.plans import queries as Q

QUERY_FUNCTIONS = {
    "dedup_latest": Q.latest_bronze,
    "classify_rows": Q.classified_bronze,
    "rejected_rows": Q.rejected_bronze,
    "accepted_rows": Q.accepted_bronze,
    "valid_rows": Q.valid_silver,
    "enrich_rows": Q.enriched_bronze,
    "parse_order_timestamp": Q.parsed_order_dates,
    "day_key": Q.order_day_keys,
    "month_key": Q.order_month_keys,
    "normalize_country": Q.clean_countries,
    "fill_blank_payment": Q.clean_payments,
    "absolute_quantity": Q.absolute_quantities,
    "audit_timestamp": Q.batch_clock,
    "round_money": Q.product_money,
    "return_rate": Q.batch_return_rates,
    "rounded_revenue": Q.category_revenue,
    "segment_customers": Q.customer_segments,
    "daily_revenue": Q.daily_revenue,
    "product_performance": Q.product_performance,
    "customer_ltv": Q.customer_ltv,
    "products_by_revenue": Q.products_by_revenue,
    "customers_by_value": Q.customers_by_value,
    "top_products": Q.top_products,
    "trusted_daily_revenue": Q.trusted_daily_revenue,
    "status_distribution": Q.status_distribution,
    "segment_distribution": Q.segment_distribution,
    "duplicates_removed": Q.duplicates_removed,
    "layer_row_counts": Q.layer_row_counts,
    "verdict_reasons": Q.verdict_reasons,
    "redelivered_keys": Q.redelivered_keys,
    "stale_silver_keys": Q.stale_silver_keys,
    "layer_reconciliation": Q.layer_reconciliation,
    "silver_month_sizes": Q.silver_month_sizes,
    "bronze_batch_inventory": Q.bronze_batch_inventory,
    "quarantine_summary": Q.quarantine_summary,
    "table_scan": Q.silver_table,
    "csv_scan": Q.parsed_landing,
    "ingest_lineage": Q.stamped_landing,
    "malformed_lines": Q.malformed_landing_lines,
    "late_deliveries": Q.late_deliveries,
    "customer_id_variants": Q.customer_id_variants,
}


WRITERS = {
    "create_partitioned", "overwrite_table", "overwrite_partitioned", "zorder_write", "upsert_by_key", "silver_job",
    "quarantine_sink", "gold_job", "quarantine_replay",
    "bronze_job", "append_evolving", "csv_folder_load", "product_repair", "batch_rollback", "silver_increment", "erase_customers",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_query_matches_oracle(spark, folder, name):
    path = data_dir(folder)
    got = QUERY_FUNCTIONS[name](spark, path)
    con = duck(path)
    cur = con.execute(oracle_queries()[name])
    expected_cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    assert got.columns == expected_cols
    actual = rows_of(got.collect())
    assert len(actual) == len(expected)
    assert actual == expected

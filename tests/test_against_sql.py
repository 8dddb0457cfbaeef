"""Test that every job expressible in SQL returns the same schema and rows as its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.builders import SCHEMAS, append_extract_file, write_extracts
from tests.comparing import assert_matches_sql
from tillhouse.analytics import breakdowns, customers, gaps
from tillhouse.analytics import sales as sales_analytics
from tillhouse.analytics import sql as analytics_sql
from tillhouse.changes import history, readmission, summary, upserts
from tillhouse.changes import sql as changes_sql
from tillhouse.loading import building, deliveries, mixed, mixed_sql, scans
from tillhouse.loading import sql as loading_sql
from tillhouse.plans import sql as tables_sql
from tillhouse.quality import integrity, losses, profiles
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import batch
from tillhouse.reports import sales as sales_reports
from tillhouse.reports import sql as reports_sql
from tillhouse.reports import stores as store_reports
from tillhouse.streaming import loads as load_streams
from tillhouse.streaming import sales as sales_streams
from tillhouse.streaming import sql as streaming_sql
from tillhouse.trials import checks, filters, repairs, rules
from tillhouse.trials import sql as trials_sql

REFERENCE_SQL = {
    building.build_dim_users: tables_sql.DIM_USERS,
    building.build_dim_cards: tables_sql.DIM_CARDS,
    building.build_dim_stores: tables_sql.DIM_STORES,
    building.build_dim_products: tables_sql.DIM_PRODUCTS,
    building.build_dim_dates: tables_sql.DIM_DATES,
    building.build_fact_orders: tables_sql.FACT_ORDERS,
    store_reports.stores_per_country: reports_sql.STORES_PER_COUNTRY,
    store_reports.stores_per_locality: reports_sql.STORES_PER_LOCALITY,
    sales_reports.best_sales_months: reports_sql.BEST_SALES_MONTHS,
    sales_reports.sales_per_month: reports_sql.SALES_PER_MONTH,
    sales_reports.online_vs_offline: reports_sql.ONLINE_VS_OFFLINE,
    sales_reports.sales_share_by_store_type: reports_sql.SALES_SHARE_BY_STORE_TYPE,
    sales_reports.sales_by_year_month: reports_sql.SALES_BY_YEAR_MONTH,
    store_reports.staff_per_country: reports_sql.STAFF_PER_COUNTRY,
    sales_reports.country_sales_by_store_type: reports_sql.COUNTRY_SALES_BY_STORE_TYPE,
    sales_reports.sales_speed: reports_sql.SALES_SPEED,
    batch.run_all_reports: reports_sql.REPORT_SIZES,
    scans.object_store_scan: loading_sql.ROUTED_OBJECTS,
    scans.csv_scan: loading_sql.CSV_RECORDS,
    scans.json_scan: loading_sql.JSON_RECORDS,
    scans.rest_scan: loading_sql.STORE_RECORDS,
    scans.rest_dead_letters: loading_sql.DEAD_LETTERS,
    scans.paged_table_scan: loading_sql.PAGE_ROWS,
    deliveries.load_products_from_bucket: loading_sql.PRODUCTS_FROM_BUCKET,
    deliveries.load_dates_from_bucket: loading_sql.DATES_FROM_BUCKET,
    deliveries.load_stores_from_api: loading_sql.STORES_FROM_SERVICE,
    deliveries.load_cards_from_documents: loading_sql.CARDS_FROM_DOCUMENTS,
    mixed.refresh_from_sources: mixed_sql.MIXED_REFRESH_COUNTS,
    readmission.readmit_orphan_orders: changes_sql.READMITTED_ORDERS,
    integrity.integrity_report: quality_sql.INTEGRITY_REPORT,
    integrity.check_primary_key: quality_sql.PRIMARY_KEY_CHECKS,
    integrity.check_foreign_key: quality_sql.PRODUCT_KEY_CHECKS,
    integrity.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    integrity.orphan_orders: quality_sql.ORPHAN_ORDERS,
    integrity.sale_date_conflicts: quality_sql.SALE_DATE_CONFLICTS,
    losses.audit_invalid_values: quality_sql.INVALID_VALUES,
    losses.revenue_reconciliation: quality_sql.REVENUE_RECONCILIATION,
    profiles.column_profile: quality_sql.COLUMN_PROFILE,
    profiles.max_text_length: quality_sql.TEXT_WIDTHS,
    upserts.upsert_products: changes_sql.UPSERTED_PRODUCTS,
    upserts.upsert_cards: changes_sql.UPSERTED_CARDS,
    history.product_price_history: changes_sql.PRODUCT_PRICE_HISTORY,
    history.sales_at_historic_prices: changes_sql.SALES_AT_HISTORIC_PRICES,
    history.store_changes: changes_sql.STORE_CHANGES,
    sales_analytics.sales_wide_table: analytics_sql.WIDE_SALES,
    sales_analytics.sales_rollup: analytics_sql.SALES_ROLLUP,
    sales_analytics.top_products_per_country: analytics_sql.TOP_PRODUCTS_PER_COUNTRY,
    sales_analytics.monthly_sales_growth: analytics_sql.MONTHLY_SALES_GROWTH,
    sales_analytics.store_productivity: analytics_sql.STORE_PRODUCTIVITY,
    sales_analytics.shipping_by_weight_class: analytics_sql.SHIPPING_BY_WEIGHT_CLASS,
    sales_analytics.sales_by_card_provider: analytics_sql.SALES_BY_CARD_PROVIDER,
    gaps.next_event_gap: analytics_sql.NEXT_EVENT_GAP,
    gaps.store_sales_speed: analytics_sql.STORE_SALES_SPEED,
    customers.customer_value: analytics_sql.CUSTOMER_VALUE,
    customers.cohort_retention: analytics_sql.COHORT_RETENTION,
    customers.similar_users: analytics_sql.SIMILAR_USERS,
    customers.linked_customer_groups: analytics_sql.LINKED_CUSTOMER_GROUPS,
    customers.frequent_baskets: analytics_sql.FREQUENT_BASKETS,
    load_streams.stream_orders_load: streaming_sql.LOADED_ORDERS,
    load_streams.stream_clean_users: tables_sql.CLEAN_USERS,
    load_streams.stream_bucket_dates: streaming_sql.DELIVERED_SALE_TIMES,
    load_streams.stream_product_upsert: streaming_sql.UPDATED_PRODUCTS,
    sales_streams.stream_daily_sales: streaming_sql.DAILY_SALES,
    sales_streams.stream_order_times: streaming_sql.TIMED_ORDERS,
    sales_streams.stream_sales_speed: streaming_sql.YEARLY_SPEED,
    scans.snapshot_extract: loading_sql.RAW_PRODUCT_ROWS,
    scans.all_card_rows: loading_sql.ALL_CARD_ROWS,
    integrity.unknown_keys: quality_sql.UNKNOWN_PRODUCTS,
    losses.reject_rates: quality_sql.REJECT_RATES,
    breakdowns.orders_with_stores: analytics_sql.ORDERS_WITH_STORES,
    breakdowns.priced_orders: analytics_sql.PRICED_ORDERS,
    breakdowns.sales_by_category: analytics_sql.SALES_BY_CATEGORY,
    breakdowns.cards_per_provider: analytics_sql.CARDS_PER_PROVIDER,
    breakdowns.sales_by_time_of_day: analytics_sql.SALES_BY_TIME_OF_DAY,
    breakdowns.orders_by_size: analytics_sql.ORDERS_BY_SIZE,
    breakdowns.total_revenue: analytics_sql.TOTAL_REVENUE,
    breakdowns.catalogue_averages: analytics_sql.CATALOGUE_AVERAGES,
    breakdowns.products_by_revenue: analytics_sql.PRODUCTS_BY_REVENUE,
    breakdowns.sales_per_day_of_month: analytics_sql.SALES_PER_DAY_OF_MONTH,
    breakdowns.trading_spans: analytics_sql.TRADING_SPANS,
    breakdowns.monthly_sales_speed: analytics_sql.MONTHLY_SALES_SPEED,
    repairs.parse_mixed_dates: trials_sql.PARSED_DATES,
    repairs.normalize_names: trials_sql.NORMALIZED_NAMES,
    repairs.weight_to_kg: trials_sql.WEIGHTS_IN_KG,
    repairs.multipack_to_kg: trials_sql.MULTIPACKS_IN_KG,
    repairs.weight_class: trials_sql.WEIGHT_CLASSES,
    repairs.fold_to_ascii: trials_sql.FOLDED_CHARACTERS,
    repairs.recode_values: trials_sql.RECODED_VALUES,
    repairs.strip_noise: trials_sql.CLEANED_CARD_NUMBERS,
    repairs.fix_substring: trials_sql.CORRECTED_PRODUCT_STATUSES,
    repairs.digits_to_int: trials_sql.HEADCOUNTS,
    repairs.strip_currency: trials_sql.PRICES_WITHOUT_CURRENCY,
    repairs.parse_expiry: trials_sql.PARSED_EXPIRIES,
    repairs.assemble_timestamp: trials_sql.ASSEMBLED_TIMESTAMPS,
    filters.users_with_real_nulls: trials_sql.USERS_WITH_NORMALIZED_NULLS,
    filters.complete_users: trials_sql.COMPLETE_USERS,
    filters.distinct_users: trials_sql.DISTINCT_USERS,
    filters.users_with_readable_dates: trials_sql.USERS_WITH_PARSEABLE_DATES,
    filters.cards_of_known_providers: trials_sql.CARDS_OF_KNOWN_PROVIDERS,
    filters.sale_times_with_a_year: trials_sql.SALE_TIMES_WITH_A_YEAR,
    filters.orders_without_leftovers: tables_sql.CLEAN_ORDERS,
    filters.orders_with_all_keys: trials_sql.ORDERS_WITH_ALL_KEYS,
    filters.fetched_stores_with_placeholders: trials_sql.FETCHED_STORES_WITH_PLACEHOLDERS,
    filters.fetched_stores_without_junk: trials_sql.FETCHED_STORES_WITHOUT_CORRUPT_ROWS,
    filters.fetched_stores_with_a_locality: trials_sql.FETCHED_STORES_WITH_A_LOCALITY,
    checks.validate_text: trials_sql.VALID_TEXTS,
    checks.validate_number: trials_sql.VALID_NUMBERS,
    checks.validate_card_number: trials_sql.VALID_CARD_NUMBERS,
    checks.validate_ean: trials_sql.VALID_ARTICLE_NUMBERS,
    checks.validate_expiry: trials_sql.VALID_EXPIRIES,
    checks.validate_store_code: trials_sql.VALID_STORE_CODES,
    checks.validate_product_code: trials_sql.VALID_PRODUCT_CODES,
    checks.validate_uuid: trials_sql.VALID_UUIDS,
    checks.validate_iso_date: trials_sql.VALID_ISO_DATES,
    checks.cast_uuid: trials_sql.AS_UUIDS,
    checks.cast_varchar: trials_sql.AS_BOUNDED_TEXT,
    checks.cast_smallint: trials_sql.AS_SMALLINTS,
    checks.cast_date: trials_sql.AS_DATES,
    checks.cast_double: trials_sql.AS_DOUBLES,
    checks.cast_boolean: trials_sql.AS_FLAGS,
    rules.conform_date_parts: trials_sql.TYPED_DATE_PARTS,
    rules.conform_labels: trials_sql.TYPED_LABELS,
    rules.conform_names: trials_sql.TYPED_NAMES,
    rules.conform_store_codes: trials_sql.TYPED_STORE_CODES,
    rules.conform_product_codes: trials_sql.TYPED_PRODUCT_CODES,
    rules.conform_card_numbers: trials_sql.TYPED_CARD_NUMBERS,
    rules.conform_expiries: trials_sql.TYPED_EXPIRIES,
    rules.conform_article_numbers: trials_sql.TYPED_ARTICLE_NUMBERS,
    rules.conform_uuids: trials_sql.TYPED_UUIDS,
    rules.conform_dates: trials_sql.TYPED_DATES,
    rules.conform_counts: trials_sql.TYPED_COUNTS,
    rules.conform_measures: trials_sql.TYPED_MEASURES,
    rules.conform_states: trials_sql.TYPED_PRODUCT_STATUSES,
}
ORDERED_QUERIES = {
    store_reports.stores_per_locality,
    sales_reports.best_sales_months,
    sales_reports.sales_per_month,
    sales_reports.sales_by_year_month,
    sales_reports.sales_speed,
    breakdowns.products_by_revenue,
    breakdowns.sales_per_day_of_month,
}


@pytest.fixture(scope="module")
def source_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory where each extract has one file of edge-case rows and one of sample data."""
    extracts_dir = write_extracts(tmp_path_factory.mktemp("mixed"), **awkward.EXTRACTS)
    used_store_numbers = {
        store["store_number"] for store in awkward.EXTRACTS["store_details"]
    }
    for name in awkward.EXTRACTS:
        rows = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=SCHEMAS[name].names
        ).to_pylist()
        append_extract_file(
            extracts_dir,
            name,
            [
                row
                for row in rows
                if name != "store_details"
                or row["store_number"] not in used_store_numbers
            ],
        )
    return extracts_dir


@pytest.fixture(scope="module")
def comparisons(spark, source_dir, request) -> dict:
    """Return a comparison future per selected job. Jobs run concurrently because a single job leaves most cores idle."""

    def assert_job_matches_sql(job) -> None:
        assert_matches_sql(
            job(spark, source_dir),
            REFERENCE_SQL[job],
            source_dir,
            ordered=job in ORDERED_QUERIES,
        )

    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.originalname == "test_job"
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(assert_job_matches_sql, job) for job in selected_jobs}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job(comparisons, job):
    comparisons[job].result()


def test_quarantined_rows_match_sql(spark, source_dir):
    rejected_df = losses.quarantine_rejects(spark, source_dir).drop("raw_row")
    assert_matches_sql(rejected_df, quality_sql.REJECTED_KEYS, source_dir)


def test_monthly_summary_matches_sql(spark, source_dir, target_dir):
    summary_df = summary.add_to_monthly_sales(
        spark, source_dir, target_dir, "everything"
    )
    assert_matches_sql(summary_df, changes_sql.MONTHLY_SALES, source_dir)


@pytest.mark.parametrize(
    "job",
    [
        mixed.refresh_from_sources,
        batch.run_all_reports,
        integrity.integrity_report,
        profiles.column_profile,
        profiles.max_text_length,
        sales_analytics.sales_rollup,
        sales_analytics.sales_wide_table,
        customers.linked_customer_groups,
        customers.frequent_baskets,
    ],
)
def test_job_on_empty_extracts(spark, tmp_path, job):
    empty_dir = write_extracts(tmp_path)
    assert_matches_sql(job(spark, empty_dir), REFERENCE_SQL[job], empty_dir)

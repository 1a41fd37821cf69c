"""Runnable jobs: each reads the dealer-network tables under ``base`` and returns a DataFrame.

Every job has the signature ``(spark, base)``, where ``base`` is the folder that holds one
Parquet dataset per table (``<base>/vehicle_sales.parquet`` and so on). Jobs that publish
tables write them into the layer databases of the session's catalog and return what they
read back.
"""

from __future__ import annotations

import hashlib
import logging
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators import merge, relational
from autoledger.operators.merge import TableVersions
from autoledger.plans import (
    affinity, audit, credit, curate, erp, generate, inventory, ml, over_time, partners, quality, quarantine, release, reports, saved_reports,
)
from autoledger.sources import sinks, streams
from autoledger.sources.tables import ALL_TABLES, BUSINESS_TABLES, Tables, table_path
from autoledger.streaming import jobs as streaming

log = logging.getLogger("autoledger.jobs")


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# --------------------------------------------------------------------------- reports

def brand_share_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Valid units and revenue per dealer country and sold brand, with the brand's share."""
    t = _t(spark, base)
    return reports.brand_share_by_country(t.vehicle_sales, t.dealerships)


def revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Valid units and revenue per dealer country, highest revenue first."""
    t = _t(spark, base)
    return reports.revenue_by_country(t.vehicle_sales, t.dealerships)


def top_dealers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The ten dealers with the most valid revenue; ties broken by dealer id."""
    return reports.top_dealers_by_revenue(_t(spark, base).vehicle_sales, k=10)


def revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per dealer region, zero prices kept, NULL region its own row."""
    # Read from the copy laid out by dealer, which is made when the sales are published.
    return reports.revenue_by_region(clustered_sales_copy(spark, base), _t(spark, base).dealerships)


def segment_monthly_units(spark: SparkSession, base: str) -> DataFrame:
    """Valid units per month and segment, in month order."""
    return reports.segment_monthly_units(_t(spark, base).vehicle_sales)


def country_revenue_yoy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly valid revenue per country beside the value twelve rows earlier in its series."""
    t = _t(spark, base)
    return reports.country_revenue_yoy(t.vehicle_sales, t.dealerships)


def country_revenue_yoy_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per country against the same calendar month a year earlier."""
    t = _t(spark, base)
    return reports.country_revenue_yoy_calendar(t.vehicle_sales, t.dealerships)


def low_csi_dealers(spark: SparkSession, base: str) -> DataFrame:
    """Dealers whose exact mean in-range satisfaction score is below 4.0, shown rounded."""
    return reports.low_csi_dealers(_t(spark, base).service_orders, threshold=4.0)


def low_volume_brands(spark: SparkSession, base: str) -> DataFrame:
    """Sold brands, exactly as stored, with fewer than 10 valid sale rows."""
    return reports.low_volume_brands(_t(spark, base).vehicle_sales, threshold=10)


def finance_attach_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of valid sales with financing attached per country, sold brand and month."""
    t = _t(spark, base)
    return reports.finance_attach_rate(t.vehicle_sales, t.dealerships)


def delivery_time_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of days to deliver per country and segment."""
    t = _t(spark, base)
    return reports.delivery_time_percentiles(t.vehicle_sales, t.dealerships)


def salesperson_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Top three salespersons per dealer by valid revenue, ranked without ties."""
    return reports.salesperson_leaderboard(_t(spark, base).vehicle_sales, k=3)


def metric_view_sales(spark: SparkSession, base: str) -> DataFrame:
    """The sales measures evaluated at a caller-chosen grain of dealer and time attributes."""
    t = _t(spark, base)
    return reports.metric_view_sales(t.vehicle_sales, t.dealerships, grain=("country", "year"))


def service_mix_share(spark: SparkSession, base: str) -> DataFrame:
    """Each service type's share of a dealer's closed orders, by count and by revenue."""
    return reports.service_mix_share(_t(spark, base).service_orders)


def rolling_dealer_revenue_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Daily valid revenue per dealer with a calendar 7-day rolling sum and the value 7 days earlier."""
    return reports.rolling_dealer_revenue_calendar(_t(spark, base).vehicle_sales)


def approx_distinct_vins_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct vehicles per dealer country from mergeable sketches."""
    t = _t(spark, base)
    return reports.approx_distinct_vins_by_country(t.vehicle_sales, t.dealerships)


def approx_price_quantiles_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of valid prices per segment."""
    return reports.approx_price_quantiles_by_segment(_t(spark, base).vehicle_sales)


def approx_top_salespersons(spark: SparkSession, base: str) -> DataFrame:
    """Heavy hitters: the ``k`` salespersons with the most valid sale rows."""
    return reports.approx_top_salespersons(_t(spark, base).vehicle_sales, k=20)


def stratified_sales_sample(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable sample of valid sales with a fixed fraction per country."""
    t = _t(spark, base)
    return reports.stratified_sales_sample(t.vehicle_sales, t.dealerships, seed=7, default_fraction=0.01)


def dealer_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One row per dealer with sales, aftersales service, satisfaction and stock value."""
    t = _t(spark, base)
    return reports.dealer_scorecard(t.dealerships, t.vehicle_sales, t.service_orders, t.parts_stock)


def vehicle_service_lifetime(spark: SparkSession, base: str) -> DataFrame:
    """Per sold vehicle, its first valid sale and all later non-cancelled service."""
    t = _t(spark, base)
    return reports.vehicle_service_lifetime(t.vehicle_sales, t.service_orders)


# --------------------------------------------------------------------------- quality

def service_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Service rows whose total differs from parts plus labor at 2 places; NULLs never flagged."""
    return quality.service_total_mismatch(_t(spark, base).service_orders)


def csi_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Service rows whose satisfaction score lies outside 1..5; NULL scores pass."""
    return quality.csi_out_of_range(_t(spark, base).service_orders)


def dealers_missing_region(spark: SparkSession, base: str) -> DataFrame:
    """Dealer rows, copies included, whose region is NULL."""
    return quality.dealers_missing_region(_t(spark, base).dealerships)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Dealer ids and sale ids that occur on more than one row."""
    t = _t(spark, base)
    return quality.duplicate_keys(t.dealerships, t.vehicle_sales)


def orphan_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales whose dealer is not in the dealer dimension."""
    t = _t(spark, base)
    return quality.orphan_sales(t.vehicle_sales, t.dealerships, include_null=False)


def orphan_service_orders(spark: SparkSession, base: str) -> DataFrame:
    """Service rows whose dealer is missing (NULL) or unknown."""
    t = _t(spark, base)
    return quality.orphan_service_orders(t.service_orders, t.dealerships, include_null=True)


def nonpositive_price_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales with a price of zero or less, or no price."""
    return quality.nonpositive_price_sales(_t(spark, base).vehicle_sales)


def negative_margin_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales whose cost exceeds their price."""
    return quality.negative_margin_sales(_t(spark, base).vehicle_sales)


def table_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Freshness of the three fact tables; no age limit is applied."""
    t = _t(spark, base)
    return quality.table_freshness(t.vehicle_sales, t.service_orders, t.parts_stock)


def obsolete_recent_movement(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows flagged obsolete that moved on or after 2026-06-01."""
    return quality.obsolete_recent_movement(_t(spark, base).parts_stock)


def active_dealers_missing_region(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct dealers with at least one sale and no region."""
    t = _t(spark, base)
    return quality.active_dealers_missing_region(t.vehicle_sales, t.dealerships)


def zero_coordinate_dealers(spark: SparkSession, base: str) -> DataFrame:
    """Dealers placed at (0, 0); one row per dealer."""
    return quality.zero_coordinate_dealers(_t(spark, base).dealerships)


def data_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Evaluate every rule and report its violation count, or its error."""
    t = _t(spark, base)
    sources = {name: (lambda n=name: t.read(n))
               for name in ("vehicle_sales", "service_orders", "dealerships", "parts_stock")}
    sinks.state_root(spark)
    # The scorecard is computed once into the checkpoint folder; the summary reads that copy.
    card = quality.data_quality_scorecard(spark, sources).checkpoint(eager=True)
    log.info("scorecard summary: %s", quality.scorecard_summary(card).first())
    return card


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per column: type, row count, nulls, exact distinct count, minimum and maximum."""
    return quality.table_profile(_t(spark, base).vehicle_sales)


# Row-count bounds per table for the presence check: at least one row, and no upper limit.
ROW_COUNT_BOUNDS = tuple((name, 1, None) for name in ALL_TABLES)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Presence check: each listed table can be read and its size lies within bounds."""
    t = _t(spark, base)
    readers = {name: (lambda n=name: t.read(n)) for name, _, _ in ROW_COUNT_BOUNDS}
    return quality.table_row_counts(spark, readers, ROW_COUNT_BOUNDS)


def alert_board(spark: SparkSession, base: str) -> DataFrame:
    """All alerts in one table: alert, entity, value and threshold."""
    t = _t(spark, base)
    return quality.alert_board(t.vehicle_sales, t.service_orders, t.dealerships, t.parts_stock)


# --------------------------------------------------------------------------- curation

def daily_kpi_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily KPIs per date, country and region, published as the gold table daily_kpis and read back."""
    t = _t(spark, base)
    kpis = curate.daily_kpis(t.vehicle_sales, t.service_orders, t.dealerships, null_safe=False)
    table = sinks.publish_table(kpis, "gold", "daily_kpis",
                                "Daily vehicle and service KPIs per date, country and region",
                                source=_folder(base))
    log.info("daily_kpis rows written: %d", table.count())
    return table


def daily_kpis_null_safe(spark: SparkSession, base: str) -> DataFrame:
    """Daily KPIs with NULL regions matched as equal: one row per date, country and region."""
    t = _t(spark, base)
    return curate.daily_kpis(t.vehicle_sales, t.service_orders, t.dealerships, null_safe=True)


def dealer_monthly_data_product(spark: SparkSession, base: str) -> DataFrame:
    """Valid sales per dealer and month with the dealer's location and brand."""
    t = _t(spark, base)
    product = curate.dealer_monthly_sales(t.vehicle_sales, t.dealerships)
    return sinks.publish_table(product, "gold", "dealer_monthly_sales",
                               "Valid vehicle sales per dealer and month with dealer location and brand")


def service_summary_by_dealer(spark: SparkSession, base: str) -> DataFrame:
    """Per dealer: order rows and sums of parts, labor and total, with no cleaning."""
    summary = curate.service_summary(_t(spark, base).service_orders)
    return sinks.publish_table(summary, "bronze", "service_summary",
                               "Service order count and parts, labor and total sums per dealer")


def recent_sales_projection(spark: SparkSession, base: str) -> DataFrame:
    """The four sales columns read downstream, for sales in the 3,650 days before the run date."""
    return curate.recent_sales(_t(spark, base).vehicle_sales)


def clustered_sales_copy(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle sales published as a copy range-partitioned and sorted by dealer and sale date."""
    return sinks.write_clustered(
        _t(spark, base).vehicle_sales, "gold", "vehicle_sales_clustered", ["dealer_id", "sale_date"],
        "Vehicle sales laid out by dealer and sale date for data skipping",
    )


def sales_document_flattening(spark: SparkSession, base: str) -> DataFrame:
    """Flat ERP sales documents with technical columns, published to the silver layer and read back."""
    t = _t(spark, base)
    flat = curate.flatten_sales_documents(t.erp_doc_items, t.erp_doc_headers, t.erp_customers, t.erp_materials)
    table = sinks.publish_table(curate.add_technical_columns(flat), "silver", "sales_documents",
                                "ERP sales-document items with header, customer and material attributes")
    missing = curate.missing_technical_columns(table)
    if missing:
        raise RuntimeError(f"technical columns missing from the written table: {missing}")
    log.info("sales_documents rows written: %d", table.count())
    return table


# --------------------------------------------------------------------------- ERP

def customer_revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Item value per customer country and month from the latest extracted documents."""
    t = _t(spark, base)
    return erp.customer_revenue_by_country(t.erp_doc_items, t.erp_doc_headers, t.erp_customers)


def material_sales_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Top ten materials by item net value in each sales organisation, with description."""
    t = _t(spark, base)
    return erp.material_sales_ranking(t.erp_doc_items, t.erp_doc_headers, t.erp_materials, k=10)


def order_to_delivery_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """Days from document creation to requested delivery per sales organisation and type."""
    return erp.order_to_delivery_lead_time(_t(spark, base).erp_doc_headers, late_after_days=30)


def customer_name_standardization(spark: SparkSession, base: str) -> DataFrame:
    """Normalized names of the latest customer rows, with the count of customers sharing one."""
    return erp.customer_name_standardization(_t(spark, base).erp_customers)


def header_item_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Header net value against the sum of its items, per document found on either side."""
    t = _t(spark, base)
    return erp.header_item_reconciliation(t.erp_doc_headers, t.erp_doc_items)


def _folder(base: str) -> str:
    """A source folder as published tables record it."""
    return base.rstrip("/")


def _source_key(base: str) -> str:
    """A short name for a source folder, the same in every run."""
    return hashlib.sha256(_folder(base).encode()).hexdigest()[:16]


def _versions(spark: SparkSession, layer: str, name: str, base: str) -> TableVersions:
    """The merged tables of one source folder; each run goes on from the last commit."""
    return TableVersions(spark, f"{sinks.storage_root(spark)}/{sinks.layer_db(layer)}.db/{name}/source-{_source_key(base)}")


def customer_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Customer master history as validity intervals with a current flag, merged into a history store."""
    return erp.merge_customer_history(_versions(spark, "silver", "customer_history", base), _t(spark, base).erp_customers)


def erp_documents_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Load ERP extracts newer than the committed high-water mark into the flat silver table."""
    t = _t(spark, base)
    tables = _versions(spark, "silver", "erp_documents", base)
    return erp.incremental_document_load(tables, t.erp_doc_items, t.erp_doc_headers, t.erp_customers,
                                         t.erp_materials)


def erp_items_from_headers(spark: SparkSession, base: str) -> DataFrame:
    """Three generated items (positions 10, 20, 30) per distinct header, drawn from a seed."""
    t = _t(spark, base)
    n_materials = t.erp_materials.select("matnr").distinct().count()
    return erp.items_from_headers(t.erp_doc_headers, material_count=max(1, n_materials), seed=70)


# --------------------------------------------------------------------------- inventory

def inventory_reorder_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Parts at or below their reorder point in each dealer's latest snapshot."""
    return inventory.inventory_reorder_alerts(_t(spark, base).parts_stock)


def inventory_value_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Stock value per snapshot month and part category, with the obsolete share."""
    return inventory.inventory_value_by_category(_t(spark, base).parts_stock)


def obsolete_stock_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Obsolete stock value per dealer at its latest snapshot, and the part that moved since 2026-06-01."""
    t = _t(spark, base)
    return inventory.obsolete_stock_exposure(t.parts_stock, t.dealerships)


# --------------------------------------------------------------------------- generation and defects

def dealer_defect_injection(spark: SparkSession, base: str) -> DataFrame:
    """NULL regions, (0, 0) positions and exact copies of the first dealers."""
    return generate.inject_dealer_defects(_t(spark, base).dealerships)


def sales_defect_injection(spark: SparkSession, base: str) -> DataFrame:
    """Zeroed prices, orphan rows with an unknown dealer, and exact duplicate rows."""
    return generate.inject_sales_defects(_t(spark, base).vehicle_sales, seed=19)


def service_defect_injection(spark: SparkSession, base: str) -> DataFrame:
    """Service orders with totals scaled by 1.25 and scores set to 7 by seeded draws."""
    return generate.inject_service_defects(_t(spark, base).service_orders, seed=27)


def inventory_defect_injection(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows where a seeded 15% of obsolete rows get a movement date from 2026-06-01."""
    return generate.inject_stock_contradiction(_t(spark, base).parts_stock, seed=38)


def seeded_table_generation(spark: SparkSession, base: str) -> DataFrame:
    """Draw a network of tables from those under ``base``, seed defects, publish and describe it.

    Returns one row per generated table with its layer, name and written row count.
    """
    tables = generate.generate_network(_t(spark, base), seed=42)
    sinks.ensure_layers(spark)
    counted = []
    for name, df in tables.items():
        layer, comment = generate.GENERATED_TABLES[name]
        written = sinks.publish_table(df, layer, f"generated_{name}", comment)
        counted.append(written.agg(F.lit(layer).alias("layer"), F.lit(f"generated_{name}").alias("table_name"),
                                   F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counted)


# --------------------------------------------------------------------------- features and models

def service_demand_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily order counts per dealer with weekday, a lag and a rolling mean."""
    return ml.demand_features(_t(spark, base).service_orders, lag=7, window=7)


def one_hot_service_types(spark: SparkSession, base: str) -> DataFrame:
    """Per service row, indicators of its service type without the alphabetically first type."""
    return ml.one_hot_service_types(_t(spark, base).service_orders)


def seeded_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 assignment of every service row, independent of partitioning."""
    return ml.train_test_split(_t(spark, base).service_orders, seed=42, test_fraction=0.2)


def regression_metrics_baseline(spark: SparkSession, base: str) -> DataFrame:
    """RMSE and R2 of predicting each order's total by its service type's mean total."""
    return ml.regression_metrics_baseline(_t(spark, base).service_orders)


def service_total_regression(spark: SparkSession, base: str) -> DataFrame:
    """Train the total model on the train split and report held-out RMSE and R2."""
    return ml.service_total_regression(_t(spark, base).service_orders, trees=80, depth=10, seed=42)


def service_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Fit each forest variant on hours and parts cost over one shared split; report R2."""
    return ml.service_model_comparison(_t(spark, base).service_orders)


def batch_scoring_publication(spark: SparkSession, base: str) -> DataFrame:
    """Clean service orders scored by the total model, published as the gold predictions table."""
    batch = ml.batch_score(_t(spark, base).service_orders, model_version="service-total-rf-v1")
    log.info("held-out r2 of the published model: %s", batch.r2)
    table = sinks.publish_table(batch.predictions, "gold", "service_total_predictions",
                                "Predicted service order totals with model version and scoring time")
    batch.release()
    return table


def feature_drift_psi(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index per feature between a baseline and a current period."""
    return ml.feature_drift_psi(_t(spark, base).service_orders)


def service_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast each dealer's daily orders from lagged and rolling demand features."""
    return ml.service_demand_forecast(_t(spark, base).service_orders)


def dealer_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Group dealers into ``k`` segments with k-means on standardized dealer features."""
    t = _t(spark, base)
    return ml.dealer_segmentation(t.vehicle_sales, t.service_orders, t.dealerships, k=4, seed=42)


# --------------------------------------------------------------------------- upserts and current state

def _current_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Bring the current table of a source up to date; readers find it as ``current_<source>`` in the silver layer."""
    source = merge.CURRENT_TABLES[name]
    versions = _versions(spark, "silver", f"current_{name}", base)
    table = merge.upsert_latest(versions, name, _t(spark, base).read(name), source.key, source.version)
    db = sinks.ensure_layers(spark, layers=["silver"])[0]
    path = versions.current()["tables"][name]
    return sinks.register_table(spark, f"{db}.current_{name}", path, comment=f"Latest version of each row of {name}").select(*table.columns)


def sales_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of each sale id, upserted into a current-sales table."""
    return _current_table(spark, base, "vehicle_sales")


def service_order_current_state(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of each service order, merged into a current-state table."""
    return _current_table(spark, base, "service_orders")


def current_tables_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring all current tables up to date, and list their rows, amounts and newest versions."""
    return merge.refresh_all(spark, lambda name: _current_table(spark, base, name))


def sales_dedup_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One row per sale id, the first capture (earliest recorded_at) winning."""
    return relational.earliest_by(_t(spark, base).vehicle_sales, "sale_id", "recorded_at")


# --------------------------------------------------------------------------- catalog and export

def report_export(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by country exported as CSV to the warehouse's exports folder and read back."""
    t = _t(spark, base)
    report = reports.revenue_by_country(t.vehicle_sales, t.dealerships)
    target = f"{sinks.storage_root(spark)}/exports/revenue_by_country"
    return sinks.export_report(report, target, fmt="csv")


def layer_catalog_listing(spark: SparkSession, base: str) -> DataFrame:
    """Create the layers, register the source tables in the raw layer with descriptions, list them."""
    t = _t(spark, base)
    sinks.ensure_layers(spark)
    raw = sinks.layer_db("raw")
    counts = []
    for name in TABLE_DESCRIPTIONS:
        table = sinks.register_table(spark, f"{raw}.{name}", table_path(base, name), "parquet",
                                     TABLE_DESCRIPTIONS[name])
        counts.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    sized = counts[0]
    for c in counts[1:]:
        sized = sized.unionByName(c)
    listing = sinks.list_layer_tables(spark)
    return listing.join(sized, "table_name", "left").select(
        "layer", "database", "table_name", "table_type", "description", "row_count").orderBy("layer", "table_name")


# Descriptions attached to the source tables when they are registered in the raw layer.
TABLE_DESCRIPTIONS = {
    "dealerships": "Dealer dimension: one row per dealer with location, type and brand",
    "vehicle_sales": "Vehicle sales as captured, with corrections and re-sent rows",
    "service_orders": "Aftersales service orders, one row per order version",
    "parts_stock": "Parts stock snapshots per dealer and part",
    "erp_customers": "ERP customer master extracts",
    "erp_materials": "ERP material master",
    "erp_doc_headers": "ERP sales-document header extracts",
    "erp_doc_items": "ERP sales-document item extracts",
}


# --------------------------------------------------------------------------- streaming

def _stream_folders(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    """Folders for the changes and the checkpoints of one source's stream; a restart goes on from them."""
    root = f"{sinks.storage_root(spark)}/_streams/{name}/source-{_source_key(base)}"
    return f"{root}/changes", f"{root}/checkpoint"


def streaming_dealer_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Valid on-time revenue per dealer and sale day maintained from the sales capture stream."""
    folder, checkpoint = _stream_folders(spark, "dealer_daily_revenue", base)
    stream = streams.stream_table(spark, base, "vehicle_sales")
    totals = streaming.run_dealer_daily_revenue(stream, folder, checkpoint, f"{folder}-finalized")
    log.info("rows captured too late: %s", streaming.late_rows_per_day(spark, folder).agg(F.sum("late_rows")).first()[0])
    return totals


def streaming_sales_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of each sale from the capture stream, without re-sent rows."""
    return streaming.run_sales_dedup(streams.stream_table(spark, base, "vehicle_sales"), *_stream_folders(spark, "sales_dedup", base))


def streaming_csi_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly low-satisfaction alerts per dealer maintained from the service-order update stream."""
    return streaming.run_csi_alerts(streams.stream_table(spark, base, "service_orders"), *_stream_folders(spark, "csi_alerts", base))


def streaming_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Daily country KPIs from the sales and service streams, published as the gold table country_kpis."""
    kpis = streaming.run_daily_kpis(
        streams.stream_table(spark, base, "vehicle_sales"), streams.stream_table(spark, base, "service_orders"),
        _t(spark, base).dealerships, *_stream_folders(spark, "daily_kpis", base))
    return sinks.publish_table(kpis, "gold", "country_kpis", "Daily vehicle and service KPIs per country from the streams")


# --------------------------------------------------------------------------- added checks and reports

def _published_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The gold table daily_kpis, published first if it is absent or was built from another folder."""
    kpis = sinks.published_table(spark, "gold", "daily_kpis", _folder(base))
    return daily_kpi_rollup(spark, base) if kpis is None else kpis


def kpi_layer_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """The published gold table daily_kpis reconciled with the sales it came from, per date and country.

    If the table is absent or was built from another folder, it is published first.
    """
    t = _t(spark, base)
    return quality.kpi_layer_reconciliation(_published_kpis(spark, base), t.vehicle_sales, t.dealerships)


def open_service_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Open service orders per dealer (NULL dealer its own row) by age band, in their latest version."""
    return reports.open_service_backlog(_t(spark, base).service_orders)


def validation_suite_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Each validation check's count of findings, its expected range and whether it lies within."""
    t = _t(spark, base)
    tables = {name: (lambda n=name: t.read(n)) for name in BUSINESS_TABLES}
    verdicts = relational.computed_once(quality.validation_verdicts(spark, tables))
    log.info("validation suite: %s", quality.verdict_summary(verdicts).first())
    return verdicts


def saved_sql_reports(spark: SparkSession, base: str) -> DataFrame:
    """Run the saved SQL reports, publish each under its name, and list row counts and control totals."""
    t = _t(spark, base)
    return saved_reports.run_saved_reports(spark, {"vehicle_sales": t.vehicle_sales, "dealerships": t.dealerships})


def stock_transfer_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Parts that dealers should send to others in their country to cover stock below the reorder point."""
    t = _t(spark, base)
    return inventory.stock_transfer_proposals(t.parts_stock, t.dealerships)


def parts_stock_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Days that stock lasts per dealer and part category, from successive snapshots."""
    return inventory.parts_stock_turnover(_t(spark, base).parts_stock)


def monthly_revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per country and month as known at month close against today's figure."""
    t = _t(spark, base)
    return over_time.monthly_revenue_restatement(t.vehicle_sales, t.dealerships)


def service_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of sold vehicles that come back for service in each quarter since the sale."""
    t = _t(spark, base)
    return over_time.service_retention_cohorts(t.vehicle_sales, t.service_orders)


def dealer_sales_funnel_by_salesperson(spark: SparkSession, base: str) -> DataFrame:
    """Sales, units, revenue, finance share and delivery time per salesperson and month."""
    return over_time.salesperson_funnel(_t(spark, base).vehicle_sales)


def erp_customer_credit_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Open document value per customer in the currency of its credit limit, against that limit."""
    t = _t(spark, base)
    return credit.customer_credit_exposure(t.erp_doc_headers, t.erp_credit_limits, t.erp_exchange_rates)


def sales_publication_with_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Publish clean sales as the gold table published_sales; faulty ones wait in silver as quarantined_sales."""
    t = _t(spark, base)
    versions = _versions(spark, "gold", "published_sales", base)
    listing = quarantine.publish_with_quarantine(versions, t.vehicle_sales, t.dealerships)
    gold, silver = sinks.ensure_layers(spark, layers=["gold", "silver"])
    paths = versions.current()["tables"]
    sinks.register_table(spark, f"{gold}.published_sales", paths["published"], comment="Vehicle sales without faults, latest versions")
    sinks.register_table(spark, f"{silver}.quarantined_sales", paths["quarantined"], comment="Faulty vehicle sales and their reasons")
    return listing


def daily_kpi_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Days and countries missing from the published gold table daily_kpis, with the folder it was built from.

    If the table is absent or was built from another folder, it is published first.
    """
    t = _t(spark, base)
    kpis = _published_kpis(spark, base)
    return curate.kpi_gaps(kpis, sinks.table_source(spark, "gold", "daily_kpis"), t.vehicle_sales, t.service_orders, t.dealerships)


def gold_layer_release(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the six gold tables from current rows, release them in one step and list their figures."""
    t = _t(spark, base)
    return release.release_gold_layer(_versions(spark, "gold", "release", base), t.dealerships, t.vehicle_sales, t.service_orders, t.parts_stock)


def change_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Every value that changed between versions of sales, service orders and ERP records."""
    t = _t(spark, base)
    return audit.change_audit_trail({name: t.read(name) for name in audit.AUDITED_TABLES})


def material_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Materials that are ordered together, with confidence and lift."""
    t = _t(spark, base)
    return affinity.material_affinity(t.erp_doc_items, t.erp_materials)


def brand_partner_shares(spark: SparkSession, base: str, key: bytes | None = None) -> DataFrame:
    """Each brand's own vehicles' sales and services, written to a folder per brand under pseudonyms.

    ``key`` is secret and keeps pseudonyms the same from run to run; without one, each run draws its own.
    """
    t = _t(spark, base)
    path = f"{sinks.storage_root(spark)}/{sinks.layer_db('gold')}.db/brand_partner_shares/run-{sinks.run_id()}"
    return partners.write_brand_shares(partners.shared_events(t.vehicle_sales, t.service_orders, t.dealerships), key or secrets.token_bytes(32), path)

"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import pytest
from conftest import data
from oracle import compare

from autoledger import jobs
from autoledger.plans import (
     curate, partners, release,
)
from autoledger.sources.tables import Tables


def test_flattening_matches_reference_sql(spark):
    base = data("sf0.01")
    cols = ["document_id", "position", "created_date", "document_type", "item_net_usd", "customer_id",
            "customer_name", "customer_country", "material_id", "material_description", "sales_org", "plant",
            "surrogate_key"]
    compare(jobs.sales_document_flattening(spark, base), curate.SALES_DOCUMENT_FLATTENING_SQL, base, cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kpi_gaps_and_brand_shares_match_reference_sql(spark, scale):
    base = data(scale)
    compare(jobs.daily_kpi_gap_report(spark, base), curate.DAILY_KPI_GAP_REPORT_SQL.format(folder=base), base)
    t = Tables(spark, base)
    compare(partners.shared_events(t.vehicle_sales, t.service_orders, t.dealerships), partners.BRAND_PARTNER_SHARES_SQL, base)

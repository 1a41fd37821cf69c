"""ERP sales-document jobs: latest versions, reports, reconciliation, history and loads.

ERP extracts arrive repeatedly; a document, item or customer can appear again in a later
extract with changed values. Unless stated otherwise the jobs use the latest extracted
version of each key (``latest_by`` on ``extracted_at``), reduced with a grouped
``max_by`` so hot keys are combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from autoledger.functions.exprs import hash_key, int_between, month_start, pick, round_half_up, uniform
from autoledger.operators.merge import TableVersions, not_merged
from autoledger.operators.relational import latest_by, lookup_join

ITEM_KEY = ("mandt", "vbeln", "posnr")
HEADER_KEY = ("mandt", "vbeln")
CUSTOMER_KEY = ("mandt", "kunnr")
MATERIAL_KEY = ("mandt", "matnr")


def latest_items(items: DataFrame) -> DataFrame:
    return latest_by(items, list(ITEM_KEY), "extracted_at")


def latest_headers(headers: DataFrame) -> DataFrame:
    return latest_by(headers, list(HEADER_KEY), "extracted_at")


def latest_customers(customers: DataFrame) -> DataFrame:
    return latest_by(customers, list(CUSTOMER_KEY), "extracted_at")


# --------------------------------------------------------------------------- revenue by country

CUSTOMER_REVENUE_BY_COUNTRY_SQL = """
WITH i AS (SELECT * FROM erp_doc_items
           QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln, posnr ORDER BY extracted_at DESC) = 1),
h AS (SELECT * FROM erp_doc_headers
      QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln ORDER BY extracted_at DESC) = 1),
c AS (SELECT * FROM erp_customers
      QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, kunnr ORDER BY extracted_at DESC) = 1)
SELECT c.land1 AS customer_country, CAST(date_trunc('month', h.erdat) AS DATE) AS month,
       COUNT(DISTINCT (h.mandt, h.vbeln)) AS n_documents, COUNT(*) AS n_items,
       SUM(i.netwr) AS net_value, CAST(SUM(i.kwmeng) AS BIGINT) AS quantity
FROM i JOIN h ON i.mandt = h.mandt AND i.vbeln = h.vbeln
LEFT JOIN c ON c.mandt = h.mandt AND c.kunnr = h.kunnr
GROUP BY 1, 2
"""


def customer_revenue_by_country(items: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Item value per customer country and month from the latest extracted documents.

    Items are reduced per document before they meet the headers, so each join sees one
    row per document; documents map to exactly one (country, month), which makes the
    document count a plain count.
    """
    per_doc = (
        latest_items(items.select(*ITEM_KEY, "netwr", "kwmeng", "extracted_at"))
        .groupBy(*HEADER_KEY)
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("netwr").alias("net_value"),
             F.sum("kwmeng").alias("quantity"))
    )
    h = latest_headers(headers.select(*HEADER_KEY, "erdat", "kunnr", "extracted_at"))
    c = latest_customers(customers.select(*CUSTOMER_KEY, "land1", "extracted_at")).select(*CUSTOMER_KEY, "land1")
    docs = lookup_join(per_doc.join(h, list(HEADER_KEY)), c, list(CUSTOMER_KEY), "left")
    return docs.groupBy(F.col("land1").alias("customer_country"), month_start("erdat").alias("month")).agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("net_value").alias("net_value"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


# --------------------------------------------------------------------------- material ranking

MATERIAL_SALES_RANKING_SQL = """
WITH i AS (SELECT * FROM erp_doc_items
           QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln, posnr ORDER BY extracted_at DESC) = 1),
h AS (SELECT * FROM erp_doc_headers
      QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln ORDER BY extracted_at DESC) = 1),
g AS (SELECT h.vkorg, i.matnr, SUM(i.netwr) AS net_value, CAST(SUM(i.kwmeng) AS BIGINT) AS quantity
      FROM i JOIN h ON i.mandt = h.mandt AND i.vbeln = h.vbeln GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY vkorg ORDER BY net_value DESC, matnr ASC) AS INTEGER)
                AS rank_in_org FROM g)
SELECT r.vkorg, r.rank_in_org, r.matnr, m.maktx AS material_description, r.net_value, r.quantity
FROM r LEFT JOIN (SELECT matnr, maktx FROM erp_materials WHERE mandt = '100') m ON m.matnr = r.matnr
WHERE r.rank_in_org <= 10
"""


def material_sales_ranking(items: DataFrame, headers: DataFrame, materials: DataFrame, k: int = 10,
                           description_client: str = "100") -> DataFrame:
    """Top ``k`` materials by item net value in each sales organisation, with description."""
    i = latest_items(items.select(*ITEM_KEY, "matnr", "netwr", "kwmeng", "extracted_at"))
    h = latest_headers(headers.select(*HEADER_KEY, "vkorg", "extracted_at")).select(*HEADER_KEY, "vkorg")
    g = (
        i.join(h, list(HEADER_KEY))
        .groupBy("vkorg", "matnr")
        .agg(F.sum("netwr").alias("net_value"), F.sum("kwmeng").cast("bigint").alias("quantity"))
    )
    ranked = g.withColumn(
        "rank_in_org",
        F.row_number().over(Window.partitionBy("vkorg").orderBy(F.col("net_value").desc(), F.col("matnr").asc())),
    ).where(F.col("rank_in_org") <= k)
    desc = materials.where(F.col("mandt") == description_client).select(
        "matnr", F.col("maktx").alias("material_description")).dropDuplicates(["matnr"])
    return lookup_join(ranked, desc, "matnr", "left").select(
        "vkorg", F.col("rank_in_org").cast("int"), "matnr", "material_description", "net_value", "quantity"
    )


# --------------------------------------------------------------------------- lead time

ORDER_TO_DELIVERY_LEAD_TIME_SQL = """
WITH h AS (SELECT * FROM erp_doc_headers
           QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln ORDER BY extracted_at DESC) = 1)
SELECT vkorg, auart, COUNT(*) AS n_documents, AVG(vdatu - erdat) AS mean_lead_days,
       CAST(MIN(vdatu - erdat) AS INTEGER) AS min_lead_days, CAST(MAX(vdatu - erdat) AS INTEGER) AS max_lead_days,
       COUNT(*) FILTER (WHERE vdatu - erdat > 30) AS n_late
FROM h GROUP BY vkorg, auart
"""


def order_to_delivery_lead_time(headers: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Days from document creation to requested delivery per sales organisation and type."""
    h = latest_headers(headers.select(*HEADER_KEY, "vkorg", "auart", "erdat", "vdatu", "extracted_at"))
    lead = F.datediff("vdatu", "erdat")
    return h.withColumn("_lead", lead).groupBy("vkorg", "auart").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.avg("_lead").alias("mean_lead_days"),
        F.min("_lead").cast("int").alias("min_lead_days"),
        F.max("_lead").cast("int").alias("max_lead_days"),
        F.count_if(F.col("_lead") > late_after_days).alias("n_late"),
    )


# --------------------------------------------------------------------------- names

@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition of each string (NULL stays NULL)."""
    import unicodedata

    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def jvm_nfc(c: Column) -> Column:
    """Unicode NFC composition on the JVM, with the ICU library that Spark ships for collations."""
    composed = F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c,
                               F.lit(False))
    return F.when(c.isNotNull(), composed)


def normalize_name(c: Column, python_nfc: bool = False) -> Column:
    """Trim, collapse inner white space to one space, compose to NFC and upper-case.

    Composition runs on the JVM by default; ``python_nfc`` uses the Arrow-batched Python
    function instead, for runtimes without the ICU library.
    """
    collapsed = F.trim(F.regexp_replace(c, r"[\s\p{Z}]+", " "))
    return F.upper(nfc(collapsed) if python_nfc else jvm_nfc(collapsed))


CUSTOMER_NAME_STANDARDIZATION_SQL = """
WITH c AS (SELECT * FROM erp_customers
           QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, kunnr ORDER BY extracted_at DESC) = 1),
n AS (SELECT mandt, kunnr, upper(nfc_normalize(trim(regexp_replace(name1, '\\s+', ' ', 'g')))) AS name_norm, land1
      FROM c)
SELECT mandt, kunnr, name_norm, land1,
       COUNT(*) OVER (PARTITION BY mandt, name_norm, land1) AS n_same
FROM n
"""


def customer_name_standardization(customers: DataFrame, python_nfc: bool = False) -> DataFrame:
    """Normalized names of the latest customer rows, with the count of customers sharing one.

    Customers sharing (client, normalized name, country) are counted with a grouped
    aggregate joined back null-safely, so a very common name is combined map-side rather
    than sorted whole in one window partition.
    """
    c = latest_customers(customers.select(*CUSTOMER_KEY, "name1", "land1", "extracted_at"))
    n = c.select(*CUSTOMER_KEY, normalize_name(F.col("name1"), python_nfc).alias("name_norm"), "land1")
    counts = n.groupBy("mandt", "name_norm", "land1").agg(F.count(F.lit(1)).alias("n_same")).select(
        F.col("mandt").alias("_m"), F.col("name_norm").alias("_n"), F.col("land1").alias("_l"), "n_same")
    joined = n.join(counts, (n["mandt"] == counts["_m"]) & n["name_norm"].eqNullSafe(counts["_n"])
                    & n["land1"].eqNullSafe(counts["_l"]))
    return joined.select("mandt", "kunnr", "name_norm", "land1", "n_same")


# --------------------------------------------------------------------------- reconciliation

HEADER_ITEM_RECONCILIATION_SQL = """
WITH i AS (SELECT * FROM erp_doc_items
           QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln, posnr ORDER BY extracted_at DESC) = 1),
h AS (SELECT * FROM erp_doc_headers
      QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln ORDER BY extracted_at DESC) = 1),
s AS (SELECT mandt, vbeln, SUM(netwr) AS items_netwr, COUNT(*) AS n_items FROM i GROUP BY 1, 2),
j AS (
  SELECT COALESCE(h.mandt, s.mandt) AS mandt, COALESCE(h.vbeln, s.vbeln) AS vbeln,
         h.netwr AS header_netwr, s.items_netwr, COALESCE(s.n_items, 0) AS n_items,
         ROUND(h.netwr - s.items_netwr, 2) AS difference,
         h.vbeln IS NULL AS no_header, s.vbeln IS NULL AS no_items
  FROM h FULL OUTER JOIN s ON h.mandt = s.mandt AND h.vbeln = s.vbeln)
SELECT mandt, vbeln, header_netwr, items_netwr, n_items, difference,
       CASE WHEN no_items THEN 'missing_items' WHEN no_header THEN 'missing_header'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM j
"""


def header_item_reconciliation(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Header net value against the sum of its items, per document found on either side."""
    s = (
        latest_items(items.select(*ITEM_KEY, "netwr", "extracted_at"))
        .groupBy(*HEADER_KEY)
        .agg(F.sum("netwr").alias("items_netwr"), F.count(F.lit(1)).alias("n_items"))
        .withColumn("_has_items", F.lit(True))
    )
    h = (
        latest_headers(headers.select(*HEADER_KEY, "netwr", "extracted_at"))
        .select(*HEADER_KEY, F.col("netwr").alias("header_netwr"), F.lit(True).alias("_has_header"))
    )
    j = h.join(s, list(HEADER_KEY), "full_outer")
    diff = round_half_up(F.col("header_netwr") - F.col("items_netwr"))
    status = (
        F.when(F.col("_has_items").isNull(), F.lit("missing_items"))
        .when(F.col("_has_header").isNull(), F.lit("missing_header"))
        .when(diff == 0, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "mandt", "vbeln", "header_netwr", "items_netwr",
        F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        diff.alias("difference"), status.alias("status"),
    )


# --------------------------------------------------------------------------- customer history

SCD2_ATTRIBUTES = ("name1", "land1", "ort01", "regio", "pstlz")


CUSTOMER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT mandt, kunnr, name1, land1, ort01, regio, pstlz, extracted_at FROM erp_customers),
c AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, LAG(name1) OVER w AS p1, LAG(land1) OVER w AS p2, LAG(ort01) OVER w AS p3,
         LAG(regio) OVER w AS p4, LAG(pstlz) OVER w AS p5
  FROM r WINDOW w AS (PARTITION BY mandt, kunnr ORDER BY extracted_at)),
s AS (
  SELECT * FROM c
  WHERE rn = 1 OR name1 IS DISTINCT FROM p1 OR land1 IS DISTINCT FROM p2 OR ort01 IS DISTINCT FROM p3
     OR regio IS DISTINCT FROM p4 OR pstlz IS DISTINCT FROM p5)
SELECT mandt, kunnr, name1, land1, ort01, regio, pstlz, extracted_at AS valid_from,
       LEAD(extracted_at) OVER (PARTITION BY mandt, kunnr ORDER BY extracted_at) AS valid_to,
       LEAD(extracted_at) OVER (PARTITION BY mandt, kunnr ORDER BY extracted_at) IS NULL AS is_current
FROM s
"""


def customer_history(extracts: DataFrame, attributes: Sequence[str] = SCD2_ATTRIBUTES) -> DataFrame:
    """Validity intervals of customer versions from all extract rows.

    Exact repeated rows collapse. Per customer, in extract order, a row starts a new
    version when any attribute differs (NULL equal to NULL) from the row before it.
    """
    keys = list(CUSTOMER_KEY)
    rows = extracts.select(*keys, *attributes, "extracted_at").dropDuplicates()
    # A customer's rows at one extract time are copies, so order is total within a key.
    rows = rows.dropDuplicates([*keys, "extracted_at"])
    w = Window.partitionBy(*keys).orderBy("extracted_at")
    changed = F.lit(False)
    for a in attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = rows.withColumn("_start", (F.row_number().over(w) == 1) | changed).where(F.col("_start"))
    w2 = Window.partitionBy(*keys).orderBy("extracted_at")
    return starts.select(
        *keys, *attributes,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_customer_history(tables: TableVersions, new_extracts: DataFrame) -> DataFrame:
    """Merge a batch of customer extracts into the history table.

    The extract rows are kept (table ``customer_extracts``), as a late one may split an interval. The
    customers that the batch brings new rows for are rebuilt from all their rows, in extract
    order, which also closes their current version; the others keep theirs.
    """
    keys = list(CUSTOMER_KEY)
    new = new_extracts.select(*keys, *SCD2_ATTRIBUTES, "extracted_at").dropDuplicates([*keys, "extracted_at"])
    known, history = tables.read("customer_extracts"), tables.read("customer_history")
    if known is not None:
        new = new.join(known, [*keys, "extracted_at"], "left_anti").select(*known.columns)
        if new.isEmpty():
            return history
    extracts = tables.stage("customer_extracts", new if known is None else known.unionByName(new))
    if history is None:
        history = customer_history(extracts)
    else:
        touched = new.select(*keys).distinct()
        history = history.join(touched, keys, "left_anti").unionByName(customer_history(extracts.join(touched, keys, "left_semi")))
    history = tables.stage("customer_history", history)
    tables.commit()
    return history


# --------------------------------------------------------------------------- incremental flat documents

FLAT_COLUMNS = (
    "mandt", "document_id", "position", "created_date", "document_type", "item_net_usd", "quantity",
    "customer_id", "customer_name", "customer_country", "material_id", "material_description",
    "sales_org", "plant", "surrogate_key", "extracted_at",
)


def flat_documents(items: DataFrame, headers: DataFrame, customers: DataFrame, materials: DataFrame) -> DataFrame:
    """Flat rows of latest-version items that have a header, with master data attributes."""
    i = items.select(*ITEM_KEY, "matnr", "netwr", "kwmeng", "werks", F.col("extracted_at").alias("_ie"))
    h = headers.select(*HEADER_KEY, "erdat", "auart", "kunnr", "vkorg", F.col("extracted_at").alias("_he"))
    c = customers.select(*CUSTOMER_KEY, "name1", "land1")
    m = materials.select(*MATERIAL_KEY, "maktx").dropDuplicates(list(MATERIAL_KEY))
    j = lookup_join(i.join(h, list(HEADER_KEY)), c, list(CUSTOMER_KEY), "left")
    j = lookup_join(j, m, list(MATERIAL_KEY), "left")
    return j.select(
        "mandt", F.col("vbeln").alias("document_id"), F.col("posnr").alias("position"),
        F.col("erdat").alias("created_date"), F.col("auart").alias("document_type"),
        F.col("netwr").alias("item_net_usd"), F.col("kwmeng").alias("quantity"),
        F.col("kunnr").alias("customer_id"), F.col("name1").alias("customer_name"),
        F.col("land1").alias("customer_country"), F.col("matnr").alias("material_id"),
        F.col("maktx").alias("material_description"), F.col("vkorg").alias("sales_org"),
        F.col("werks").alias("plant"), hash_key("mandt", "vbeln", "posnr").alias("surrogate_key"),
        F.greatest("_ie", "_he").alias("extracted_at"),
    )


ERP_DOCUMENTS_INCREMENTAL_MERGE_SQL = """
WITH i AS (SELECT * FROM erp_doc_items
           QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln, posnr ORDER BY extracted_at DESC) = 1),
h AS (SELECT * FROM erp_doc_headers
      QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln ORDER BY extracted_at DESC) = 1),
c AS (SELECT * FROM erp_customers
      QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, kunnr ORDER BY extracted_at DESC) = 1)
SELECT i.mandt, i.vbeln AS document_id, i.posnr AS position, h.erdat AS created_date, h.auart AS document_type,
       i.netwr AS item_net_usd, i.kwmeng AS quantity, h.kunnr AS customer_id, c.name1 AS customer_name,
       c.land1 AS customer_country, i.matnr AS material_id, m.maktx AS material_description,
       h.vkorg AS sales_org, i.werks AS plant, sha256(i.mandt || '|' || i.vbeln || '|' || i.posnr) AS surrogate_key,
       GREATEST(i.extracted_at, h.extracted_at) AS extracted_at
FROM i JOIN h ON i.mandt = h.mandt AND i.vbeln = h.vbeln
LEFT JOIN c ON c.mandt = h.mandt AND c.kunnr = h.kunnr
LEFT JOIN erp_materials m ON m.mandt = i.mandt AND m.matnr = i.matnr
"""


def incremental_document_load(tables: TableVersions, items: DataFrame, headers: DataFrame,
                              customers: DataFrame, materials: DataFrame) -> DataFrame:
    """Load ERP extract rows that are not loaded yet into the flat silver table.

    Steps of one load:

    1. take the extract rows that are new: those above their table's high-water mark, and late
       ones that are newer than the current version of their key;
    2. merge them into the current item, header and customer tables;
    3. rebuild the flat rows of the documents they touch (new items, new headers, headers of
       changed customers, items of changed materials); all other documents keep theirs;
    4. make all tables and the marks current together.

    Items whose header has not arrived stay in the current item table, listed by
    ``quarantined_items``, and enter the silver table in the load that brings their header.
    A load that stops before step 4 is simply redone by the next run.
    """
    marks = dict(tables.current()["notes"].get("high_water_marks", {}))
    extracts = {"items": (items, ITEM_KEY), "headers": (headers, HEADER_KEY), "customers": (customers, CUSTOMER_KEY)}
    before = {name: tables.read(name) for name in [*extracts, "materials", "flat_documents"]}
    new = {name: not_loaded(df, before[name], key, marks.get(name)).persist(StorageLevel.DISK_ONLY)
           for name, (df, key) in extracts.items()}
    texts = materials.select(*MATERIAL_KEY, "maktx").dropDuplicates(list(MATERIAL_KEY))
    changed = texts if before["materials"] is None else texts.join(
        before["materials"].withColumnRenamed("maktx", "_known").withColumn("_old", F.lit(True)), list(MATERIAL_KEY), "left"
    ).where(F.col("_old").isNull() | ~F.col("maktx").eqNullSafe(F.col("_known"))).select(*MATERIAL_KEY)
    for name, df in new.items():
        # Microseconds since 1970, whatever the time zone of the session or the machine.
        newest = df.agg(F.max(F.unix_micros("extracted_at"))).first()[0]
        if newest is not None:
            marks[name] = max(newest, marks.get(name, newest))
    flat = before["flat_documents"]
    if flat is not None and all(df.isEmpty() for df in [*new.values(), changed]):
        return flat

    now = {}
    for name, (_, key) in extracts.items():
        rows = new[name] if before[name] is None else before[name].unionByName(new[name])
        now[name] = tables.stage(name, latest_by(rows, list(key), "extracted_at"))
    tables.stage("materials", texts)
    if flat is None:
        flat = flat_documents(now["items"], now["headers"], now["customers"], materials)
    else:
        touched = (
            new["items"].select(*HEADER_KEY)
            .unionByName(new["headers"].select(*HEADER_KEY))
            .unionByName(now["headers"].join(new["customers"].select(*CUSTOMER_KEY).distinct(), list(CUSTOMER_KEY),
                                             "left_semi").select(*HEADER_KEY))
            .unionByName(now["items"].join(changed, list(MATERIAL_KEY), "left_semi").select(*HEADER_KEY))
            .distinct()
        )
        rebuilt = flat_documents(now["items"].join(touched, list(HEADER_KEY), "left_semi"), now["headers"], now["customers"], materials)
        kept = flat.join(touched.withColumnRenamed("vbeln", "document_id"), ["mandt", "document_id"], "left_anti")
        flat = kept.unionByName(rebuilt)
    flat = tables.stage("flat_documents", flat.select(*FLAT_COLUMNS))
    tables.commit({"high_water_marks": marks})
    for df in new.values():
        df.unpersist()
    return flat


def not_loaded(extract: DataFrame, current: DataFrame | None, key: Sequence[str], mark: int | None) -> DataFrame:
    """Rows of ``extract`` newer than the current version of their key.

    Rows above ``mark`` (microseconds since 1970) are newer than anything loaded and need no
    comparison; only those that arrived late are looked up.
    """
    if current is None or mark is None:
        return extract
    at = F.timestamp_micros(F.lit(mark))
    late = not_merged(extract.where(F.col("extracted_at") <= at), current, key, "extracted_at")
    return extract.where(F.col("extracted_at") > at).unionByName(late)


def quarantined_items(tables: TableVersions) -> DataFrame | None:
    """Current items whose document header has not arrived yet."""
    items, headers = tables.read("items"), tables.read("headers")
    if items is None:
        return None
    return items if headers is None else items.join(headers.select(*HEADER_KEY), list(HEADER_KEY), "left_anti")


# --------------------------------------------------------------------------- item generation

# Plants an item can ship from.
PLANTS = ("P100", "P200", "P300")


def items_from_headers(headers: DataFrame, material_count: int, seed: int = 70) -> DataFrame:
    """Three items (positions 10, 20, 30) per distinct header, with seeded drawn values."""
    pairs = headers.select(*HEADER_KEY).distinct()
    items = pairs.select(*HEADER_KEY, F.explode(F.array(F.lit(10), F.lit(20), F.lit(30))).alias("_p"))
    posnr = F.lpad(F.col("_p").cast("string"), 6, "0")
    key = [F.col("mandt"), F.col("vbeln"), F.col("_p")]
    return items.select(
        "mandt", "vbeln", posnr.alias("posnr"),
        F.lpad(F.floor(uniform(f"{seed}:matnr", *key) * material_count).cast("bigint").cast("string"), 18, "0")
        .alias("matnr"),
        F.concat(F.lit("Posición "), posnr).alias("arktx"),
        int_between(uniform(f"{seed}:kwmeng", *key), 1, 5).alias("kwmeng"),
        round_half_up(F.lit(3000.0) + uniform(f"{seed}:netwr", *key) * 25000.0).alias("netwr"),
        pick(PLANTS, uniform(f"{seed}:werks", *key)).alias("werks"),
        F.lit("EA").alias("meins"),
    )

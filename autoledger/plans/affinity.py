"""Materials that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.operators.relational import computed_once, latest_by, lookup_join, one_per_key

MATERIAL_AFFINITY_SQL = """
WITH i AS (SELECT * FROM erp_doc_items QUALIFY ROW_NUMBER() OVER (PARTITION BY mandt, vbeln, posnr ORDER BY extracted_at DESC) = 1),
h AS (SELECT DISTINCT mandt, vbeln, matnr FROM i),
n AS (SELECT h.mandt, h.matnr, COUNT(*) AS n, ANY_VALUE(m.maktx) AS maktx
      FROM h LEFT JOIN (SELECT DISTINCT mandt, matnr, maktx FROM erp_materials) m ON m.mandt = h.mandt AND m.matnr = h.matnr GROUP BY ALL),
d AS (SELECT mandt, COUNT(DISTINCT vbeln) AS n_docs FROM h GROUP BY mandt),
p AS (SELECT a.mandt, a.matnr AS material_a, b.matnr AS material_b, COUNT(*) AS n_together
      FROM h a JOIN h b ON a.mandt = b.mandt AND a.vbeln = b.vbeln AND a.matnr < b.matnr GROUP BY ALL)
SELECT p.mandt, material_a, material_b, a.maktx AS description_a, b.maktx AS description_b, n_together, a.n AS n_a, b.n AS n_b,
       n_together / a.n AS confidence_ab, n_together / b.n AS confidence_ba, n_together * n_docs / (a.n * b.n) AS lift
FROM p JOIN n a ON a.mandt = p.mandt AND a.matnr = material_a JOIN n b ON b.mandt = p.mandt AND b.matnr = material_b JOIN d ON d.mandt = p.mandt
"""


def material_affinity(items: DataFrame, materials: DataFrame) -> DataFrame:
    """Each pair of materials that a sales document holds together, with confidence and lift.

    Confidence is the share of one material's documents that also hold the other. Lift above 1
    means that the two meet more often than if they were ordered independently. A document
    counts once for a material, in the latest version of its items. Pairs are counted where they
    are formed, so that a material in many documents adds no more to the shuffle than a rare one.
    """
    current = latest_by(items.select("mandt", "vbeln", "posnr", "matnr", "extracted_at"), ["mandt", "vbeln", "posnr"], "extracted_at")
    held = computed_once(current.select("mandt", "vbeln", "matnr").distinct())

    document = ["mandt", "vbeln"]
    together = held.withColumnRenamed("matnr", "material_a").join(held.withColumnRenamed("matnr", "material_b"), document)
    pairs = together.where("material_a < material_b").groupBy("mandt", "material_a", "material_b").agg(F.count(F.lit(1)).alias("n_together"))

    counts = held.groupBy("mandt", "matnr").agg(F.count(F.lit(1)).alias("n"))
    known = computed_once(lookup_join(counts, one_per_key(materials.select("mandt", "matnr", "maktx"), ["mandt", "matnr"]), ["mandt", "matnr"], "left"))
    for side in ("a", "b"):
        named = known.select("mandt", F.col("matnr").alias(f"material_{side}"), F.col("n").alias(f"n_{side}"), F.col("maktx").alias(f"description_{side}"))
        pairs = lookup_join(pairs, named, ["mandt", f"material_{side}"])
    n_docs = held.select(*document).distinct().groupBy("mandt").agg(F.count(F.lit(1)).alias("n_docs"))
    n_together = F.col("n_together").cast("double")
    return lookup_join(pairs, n_docs, "mandt").select(
        "mandt", "material_a", "material_b", "description_a", "description_b", "n_together", "n_a", "n_b",
        (n_together / F.col("n_a")).alias("confidence_ab"), (n_together / F.col("n_b")).alias("confidence_ba"),
        (n_together * F.col("n_docs") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))

"""Materials that share sales documents, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_together(clean_lines: DataFrame, min_documents: int = 2, block: int = 64) -> DataFrame:
    """Pairs of materials with at least ``min_documents`` sales documents in common, and their lift.

    A lift of 1 is what chance would give.  A document's materials are cut into
    blocks, and each pair of blocks is a row of its own that is dealt anew, so
    that the pairs of a very large document are counted by many tasks.
    """
    items = clean_lines.select("sales_document", "material_id").where("material_id is not null").distinct()
    sold = items.groupBy("material_id").agg(F.count("*").alias("documents"))
    everything = clean_lines.agg(F.count_distinct("sales_document").alias("everything"))

    in_order = Window.partitionBy("sales_document").orderBy("material_id")
    numbered = items.withColumn("block", F.floor((F.row_number().over(in_order) - 1) / block))
    blocks = numbered.groupBy("sales_document", "block").agg(F.array_sort(F.collect_list("material_id")).alias("materials"))
    others = blocks.select("sales_document", F.col("block").alias("other_block"), F.col("materials").alias("others"))
    met = blocks.join(others, "sales_document").where("block <= other_block and (block < other_block or size(materials) > 1)")
    dealt = met.repartition("sales_document", "block", "other_block")
    pairs = dealt.select("others", F.explode("materials").alias("material_a")).select("material_a", F.explode("others").alias("material_b"))
    shared = pairs.where("material_a < material_b").groupBy("material_a", "material_b").agg(F.count("*").alias("documents"))

    a, b = (sold.select(F.col("material_id").alias(f"material_{x}"), F.col("documents").alias(f"documents_{x}")) for x in "ab")
    counted = shared.where(F.col("documents") >= min_documents).join(a, "material_a").join(b, "material_b").join(F.broadcast(everything))
    chance = F.col("documents_a").cast("double") * F.col("documents_b")
    lift = F.col("documents").cast("double") * F.col("everything") / chance
    return counted.select("material_a", "material_b", "documents", "documents_a", "documents_b", lift.alias("lift"))

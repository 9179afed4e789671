"""Duplicate ids, key collisions and entity resolution. All functions expect accepted records with raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from tillhouse.functions import keys
from tillhouse.functions.values import zero_if_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import ARRIVAL_ORDER
from tillhouse.quality.values import select_distinct_records, count_spelling_variants
from tillhouse.sources.tables import ID_COLUMNS
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.cleaning import PRODUCT_COLUMNS, clean_product


def _last_arrival() -> Column:
    return F.max(struct(*ARRIVAL_ORDER))


def find_duplicate_ids(records: DataFrame, source: str) -> DataFrame:
    """Find ids that appear in more than one record, along with the record that deduplication keeps."""
    return (
        select_distinct_records(records, ID_COLUMNS[source], "landed_at")
        .groupBy(col(ID_COLUMNS[source]).alias("record_id"))
        .agg(
            count("*").alias("records"),
            count_distinct("export_id").alias("exports"),
            _last_arrival().alias("kept"),
        )
        .filter(col("records") > 1)
        .select(
            lit(source).alias("source"),
            "record_id",
            "records",
            "exports",
            (col("records") > col("exports")).alias("repeated_in_export"),
            col("kept.export_id").alias("kept_export_id"),
            col("kept.row_no").alias("kept_row_no"),
        )
    )


def find_key_collisions(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Find stores, cashiers and products whose truncated hash keys collide within their dimension."""
    dimension = col("dimension")
    natural_id = col("natural_id")
    location_and_staff_ids = count_spelling_variants(
        sales, "location_name", "staff_id"
    ).select(
        when(col("field") == "staff_id", "staff")
        .otherwise("location")
        .alias("dimension"),
        col("clean_value").alias("natural_id"),
        "records",
    )
    raw_variants = (
        select_distinct_records(lines, *PRODUCT_COLUMNS)
        .groupBy(*PRODUCT_COLUMNS)
        .count()
    )
    product_ids = clean_product(raw_variants).select(
        lit("product"), "product_id", "count"
    )
    hash_key = (
        when(dimension == "location", keys.location_id(natural_id).cast("string"))
        .when(dimension == "staff", keys.staff_key(natural_id))
        .otherwise(keys.product_key(natural_id))
    )
    ids_per_key = count("*").over(Window.partitionBy("dimension", "hash_key"))
    return (
        location_and_staff_ids.filter(natural_id.isNotNull())
        .union(product_ids)
        .groupBy("dimension", "natural_id", hash_key.alias("hash_key"))
        .agg(F.sum("records").alias("records"))
        .select(
            "dimension",
            "natural_id",
            "hash_key",
            ids_per_key.alias("ids_sharing"),
            "records",
        )
        .filter(col("ids_sharing") > 1)
    )


def find_label_conflicts(lines: DataFrame) -> DataFrame:
    """List every name and category combination for products exported with more than one."""
    raw_variants = (
        select_distinct_records(lines, "landed_at", *PRODUCT_COLUMNS)
        .groupBy("product_name", "product_id", "category")
        .agg(
            count("*").alias("records"),
            F.min("landed_at").alias("first"),
            _last_arrival().alias("last"),
        )
    )
    labels = materialize(
        clean_product(raw_variants)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last"),
        )
    )
    products = labels.groupBy("product_id").agg(
        count("*").alias("labels"), F.max("last").alias("current")
    )
    return lookup(labels, products.filter(col("labels") > 1), "product_id").select(
        *PRODUCT_COLUMNS,
        "records",
        "first_landed",
        col("last.landed_at").alias("last_landed"),
        (col("last") == col("current")).alias("is_current"),
    )


def group_linked_products(lines: DataFrame) -> DataFrame:
    """Label each product with the minimum id and size of its connected component, where shared names form the edges.

    Each product links only to the minimum product id for a name, so a common name adds just one edge per product.
    """
    names = materialize(
        clean_product(lines.select(*PRODUCT_COLUMNS).distinct())
        .drop("category")
        .distinct()
    )
    min_ids = (
        names.dropna(subset="product_name")
        .groupBy("product_name")
        .agg(F.min("product_id").alias("first"))
    )
    roots = connected_components(
        lookup(names, min_ids, "product_name"), "product_id", "first"
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).count()
    with_roots = lookup(
        names.select("product_id").distinct(),
        roots.toDF("product_id", "root"),
        "product_id",
        how="left",
    )
    with_counts = lookup(
        with_roots.withColumn("group_id", coalesce("root", "product_id")),
        non_root_counts,
        "group_id",
        how="left",
    )
    return with_counts.select(
        "product_id", "group_id", (zero_if_null("count") + 1).alias("group_size")
    )

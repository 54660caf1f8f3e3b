"""Reports on lakehouse metadata: the schema registry, the column catalog and the view scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, count_distinct

from moraine.functions.shapes import join_sorted_names
from moraine.operators.catalog import (
    layer_columns,
    layer_tables,
    find_schema_mismatches,
)
from moraine.operators.joins import lookup_join
from moraine.operators.lineage import (
    drifted,
    last_change,
    view_edges,
    extract_view_dependencies,
)
from moraine.sources.folders import stage
from moraine.sources.lakehouse import Lakehouse


def drifted_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the Bronze tables whose schema has ever changed, with the time of the registry's last change."""
    registry = Lakehouse(spark, data_dir, output_dir).read("schema_registry")
    tables = drifted(registry).selectExpr(
        "node AS table_name",
        "version_no",
        "size(field_names) AS field_count",
        "saved_at",
    )
    return tables.withColumn("last_change", last_change(registry))


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table in the three layers with its ordered columns and the overall table and column counts."""
    catalog = Lakehouse(spark, data_dir).read("catalog_columns")
    totals = layer_columns(catalog).selectExpr(
        "struct(count(DISTINCT table_schema, table_name) AS total_tables, count(*) AS total_columns)"
    )
    return (
        layer_tables(catalog)
        .withColumn("totals", totals.scalar())
        .selectExpr(
            "table_schema",
            "table_name",
            "column_count",
            "array_join(transform(columns, listed -> listed.name || ' ' || listed.type), ', ') AS column_list",
            "totals.*",
        )
    )


def registry_catalog_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each entity's latest schema with its Bronze table: fields with no column, and columns no longer sent."""
    lake = Lakehouse(spark, data_dir, output_dir)
    return find_schema_mismatches(
        lake.read("schema_registry"), lake.read("catalog_columns")
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables referenced by views but missing from the catalog, with the views that read them directly."""
    lake = Lakehouse(spark, data_dir)
    edges = stage(view_edges(lake.read("view_scripts")))
    catalog_tables = (
        lake.read("catalog_columns")
        .selectExpr("table_schema || '.' || table_name AS source")
        .distinct()
    )
    dangling_edges = lookup_join(
        edges, catalog_tables, ["source"], "left_anti", salt_by="target"
    )
    catalog_targets = catalog_tables.selectExpr(
        "source AS target", "true AS is_catalogued"
    )
    missing_tables = (
        lookup_join(
            dangling_edges,
            catalog_targets,
            ["target"],
            "left",
            salt_by="source",
            keyed_like=edges,
        )
        .groupBy(col("source").alias("table_name"))
        .agg(
            count("*").alias("reader_count"),
            join_sorted_names(collect_list("target")).alias("readers"),
            count("is_catalogued").alias("catalogued_readers"),
        )
    )
    derived_tables = edges.selectExpr(
        "target AS table_name", "true AS is_derived"
    ).distinct()
    return missing_tables.join(derived_tables, "table_name", "left").fillna(
        {"is_derived": False}
    )


def missing_field_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the views that read a Bronze table and reference a field it no longer receives (whole-word match)."""
    lake = Lakehouse(spark, data_dir, output_dir)
    mismatches = find_schema_mismatches(
        lake.read("schema_registry"), lake.read("catalog_columns")
    )
    missing_fields = mismatches.filter("gap = 'missing'").selectExpr(
        "'bronze.' || entity AS source",
        "field",
        r"concat(r'(?<!\w)\Q', replace(field, r'\E', r'\E\\E\Q'), r'\E(?!\w)') AS as_word",
    )
    return (
        lookup_join(
            extract_view_dependencies(lake.read("view_scripts")),
            missing_fields,
            ["source"],
            "inner",
            salt_by="target",
        )
        .filter("contains(definition, field) AND definition RLIKE as_word")
        .groupBy(
            col("source").alias("table_name"), "field", col("target").alias("view_name")
        )
        .agg(count_distinct("script_path").alias("script_count"))
    )

"""Schema drift impact analysis: find affected tables through view lineage and plan their rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from moraine.model import ENTITIES, LAYERS
from moraine.operators.catalog import layer_tables, find_schema_mismatches
from moraine.operators.column_lineage import find_downstream_columns
from moraine.operators.graph import (
    chain_lengths,
    shortest_distances,
    induced_subgraph,
    nearest_seeds,
)
from moraine.operators.joins import lookup_join, union_all
from moraine.operators.lineage import drifted, last_change, view_edges
from moraine.plans.loading import advance_registry
from moraine.sources.folders import checkpoint, scratch_folder, stage
from moraine.sources.lakehouse import Lakehouse


def blast_radius_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every downstream table affected by drift, with the nearest drifted table and its distance in hops."""
    lake = Lakehouse(spark, data_dir, output_dir)
    reachable = nearest_seeds(
        view_edges(lake.read("view_scripts")), drifted(lake.read("schema_registry"))
    )
    return reachable.filter("hops > 0").selectExpr(
        "node AS table_name",
        "substring_index(node, '.', 1) AS layer",
        "hops",
        "seed AS nearest_source",
    )


def drift_root_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all drifted tables upstream of each table, so that its owners know which feeds to check."""
    lake = Lakehouse(spark, data_dir, output_dir)
    seeds = drifted(lake.read("schema_registry")).selectExpr(
        "node AS origin", "node", "version_no"
    )
    causes = shortest_distances(view_edges(lake.read("view_scripts")), seeds).filter(
        "hops > 0"
    )
    return lookup_join(
        causes, causes.groupBy("node").count(), ["node"], "inner", salt_by="origin"
    ).selectExpr(
        "node AS table_name",
        "origin AS drifted_table",
        "hops",
        "version_no",
        "count AS cause_count",
    )


def column_blast_radius(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each column that a Bronze table no longer receives to every view column derived from it.

    ``likely_new_name`` is set when a table lost exactly one field and gained exactly one. ``hops`` counts the
    SELECT lists on the shortest path, and ``is_certain`` is false if a view on that path could not be resolved.
    See :mod:`moraine.operators.column_lineage` for how the views are parsed.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    return find_downstream_columns(
        lake.read("view_scripts"),
        lake.read("catalog_columns"),
        _find_missing_fields(lake),
    )


def report_blast_radius(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend :func:`column_blast_radius` to reports, listing each report column derived from a missing field.

    Only columns in ``report_columns`` are listed, which excludes those defined only by an outdated script.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    scripts = union_all(map(lake.read, ("view_scripts", "report_scripts")))
    catalog = union_all(map(lake.read, ("catalog_columns", "report_columns")))
    report_catalog = lake.read("report_columns").selectExpr(
        "lower(table_schema || '.' || table_name) view_name", "column_name"
    )
    affected = find_downstream_columns(scripts, catalog, _find_missing_fields(lake))
    return lookup_join(
        affected,
        report_catalog,
        report_catalog.columns,
        "left_semi",
        salt_by="table_name, field",
    ).select(*affected.columns)


def view_rebuild_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group affected views into rebuild waves in topological order, flagging views blocked by a dependency cycle."""
    lake = Lakehouse(spark, data_dir, output_dir)
    edges = stage(view_edges(lake.read("view_scripts")))
    seeds = drifted(lake.read("schema_registry"))
    affected = _find_reachable_nodes(edges, seeds).filter("hops > 0").select("node")
    subgraph_edges = stage(induced_subgraph(edges, affected))
    in_degrees = subgraph_edges.groupBy(col("target").alias("node")).count()
    return (
        chain_lengths(subgraph_edges, affected)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS table_name",
            "length AS wave",
            "length IS NULL AS is_blocked",
            "coalesce(count, 0) AS affected_sources",
        )
    )


def events_to_impact_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register schema versions for pending events and publish the before/after status of drifted or affected tables.

    "Before" uses the stored registry. The job may run before or after a load; no file is versioned twice.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    source_lake = Lakehouse(spark, data_dir)
    registries = {
        "before": source_lake.read("schema_registry"),
        "after": advance_registry(lake, lake.read("event_files")),
    }
    seeds = union_all(
        drifted(df).selectExpr(f"'{label}' AS origin", "node")
        for label, df in registries.items()
    )
    distances = (
        shortest_distances(view_edges(lake.read("view_scripts")), seeds)
        .groupBy("node")
        .pivot("origin", [*registries])
        .min("hops")
    )
    report = (
        distances.filter("after IS NOT NULL")
        .selectExpr(
            "node AS table_name",
            f"{_drift_status_sql('before')} AS status_before",
            f"{_drift_status_sql('after')} AS status_after",
            "after AS hops",
        )
        .selectExpr("*", "status_before != status_after AS is_changed")
    )
    return lake.publish("impact_report", report)


def impact_map_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the impact map's nodes and their columns as JSON, with totals in ``impact_map_summary``."""
    lake = Lakehouse(spark, data_dir, output_dir)
    catalog = lake.read("catalog_columns")
    registry = lake.read("schema_registry")
    nodes = build_lineage_nodes(catalog, lake.read("view_scripts"), registry)
    written = lake.replace("impact_map_nodes", nodes, file_format="json")
    lake.replace(
        "impact_map_summary", _summarize_lineage_nodes(written), file_format="json"
    )
    lake.commit()
    return written.drop("columns")


def build_lineage_nodes(
    catalog: DataFrame, scripts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build a node per history export and Bronze, Silver or Gold table, with its level, columns and drift status."""
    tables = layer_tables(catalog).selectExpr(
        "*", "table_schema || '.' || table_name AS node"
    )
    nodes = tables.join(
        _find_reachable_nodes(view_edges(scripts), drifted(registry)), "node", "left"
    ).selectExpr(
        "node",
        f"CAST(array_position(array{LAYERS}, table_schema) AS int) AS level",
        "column_count",
        f"{_drift_status_sql('hops')} AS status",
        "columns",
    )
    exports = _build_ingestion_edges(catalog.sparkSession).selectExpr(
        "source AS node", "0 AS level", "'OK' AS status"
    )
    return union_all([nodes.withColumn("last_change", last_change(registry)), exports])


def impact_map_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish Bronze ingestion and view dependency edges as JSON. ``is_hot`` marks edges that propagate drift."""
    lake = Lakehouse(spark, data_dir, output_dir)
    with scratch_folder(spark) as scratch:
        edges = stage(view_edges(lake.read("view_scripts")), scratch)
        seeds = drifted(lake.read("schema_registry"))
        affected_sources = _find_reachable_nodes(edges, seeds).selectExpr(
            "node AS source", "true AS is_hot"
        )
        dependency_edges = lookup_join(
            edges, affected_sources, ["source"], "left", salt_by="target"
        )
        load_edges = _build_ingestion_edges(spark).join(
            seeds.selectExpr("node AS target", "true AS is_hot"), "target", "left"
        )
        all_edges = union_all(
            df.selectExpr(
                "source", "target", f"'{kind}' AS kind", "is_hot IS TRUE AS is_hot"
            )
            for kind, df in (("load", load_edges), ("view", dependency_edges))
        )
        written = lake.replace("impact_map_edges", all_edges, file_format="json")
    lake.commit()
    return written


def _summarize_lineage_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("level > 0").selectExpr(
        "count(*) AS total_tables",
        "coalesce(sum(column_count), 0) AS total_columns",
        "max(last_change) AS last_change",
    )


def _find_reachable_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the seeds and every ``node`` reachable from them, with its ``hops`` from the nearest seed."""
    return shortest_distances(edges, seeds.select("node"))


def _drift_status_sql(hops_column: str) -> str:
    return f"CASE WHEN {hops_column} = 0 THEN 'DRIFT' WHEN {hops_column} > 0 THEN 'AFFECTED' ELSE 'OK' END"


def _build_ingestion_edges(spark: SparkSession) -> DataFrame:
    values_sql = ", ".join(
        f"('{entity.history_table}', 'bronze.{entity.name}')" for entity in ENTITIES
    )
    return spark.sql(f"VALUES {values_sql} AS loads(source, target)")


def _find_missing_fields(lake: Lakehouse) -> DataFrame:
    """Return the ``table_name``, ``field`` and ``likely_new_name`` of each Bronze column that is no longer sent."""
    entity_window = Window.partitionBy("entity")
    is_new = col("gap") == "undeclared"
    new_name = when(
        count("*").over(entity_window) == 2,
        F.max(when(is_new, col("field"))).over(entity_window),
    )
    return checkpoint(
        find_schema_mismatches(
            lake.read("schema_registry"), lake.read("catalog_columns")
        )
        .withColumn("likely_new_name", new_name)
        .filter("gap = 'missing'")
        .selectExpr("'bronze.' || entity AS table_name", "field", "likely_new_name")
    )

"""Jobs that analyze the view lineage graph, independent of schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, isnull, when

from moraine.functions.shapes import join_sorted_names
from moraine.operators.graph import find_cycle_edges, shortest_distances, reverse_edges
from moraine.operators.joins import lookup_join
from moraine.operators.lineage import view_edges
from moraine.sources.folders import stage
from moraine.sources.lakehouse import Lakehouse


def lineage_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish table-level lineage, with an edge to each view from every table its definition references."""
    lake = Lakehouse(spark, data_dir, output_dir)
    return lake.publish("lineage_edges", view_edges(lake.read("view_scripts")))


def gold_upstream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Gold view's upstream dependencies back to the base tables (those not defined by a view script)."""
    edges_df = stage(view_edges(Lakehouse(spark, data_dir).read("view_scripts")))
    views_df = edges_df.selectExpr("target AS node", "true AS is_view").distinct()
    gold_views_df = views_df.filter("startswith(node, 'gold.')").selectExpr(
        "node AS origin", "node"
    )
    upstream_df = shortest_distances(reverse_edges(edges_df), gold_views_df).filter(
        "hops > 0"
    )
    base_table = when(isnull("is_view"), col("node"))
    return (
        lookup_join(upstream_df, views_df, ["node"], "left", salt_by="origin")
        .groupBy(col("origin").alias("table_name"))
        .agg(
            count("*").alias("upstream_count"),
            count(base_table).alias("base_count"),
            join_sorted_names(collect_list(base_table)).alias("base_tables"),
            F.max("hops").alias("depth"),
        )
    )


def table_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tables by their number of downstream dependents, to show where schema guarantees matter most."""
    edges_df = stage(view_edges(Lakehouse(spark, data_dir).read("view_scripts")))
    impact_df = stage(
        shortest_distances(
            edges_df,
            edges_df.selectExpr("source AS origin", "source AS node").distinct(),
        )
        .filter("hops > 0")
        .groupBy(col("origin").alias("table_name"))
        .agg(
            expr("count_if(hops = 1)").alias("direct_readers"),
            count("*").alias("downstream_count"),
            expr("count_if(startswith(node, 'gold.'))").alias("gold_count"),
        )
    )
    # Rank over a histogram of the counts, so the unpartitioned window stays small even with many tables.
    running_count = F.sum("count").over(Window.orderBy(desc("downstream_count")))
    ranks_df = (
        impact_df.groupBy("downstream_count")
        .count()
        .withColumn("impact_rank", running_count - col("count") + 1)
    )
    ranked_tables_df = lookup_join(
        impact_df, ranks_df, ["downstream_count"], "inner", salt_by="table_name"
    )
    return ranked_tables_df.select(*impact_df.columns, "impact_rank")


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of views with circular dependencies, which have no valid refresh order."""
    cycle_edges_df = find_cycle_edges(
        stage(view_edges(Lakehouse(spark, data_dir).read("view_scripts")))
    )
    members_df = cycle_edges_df.groupBy(
        col("source").alias("table_name"), "group_id"
    ).count()
    groups_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("count").alias("group_edges")
    )
    return lookup_join(
        members_df, groups_df, ["group_id"], "inner", salt_by="table_name"
    ).select("table_name", "group_id", "group_size", "group_edges")

"""Column catalogue queries and schema drift detection against the schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    replace,
    sort_array,
    struct,
)

from moraine.model import LAYERS, LOAD_COLUMNS

# Maps verbose database type names to their short display names.
SHORT_TYPE_NAMES = {
    "character varying": "varchar",
    "timestamp without time zone": "timestamp",
}


def layer_columns(catalog: DataFrame) -> DataFrame:
    """Filter the catalogue to the Bronze, Silver and Gold layers."""
    return catalog.filter(col("table_schema").isin(*LAYERS))


def layer_tables(catalog: DataFrame) -> DataFrame:
    """List each Bronze, Silver and Gold table with its ``column_count`` and ordered ``columns`` (name, short type)."""
    short_type = col("data_type")
    for long_name, short_name in SHORT_TYPE_NAMES.items():
        short_type = replace(short_type, lit(long_name), lit(short_name))
    column = struct(col("column_name").alias("name"), short_type.alias("type")).alias(
        "column"
    )
    sorted_columns = sort_array(collect_list(struct("ordinal_position", column)))
    return (
        layer_columns(catalog)
        .groupBy("table_schema", "table_name")
        .agg(
            count("*").alias("column_count"), sorted_columns["column"].alias("columns")
        )
    )


def find_schema_mismatches(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the fields that differ between an entity's latest registered schema and its catalogued Bronze table.

    ``gap`` is 'undeclared' for a field with no matching column, and 'missing' for a column that is no longer sent.
    """
    bronze_columns = catalog.filter("table_schema = 'bronze'").selectExpr(
        "table_name AS entity", "column_name AS field", "data_type"
    )
    schemas = registry.filter("schema_hash IS NOT NULL").join(
        bronze_columns.select("entity").distinct(), "entity"
    )
    observed_fields = registry.selectExpr(
        "entity",
        "explode(array_distinct(array_compact(field_names))) AS field",
        "true AS is_sent",
    )
    declared_fields = bronze_columns.filter(
        ~col("field").isin([column.name for column in LOAD_COLUMNS])
    )
    return (
        declared_fields.join(observed_fields, ["entity", "field"], "full")
        .filter("is_sent IS NULL OR data_type IS NULL")
        .join(schemas, "entity")
        .selectExpr(
            "entity",
            "field",
            "IF(is_sent, 'undeclared', 'missing') AS gap",
            "data_type",
            "version_no",
        )
    )

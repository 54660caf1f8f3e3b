"""Field-level schema drift in pending events: presence, type changes and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    size,
    when,
)

from moraine.functions.json_values import json_type
from moraine.functions.shapes import (
    declared_field_names,
    is_declared,
    missing_field_names,
    undeclared_field_names,
)
from moraine.functions.times import calendar_date
from moraine.functions.values import as_number, as_text
from moraine.model import COUNT, MONEY, TIME
from moraine.operators.events import read_events
from moraine.operators.ordering import (
    arrival_block,
    with_row_number,
    find_value_changes,
)
from moraine.operators.sizing import get_shuffle_partitions
from moraine.operators.validation import parse_and_validate_files, get_declared_fields
from moraine.sources.folders import checkpoint, stage
from moraine.sources.lakehouse import Lakehouse


def field_presence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily presence and non-null counts per entity and field, including days when the field is absent."""
    events = read_events(Lakehouse(spark, data_dir).read("event_files"))
    null_names = expr(
        "sort_array(map_keys(map_filter(fields, (name, held) -> held IS NULL))) AS null_names"
    )
    schema_counts = checkpoint(
        events.groupBy(
            "entity",
            calendar_date("landed_at").alias("landing_date"),
            "field_names",
            null_names,
        ).count()
    )
    daily_totals = schema_counts.groupBy("entity", "landing_date").agg(
        F.sum("count").alias("event_count")
    )
    fields = schema_counts.select(
        "entity",
        explode(array_union("field_names", declared_field_names())).alias("field"),
    ).distinct()
    field_counts = (
        schema_counts.withColumn("field", explode("field_names"))
        .groupBy("entity", "landing_date", "field")
        .agg(
            F.sum("count").alias("present"),
            expr("sum(IF(array_contains(null_names, field), 0, count)) AS filled"),
        )
    )
    return (
        fields.withColumn("is_declared", is_declared(col("field")))
        .join(daily_totals, "entity")
        .join(field_counts, ["entity", "landing_date", "field"], "left")
        .selectExpr(
            "entity",
            "landing_date",
            "field",
            "event_count",
            "coalesce(present, 0) AS present_count",
            "coalesce(filled, 0) AS filled_count",
            "coalesce(present, 0) / event_count AS presence_rate",
            "is_declared",
        )
    )


def field_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect JSON type changes between a field's consecutive non-null values, which schema fingerprints miss."""
    files = Lakehouse(spark, data_dir).read("event_files")
    field_types = expr(
        f"transform_values(fields, (name, held) -> {json_type('held')}) AS types"
    )
    # Repartition before the explode to shuffle one row per event instead of one per field.
    events = read_events(files).select(
        "arrival_id", "entity", field_types, arrival_block(files).alias("block")
    )
    repartitioned = events.repartition(get_shuffle_partitions(spark), "entity", "block")
    exploded = repartitioned.selectExpr(
        "* EXCEPT (types)", "explode(types) AS (field, new_type)"
    )
    return find_value_changes(
        exploded.filter("new_type != 'null'"), ["entity", "field"], "new_type"
    ).selectExpr(
        "arrival_id",
        "field",
        "entity",
        "previous.new_type AS old_type",
        "new_type",
        "previous.arrival_id AS previous_arrival_id",
    )


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely renames: undeclared fields that appear in events where a declared field is missing."""
    return score_renames(read_events(Lakehouse(spark, data_dir).read("event_files")))


def score_renames(events: DataFrame) -> DataFrame:
    """Rank (missing, undeclared) field pairs by the Jaccard similarity of their event sets."""
    # Pairing a field with null gives its total event count. At most six fields can be missing, which bounds fan-out.
    pair_counts = checkpoint(
        events.groupBy("entity", "field_names")
        .count()
        .withColumn(
            "declared_field", explode(array_append(missing_field_names(), None))
        )
        .withColumn(
            "candidate_field", explode(array_append(undeclared_field_names(), None))
        )
        .groupBy("entity", "declared_field", "candidate_field")
        .agg(F.sum("count").alias("together"))
    )
    candidate_window = Window.partitionBy("entity", "candidate_field")
    field_keys = ["entity", "declared_field"]
    # Small enough to broadcast: at most one row per declared field in the model.
    missing_counts = pair_counts.filter("candidate_field IS NULL").selectExpr(
        *field_keys, "together AS missing_count"
    )
    scored = (
        pair_counts.filter("candidate_field IS NOT NULL")
        .withColumn("candidate_count", F.max("together").over(candidate_window))
        .join(broadcast(missing_counts), field_keys)
        .selectExpr(
            *pair_counts.columns,
            "missing_count",
            "candidate_count",
            "together / (missing_count + candidate_count - together) AS score",
        )
    )
    ranked = with_row_number(
        scored, field_keys, [desc("score"), "candidate_field"], "candidate_rank"
    )
    return ranked.withColumn("candidate_rank", col("candidate_rank").cast("int"))


def auto_heal_renamed_fields(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Recover missing declared fields in valid events from the top rename candidate, if it meets ``min_score``.

    Keys, timestamps and fields that are present (even if null) are never healed.
    """
    validated = parse_and_validate_files(Lakehouse(spark, data_dir).read("event_files"))
    is_healable = isnull("reason") & (size(missing_field_names()) > 0)
    drifted_events = stage(
        validated.filter(col("field_names") != declared_field_names()).select(
            "arrival_id",
            "entity",
            "field_names",
            when(is_healable, col("rescued")).alias("rescued"),
        )
    )
    top_candidates = score_renames(drifted_events).filter(
        (col("candidate_rank") == 1) & (col("score") >= min_score)
    )
    healable_fields = get_declared_fields(spark).filter(
        f"NOT is_key AND type != '{TIME}'"
    )
    # Small enough to broadcast: at most one rename per declared field.
    renames = broadcast(
        top_candidates.join(healable_fields, ["entity", "declared_field"])
    )
    candidate_values = (
        drifted_events.withColumn("declared_field", explode(missing_field_names()))
        .join(renames, ["entity", "declared_field"])
        .filter("map_contains_key(rescued, candidate_field)")
        .selectExpr("*", "rescued[candidate_field] AS value")
    )
    return _cast_to_declared_types(candidate_values).select(
        "arrival_id",
        "declared_field",
        "entity",
        "candidate_field",
        "status",
        "text_value",
        "number_value",
    )


def _cast_to_declared_types(df: DataFrame) -> DataFrame:
    """Add ``text_value``, ``number_value`` and ``status`` based on each row's declared type and maximum length."""
    text = expr(as_text("value"))
    numeric_cases = " ".join(
        f"WHEN '{dtype}' THEN CAST({as_number('value', dtype)} AS {MONEY})"
        for dtype in (MONEY, COUNT)
    )
    typed = df.withColumns(
        {
            "text_value": when(length(text) <= col("max_length"), text),
            "number_value": expr(f"CASE type {numeric_cases} END"),
        }
    )
    is_usable = isnotnull("text_value") | isnotnull("number_value")
    return typed.withColumn(
        "status",
        when(isnull("value"), "null").when(is_usable, "healed").otherwise("unusable"),
    )

"""Detect renamed fields by comparing the value profiles of undeclared and declared fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    desc,
    explode,
    expr,
    format_string,
    isnull,
    least,
    row_number,
    when,
)

from moraine.functions.json_values import plain_text
from moraine.functions.shapes import declared_field_names, undeclared_fields
from moraine.model import Entity
from moraine.operators.bronze import (
    unpivot_columns,
    rescued_values,
    union_bronze_tables,
)
from moraine.operators.events import read_events
from moraine.operators.joins import union_all
from moraine.operators.validation import get_declared_fields
from moraine.sources.folders import checkpoint
from moraine.sources.lakehouse import BronzeTables, Lakehouse

_CANDIDATE_KEYS = ["entity", "candidate_field"]
_PAIR_KEYS = [*_CANDIDATE_KEYS, "declared_field"]

# A profile consists of three fixed-size histograms: value type or character classes, magnitude or length, and hash.
# The hash histogram distinguishes low-cardinality fields from each other and is uniform for ids and amounts.
_CHARACTER_CLASSES = (r"\d", r"\p{Ll}", r"\p{Lu}", "_")
_CLASS_BITMASK_SQL = " + ".join(
    f"IF(text RLIKE r'{pattern}', {2**bit}, 0)"
    for bit, pattern in enumerate(_CHARACTER_CLASSES)
)
_PROFILE_TRAITS = {
    "kind": f"CASE WHEN number IS NOT NULL THEN -1 WHEN is_time THEN -2 ELSE {_CLASS_BITMASK_SQL} END",
    "size": "IF(is_time, 0, CAST(least(2 * log2(1 + coalesce(abs(number), length(text))), 128) AS int))",
    "identity": "pmod(IF(number IS NULL, hash(text), hash(number)), 32)",
}

_HEALING_RULE_TEMPLATE = (
    """coalesce(%s, try_variant_get(try_parse_json(_rescued_data), '$["%s"]', '%s'))"""
)


def renamed_field_matching(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Match each undeclared field to the declared field it most likely replaces, and propose a healing rule.

    ``similarity`` compares the field's value profile, built from pending events and rescued data, with that of
    the Bronze column. ``replacement_share`` is how often that column is null when the field has a value, which
    distinguishes a rename from a new field with similar values. ``score`` is their product. For scores of at
    least ``min_score``, ``healing_rule`` is a Spark SQL expression over the Bronze table.
    """
    lake = Lakehouse(spark, data_dir)
    bronze = lake.bronze()
    undeclared_df = _extract_undeclared_values(lake.read("event_files"), bronze)
    candidate_counts_df = checkpoint(
        _count_traits(undeclared_df, [*_CANDIDATE_KEYS, "unfilled"])
    )
    replacement_counts_df = (
        candidate_counts_df.withColumn("declared_field", explode("unfilled"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("replaced"))
    )
    score_window = Window.partitionBy(*_CANDIDATE_KEYS).orderBy(
        desc("score"), desc("similarity"), "declared_field"
    )
    best_matches_df = (
        _compute_similarities(candidate_counts_df, bronze)
        .join(replacement_counts_df, _PAIR_KEYS, "left")
        .selectExpr(
            "* EXCEPT (replaced)",
            "round(coalesce(replaced, 0) / value_count, 4) AS replacement_share",
        )
        .selectExpr("*", "round(similarity * replacement_share, 4) AS score")
        .withColumns(
            {
                "is_proposed": col("score") >= min_score,
                "place": row_number().over(score_window),
            }
        )
        .filter("place = 1")
        .drop("place")
    )
    typed_matches_df = best_matches_df.join(
        get_declared_fields(spark), ["entity", "declared_field"]
    )
    return typed_matches_df.select(
        *best_matches_df.columns, _build_healing_rule().alias("healing_rule")
    )


def _build_healing_rule() -> Column:
    # Field names are untrusted input. Skip names containing quotes or backslashes to prevent SQL injection.
    is_safe_name = ~col("candidate_field").rlike(r"""['"\\]""")
    rule = format_string(
        _HEALING_RULE_TEMPLATE, "declared_field", "candidate_field", "type"
    )
    return when(col("is_proposed") & is_safe_name, rule)


def _extract_undeclared_values(files_df: DataFrame, bronze: BronzeTables) -> DataFrame:
    """Return each undeclared value as ``text``, with its record's null declared fields listed in ``unfilled``."""

    def get_null_columns(entity: Entity) -> Column:
        return array_compact(
            array(*(when(isnull(name), name) for name in entity.field_names))
        )

    pending_df = read_events(files_df).select(
        "entity",
        F.filter(
            declared_field_names(), lambda name: col("fields")[name].isNull()
        ).alias("unfilled"),
        explode(undeclared_fields()).alias("field", "value"),
    )
    loaded_df = union_bronze_tables(
        {
            entity: df.withColumn("unfilled", get_null_columns(entity))
            for entity, df in bronze.items()
        }
    )
    values_df = union_all([pending_df, rescued_values(loaded_df)])
    return values_df.selectExpr(
        "entity",
        "field AS candidate_field",
        "unfilled",
        f"{plain_text('value')} AS text",
    )


def _compute_similarities(
    candidate_counts_df: DataFrame, bronze: BronzeTables
) -> DataFrame:
    """Compute each field pair's similarity as the minimum Bhattacharyya coefficient across its trait histograms."""
    bronze_values_df = unpivot_columns(bronze).selectExpr(
        "entity", "column_name AS declared_field", "value AS text"
    )
    histograms_df = _build_histograms(
        _count_traits(bronze_values_df, ["entity", "declared_field"]), "declared_field"
    )
    # Safe to broadcast: the number of declared fields and buckets is fixed.
    baseline_df = broadcast(
        histograms_df.withColumnRenamed("share", "usual").drop("value_count")
    )
    coefficients = (
        expr(f"sum(IF(trait = '{trait}', sqrt(share * usual), 0))")
        for trait in _PROFILE_TRAITS
    )
    return (
        _build_histograms(candidate_counts_df, "candidate_field")
        .join(baseline_df, ["entity", "trait", "bucket"])
        .groupBy(*_PAIR_KEYS, "value_count")
        .agg(F.round(least(*coefficients), 4).alias("similarity"))
    )


def _count_traits(values_df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the non-null values per key and combination of traits."""
    parsed_df = values_df.filter("text IS NOT NULL").selectExpr(
        "*",
        r"IF(text RLIKE r'^-?\d++(?:\.\d++)?\z', try_cast(text AS double), NULL) AS number",
        r"text RLIKE r'^\d{4}-\d\d-\d\d[T ]\d\d:\d\d' AS is_time",
    )
    return parsed_df.groupBy(
        *keys, *(expr(sql).alias(trait) for trait, sql in _PROFILE_TRAITS.items())
    ).count()


def _build_histograms(counts_df: DataFrame, field_col: str) -> DataFrame:
    """Build a histogram per field and ``trait``, with each ``bucket``'s ``share`` of the field's ``value_count``."""
    return (
        counts_df.unpivot(
            ["entity", field_col, "count"], list(_PROFILE_TRAITS), "trait", "bucket"
        )
        .groupBy("entity", field_col, "trait", "bucket")
        .agg(F.sum("count").alias("in_bucket"))
        .withColumn(
            "value_count",
            F.sum("in_bucket").over(Window.partitionBy("entity", field_col, "trait")),
        )
        .selectExpr("* EXCEPT (in_bucket)", "in_bucket / value_count AS share")
    )

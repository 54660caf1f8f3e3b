"""Table-level lineage for views, and the source tables affected by schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
)

from moraine.functions.times import timestamp_literal, utc_now
from moraine.model import LAYERS

# Patterns for the start of a view definition, the view name that follows, and a reference to a table in any layer.
_CREATE_VIEW = "(?i)CREATE (?:OR REPLACE )?VIEW "
_VIEW_NAME = r"^\p{IsWhite_Space}*+(\w++\.\w++)"
_TABLE_REFERENCE = (
    rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(LAYERS)})\.\w++(?![\p{{L}}\p{{N}}])"
)


def extract_view_dependencies(scripts: DataFrame) -> DataFrame:
    """Return ``(script_path, definition, target, source)`` for each view definition and table it references.

    Self-references are excluded. A definition extends to the start of the next one, so references in comments and
    subsequent statements also count. This errs on the side of flagging too many views.
    """
    definitions = scripts.select(
        "script_path",
        posexplode(split("sql_text", _CREATE_VIEW)).alias("place", "definition"),
    )
    table_refs = array_distinct(
        regexp_extract_all("definition", lit(_TABLE_REFERENCE), 0)
    )
    return (
        definitions.withColumn("target", regexp_extract("definition", _VIEW_NAME, 1))
        .filter("place > 0 AND target != ''")
        .select(
            "script_path", "definition", "target", explode(table_refs).alias("source")
        )
        .filter("source != target")
    )


def view_edges(scripts: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` edges across all view definitions."""
    return extract_view_dependencies(scripts).select("source", "target").distinct()


def drifted(registry: DataFrame) -> DataFrame:
    """Return the registry rows whose schema has ever changed, with their Bronze table name as ``node``."""
    return registry.filter("version_no > 1").selectExpr(
        "'bronze.' || entity AS node", "*"
    )


def last_change(registry: DataFrame) -> Column:
    """Return the time of the latest schema change across all entities, or the current time if unknown."""
    return coalesce(
        registry.agg(F.max("saved_at")).scalar(), timestamp_literal(utc_now())
    )

"""Column-level lineage for SQL views.

Select lists, aliases and CTEs are extracted from the scripts with Spark's regex functions. Identifiers are
lowercased and unquoted before comparison. Comments, string literals and columns used only in filters or join
conditions are ignored. Ambiguous references are treated as dependencies: a column without a known qualifier may
come from any table in its query, and a function applied to a whole row may use any of its columns.

This is not a full SQL parser. When the target of an affected column cannot be resolved, for example because of a
subquery, all of that view's catalog columns are reported as uncertain and traversal continues from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from moraine.model import LAYERS
from moraine.operators.graph import shortest_distances
from moraine.operators.joins import lookup_join, union_all
from moraine.operators.sizing import repartition_if_small
from moraine.sources.folders import scratch_folder, stage

_IDENTIFIER = r'(?:"[^"]*+"|[\p{L}_][\p{L}\w]*+)'
_QUALIFIED_NAME = rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})*+"
_PARENTHESIZED = r"\([^()]*+\)"

_QUOTED_OR_COMMENT = r"""("[^"]*+")|(')[^']*+'|--[^\n]*+|/\*(?s:.*?)\*/"""
_VIEW = rf"(?s)\bcreate\s++(?:or\s++replace\s++)?(?:materialized\s++)?view\s++({_QUALIFIED_NAME})\s*+((?:\(|as\b).*)"
_COLUMN_LIST = r"^\(([^()]*+)\)\s*+as\b"
_WITH_CLAUSE = (
    rf"(?:\bwith\s++(?:recursive\s++)?|,\s*+)({_IDENTIFIER})\s++as\s*+\(([^()]*+)\)"
)
_SUBQUERY = r"[({]\s*+(?:select|with|values)\b|\bdistinct\s++on\b"
_SET_OPERATOR = r"\b(?:union|intersect|except)\b"
_SELECT_LIST = rf"\bselect\s++(?:distinct\s++)?((?:(?!from\b)(?:{_IDENTIFIER}|[^()])|{_PARENTHESIZED})*+)"
_SELECT_ITEM = rf'(?=\S)(?:[^,()"]++|"[^"]*+"|{_PARENTHESIZED})++'
_CLAUSE_KEYWORDS = "on|using|where|join|left|right|full|inner|cross|natural|group|order|having|limit|window"
_TABLE_AND_ALIAS = (
    rf"(?:\b(?:from|join)\s++|,\s*+(?=(?:{'|'.join(LAYERS)})\.))({_QUALIFIED_NAME})"
    rf"(?:\s++(?:as\s++)?(?!(?:{_CLAUSE_KEYWORDS})\b)({_IDENTIFIER}))?"
)
_ITEM_ALIAS = rf"""(?:\sas\s++|(?<=[\p{{L}}\w"')])\s++|(?<=\)))(?!(?:end|null|true|false)\b)({_IDENTIFIER})\s*+\z"""
_PLAIN_ITEM = rf"^((?:{_QUALIFIED_NAME}\.)?\*|{_QUALIFIED_NAME})(?:::\w++)?\s*+\z"
_COLUMN_REFERENCE = rf'(?:{_QUALIFIED_NAME}\.)?\*(?=\s*+(?:,|from\b|\z))|(?<![\p{{L}}\w":.]){_QUALIFIED_NAME}(?!\s*+[({{])'

# Separates the view name from the CTE name in a scoped relation name.
_SCOPE_SEPARATOR = "/"

# Placeholder for a view column that could not be resolved.
_UNKNOWN = "?"


def find_downstream_columns(
    scripts: DataFrame, catalog: DataFrame, fields: DataFrame
) -> DataFrame:
    """Return every ``view_name`` and ``column_name`` derived from each ``table_name`` and ``field``.

    ``hops`` is the number of select lists on the shortest path; ``is_certain`` is true if any path is fully resolved.
    ``column_name`` is null for an unresolved view missing from the catalog. Extra columns of ``fields`` are preserved.
    """
    start_nodes = fields.withColumn(
        "node", _make_node("lower(table_name)", "lower(field)", "true")
    )
    with scratch_folder(scripts.sparkSession) as scratch_dir:
        distances = shortest_distances(
            _column_edges(
                stage(extract_column_links(scripts), scratch_dir), start_nodes
            ),
            start_nodes,
        )
    view_columns = distances.selectExpr("*", "node.*").filter(
        f"hops > 0 AND NOT contains(relation, '{_SCOPE_SEPARATOR}')"
    )
    catalog_columns = catalog.groupBy(
        expr("lower(table_schema || '.' || table_name) AS relation")
    ).agg(collect_set("column_name").alias("known"))
    catalog_match_expr = f"explode_outer(filter(known, known_name -> name IN ('{_UNKNOWN}', lower(known_name)))) AS meant"
    return (
        lookup_join(
            view_columns,
            catalog_columns,
            ["relation"],
            "left",
            salt_by="table_name, field, name",
        )
        .selectExpr("*", "relation AS view_name", catalog_match_expr)
        .groupBy(
            *fields.columns,
            "view_name",
            expr(f"coalesce(meant, nullif(name, '{_UNKNOWN}')) AS column_name"),
        )
        .agg(F.min("hops").alias("hops"), bool_or("is_certain").alias("is_certain"))
    )


def extract_column_links(scripts: DataFrame) -> DataFrame:
    """Return distinct ``(source, source_column, target, target_column)`` rows, where ``*`` means all columns."""
    name = _unqualified_name(col("mention"))
    qualifier = try_element_at(split("mention", r"\."), lit(-2))
    matching_sources = F.filter(
        "sources", lambda source: source["alias"] == coalesce(qualifier, name)
    )
    is_whole_row = col("mention") == col("source.alias")
    return (
        _extract_column_references(_extract_queries(_extract_views(scripts)))
        .withColumn(
            "source",
            explode(
                when(size(matching_sources) > 0, matching_sources).otherwise(
                    col("sources")
                )
            ),
        )
        .withColumn("source_column", when(is_whole_row, "*").otherwise(name))
        .selectExpr(
            "source.relation AS source", "source_column", "target", "target_column"
        )
        .distinct()
    )


def _extract_views(scripts: DataFrame) -> DataFrame:
    """Extract the ``view_name`` and ``body`` of every view definition."""
    # Keep quoted identifiers, empty string literals and strip comments. The space added before each block
    # comment keeps the surrounding tokens separate.
    padded_sql = replace(lower("sql_text"), lit("/*"), lit(" /*"))
    cleaned_sql = regexp_replace(padded_sql, _QUOTED_OR_COMMENT, "$1$2$2")
    statements = repartition_if_small(scripts, "sql_text").select(
        explode(split(cleaned_sql, ";")).alias("statement")
    )
    return statements.select(
        inline(_extract_named_matches("statement", _VIEW)).alias("view_name", "body")
    )


def _extract_queries(views: DataFrame) -> DataFrame:
    """Extract each ``query`` in a view or its CTEs, along with its ``target`` relation and ``sources``."""

    def scope_to_view(name: Column) -> Column:
        return concat_ws(_SCOPE_SEPARATOR, "view_name", name)

    def resolve_source(table_ref: Column) -> Column:
        name = table_ref["name"]
        alias = _unquote(table_ref["text"])
        is_cte = array_contains("clauses.name", name)
        return struct(
            when(is_cte, scope_to_view(name))
            .otherwise(substring_index(name, ".", -2))
            .alias("relation"),
            when(alias == "", _unqualified_name(name)).otherwise(alias).alias("alias"),
        )

    cte_queries = transform(
        "clauses", lambda cte: cte.withField("name", scope_to_view(cte["name"]))
    )
    main_query = struct(
        col("view_name").alias("name"),
        regexp_replace("body", _WITH_CLAUSE, " ").alias("text"),
    )
    return (
        views.withColumn("body", _mask_nested_parentheses("body"))
        .withColumn("clauses", _extract_named_matches("body", _WITH_CLAUSE))
        .select(
            "*", inline(array_append(cte_queries, main_query)).alias("target", "text")
        )
        .withColumn("text", _mask_nested_parentheses("text"))
        .withColumn("query", explode(split("text", _SET_OPERATOR)))
        .withColumn(
            "sources",
            transform(
                _extract_named_matches("query", _TABLE_AND_ALIAS), resolve_source
            ),
        )
        .select("target", "text", "query", "sources")
    )


def _extract_column_references(queries: DataFrame) -> DataFrame:
    """Extract each column or wildcard reference (``mention``) in a select item, with the item's ``target_column``.

    Output names are assigned by position from the view's column list, falling back to the first query of a union.
    """

    def extract_items(select_list: Column) -> Column:
        return regexp_extract_all(select_list, lit(_SELECT_ITEM), 0)

    def extract_names(select_list: Column) -> Column:
        return transform(extract_items(select_list), _item_name)

    query_select_list = regexp_extract("query", _SELECT_LIST, 1)
    output_column_list = coalesce(
        _extract_or_null(col("text"), _COLUMN_LIST),
        regexp_extract("text", _SELECT_LIST, 1),
    )
    whole_query = array(regexp_replace("query", _TABLE_AND_ALIAS, " from $1 ,"))
    target_column = (
        "CASE WHEN is_opaque THEN NULL WHEN own = given OR NOT array_contains(own || given, '*') "
        "THEN get(given, place) END"
    )
    annotated_queries = queries.withColumns(
        {
            "own": extract_names(query_select_list),
            "given": extract_names(output_column_list),
            "is_opaque": col("text").rlike(_SUBQUERY),
        }
    )
    unaliased_items = transform(
        extract_items(query_select_list),
        lambda item: regexp_replace(item, _ITEM_ALIAS, ""),
    )
    expressions = when(col("is_opaque"), whole_query).otherwise(unaliased_items)
    return (
        annotated_queries.select("*", posexplode(expressions).alias("place", "item"))
        .withColumn("target_column", expr(f"coalesce({target_column}, '{_UNKNOWN}')"))
        .withColumn(
            "mention",
            explode(
                transform(
                    regexp_extract_all("item", lit(_COLUMN_REFERENCE), 0), _unquote
                )
            ),
        )
    )


def _item_name(item: Column) -> Column:
    return _unquote(
        coalesce(
            _extract_or_null(item, _ITEM_ALIAS),
            _unqualified_name(_extract_or_null(item, _PLAIN_ITEM)),
            lit(_UNKNOWN),
        )
    )


def _mask_nested_parentheses(text_col: str) -> Column:
    """Replace nested parentheses with braces so that regex patterns do not need to track nesting depth."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.rlike("^[({]").cast("int")
            - token.rlike("^[)}]").cast("int")
        )
        is_nested = least(depth, acc["depth"]) > 0
        masked_token = when(is_nested, translate(token, "()", "{}")).otherwise(
            translate(token, "{}", "()")
        )
        return struct(
            depth.alias("depth"), concat(acc["text"], masked_token).alias("text")
        )

    return aggregate(
        split(text_col, "(?=[(){}])"),
        expr("struct(0 AS depth, '' AS text)"),
        append_token,
    )["text"]


def _column_edges(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Convert links to column-level edges, expanding each ``*`` to the columns that can reach it."""
    wildcard_links = links.filter("source_column = '*'")
    named_columns = links.filter("target_column != '*'").selectExpr(
        "target AS node", "target_column AS name"
    )
    wildcard_inputs = (
        named_columns.union(start_nodes.select("node.relation", "node.name"))
        .distinct()
        .join(
            wildcard_links.selectExpr("source AS node").distinct(), "node", "left_semi"
        )
    )
    passthrough_edges = wildcard_links.filter("target_column = '*'").select(
        "source", "target"
    )
    source_columns = shortest_distances(passthrough_edges, wildcard_inputs).selectExpr(
        "node AS source", "name"
    )
    expanded_links = lookup_join(
        wildcard_links, source_columns, ["source"], "inner", salt_by="target"
    ).selectExpr(
        "source",
        "name AS source_column",
        "target",
        "IF(target_column = '*', name, target_column) AS target_column",
    )
    unresolved_links = links.withColumn("source_column", lit(_UNKNOWN)).replace(
        "*", _UNKNOWN, "target_column"
    )
    # Each column has a certain and an uncertain node. A path becomes uncertain once it reaches an unresolved column.
    return (
        union_all(
            [links.filter("source_column != '*'"), expanded_links, unresolved_links]
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(array(false, source_column != '{_UNKNOWN}'))) AS was_certain",
        )
        .select(
            _make_node("source", "source_column", "was_certain").alias("source"),
            _make_node(
                "target",
                "target_column",
                f"was_certain AND target_column != '{_UNKNOWN}'",
            ).alias("target"),
        )
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _extract_named_matches(text_col: str, pattern: str) -> Column:
    """Return all matches of a pattern with two capture groups as ``(name, text)`` structs, with ``name`` unquoted."""
    names, texts = (
        regexp_extract_all(text_col, lit(pattern), group) for group in (1, 2)
    )
    return zip_with(
        names,
        texts,
        lambda name, text: struct(_unquote(name).alias("name"), text.alias("text")),
    )


def _unquote(name: Column) -> Column:
    return translate(name, '{}"', "()")


def _unqualified_name(name: Column) -> Column:
    return substring_index(name, ".", -1)


def _make_node(relation: str, name: str, is_certain: str) -> Column:
    return expr(
        f"struct({relation} AS relation, {name} AS name, {is_certain} AS is_certain)"
    )

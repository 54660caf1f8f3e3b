"""Tests for column-level lineage of dropped Bronze columns through view select lists."""

from __future__ import annotations

from moraine.plans.impact import column_blast_radius, report_blast_radius
from tests.support import assert_same_rows, write_tables

SCRIPTS = [
    """CREATE VIEW silver.priced AS
       SELECT v.id, round(coalesce(v.amount, 0) * (1 + r.rate), 2) AS gross, r.amount AS fee, v.net_amount,
           extract(year FROM v.seen_at) AS year, 'v.amount; from' AS label /* , v.amount */, v.zone::text
       FROM bronze.visits AS v LEFT JOIN bronze.rates r USING (id);
       GRANT SELECT ON bronze.visits TO reporting;
       create or replace view gold.totals as
       with base as (select * from "silver"."priced"), sums as (select sum(gross) total, count(*) as n from base)
       select total as revenue, n from sums;""",
    "CREATE MATERIALIZED VIEW gold.copy AS SELECT t.* FROM GOLD.TOTALS t, silver.priced p",
    "Create View \r\n mart.packed AS SELECT to_json(p) AS document, p.id FROM warehouse.silver.priced p",
    "CREATE VIEW gold.filtered AS SELECT id FROM bronze.visits WHERE amount > 0 -- once showed amount",
    "CREATE VIEW silver.ping AS SELECT zone FROM silver.pong UNION ALL SELECT zone FROM bronze.visits",
    "CREATE VIEW silver.pong AS SELECT zone FROM silver.ping",
    'CREATE VIEW gold.prices AS SELECT "Preço Final" FROM bronze.quotes',
    "CREATE VIEW gold.unfinished AS SELECT (amount",
    "",
    None,
]


def test_traces_dropped_columns_to_downstream_columns(spark, tmp_path):
    columns = {
        "visits": ["id", "amount", "net_amount", "seen_at", "zone"],
        "quotes": ["Preço Final"],
    }
    data_dir = write_tables(
        tmp_path,
        view_scripts=[("views.sql", script) for script in SCRIPTS * 2],
        catalog_columns=[
            ("bronze", table, name, 1, "text")
            for table, names in columns.items()
            for name in names
        ],
        schema_registry=[
            ("visits", "hash", ["id", "net_amount", "seen_at"], 2, None),
            ("quotes", "hash", ["price"], 2, None),
        ],
    )
    amount, zone = (("bronze.visits", name, None) for name in ("amount", "zone"))
    assert_same_rows(
        column_blast_radius(spark, data_dir),
        [
            (*amount, "silver.priced", "gross", 1, True),
            (*amount, "mart.packed", "document", 2, True),
            (*amount, "gold.totals", "revenue", 4, True),
            (*amount, "gold.copy", "revenue", 5, True),
            (*zone, "silver.priced", "zone", 1, True),
            (*zone, "mart.packed", "document", 2, True),
            (*zone, "silver.ping", "zone", 1, True),
            (*zone, "silver.pong", "zone", 2, True),
            (
                "bronze.quotes",
                "Preço Final",
                "price",
                "gold.prices",
                "preço final",
                1,
                True,
            ),
        ],
    )


def test_finds_all_affected_views_without_spurious_columns(spark, tmp_path):
    views = {
        "gold.bare": "AS SELECT amount gross, 'amount' label FROM bronze.v",
        "gold.bare_reader": "AS SELECT gross, label FROM gold.bare",
        "gold.united": "AS SELECT id AS total, id FROM bronze.other UNION ALL SELECT amount, id FROM bronze.v",
        "gold.listed": '(b, "A, net") AS SELECT id, amount FROM bronze.v',
        "gold.deep": f"AS SELECT {'abs(' * 200}amount{')' * 200} AS far, amount AS near, id FROM bronze.v",
        "gold.nested": "AS SELECT x, 1 AS y FROM (SELECT amount AS x FROM bronze.v) s",
        "gold.nested_reader": "AS SELECT n.x AS z, o.id FROM gold.nested n JOIN bronze.other o ON true",
        "gold.uncatalogued": "AS SELECT sum(amount) FROM bronze.v",
        "gold.unaffected": "AS SELECT x FROM (SELECT t.id AS x FROM bronze.v t) s",
    }
    columns = {
        "bronze.v": ["id", "amount"],
        "gold.nested": ["x", "y"],
        "gold.listed": ["b", "A, net"],
    }
    data_dir = write_tables(
        tmp_path,
        view_scripts=[
            ("views.sql", f"CREATE VIEW {name} {definition};")
            for name, definition in views.items()
        ],
        catalog_columns=[
            (*table.split("."), name, 1, "text")
            for table, names in columns.items()
            for name in names
        ],
        schema_registry=[("v", "hash", ["id"], 2, None)],
    )
    assert_same_rows(
        column_blast_radius(spark, data_dir).select(
            "view_name", "column_name", "is_certain"
        ),
        [
            ("gold.bare", "gross", True),
            ("gold.bare_reader", "gross", True),
            ("gold.united", "total", True),
            ("gold.listed", "A, net", True),
            ("gold.deep", "far", True),
            ("gold.deep", "near", True),
            ("gold.nested", "x", False),
            ("gold.nested", "y", False),
            ("gold.nested_reader", "z", False),
            ("gold.uncatalogued", None, False),
        ],
    )


def test_traces_lineage_through_views_to_current_report_columns_only(spark, tmp_path):
    reports = [
        "CREATE VIEW gold.sales AS SELECT gross AS dropped_since FROM silver.priced",
        'CREATE VIEW gold.sales AS SELECT id AS gross, gross * 2 AS "Net, Total" FROM silver.priced',
        'CREATE VIEW mart.board AS SELECT x, 1 AS y FROM (SELECT "Net, Total" AS x FROM gold.sales) s',
        None,
    ]
    columns = {"gold.sales": ["gross", "Net, Total"], "mart.board": ["x", "y"]}
    data_dir = write_tables(
        tmp_path,
        view_scripts=[
            (
                "views.sql",
                "CREATE VIEW silver.priced AS SELECT id, amount AS gross FROM bronze.v",
            )
        ],
        catalog_columns=[("bronze", "v", name, 1, "text") for name in ("id", "amount")],
        report_scripts=[("reports.sql", script) for script in reports * 2],
        report_columns=[
            (*view.split("."), name, 1, "text")
            for view, names in columns.items()
            for name in names
        ],
        schema_registry=[("v", "hash", ["id"], 2, None)],
    )
    assert_same_rows(
        report_blast_radius(spark, data_dir).select(
            "field", "view_name", "column_name", "hops", "is_certain"
        ),
        [
            ("amount", "gold.sales", "Net, Total", 2, True),
            ("amount", "mart.board", "x", 3, False),
            ("amount", "mart.board", "y", 3, False),
        ],
    )

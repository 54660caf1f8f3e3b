"""Convert the exported order history into events for backfills and trial loads.

Each job reads the four history tables, or the raw CSV exports if ``csv_dir`` is given.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from moraine.functions.shapes import join_matching_names
from moraine.functions.times import timestamp_literal, utc_now
from moraine.model import CUSTOMERS, ENTITY_NAMES, ITEMS, ORDERS, PAYMENTS, Entity
from moraine.operators.bronze import PAYLOAD_NAMES, union_bronze_tables
from moraine.operators.history import (
    Events,
    get_first_records,
    history_events,
    resolve_orders,
    serialize_events,
)
from moraine.operators.joins import lookup_join, narrow, union_all
from moraine.operators.silver import repair_items
from moraine.plans.layers import load_and_publish
from moraine.plans.loading import get_last_arrival_id, assign_arrival_ids
from moraine.session import run_concurrently
from moraine.sources.broker import TOPIC_PREFIX, write_topics
from moraine.sources.exports import read_history
from moraine.sources.folders import checkpoint, scratch_folder, stage
from moraine.sources.lakehouse import Lakehouse
from moraine.sources.landing import read_event_lines

_EVENT_COLUMNS = (
    *(
        "entity",
        "record_key",
        "order_id",
        "customer_id",
        "customer_state",
        "customer_city",
        "order_status",
    ),
    *("price", "freight_value", "payment_type", "payment_installments"),
)


def history_to_event_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Normalise the history into the four event streams, write them as JSON Lines, and return the events.

    The files are published as ``history_events_<entity>``, with the earliest record for each key written first.
    Orders with an unknown customer produce no events and are published as ``history_skipped_orders``.
    """
    events = _export_history(
        Lakehouse(spark, data_dir, output_dir), csv_dir, scratch=None
    )
    return union_bronze_tables(events).select(*_EVENT_COLUMNS)


def history_export_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Export the history as event files, load them through to Gold, and return the resulting Bronze rows.

    The files are written to ``<output_dir>/export``. ``deliveries`` counts this export's valid events per key.
    """
    lake = Lakehouse(spark, None, output_dir)
    export_lake = Lakehouse(spark, data_dir, f"{lake.output_dir}/export")
    with scratch_folder(spark) as scratch:
        _export_history(export_lake, csv_dir, scratch)
    last_id = get_last_arrival_id(lake)
    load_export(lake, export_lake.output_dir)
    valid_events = lake.read("file_ledger").filter(
        f"arrival_id > {last_id}L AND outcome IN ('loaded', 'duplicate')"
    )
    delivery_counts = valid_events.groupBy("entity", "record_key").count()
    bronze_rows = union_bronze_tables(lake.bronze()).join(
        delivery_counts, ["entity", "record_key"], "left"
    )
    return bronze_rows.selectExpr(*_EVENT_COLUMNS, "coalesce(count, 0) AS deliveries")


def load_export(lake: Lakehouse, export_dir: str) -> DataFrame:
    """Load each line that :func:`history_to_event_files` wrote to ``export_dir``, and return the per-state Gold table.

    Previously loaded files are skipped; each new export writes new files.
    """
    export_lake = Lakehouse(lake.spark, None, export_dir)
    lines = union_all(
        read_event_lines(lake.spark, export_lake.folders(_event_table_name(name)), name)
        for name in ENTITY_NAMES
    )
    return load_and_publish(
        lake,
        assign_arrival_ids(lake, lines, ["file_name"], ["place", "file_name"]).drop(
            "place"
        ),
    )


def _export_history(
    lake: Lakehouse, csv_dir: str | None, scratch: str | None
) -> Events:
    history = read_history(lake, csv_dir)
    orders = stage(resolve_orders(history), scratch)
    events = history_events(history, orders)

    def write_events(entity: Entity) -> None:
        # Only items and payments can repeat a key with different values, so only they need sorting (first write wins).
        df = (
            events[entity].orderBy("line_no")
            if entity in (ITEMS, PAYMENTS)
            else events[entity]
        )
        lake.replace(
            _event_table_name(entity.name),
            df.select(*entity.field_names),
            file_format="json",
        )

    skipped_orders = orders.filter("NOT is_kept").select(
        "line_no", "order_id", "customer_id"
    )
    write_tasks = [partial(write_events, entity) for entity in events]
    run_concurrently(
        lake.spark,
        [*write_tasks, partial(lake.replace, "history_skipped_orders", skipped_orders)],
    )
    lake.commit()
    return events


def _event_table_name(entity_name: str) -> str:
    return f"history_events_{entity_name}"


def history_to_topic_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Serialize the history as JSON messages with one topic per entity.

    The messages are published to the ``topic_messages`` table and, if ``bootstrap_servers`` is given, sent to Kafka.
    """
    lake = Lakehouse(spark, data_dir, output_dir)
    history = read_history(lake, csv_dir)
    with scratch_folder(spark) as scratch:
        events = serialize_events(
            history_events(history, stage(resolve_orders(history), scratch))
        )
        messages = events.selectExpr(
            f"'{TOPIC_PREFIX}' || entity AS topic", "record_key", "body AS value"
        )
        published = lake.publish("topic_messages", messages)
    if bootstrap_servers:
        write_topics(published, bootstrap_servers)
    return published


def history_backfill_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Backfill a new lakehouse in ``output_dir`` from the history alone, and return its per-state Gold table.

    Events go through the same validation and schema versioning as landed files. Records are identified by
    line number, key and values, so a later export adds only records that earlier exports did not contain.
    """
    history = read_history(Lakehouse(spark, data_dir), csv_dir)
    lake = Lakehouse(spark, None, output_dir)
    with scratch_folder(spark) as scratch:
        files = serialize_events(
            history_events(history, stage(resolve_orders(history), scratch))
        ).select(
            "line_no",
            expr(
                "concat_ws('_', entity, line_no || '-' || digest, record_key) || '.json' AS file_name"
            ),
            timestamp_literal(utc_now()).alias("landed_at"),
            lit("backfill").alias("producer"),
            "body",
        )
        return load_and_publish(
            lake,
            assign_arrival_ids(lake, files, ["file_name"], ["line_no", "file_name"]),
        )


def history_order_sample(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample whole orders for a trial load, with the number of events each would produce.

    Sampling uses a hash of the seed and order ID, so it is independent of storage order and partitioning.
    """
    history = read_history(Lakehouse(spark, data_dir), csv_dir)
    sort_keys = [xxhash64(lit(seed).cast("bigint"), "order_id"), "order_id"]
    sample = checkpoint(
        get_first_records(history, ORDERS).orderBy(*sort_keys).limit(size)
    )
    lines = union_all(
        history[entity].select("order_id") for entity in (ITEMS, PAYMENTS)
    )
    line_counts = narrow(lines, sample, ["order_id"]).groupBy("order_id").count()
    customers = (
        narrow(history[CUSTOMERS], sample, ["customer_id"])
        .selectExpr("customer_id", "true AS is_kept")
        .distinct()
    )
    return (
        sample.withColumn("draw_no", row_number().over(Window.orderBy(*sort_keys)))
        .join(line_counts, "order_id", "left")
        .join(customers, "customer_id", "left")
        .selectExpr(
            "order_id",
            "draw_no",
            "customer_id",
            "order_status",
            "IF(is_kept, 2 + coalesce(count, 0), 0) AS event_count",
        )
    )


def history_skipped_rows(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """List every history record that produces no event, with the reason it was skipped."""
    history = read_history(Lakehouse(spark, data_dir), csv_dir)
    resolved = stage(
        resolve_orders(history).selectExpr(
            "order_id", "customer_id", "line_no AS first_line", "is_kept"
        )
    )
    orders = resolved.drop("customer_id")
    customers = (
        union_all([history[CUSTOMERS], resolved.select("customer_id", "is_kept")])
        .groupBy("customer_id")
        .agg(F.min("line_no").alias("first_line"), bool_or("is_kept").alias("is_kept"))
    )

    def assign_skip_reason(
        entity: Entity, join_key: str, lookup: DataFrame, reason_cases: str
    ) -> DataFrame:
        return lookup_join(
            history[entity].select("line_no", join_key),
            lookup,
            [join_key],
            "left",
            salt_by="line_no",
        ).selectExpr(
            f"'{entity.history_table}' AS source_table",
            "line_no",
            f"{join_key} AS record_id",
            f"CASE WHEN {join_key} IS NULL THEN 'null_id' {reason_cases} END AS reason",
        )

    duplicate_case = "WHEN line_no > first_line THEN 'repeated'"
    orphan_cases = (
        "WHEN is_kept IS NULL THEN 'no_order' WHEN NOT is_kept THEN 'order_skipped'"
    )
    return union_all(
        [
            assign_skip_reason(
                ORDERS,
                "order_id",
                orders,
                f"{duplicate_case} WHEN NOT is_kept THEN 'no_customer'",
            ),
            assign_skip_reason(
                CUSTOMERS,
                "customer_id",
                customers,
                f"{duplicate_case} WHEN is_kept IS NULL THEN 'no_order'",
            ),
            assign_skip_reason(ITEMS, "order_id", orders, orphan_cases),
            assign_skip_reason(PAYMENTS, "order_id", orders, orphan_cases),
        ]
    ).filter("reason IS NOT NULL")


def history_bronze_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """List history records that are missing from Bronze or have different values. Prices are compared after healing."""
    lake = Lakehouse(spark, data_dir, output_dir)
    history = read_history(lake, csv_dir)
    bronze = lake.bronze()
    bronze[ITEMS] = repair_items(bronze[ITEMS]).withColumn("price", col("healed_price"))
    keys = ["entity", "record_key"]
    payload = f"struct({', '.join(PAYLOAD_NAMES)})"

    events = history_events(history, stage(resolve_orders(history)))
    records = union_bronze_tables(
        {
            entity: df.selectExpr("line_no", *entity.field_names)
            for entity, df in events.items()
        }
    )
    exported = (
        records.filter("record_key IS NOT NULL")
        .groupBy(*keys)
        .agg(expr(f"min_by({payload}, line_no) AS exported"))
    )
    loaded = union_bronze_tables(bronze).selectExpr(*keys, f"{payload} AS loaded")
    differing_fields = join_matching_names(
        {name: expr(f"NOT exported.{name} <=> loaded.{name}") for name in PAYLOAD_NAMES}
    )
    return (
        exported.join(loaded, keys, "left")
        .filter("NOT exported <=> loaded")
        .select(
            *keys,
            expr("IF(loaded IS NULL, 'missing', 'different') AS status"),
            when(isnotnull("loaded"), differing_fields).alias("differing_fields"),
        )
    )

"""Route payments and shipments to dedicated topics, and match events across the three topics by order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwake.operators.codec import decode
from orderwake.operators.matching import MATCHES, is_step, match_steps, merge_matches
from orderwake.schemas import EVENT_COLUMNS
from orderwake.session import cached
from orderwake.sources.commits import Batch
from orderwake.sources.tables import open_table
from orderwake.sources.topics import open_topic
from orderwake.streaming.subscription import Subscription


def start_routing(
    spark: SparkSession,
    subscription: Subscription,
    orders: str,
    payments: str,
    shipments: str,
) -> StreamingQuery:
    """Forward every message unchanged: payments and shipments to their topics, all others to the order topic."""
    locations = {"order": orders, "payment": payments, "shipment": shipments}
    topics = {
        name: open_topic(spark, location).create()
        for name, location in locations.items()
    }
    route_col = (
        F.when(is_step("payment"), "payment")
        .when(is_step("shipment"), "shipment")
        .otherwise("order")
    )

    def route_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(messages):
            for name, topic in topics.items():
                topic.send(messages.where(F.col("route") == name), batch)

    routed_df = decode(subscription.messages(spark)).select(
        "msg_key", "msg_value", route_col.alias("route")
    )
    return subscription.run(routed_df, route_batch)


def start_matching(
    spark: SparkSession,
    subscription: Subscription,
    payments: str,
    shipments: str,
    output: str,
) -> StreamingQuery:
    """Upsert each order's match result from the subscribed order topic and the payment and shipment topics.

    Each output row keeps the latest event per step, so arbitrarily late and out-of-order events are handled.
    """
    matches_table = open_table(spark, output, MATCHES)
    messages = subscription.messages(spark)
    for name, source in (("payments", payments), ("shipments", shipments)):
        topic_subscription = replace(
            subscription, source=source, progress=f"{subscription.progress}/{name}"
        )
        messages = messages.unionByName(topic_subscription.messages(spark))

    def upsert_batch(events: DataFrame, batch: Batch) -> None:
        with cached(match_steps(events)) as updates_df:
            matches_table.upsert(
                merge_matches(matches_table.lookup(updates_df), updates_df), batch
            )

    return subscription.run(decode(messages).select(*EVENT_COLUMNS), upsert_batch)

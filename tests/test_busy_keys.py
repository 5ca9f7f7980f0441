"""A key with a large share of all rows is spread over many tasks (made-up rows, broadcasts switched off)."""

import pytest
from pyspark.sql import functions as F

from cloudtrace.operators.lookup import join_summary
from cloudtrace.plans.instances import actions_of_instances, join_instance_action_events

ROWS = 30_000


@pytest.fixture()
def shuffled(spark):
    """Joins shuffle both sides into 16 partitions, as they do for tables too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_task(rows):
    return rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("busy", ["h0", None])
def test_summary_join_spreads_a_busy_key(shuffled, busy):
    key = F.when(F.col("id") % 3 == 0, F.lit(busy)).otherwise(F.concat(F.lit("h"), F.col("id") % 500 + 1))
    rows = shuffled.range(ROWS).select("id", key.alias("host"))
    summary = rows.where("host IS NOT NULL").groupBy("host").agg(F.min("id").alias("first"))
    joined = join_summary(rows, summary, "host", ["id"], "left")
    assert joined.count() == ROWS
    assert set(joined.collect()) == set(rows.join(summary, "host", "left").select(*joined.columns).collect())
    assert largest_task(joined) < 3 * ROWS / 16


def test_actions_of_a_busy_instance_are_spread(shuffled):
    """One instance has a third of all actions; they meet its single registry row in many tasks."""
    busy = F.when(F.col("id") % 3 == 0, F.lit("busy")).otherwise(F.concat(F.lit("i"), "id"))
    actions = shuffled.range(ROWS).select("id", busy.alias("instance_uuid"))
    fields = ["host", "node", "hostname", "user_id", "project_id", "vcpus", "memory_mb", "root_gb"]
    registry = actions.groupBy(F.col("instance_uuid").alias("uuid")).agg(*(F.first(F.lit("x")).alias(f) for f in fields))
    acted = actions_of_instances(registry, actions)
    assert acted.count() == ROWS
    assert largest_task(acted) < 3 * ROWS / 16


def test_events_of_a_busy_instance_stay_spread_by_action(shuffled):
    actions = shuffled.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit("busy")).otherwise(F.concat(F.lit("i"), "id")).alias("instance_uuid")
    )
    fields = ["host", "node", "hostname", "user_id", "project_id", "vcpus", "memory_mb", "root_gb"]
    registry = actions.select(F.col("instance_uuid").alias("uuid")).distinct().select("uuid", *(F.lit("x").alias(f) for f in fields))
    details = ["event", "start_time", "finish_time", "result", "event_host"]
    events = shuffled.range(ROWS).select(
        F.col("id").alias("event_audit_id"), (F.col("id") % 3000).alias("action_id"), *(F.lit("x").alias(f) for f in details)
    )
    joined = join_instance_action_events(registry, actions, events)
    assert joined.count() == ROWS
    assert joined.where("uuid = 'busy'").count() == ROWS // 3
    assert largest_task(joined) < 2 * ROWS / 16

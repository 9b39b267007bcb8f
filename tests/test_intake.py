"""Tests for partitioning and join inputs in a resumed lead job. All records are synthetic."""

from leadline.streaming.leads import EnrichedLeads
from leadline.streaming.matching import _force_exchange_reuse
from tests.logs import contact, quote, rows, setting


def test_contact_signals_are_balanced_across_partitions(spark):
    signals_df = spark.range(800).selectExpr(
        "bigint(NULL) AS seq", "string(id) AS record_key"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_ids_df = _force_exchange_reuse(signals_df).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for (size,) in rows(partition_ids_df.groupBy("task").count(), "count")
        ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200


def test_unchanged_contact_appears_once_in_join_input(lead_job):
    lead_job(
        EnrichedLeads, contacts=[contact(0, "1", "Ada"), contact(0, "2", "Bo")]
    ).drain()
    job = lead_job(EnrichedLeads, [quote(5, "1"), quote(5, "2")])
    join_input = []
    job.handle = lambda batch: join_input.extend(
        rows(batch.contact_writes, "record_key", "name")
    )
    job.drain()
    assert join_input == [("1", "Ada"), ("2", "Bo")]

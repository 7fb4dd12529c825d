import pytest

from sensorflow.plans import monitoring, readings, topics
from sensorflow.sources.tables import read_table
from tests.oracle import assert_same


def test_quarantined_and_ingested_records_are_all_records(spark, sf001):
    parts = [q(spark, sf001).select("partition", "offset") for q in (topics.topic_quarantine_stream, topics.topic_readings_ingest)]
    records = read_table(spark, sf001, "sensor_messages").select("partition", "offset").distinct()
    both = parts[0].union(parts[1])
    assert both.count() == records.count() and both.exceptAll(records).count() == 0 and parts[0].count() > 0


@pytest.mark.parametrize(
    "query, sql, key",
    [
        (monitoring.sensor_silences, monitoring.SENSOR_SILENCES_SQL, ["id", "silent_from"]),
        (monitoring.quarantine_by_file, monitoring.QUARANTINE_BY_FILE_SQL, ["file_name", "reason"]),
        (monitoring.dropped_readings_per_hour, monitoring.DROPPED_READINGS_PER_HOUR_SQL, ["id", "hour_start"]),
        (monitoring.topic_offset_audit, monitoring.TOPIC_OFFSET_AUDIT_SQL, ["topic", "partition"]),
        (monitoring.sensor_temp_audit, monitoring.SENSOR_TEMP_AUDIT_SQL, ["id"]),
        (readings.routing_quarantine, readings.ROUTING_QUARANTINE_SQL, ["seq"]),
    ],
)
def test_monitoring_queries_match_sql(spark, sf001, query, sql, key):
    assert assert_same(query(spark, sf001), sf001, sql, key) > 0

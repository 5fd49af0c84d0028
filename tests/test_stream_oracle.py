"""Streaming jobs over the tables, run to completion, match SQL over the same tables."""

import pytest

from tests.oracle import assert_same
from tidewater.streaming import jobs

CASES = [
    ("stream_running_count", jobs.stream_running_count_job, jobs.STREAM_RUNNING_COUNT_SQL),
    ("stream_keyed_sum", jobs.stream_keyed_sum_job, jobs.STREAM_KEYED_SUM_SQL),
    ("stream_sliding_window", jobs.stream_sliding_window_job, jobs.STREAM_SLIDING_WINDOW_SQL),
    ("stream_static_join", jobs.stream_static_join_job, jobs.STREAM_STATIC_JOIN_SQL),
    ("stream_parse_records", jobs.stream_parse_records_job, jobs.STREAM_PARSE_RECORDS_SQL),
    ("stream_json_relay", jobs.stream_json_relay_job, jobs.STREAM_JSON_RELAY_SQL),
    ("stream_kafka_sink", jobs.stream_kafka_sink_job, jobs.STREAM_KAFKA_SINK_SQL),
    ("stream_key_lookup", jobs.stream_key_lookup_job, jobs.STREAM_KEY_LOOKUP_SQL),
    ("stream_lookup_upsert", jobs.stream_lookup_upsert_job, jobs.STREAM_LOOKUP_UPSERT_SQL),
    ("stream_file_sink", jobs.stream_file_sink_job, jobs.STREAM_FILE_SINK_SQL),
    ("stream_output_modes", jobs.stream_output_modes_job, jobs.STREAM_OUTPUT_MODES_SQL),
    ("stream_triggers", jobs.stream_triggers_job, jobs.STREAM_TRIGGERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, folder, con, name, job, sql):
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql_on_odd_rows(spark, odd_folder, odd_con, name, job, sql):
    assert_same(job(spark, odd_folder), odd_con, sql)


def test_sort_batches_keeps_every_movie(spark, folder, con):
    out = jobs.stream_sort_batches_job(spark, folder).drop("batch_id")
    assert_same(out, con, "SELECT movieid, moviename, releaseyear, CAST(rating AS FLOAT) AS rating, duration FROM movies")

"""Properties that tie the jobs together, on random lines and on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.functions.batches import epoch_micros, stamp_text
from keytally.functions.text import name_field
from keytally.operators import counts, records
from keytally.plans import commits, stored_log
from keytally.sources.tables import read_topic_records
from tests.test_text_functions import java_split_field

LINE_CHARS = st.sampled_from([",", ",", "a", "Z", " ", "\n", "\r", "\t", "\u00e9", "\u901f", "\ufeff", ";", '"'])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(LINE_CHARS, max_size=12)), min_size=1, max_size=60))
def test_name_field_matches_java_split_on_random_lines(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", name_field(F.col("v")).alias("n")).collect()}
    assert [got[i] for i in range(len(lines))] == [java_split_field(v) for v in lines]


# Epoch microseconds from 1900 to 2100, with the days around the 2026 daylight-saving changes.
MICROS = st.one_of(
    st.integers(min_value=-2_208_988_800_000_000, max_value=4_102_444_800_000_000),
    st.integers(min_value=1_772_928_000_000_000, max_value=1_773_014_400_000_000),
    st.integers(min_value=1_793_404_800_000_000, max_value=1_793_491_200_000_000),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MICROS, min_size=1, max_size=80))
def test_stamps_and_wall_clocks_ignore_the_session_zone(spark, values):
    epoch = dt.datetime(1970, 1, 1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v, epoch + dt.timedelta(microseconds=v)) for v in values], "us long, wall timestamp_ntz")
        rows = df.select("us", stamp_text("us").alias("text"), epoch_micros("wall", T.TimestampNTZType()).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in rows:
        assert r.text == (epoch + dt.timedelta(microseconds=r.us)).strftime("%Y-%m-%d %H:%M:%S")
        assert r.back == r.us


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_counted_and_quarantined_records_add_up(spark, tables_dir):
    rows = read_topic_records(spark, tables_dir).count()
    counted = stored_log.count_by_name(spark, tables_dir).agg(F.sum("total")).first()[0]
    set_aside = stored_log.quarantine_malformed(spark, tables_dir).count()
    assert counted + set_aside == rows
    metrics = stored_log.batch_drop_metrics(spark, tables_dir).agg(F.sum("records"), F.sum("dropped")).first()
    assert (metrics[0], metrics[1]) == (rows, set_aside)
    per_partition = stored_log.malformed_by_partition(spark, tables_dir).agg(F.sum("records"), F.sum("malformed")).first()
    assert (per_partition[0], per_partition[1]) == (rows, set_aside)


def test_batch_totals_agree_across_jobs(spark, tables_dir):
    batch_total = stored_log.batch_counts(spark, tables_dir).agg(F.sum("total")).first()[0]
    hourly_total = stored_log.batch_counts_hourly(spark, tables_dir).agg(F.sum("total")).first()[0]
    capped_total = stored_log.capped_backlog_batches(spark, tables_dir).agg(F.sum("total")).first()[0]
    whole = stored_log.count_by_name(spark, tables_dir).agg(F.sum("total")).first()[0]
    assert batch_total == hourly_total == capped_total == whole
    once = stored_log.exactly_once_batch_counts(spark, tables_dir).withColumnRenamed("total", "once")
    joined = once.join(stored_log.batch_counts(spark, tables_dir), ["date_time", "name"], "left")
    assert joined.where(F.col("total").isNull() | (F.col("once") > F.col("total"))).count() == 0


def test_repartitioning_changes_no_count(spark, tables_dir):
    named = records.with_names(read_topic_records(spark, tables_dir))
    base = sorted(map(tuple, counts.batch_counts(named).collect()))
    shuffled = records.with_names(read_topic_records(spark, tables_dir).repartition(13))
    assert sorted(map(tuple, counts.batch_counts(shuffled).collect())) == base


def test_restart_reads_at_most_what_the_log_holds(spark, tables_dir):
    resumed = commits.resume_from_commits(spark, tables_dir).agg(F.sum("total")).first()[0] or 0
    whole = stored_log.count_by_name(spark, tables_dir).agg(F.sum("total")).first()[0]
    assert 0 <= resumed <= whole
    lag = commits.consumer_lag(spark, tables_dir)
    assert lag.where(F.col("end_offset").isNotNull() & (F.col("lag") != F.col("end_offset") - F.col("committed_offset"))).count() == 0


def test_no_partition_batch_exceeds_the_intake_cap(spark, tables_dir):
    sizes = stored_log.capped_backlog_partition_sizes(spark, tables_dir)
    top = sizes.agg(F.max("offsets"), F.sum("records")).first()
    assert top[0] <= 3000
    assert top[1] == read_topic_records(spark, tables_dir).count()

"""Reading topics from a message bus with Spark's Kafka source.

The source needs the ``spark-sql-kafka-0-10`` package matching the Spark version on the
classpath (for example ``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<version>``).
Without it, :func:`read_topic_stream` raises :class:`ConnectorMissingError` with that hint.

Settings of the counting service:

- SASL over TLS with SCRAM-SHA-256, credentials passed as a JAAS line;
- start at the end of the log on a first run, then resume from the query's checkpoint;
- at most 100 records per second per partition, cut into 30-second batches.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keytally.defaults import (
    DEFAULT_INTERVAL,
    DEFAULT_RATE_PER_PARTITION,
    DEFAULT_SASL_MECHANISM,
    DEFAULT_SECURITY_PROTOCOL,
    DEFAULT_SESSION_TIMEOUT_MS,
    DEFAULT_STARTING_OFFSETS,
)
from keytally.functions.batches import interval_micros
from keytally.sources.topics import topic_list

KAFKA_FORMAT = "kafka"
CONNECTOR_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13"

# Prefix of the consumer-group ids the source makes up, so that two queries never share one.
DEFAULT_GROUP_ID_PREFIX = "keytally"

_SCRAM_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"


class ConnectorMissingError(RuntimeError):
    """The Kafka data source is not on the session's classpath."""


def jaas_config(username: str, password: str) -> str:
    """The SCRAM JAAS line for a user, with backslashes and quotes escaped."""

    def quoted(text: str) -> str:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    return f"{_SCRAM_LOGIN_MODULE} required username={quoted(username)} password={quoted(password)};"


def client_options(
    brokers: str | Iterable[str],
    username: str | None = None,
    password: str | None = None,
    security_protocol: str = DEFAULT_SECURITY_PROTOCOL,
    sasl_mechanism: str = DEFAULT_SASL_MECHANISM,
) -> dict[str, str]:
    """Connection options shared by the source and the sink.

    With no user name the connection is left unauthenticated (no security options).
    """
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    if not servers.strip():
        raise ValueError("give at least one broker")
    options = {"kafka.bootstrap.servers": servers}
    if username is not None:
        if password is None:
            raise ValueError("a user name needs a password")
        options.update(
            {
                "kafka.security.protocol": security_protocol,
                "kafka.sasl.mechanism": sasl_mechanism,
                "kafka.sasl.jaas.config": jaas_config(username, password),
            }
        )
    return options


def intake_cap(
    rate_per_partition: int,
    interval: str | int | _dt.timedelta,
    partitions: int,
) -> int:
    """Most records one batch may read: rate per partition times interval times partitions.

    Spark's Kafka source takes one total per batch and shares it out in proportion to each
    partition's backlog, so a busy partition may take more than its even share.
    """
    if rate_per_partition < 1 or partitions < 1:
        raise ValueError("rate and partition count must be at least 1")
    seconds = interval_micros(interval) / 1_000_000
    return max(1, int(rate_per_partition * seconds * partitions))


def source_options(
    brokers: str | Iterable[str],
    topics: str | Iterable[str],
    username: str | None = None,
    password: str | None = None,
    starting_offsets: str = DEFAULT_STARTING_OFFSETS,
    partitions: int = 1,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    max_offsets_per_trigger: int | None = None,
    capped: bool = True,
    group_id_prefix: str = DEFAULT_GROUP_ID_PREFIX,
    session_timeout_ms: int = DEFAULT_SESSION_TIMEOUT_MS,
    include_headers: bool = False,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to one topic or several.

    A batch reads at most 100 records per second of ``interval`` for each of the topics'
    ``partitions``, or ``max_offsets_per_trigger`` in all. The cap puts records off to later
    batches and drops none; ``capped=False`` lifts it.

    Offsets are tracked by the query's checkpoint, not by group commits; the group id
    prefix only keeps two queries from sharing a consumer group.
    """
    wanted = topic_list(topics)
    options = client_options(brokers, username, password)
    options.update(
        {
            "subscribe": ",".join(wanted),
            "startingOffsets": starting_offsets,
            "groupIdPrefix": group_id_prefix,
            "kafka.session.timeout.ms": str(session_timeout_ms),
            "includeHeaders": "true" if include_headers else "false",
        }
    )
    if max_offsets_per_trigger is None and capped:
        max_offsets_per_trigger = intake_cap(DEFAULT_RATE_PER_PARTITION, interval, partitions)
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def partition_options(options: dict[str, str], partitions: dict[str, int], interval: str | int | _dt.timedelta = DEFAULT_INTERVAL) -> list[dict[str, str]]:
    """Options of one source for every partition, each with an intake cap of its own.

    ``options`` come from :func:`source_options`; ``partitions`` gives each subscribed topic's
    number of partitions. Every source takes at most 100 records per second of ``interval``.
    """
    topics = options["subscribe"].split(",")
    if missing := [topic for topic in topics if partitions.get(topic, 0) < 1]:
        raise ValueError(f"give the number of partitions of {', '.join(missing)}")
    common = {name: value for name, value in options.items() if name != "subscribe"}
    common["maxOffsetsPerTrigger"] = str(intake_cap(DEFAULT_RATE_PER_PARTITION, interval, 1))
    return [common | {"assign": json.dumps({topic: [i]})} for topic in topics for i in range(partitions[topic])]


def read_capped_stream(
    spark: SparkSession,
    options: dict[str, str],
    partitions: dict[str, int],
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
) -> DataFrame:
    """Records of the subscribed topics, of which no partition brings more than its cap to a batch.

    One capped total, as :func:`read_topic_stream` has it, gives a busy partition more than its
    share. Here each partition is a source of its own, and the stream is their union. A
    partition that is added to a topic later needs a new query.
    """
    streams = [read_topic_stream(spark, own) for own in partition_options(options, partitions, interval)]
    return reduce(DataFrame.unionAll, streams)


def read_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming DataFrame of records in the message-bus schema."""
    try:
        return spark.readStream.format(KAFKA_FORMAT).options(**options).load()
    except AnalysisException as err:
        if "kafka" in str(err).lower() and "data source" in str(err).lower():
            raise ConnectorMissingError(
                f"the Kafka source is not available; add {CONNECTOR_PACKAGE}:<spark version> "
                "to the session's packages"
            ) from err
        raise

"""Message-bus options as plain dictionaries; no broker is contacted."""

from __future__ import annotations

import pytest

from keytally.sinks.kafka import optional_sink_options, sink_options
from keytally.sources import kafka


def test_source_options_subscribe_to_a_list_with_security():
    # The user name and password are made up for the test.
    opts = kafka.source_options(["b1:9094", "b2:9094"], ["gate", "toll"], "user", 'pa"ss\\word')
    assert opts["kafka.bootstrap.servers"] == "b1:9094,b2:9094"
    assert opts["subscribe"] == "gate,toll"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    assert opts["kafka.sasl.jaas.config"].endswith('username="user" password="pa\\"ss\\\\word";')
    assert opts["maxOffsetsPerTrigger"] == "3000"


def test_intake_is_capped_unless_the_caller_lifts_it():
    assert kafka.source_options("b:1", ["gate"], partitions=8)["maxOffsetsPerTrigger"] == "24000"
    assert kafka.source_options("b:1", ["gate"], partitions=2, interval=10)["maxOffsetsPerTrigger"] == "2000"
    assert "maxOffsetsPerTrigger" not in kafka.source_options("b:1", ["gate"], capped=False)


def test_a_plain_string_is_one_topic():
    assert kafka.source_options("b:1", "gate")["subscribe"] == "gate"


def test_intake_cap_is_rate_times_interval_times_partitions():
    assert kafka.intake_cap(100, "30 seconds", 8) == 24_000
    opts = kafka.source_options("b:1", ["gate"], max_offsets_per_trigger=kafka.intake_cap(100, 30, 2))
    assert opts["maxOffsetsPerTrigger"] == "6000"
    assert "kafka.sasl.jaas.config" not in opts


@pytest.mark.parametrize("topics", [[], ["  "]])
def test_blank_subscriptions_are_rejected(topics):
    with pytest.raises(ValueError):
        kafka.source_options("b:1", topics)


def test_sink_needs_a_topic():
    assert sink_options("b:1", "counts")["topic"] == "counts"
    with pytest.raises(ValueError):
        sink_options("b:1", " ")


def test_a_blank_output_topic_publishes_nothing():
    assert optional_sink_options("b:1", None) is None
    assert optional_sink_options("b:1", "   ") is None
    assert optional_sink_options("b:1", "counts")["topic"] == "counts"


def test_missing_connector_gives_a_clear_error(spark):
    try:
        kafka.read_topic_stream(spark, kafka.source_options("localhost:1", ["gate"]))
    except kafka.ConnectorMissingError as err:
        assert "spark-sql-kafka" in str(err)
    else:
        pytest.skip("the Kafka connector is installed here")


def test_every_partition_gets_a_capped_source_of_its_own():
    shared = kafka.source_options("b:1", ["gate", "toll"], partitions=3)
    own = kafka.partition_options(shared, {"gate": 2, "toll": 1, "other": 5})
    assert [opts["assign"] for opts in own] == ['{"gate": [0]}', '{"gate": [1]}', '{"toll": [0]}']
    for opts in own:
        assert opts["maxOffsetsPerTrigger"] == "3000" and "subscribe" not in opts
        assert opts["startingOffsets"] == shared["startingOffsets"]
    assert kafka.partition_options(shared, {"gate": 1, "toll": 1}, interval=10)[0]["maxOffsetsPerTrigger"] == "1000"
    with pytest.raises(ValueError, match="toll"):
        kafka.partition_options(shared, {"gate": 2})


def test_the_capped_stream_is_the_union_of_all_partitions(spark, monkeypatch):
    read = []

    def stand_in(session, options):
        read.append(options["assign"])
        return session.createDataFrame([(len(read),)], "n int")

    monkeypatch.setattr(kafka, "read_topic_stream", stand_in)
    found = kafka.read_capped_stream(spark, kafka.source_options("b:1", "gate"), {"gate": 3})
    assert sorted(row.n for row in found.collect()) == [1, 2, 3] and len(set(read)) == 3

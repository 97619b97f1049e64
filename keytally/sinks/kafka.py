"""Publishing messages to a topic with Spark's Kafka sink."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from keytally.sources.kafka import KAFKA_FORMAT, client_options


def sink_options(
    brokers: str | Iterable[str],
    topic: str,
    username: str | None = None,
    password: str | None = None,
) -> dict[str, str]:
    """Options for ``write.format("kafka")`` sending to one topic."""
    if not topic or not topic.strip():
        raise ValueError("the output topic is blank")
    options = client_options(brokers, username, password)
    options["topic"] = topic
    return options


def optional_sink_options(
    brokers: str | Iterable[str],
    topic: str | None,
    username: str | None = None,
    password: str | None = None,
) -> dict[str, str] | None:
    """Sink options, or None when the output topic is missing or blank.

    The count job then previews its counts and publishes nothing, as the service does when
    it is started without an output topic.
    """
    if topic is None or not topic.strip():
        return None
    return sink_options(brokers, topic, username, password)


def publish(messages: DataFrame, options: dict[str, str]) -> None:
    """Send ``key, value`` rows as messages; a null key sends a message without a key.

    The sink delivers at least once: a batch that runs again after a failure may send its
    messages again.
    """
    messages.select("key", "value").write.format(KAFKA_FORMAT).options(**options).save()

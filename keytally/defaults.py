"""Settings of the counting service that its results depend on, in one place.

A payload line such as ``2018-11-09 11:04:45,Toyota`` is split at commas and field 1
(counting from 0) is the name; batches are 30 seconds long; a batch preview shows the ten
largest counts; the record log writes ``kafka: `` before each value; intake is capped at
100 records per second per partition; the message-bus client connects over SASL with TLS
using SCRAM-SHA-256, starts at the end of the log on a first run, and uses a 30-second
session timeout.
"""

DEFAULT_DELIMITER = ","
DEFAULT_FIELD_INDEX = 1
DEFAULT_INTERVAL = "30 seconds"
DEFAULT_PREVIEW_SIZE = 10
DEFAULT_LOG_PREFIX = "kafka: "
DEFAULT_RATE_PER_PARTITION = 100
DEFAULT_SECURITY_PROTOCOL = "SASL_SSL"
DEFAULT_SASL_MECHANISM = "SCRAM-SHA-256"
DEFAULT_STARTING_OFFSETS = "latest"
DEFAULT_SESSION_TIMEOUT_MS = 30_000

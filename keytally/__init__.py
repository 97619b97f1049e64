"""keytally: count keyed events in message streams with Spark.

Records come from a message-bus topic, a folder of files or a stored table. Each record's
value is a delimited line such as ``2018-11-09 11:04:45,Toyota``; the service takes the name
field, counts names in fixed-interval batches, previews the largest counts, and publishes
every count as a timestamped JSON message. It can also log a stream record by record.

- :mod:`keytally.functions` - column expressions (decoding, field extraction, stamps, JSON)
- :mod:`keytally.operators` - DataFrame steps built from them
- :mod:`keytally.sources` and :mod:`keytally.sinks` - tables, file streams and topics
- :mod:`keytally.plans` - named jobs over stored tables, ``(spark, tables_dir) -> DataFrame``
- :mod:`keytally.streaming` - the same jobs as Structured Streaming queries
- :mod:`keytally.defaults` - the service's settings (delimiter, interval, preview size, ...)
"""

__version__ = "0.1.0"

"""Web archives in the WARC format, written and read as splittable text.

Reading cuts the files wherever the words that begin a record occur, so that any number of
tasks can share a file. Some of these places lie inside a payload. Every place therefore says
where the record that seems to begin there would end and the next one begin, and only places
on the chain that starts at the beginning of a file are records. The chain is followed by
pointer jumping: links within a stretch of text are joined up first, then each round doubles
how far a link reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.storage import stored
from keytally.operators.joins import join_checked_small

BEGIN = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored) as WARC files to a new ``folder``.

    Every row becomes one record, its payload the HTML in UTF-8; a null is an empty payload. Of
    pages with equal payloads of 100 bytes or more the one with the least ``page_id`` is stored
    as ``response``, the others as ``revisit`` records that refer to it; rows that repeat that id
    are all responses. Line breaks in a URL are written as %0D and %0A; a null URL is left out.
    ``date`` is when the pages were captured.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    marked = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("n"), F.sha2(payload, 256).alias("digest")
    )
    repeated = (
        marked.where(F.col("n") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and first is not null")
        .select("digest", "first")
    )
    placed = join_checked_small(marked, stored(repeated), on="digest", how="left")
    revisit = F.expr("first is not null and not page_id <=> first")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    def line(field: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{field}: "), value), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n", F.lit(BLANK_LINE))
    record = F.concat(
        F.lit(f"{BEGIN}WARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, name("first"))),
        line("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("n"))).cast("string")),
        F.lit(BLANK_LINE),
        http,
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    placed.select(record.alias("value")).write.option("lineSep", BLANK_LINE).text(folder)


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def _parsed(text: DataFrame) -> DataFrame:
    """Add what the record that begins with ``value`` would be; ``length`` is null if none can."""
    head = F.substring_index("value", BLANK_LINE, 1)
    length = _field(head, "Content-Length").try_cast("long")
    both = F.substring_index("value", BLANK_LINE, 2)  # the HTTP header too
    text = text.withColumns({"head": head, "start": F.octet_length(head) + 4, "block": length})
    is_http = _field(F.col("head"), "Content-Type").startswith("application/http")
    text = text.withColumns(
        {
            "length": F.expr("start + block + 4"),
            "skipped": F.when(is_http, F.octet_length(both) + 4).otherwise(F.col("start")).cast("int"),
            "record_type": _field(F.col("head"), "WARC-Type"),
        }
    )
    payload = F.expr("substring(cast(value as binary), skipped + 1, cast(greatest(length - 4 - skipped, 0) as int))")
    revisit = F.col("record_type") == "revisit"
    http_length = F.regexp_extract_all(both, F.lit(r"(?im)^Content-Length: *([0-9]+)"), 1)
    return text.withColumns(
        {
            "record_id": _field(F.col("head"), "WARC-Record-ID"),
            "target_uri": _field(F.col("head"), "WARC-Target-URI"),
            "refers_to": _field(F.col("head"), "WARC-Refers-To"),
            "payload": F.when(~revisit, payload),
            "payload_digest": F.when(revisit, F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha256:", "")).otherwise(
                F.sha2(payload, 256)
            ),
            "payload_bytes": F.when(revisit, F.get(http_length, F.lit(1)).try_cast("long")).otherwise(F.octet_length(payload)).cast("long"),
        }
    ).drop("head", "start", "block", "skipped")


_FOUND = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes"]


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The text of the archives, cut where :data:`BEGIN` occurs; ``row`` orders the pieces of a split."""
    return spark.read.option("lineSep", BEGIN).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        (F.octet_length("value") + len(BEGIN)).cast("long").alias("size"),
        "value",
    )


def _located(pieces: DataFrame) -> DataFrame:
    """Add ``at``, the place in its file where a piece begins, from the sizes of those before it."""
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = pieces.groupBy("file", "split").agg(F.sum("size").alias("total"))
    bases = splits.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    before = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inside = pieces.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return inside.join(bases, ["file", "split"]).withColumn("at", F.col("at") + F.col("base")).drop("base")


def _on_the_chain(places: DataFrame) -> DataFrame:
    """The rows of ``places`` (``file, split, row, at, next``) that the chain from the file's start reaches."""
    order = Window.partitionBy("file", "split").orderBy("row")
    first = F.when(F.lag("next").over(order).eqNullSafe(F.col("at")), None).otherwise(F.col("at"))
    linked = stored(places.withColumn("first", first).withColumn("first", F.max("first").over(order)))
    # A stretch is a chain of places that each lead to the following one; only its end leads elsewhere.
    ends = linked.groupBy("file", "first").agg(F.max("next").alias("at"))
    hops = stored(
        ends.join(linked.select("file", "at", F.col("first").alias("to")), ["file", "at"]).select("file", "first", "to", "at")
    )
    reached = linked.where(F.col("at") == len(BEGIN)).select("file", "first", "at")
    newest = reached = stored(reached)
    while not newest.isEmpty():
        newest = stored(reached.join(hops.withColumnRenamed("at", "entry"), ["file", "first"]).select("file", F.col("to").alias("first"), F.col("entry").alias("at")))
        reached = stored(reached.union(newest))
        further = hops.select("file", F.col("first").alias("to"), F.col("to").alias("beyond"), F.col("at").alias("entry"))
        hops = stored(hops.join(further, ["file", "to"]).select("file", "first", F.col("beyond").alias("to"), F.col("entry").alias("at")))
    entries = reached.select("file", "first", F.col("at").alias("entry"))
    return linked.join(entries, ["file", "first"]).where("at >= entry and next is not null").drop("entry", "first")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records of the uncompressed WARC files in ``folder``, of any size.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest``
    (SHA-256), ``payload_bytes`` and, unless ``payloads`` is false, the ``payload`` in bytes. Digest
    and size of a revisit are those it states, and its payload is null; all others come from the
    payload itself. Missing fields are null. What follows damage in a file, or a last record that
    breaks off, is not read.
    """
    narrow = stored(_parsed(_pieces(spark, folder)).drop("value", "payload"))
    located = _located(narrow).withColumn("next", F.col("at") + F.col("length") + len(BEGIN))
    chain = stored(_on_the_chain(located))
    whole = chain.where("size - {} >= length".format(len(BEGIN)))
    broken = chain.where("size - {} < length".format(len(BEGIN)))  # the payload holds BEGIN itself
    if not payloads and broken.isEmpty():
        return whole.select(*_FOUND)

    # Pieces are read again with their text: of all files, or of those with such payloads.
    pieces = _pieces(spark, folder)
    if not payloads:
        pieces = pieces.join(broken.select("file").distinct(), "file", "left_semi")
    text = stored(pieces)
    places = _located(text.drop("value")).join(chain.select("file", "at", F.col("length").alias("wanted")), ["file", "at"], "left")
    so_far = Window.partitionBy("file", "split").orderBy("row")
    begun = F.max(F.when(F.col("wanted").isNotNull(), F.col("at")))
    carried = places.groupBy("file", "split").agg(begun.alias("last"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("file", "split", F.max("last").over(earlier).alias("last"))
    owned = places.withColumn("own", begun.over(so_far)).join(carried, ["file", "split"]).select(
        "file", "split", "row", "at", F.coalesce("own", "last").alias("record")
    )
    joined = (
        text.join(owned, ["file", "split", "row"])
        .where("record is not null")
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select("file", F.col("record").alias("at"), F.array_join("parts.value", BEGIN).alias("value"))
    )
    assembled = _parsed(joined).where("octet_length(value) >= length")
    if payloads:
        return assembled.select(*_FOUND, "payload")
    return whole.select(*_FOUND).union(assembled.join(broken.select("file", "at"), ["file", "at"], "left_semi").select(*_FOUND))

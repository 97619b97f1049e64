"""Pages written as web archives and read back, with payloads that look like records themselves."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from keytally.llm.warc import BEGIN, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, payload int, digest int, first int"


def _record(text: str) -> str:
    return f"{BEGIN}WARC-Type: response\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n"


# Made up to mislead a reader that takes every beginning for a record.
TRICKS = [
    BEGIN, f"{BEGIN * 3}x", _record("whole record inside"), _record("a") + _record("b") * 3 + "tail", f"x{BEGIN}Content-Length: 99999\r\n\r\n",
    f"{BEGIN}Content-Length: 12\r\n\r\n", f"{BEGIN}Content-Length: 999999999999999999999\r\n\r\n", "\r\n\r\n", "\r\n\r\nHTTP/1.1", "é\r\n" * 40,
]


def _expected(rows):
    firsts = {}
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        if len(data) >= 100 and page_id is not None:
            firsts[data] = min(page_id, firsts.get(data, page_id))
    found = []
    for page_id, url, html, *_ in rows:
        data = (html or "").encode()
        first = firsts.get(data, page_id)
        found.append(
            (
                f"<urn:page:{'' if page_id is None else page_id}>", "response" if first == page_id else "revisit",
                url and url.replace("\n", "%0A"), None if first == page_id else f"<urn:page:{first}>",
                hashlib.sha256(data).hexdigest(), len(data), data if first == page_id else None,
            )
        )
    return found


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_archives_give_back_every_page(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    texts = TRICKS + [None, "", "a" * 99, "b" * 100, "c" * 9_000] + ["".join(rng.choices("<p>é \r\n", k=rng.randrange(400))) for _ in range(60)]
    texts += ["".join(rng.choices(TRICKS, k=5)) for _ in range(30)]
    rows = [(i, f"http://x.example/{i}", text, 1, 2, 3) for i, text in enumerate(texts)]
    rows += [(i, None, "b" * 100, 1, 2, 3) for i in range(5, 40)] + [(7, "a\nb", "b" * 100, 0, 0, 0), (None, "", "b" * 100, 0, 0, 0), (None, "", "d" * 100, 0, 0, 0)]
    rows = [(row[0], row[1] or None, *row[2:]) for row in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/pages")
    write_warc(spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/warc")
    old = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        full = read_warc(spark, f"{tmp_path}/warc").collect()
        short = read_warc(spark, f"{tmp_path}/warc", payloads=False).collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    expected = _expected(rows)
    assert Counter((*row[:6], row[6] and bytes(row[6])) for row in full) == Counter((*row[:6], row[6] or (b"" if row[6] == b"" else None)) for row in expected)
    assert Counter(map(tuple, short)) == Counter(row[:6] for row in expected)


def test_an_empty_table_and_a_damaged_file(spark, tmp_path):
    write_warc(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged/a.warc").write_bytes((_record("one") + _record("two") + "junk" + _record("lost")).encode())
    (tmp_path / "damaged/b.warc").write_bytes((_record("three") + _record("four")[:-9]).encode())
    (tmp_path / "damaged/c.warc").write_bytes(("junk" + _record("lost")).encode())
    found = {bytes(row.payload) for row in read_warc(spark, f"{tmp_path}/damaged").collect()}
    assert found == {b"one", b"two", b"three"}

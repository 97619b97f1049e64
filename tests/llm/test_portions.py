from __future__ import annotations

import pyarrow as pa

from keytally.llm.words import portions


def test_portions_keep_every_row_in_order_and_bound_their_text():
    texts = ["a" * 5, None, "", "é" * 10, "c", "d" * 3, None]
    batch = pa.RecordBatch.from_pydict({"text": texts, "row": range(len(texts))})
    found = list(portions([batch, batch.slice(0, 0), batch.slice(3)], 8))
    assert [x for part in found for x in part.column("row").to_pylist()] == [*range(7), *range(3, 7)]
    for part in found:
        size = sum(len((x or "").encode()) for x in part.column("text").to_pylist())
        assert size <= 8 or sum(map(bool, part.column("text").to_pylist())) == 1

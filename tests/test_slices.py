"""Tasks that read long texts turn only a few of them into Python objects at a time."""

import datetime as dt

import pyarrow as pa

from rowhouse.operators import pages
from rowhouse.workers import SLICE_BYTES, SLICE_ROWS, in_slices


def page_batch(html: str, n: int) -> pa.RecordBatch:
    """Made-up fetches of one page."""
    columns = {"page_id": range(n), "run_id": [1] * n, "url": ["https://nhaban.example/ban-nha/p1"] * n}
    return pa.RecordBatch.from_pydict(
        {k: list(v) for k, v in columns.items()} | {"fetched_at": [dt.datetime(2024, 1, 1)] * n, "html": [html] * n}
    )


def test_slices_hold_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(k))}) for k in (0, 1, 7)]
    parts = [part.column("n").to_pylist() for part in in_slices(iter(batches), 3)]
    assert parts == [[0], [0, 1, 2], [3, 4, 5], [6]]


def test_slices_of_long_texts_hold_few_bytes():
    texts = ["a" * 1000, *["b" * 10] * 50, "c" * 5000, None, "d"]
    parts = list(in_slices(iter([pa.RecordBatch.from_pydict({"text": texts})]), rows=40, size=1500))
    assert [text for part in parts for text in part.column("text").to_pylist()] == texts
    assert all(part.num_rows == 1 or (part.num_rows <= 40 and part.nbytes <= 1500) for part in parts)


def test_long_pages_are_parsed_a_few_at_a_time():
    html = "<p>" + "nhà " * (SLICE_BYTES // 10) + '<p id="more1">bán nhà</p>'
    parse = pages._detail_parser(pages.ATTRIBUTE_LABELS, pages.METADATA_LABELS, pages.SITE_LAYOUT)
    parts = list(parse(iter([page_batch(html, 6)])))
    assert [part.num_rows for part in parts] == [1] * 6
    assert {row["description"] for part in parts for row in part.to_pylist()} == {"bán nhà"}


def test_index_pages_are_parsed_in_slices():
    n = 2 * SLICE_ROWS + 1
    html = '<a class="card-cm" href="/x"><div class="price">3 tỷ</div></a>'
    parts = list(pages._index_parser(pages.SITE_LAYOUT)(iter([page_batch(html, n)])))
    assert [part.num_rows for part in parts] == [SLICE_ROWS, SLICE_ROWS, 1]
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["page_id"] for row in rows] == list(range(n))
    assert {(c["detail_url"], c["price"]) for row in rows for c in row["cards"]} == {("https://nhaban.example/x", "3 tỷ")}


def test_detail_pages_are_parsed_in_slices():
    parse = pages._detail_parser(pages.ATTRIBUTE_LABELS, pages.METADATA_LABELS, pages.SITE_LAYOUT)
    parts = list(parse(iter([page_batch('<p id="more1">bán nhà</p>', SLICE_ROWS + 1)])))
    assert [part.num_rows for part in parts] == [SLICE_ROWS, 1]
    assert {row["description"] for part in parts for row in part.to_pylist()} == {"bán nhà"}

"""Page extraction on hand-built pages. All markup, URLs and listings are made up for
the tests; they imitate the site's layout with its irregularities (unclosed tags,
entities, padding, relative and foreign links, truncated bodies, repeated fetches)."""

import datetime

import pytest

from pyspark.sql import functions as F

from rowhouse.operators import pages as P
from rowhouse.operators.html_tree import parse
from rowhouse.plans import crawl

SITE = "https://nhaban.example"


def card(href, title="T", location="Quận 1, Hà Nội", area="50 m²", price="3 tỷ", close=True):
    h = f' href="{href}"' if href is not None else ""
    body = (
        f'<a class="card-cm x"{h}><div class="card-content"><h3>{title}</h3>'
        f'<div class="description">{location}<span class="icon"></span></div>'
        f'<div class="description-tag"><div class="description-item">{area}</div>'
        f'<div class="description-item">Hướng Nam</div></div>'
        + (f'<div class="price">{price}</div>' if price is not None else "")
        + "</div>"
    )
    return body + ("</a>" if close else "")


INDEX_1 = (
    "<html><head><base href='/ban-nha/'></head><body><div class='list'>"
    + card("ban-a-pr1", title="\n\t\tBán &amp; mua\n\t", location="\n   Quận 1 ,\n\t  Hà   Nội, Việt Nam ", price="\n  18,5 tỷ \n")
    + card("https://NHABAN.example/ban-nha/b-pr2?utm=1&a=2#top", area="67 m2")
    + card("https://m.nhaban.example/ban-nha/c-pr3")
    + card("https://other.example/x-pr4")
    + card(None)
    + card("ban-a-pr1", location="Chỉ quận")
    + "<p>note<div class='card-cm-wrap'>" + card("/ban-nha/d-pr5", price=None, close=False)
    + card("/ban-nha/e-pr6?a=2&utm=1")
    + "</div></body></html>"
)
INDEX_2 = "<html><body>" + card("/ban-nha/b-pr2?a=2&utm=1") + card("/ban-nha/f-pr7", title="cut") + "<div class='pri"

DETAIL = """<html><body>
<div class="slide-description col-md-12"><div class="footer">
  Đường  Hoa Sữa, Phường 3 </div></div>
<div class="col"><div class="line"><div class="line-label">Pháp lý:</div><div class="other">x</div>
<div class="line-text">\n Sổ đỏ/ Sổ hồng\t\n</div></div>
<div class="line"><div class="line-label">Số
 phòng ngủ</div><div class="line-text">3 phòng</div></div>
<div class="line"><div class="line-label"><b>Số toilet</b></div><div class="line-text">\tA\tB </div></div></div>
<div class="col"><div class="label">Ngày đăng</div><div class="value">\n\t05/10/2024\n</div></div>
<div class="col"><div class="label">Mã tin</div><div class="value">20000001</div></div>
<div id="more1">\n  Nhà đẹp &amp; rộng.<br>Dòng hai<p>Xem thêm</div>
</body></html>"""

T0 = datetime.datetime(2024, 12, 4, 1, 0, 0)


def page_rows():
    def row(pid, url, html, status=200, minutes=0, run=7):
        return (pid, run, url, T0 + datetime.timedelta(minutes=minutes), status, html)

    return [
        row(1, f"{SITE}/ban-nha/p1", INDEX_1),
        row(2, f"{SITE}/ban-nha/p2", "<html>old</html>", minutes=0),
        row(3, f"{SITE}/ban-nha/p2", INDEX_2, minutes=5),
        row(4, f"{SITE}/ban-nha/ban-a-pr1", DETAIL, minutes=9),
        row(5, f"{SITE}/ban-nha/ban-a-pr1", "<html><div id='more1'>older</div></html>", minutes=3),
        row(6, f"{SITE}/ban-nha/b-pr2?utm=1&a=2", DETAIL.replace("20000001", "20000002"), minutes=7),
        row(7, f"{SITE}/ban-nha/d-pr5", None, status=503),
        row(8, f"{SITE}/ban-nha/e-pr6?utm=1&a=2#x", "<html>not found</html>", status=404),
        row(9, "https://other.example/x", "<html></html>"),
    ]


@pytest.fixture(scope="module")
def archive(spark):
    return spark.createDataFrame(
        page_rows(), "page_id bigint, run_id bigint, url string, fetched_at timestamp, http_status int, html string"
    )


def test_tree_builder_tolerates_broken_markup():
    root = parse("<div><p>a<div class='x'>b</div><a href='1'>c<a href='2'>d</div><br><span>e")
    tags = [n.tag for n in root.iter()]
    assert tags == ["#document", "div", "p", "div", "a", "a", "br", "span"]
    anchors = [n for n in root.iter() if n.tag == "a"]
    assert [a.attrs["href"] for a in anchors] == ["1", "2"]
    assert anchors[1].parent.tag == "div"


def test_cards_in_document_order(spark, archive):
    cards = P.card_rows(P.parsed_index_pages(archive)).orderBy("page_no", "card_pos").collect()
    p1 = [c for c in cards if c["page_no"] == 1]
    assert [c["card_pos"] for c in p1] == list(range(8))
    assert p1[4]["href"] is None and p1[4]["detail_url"] is None
    assert p1[0]["detail_url"] == f"{SITE}/ban-nha/ban-a-pr1"
    assert p1[1]["detail_url"] == "https://NHABAN.example/ban-nha/b-pr2?utm=1&a=2#top"
    p2 = [c for c in cards if c["page_no"] == 2]
    # The latest fetch of p2 is used; its second card is cut off by the truncated body.
    assert [c["href"] for c in p2] == ["/ban-nha/b-pr2?a=2&utm=1", "/ban-nha/f-pr7"]


def test_card_fields(spark, archive):
    rows = P.card_fields(P.card_rows(P.parsed_index_pages(archive)))
    got = {(r["page_no"], r["card_pos"]): r for r in rows.collect()}
    first = got[(1, 0)]
    assert first["title"] == "Bán & mua"
    assert (first["district"], first["city"]) == ("Quận 1", "Hà Nội")
    assert first["price_text"] == "18,5 tỷ" and first["area_text"] == "50 m²"
    assert (got[(1, 5)]["district"], got[(1, 5)]["city"]) == ("Chỉ quận", None)
    assert got[(1, 6)]["price_text"] is None


def test_domain_filter_canonical_urls_and_dedupe(spark, archive):
    kept = P.kept_cards(P.card_fields(P.card_rows(P.parsed_index_pages(archive))))
    assert {r["card_pos"] for r in kept.where("page_no = 1").collect()} == {0, 1, 2, 5, 6, 7}
    deduped = {r["canonical_url"]: (r["page_no"], r["card_pos"]) for r in P.dedupe_links(kept).collect()}
    assert deduped == {
        f"{SITE}/ban-nha/ban-a-pr1": (1, 0),
        f"{SITE}/ban-nha/b-pr2?a=2&utm=1": (1, 1),
        "https://m.nhaban.example/ban-nha/c-pr3": (1, 2),
        f"{SITE}/ban-nha/d-pr5": (1, 6),
        f"{SITE}/ban-nha/e-pr6?a=2&utm=1": (1, 7),
        f"{SITE}/ban-nha/f-pr7": (2, 1),
    }


def test_detail_fields(spark, archive):
    details = {r["url"]: r for r in P.detail_fields(P.parsed_detail_pages(archive)).collect()}
    d = details[f"{SITE}/ban-nha/ban-a-pr1"]
    assert d["legal_text"] == "Sổ đỏ/ Sổ hồng"
    assert d["bedrooms_text"] is None
    assert d["bathrooms_text"] == "A\tB"
    assert (d["posted_text"], d["listing_code"]) == ("05/10/2024", "20000001")
    assert d["street"] == "Hoa Sữa"
    assert d["description"] == "Nhà đẹp & rộng."
    assert "https://other.example/x" in details


def test_join_and_unmatched(spark, archive):
    cards = P.card_fields(P.card_rows(P.parsed_index_pages(archive)))
    deduped = P.dedupe_links(P.kept_cards(cards), carry=["title", "district", "city", "area_text", "price_text"])
    details = P.detail_fields(P.parsed_detail_pages(archive))
    joined = {r["detail_url"]: r for r in P.join_card_detail(deduped, details).collect()}
    assert set(joined) == {f"{SITE}/ban-nha/ban-a-pr1", f"{SITE}/ban-nha/b-pr2?a=2&utm=1"}
    a = joined[f"{SITE}/ban-nha/ban-a-pr1"]
    assert (a["listing_code"], a["title"], a["city"]) == ("20000001", "Bán & mua", "Hà Nội")
    assert joined[f"{SITE}/ban-nha/b-pr2?a=2&utm=1"]["listing_code"] == "20000002"
    unmatched = {r["canonical_url"]: r["reason"] for r in P.unmatched_cards(P.dedupe_links(P.kept_cards(cards)), archive).collect()}
    assert unmatched == {
        "https://m.nhaban.example/ban-nha/c-pr3": "not_fetched",
        f"{SITE}/ban-nha/d-pr5": "error_status",
        f"{SITE}/ban-nha/e-pr6?a=2&utm=1": "error_status",
        f"{SITE}/ban-nha/f-pr7": "not_fetched",
    }


def test_seed_urls_and_fetch_health(spark, archive):
    runs = spark.createDataFrame([(7, f"{SITE}/ban-nha/p{{n}}"), (8, f"{SITE}/ban-nha/p{{n}}")], "run_id bigint, seed_template string")
    seeds = P.seed_urls(runs, archive, 1, 3).collect()
    assert len(seeds) == 6
    assert {(r["run_id"], r["page_no"]) for r in seeds if r["fetched"]} == {(7, 1), (7, 2)}
    health = {(r["run_id"], r["kind"]): r for r in P.page_fetch_health(archive).collect()}
    assert health[(7, "index")]["n_refetched"] == 1 and health[(7, "index")]["n_urls"] == 2
    assert health[(7, "detail")]["n_unavailable"] == 1 and health[(7, "detail")]["n_not_found"] == 1
    assert health[(7, "other")]["n_fetches"] == 1


def _shape(node):
    out = []
    stack = [(node, 0)]
    while stack:
        n, depth = stack.pop()
        if isinstance(n, str):
            out.append((depth, "#text", n))
            continue
        out.append((depth, n.tag, tuple(sorted(n.attrs.items()))))
        stack.extend((c, depth + 1) for c in reversed(n.children))
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_tokenizers_agree_on_stored_pages(sample):
    import os

    import duckdb

    from rowhouse.operators.html_tree import parse_stdlib
    from tests.conftest import data_root

    path = os.path.join(data_root(), sample, "crawl_pages.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {sample} pages")
    pages = duckdb.execute(f"SELECT html FROM read_parquet('{path}') WHERE html IS NOT NULL").fetchall()
    assert pages
    for (html,) in pages:
        assert _shape(parse(html)) == _shape(parse_stdlib(html))


def test_unfinished_tag_gives_no_text():
    for rest in ("<span cla", "</di", '<a title="x>y</a></div>', "<b"):
        price = list(parse(f'<div class="price">{rest}').iter())[-1]
        assert price.tag == "div" and price.children == []
    link = list(parse('<a href=x"y>1 < 2</a><i a= "b>c" d>e</i>').iter())[1:]
    assert [(n.tag, n.attrs.get("a"), n.first_text()) for n in link] == [("a", None, "1 < 2"), ("i", "b>c", "e")]


def test_pages_without_a_body_were_not_fetched(spark, archive):
    bodiless = archive.withColumn("html", F.lit(None).cast("string")).withColumn("http_status", F.lit(200))
    assert P.detail_fields(P.parsed_detail_pages(bodiless)).collect() == []
    assert P.parsed_index_pages(bodiless).collect() == []


def test_every_card_is_matched_or_not(spark, odd_dir):
    links = crawl.dedupe_links(spark, odd_dir).count()
    assert links == crawl.join_card_detail(spark, odd_dir).count() + crawl.unmatched_cards(spark, odd_dir).count()

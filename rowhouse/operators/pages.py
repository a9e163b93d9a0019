"""Listing extraction from stored crawl pages.

Index pages hold listing cards (``a.card-cm``) and detail pages hold a listing's
attributes. Each fetched page is parsed once, where it is stored, by an Arrow-batched
``mapInArrow`` pass, a few pages at a time, that emits only the small extracted values; the HTML itself is
never shuffled. Choosing the latest fetch of each URL, exploding cards, text clean-up,
link canonicalisation, deduplication and the card/detail join are then ordinary
DataFrame operations on those small rows.

Selectors and labels are parameters with the site's defaults.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.functions import text
from rowhouse.operators.html_tree import Node, parse
from rowhouse.workers import in_slices, ship_by_value

ship_by_value("rowhouse.operators.html_tree", __name__)

# URL of an index page of the crawled site: the listing section plus a page number.
INDEX_URL_PATTERN = r"^https://nhaban\.example/ban-nha/p[0-9]+\z"
SITE_DOMAINS = ("nhaban.example",)

# Labels of the detail page, as shown on the site.
ATTRIBUTE_LABELS = {
    "legal_text": "Pháp lý",
    "bedrooms_text": "Số phòng ngủ",
    "bathrooms_text": "Số toilet",
}
METADATA_LABELS = {"posted_text": "Ngày đăng", "listing_code": "Mã tin"}


@dataclass(frozen=True)
class PageLayout:
    """Where the site puts each value: element classes and ids of its pages."""

    # Index pages: card element class, and inside a card the title holder (an h3 within
    # it), location, area list and first area item, and price.
    card: str = "card-cm"
    card_content: str = "card-content"
    location: str = "description"
    area_list: str = "description-tag"
    area_item: str = "description-item"
    price: str = "price"
    # Detail pages: labelled lines (col > line > line-label / line-text), label/value
    # blocks (col > label / value), the address line (footer inside an element with
    # both address classes) and the description element's id.
    column: str = "col"
    line: str = "line"
    line_label: str = "line-label"
    line_text: str = "line-text"
    block_label: str = "label"
    block_value: str = "value"
    address_classes: tuple = ("slide-description", "col-md-12")
    address_line: str = "footer"
    description_id: str = "more1"


SITE_LAYOUT = PageLayout()

PAGE_KEYS = ("page_id", "run_id", "url", "fetched_at")
CARDS = pa.list_(
    pa.struct([(c, pa.string()) for c in ("href", "detail_url", "title", "location", "area", "price")])
)
CARD_SCHEMA = (
    "array<struct<href:string,detail_url:string,title:string,location:string,"
    "area:string,price:string>>"
)
INDEX_PARSE_SCHEMA = (
    f"page_id bigint, run_id bigint, url string, fetched_at timestamp, cards {CARD_SCHEMA}"
)

# --- per-page helpers (run inside the Python workers) ----------------------------------


def _first(nodes) -> Node | None:
    return next(iter(nodes), None)


def _text_of(node: Node | None) -> str | None:
    return None if node is None else node.first_text()


def card_values(card: Node, page_base: str | None, layout: PageLayout = SITE_LAYOUT) -> dict:
    """Raw first-text values of one card and its resolved link."""
    inside = list(card.iter())
    title = _first(
        n
        for n in inside
        if n.tag == "h3"
        and any(a.tag == "div" and a.has_class(layout.card_content) for a in _ancestors_within(n, card))
    )
    location = _first(n for n in inside if n.tag == "div" and n.has_class(layout.location))
    area = _first(
        n
        for n in inside
        if n.tag == "div"
        and n.has_class(layout.area_item)
        and n.parent is not None
        and n.parent.tag == "div"
        and n.parent.has_class(layout.area_list)
        and _first(s for s in n.parent.elements() if s.tag == "div") is n
    )
    price = _first(n for n in inside if n.tag == "div" and n.has_class(layout.price))
    href = card.attrs.get("href")
    detail_url = urljoin(page_base, href) if href and page_base else None
    return {
        "href": href,
        "detail_url": detail_url,
        "title": _text_of(title),
        "location": _text_of(location),
        "area": _text_of(area),
        "price": _text_of(price),
    }


def _ancestors_within(node: Node, top: Node):
    for a in node.ancestors():
        yield a
        if a is top:
            return


def index_page_values(html: str, page_url: str, layout: PageLayout = SITE_LAYOUT) -> list[dict]:
    """Cards of an index page in document order, links resolved against the page
    (or its ``<base href>``)."""
    root = parse(html)
    base = _first(n for n in root.iter() if n.tag == "base" and "href" in n.attrs)
    page_base = urljoin(page_url, base.attrs["href"]) if base is not None else page_url
    cards = [n for n in root.iter() if n.tag == "a" and n.has_class(layout.card)]
    return [card_values(c, page_base, layout) for c in cards]


def _line_value(elements: list[Node], label: str, layout: PageLayout) -> str | None:
    for node in elements:
        if not (node.tag == "div" and node.class_is(layout.line_label) and label in node.full_text()):
            continue
        anc = list(node.ancestors())
        line_idx = next((i for i, a in enumerate(anc) if a.tag == "div" and a.class_is(layout.line)), None)
        if line_idx is None:
            continue
        if not any(a.tag == "div" and a.class_is(layout.column) for a in anc[line_idx + 1 :]):
            continue
        siblings = node.parent.elements()
        after = siblings[siblings.index(node) + 1 :]
        target = _first(s for s in after if s.tag == "div" and s.class_is(layout.line_text))
        if target is not None:
            return target.first_text()
    return None


def _block_value(cols: list[Node], label: str, layout: PageLayout) -> str | None:
    for col in cols:
        kids = col.elements()
        if any(
            k.tag == "div" and k.class_is(layout.block_label) and label in (k.first_text() or "")
            for k in kids
        ):
            value = _first(k for k in kids if k.tag == "div" and k.class_is(layout.block_value))
            return _text_of(value)
    return None


def detail_page_values(
    html: str, attribute_labels: dict, metadata_labels: dict, layout: PageLayout = SITE_LAYOUT
) -> dict:
    """Raw first-text values of a detail page: labelled lines, label/value blocks,
    address line and description (one walk over the page's elements)."""
    elements = list(parse(html).iter())
    divs = [n for n in elements if n.tag == "div"]
    labels = [n for n in divs if n.class_is(layout.line_label)]
    cols = [n for n in divs if n.class_is(layout.column)]
    out = {k: _line_value(labels, label, layout) for k, label in attribute_labels.items()}
    out.update({k: _block_value(cols, label, layout) for k, label in metadata_labels.items()})
    holder = _first(
        n
        for n in divs
        if n.has_class(layout.address_line)
        and any(a.tag == "div" and all(a.has_class(c) for c in layout.address_classes) for a in n.ancestors())
    )
    out["address"] = _text_of(holder)
    out["description"] = _text_of(_first(n for n in elements if n.attrs.get("id") == layout.description_id))
    return out


def _index_parser(layout: PageLayout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            pages = zip(batch.column("html"), batch.column("url"))
            cards = [index_page_values(html.as_py(), url.as_py(), layout) for html, url in pages]
            columns = [*(batch.column(c) for c in PAGE_KEYS), pa.array(cards, CARDS)]
            yield pa.RecordBatch.from_arrays(columns, names=[*PAGE_KEYS, "cards"])

    return run


def _detail_parser(attribute_labels: dict, metadata_labels: dict, layout: PageLayout):
    keys = [*attribute_labels, *metadata_labels, "address", "description"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [
                detail_page_values(html.as_py(), attribute_labels, metadata_labels, layout)
                for html in batch.column("html")
            ]
            columns = [batch.column(c) for c in PAGE_KEYS] + [pa.array([v[k] for v in found], pa.string()) for k in keys]
            yield pa.RecordBatch.from_arrays(columns, names=[*PAGE_KEYS, *keys])

    return run


# --- Spark-side steps -----------------------------------------------------------------


def page_kind(url: Column) -> Column:
    """'index' for the site's numbered listing pages, otherwise 'detail'."""
    return F.when(url.rlike(INDEX_URL_PATTERN), F.lit("index")).otherwise(F.lit("detail"))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page (status 200 and a body), with their kind."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        "page_id", "run_id", "url", "fetched_at", "html", page_kind(F.col("url")).alias("kind")
    )


def scan_pages(pages: DataFrame) -> DataFrame:
    """One stored body per (run_id, url): the latest 200 fetch with a body.

    Ties on fetched_at go to the greatest page_id. The few superseded fetches are found
    without their bodies and then taken out by page_id.
    """
    ok = ok_pages(pages)
    fetches = ok.select("run_id", "url", "page_id", "fetched_at")
    repeated = (
        fetches.groupBy("run_id", "url")
        .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("_latest"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    superseded = fetches.join(repeated, ["run_id", "url"]).where("page_id <> _latest").select("page_id")
    return ok.join(superseded, "page_id", "left_anti").select("run_id", "url", "page_id", "kind", "html")


def _latest(parsed: DataFrame, payload: Sequence[str]) -> DataFrame:
    chosen = parsed.groupBy("run_id", "url").agg(
        F.max_by(F.struct("page_id", "fetched_at", *payload), F.struct("fetched_at", "page_id")).alias("_p")
    )
    return chosen.select("run_id", "url", "_p.*")


def _with_html(pages: DataFrame) -> DataFrame:
    """What the page parsers read, in the types that they return."""
    return pages.select(
        F.col("page_id").cast("long"),
        F.col("run_id").cast("long"),
        "url",
        F.col("fetched_at").cast("timestamp"),
        "html",
    )


def parsed_index_pages(pages: DataFrame, layout: PageLayout = SITE_LAYOUT) -> DataFrame:
    """Chosen index pages with their raw card values: (run_id, url, page_id, cards)."""
    index = ok_pages(pages).where(F.col("kind") == "index")
    parsed = _with_html(index).mapInArrow(
        _index_parser(layout), INDEX_PARSE_SCHEMA
    )
    return _latest(parsed, ["cards"])


def parsed_detail_pages(
    pages: DataFrame,
    attribute_labels: dict = ATTRIBUTE_LABELS,
    metadata_labels: dict = METADATA_LABELS,
    layout: PageLayout = SITE_LAYOUT,
) -> DataFrame:
    """Chosen detail pages with raw values: (run_id, url, page_id, <labels>, address,
    description)."""
    detail = ok_pages(pages).where(F.col("kind") == "detail")
    schema = (
        "page_id bigint, run_id bigint, url string, fetched_at timestamp, "
        + ", ".join(f"{k} string" for k in [*attribute_labels, *metadata_labels])
        + ", address string, description string"
    )
    parsed = _with_html(detail).mapInArrow(
        _detail_parser(attribute_labels, metadata_labels, layout), schema
    )
    keys = [*attribute_labels, *metadata_labels, "address", "description"]
    return _latest(parsed, keys)


def card_rows(index_pages: DataFrame) -> DataFrame:
    """One row per card: run_id, page_url, page_no, card_pos and the raw values."""
    exploded = index_pages.select(
        "run_id",
        F.col("url").alias("page_url"),
        F.regexp_extract("url", r"/p([0-9]+)$", 1).cast("bigint").alias("page_no"),
        F.posexplode("cards").alias("card_pos", "_c"),
    )
    return exploded.select(
        "run_id", "page_url", "page_no", F.col("card_pos").cast("int"), "_c.*"
    )


def card_fields(cards: DataFrame) -> DataFrame:
    """Clean card text: title/area/price stripped of layout, location split into
    district and city."""
    location = text.collapse_whitespace(text.strip_layout(F.col("location"), tabs=False))
    district, city = text.split_location(location)
    return cards.select(
        "run_id",
        "page_url",
        "page_no",
        "card_pos",
        "href",
        "detail_url",
        text.strip_layout(F.col("title")).alias("title"),
        district.alias("district"),
        city.alias("city"),
        text.strip_layout(F.col("area")).alias("area_text"),
        text.strip_layout(F.col("price")).alias("price_text"),
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL (null when there is none)."""
    host = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def allowed_domain(url: Column, domains: Sequence[str] = SITE_DOMAINS) -> Column:
    """True when the URL's host is one of ``domains`` or a subdomain of one."""
    host = url_host(url)
    conds = [(host == d.lower()) | host.endswith("." + d.lower()) for d in domains]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def canonical_url(url: Column) -> Column:
    """Fragment removed, host lower-cased, query parameters sorted by their text.

    Empty parameters are dropped; without parameters there is no '?'.
    """
    no_fragment = F.substring_index(url, "#", 1)
    base = F.substring_index(no_fragment, "?", 1)
    query = F.when(
        F.instr(no_fragment, "?") > 0, F.substring(no_fragment, F.instr(no_fragment, "?") + 1, 1 << 30)
    ).otherwise(F.lit(""))
    params = F.array_sort(F.filter(F.split(query, "&"), lambda p: p != ""))
    pattern = r"^([a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?)([^/?#:]*)(.*)$"
    has_authority = base.rlike(pattern)
    lowered = F.when(
        has_authority,
        F.concat(
            F.regexp_extract(base, pattern, 1),
            F.lower(F.regexp_extract(base, pattern, 2)),
            F.regexp_extract(base, pattern, 3),
        ),
    ).otherwise(base)
    return F.when(
        F.size(params) > 0, F.concat(lowered, F.lit("?"), F.array_join(params, "&"))
    ).otherwise(lowered)


def kept_cards(cards: DataFrame, domains: Sequence[str] = SITE_DOMAINS) -> DataFrame:
    """Cards whose resolved link points to the crawled site or a subdomain."""
    return cards.where(F.col("detail_url").isNotNull() & allowed_domain(F.col("detail_url"), domains))


def dedupe_links(kept: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One card per (run_id, canonical_url): the one with the lowest (page_no, card_pos).

    ``carry`` names further card columns to keep with the chosen card. The pinned
    listing is linked from every index page; ``min_by`` with partial aggregation
    reduces it to one candidate per task before the shuffle.
    """
    keyed = kept.withColumn("canonical_url", canonical_url(F.col("detail_url")))
    best = keyed.groupBy("run_id", "canonical_url").agg(
        F.min_by(
            F.struct("page_url", "page_no", "card_pos", *carry), F.struct("page_no", "card_pos")
        ).alias("_b")
    )
    return best.select("run_id", "canonical_url", "_b.*")


def detail_fields(details: DataFrame) -> DataFrame:
    """Clean detail-page values: labelled lines keep inner tabs; metadata, address and
    description lose newlines and tabs; the street comes from the address line."""
    address = text.collapse_whitespace(text.strip_layout(F.col("address")))
    return details.select(
        "run_id",
        "url",
        "page_id",
        "fetched_at",
        *[text.strip_layout(F.col(k), tabs=False).alias(k) for k in ATTRIBUTE_LABELS],
        *[text.strip_layout(F.col(k)).alias(k) for k in METADATA_LABELS],
        text.street_name(address).alias("street"),
        text.strip_layout(F.col("description")).alias("description"),
    )


def join_card_detail(deduped: DataFrame, details: DataFrame, with_fetch_time: bool = False) -> DataFrame:
    """Raw listing records: each deduplicated card with its detail page's fields.

    ``deduped`` carries the card fields (see ``dedupe_links(carry=...)``). Both sides
    are unique on (run_id, canonical_url) before the join, so the join is one-to-one
    and free of skew; a card whose detail page was never fetched with status 200 gives
    no row. When several chosen pages share a canonical URL, the greatest page_id wins.
    ``with_fetch_time`` keeps the detail page's fetch time after run_id.
    """
    keyed = details.withColumn("canonical_url", canonical_url(F.col("url")))
    payload = [c for c in keyed.columns if c not in ("run_id", "canonical_url")]
    one = keyed.groupBy("run_id", "canonical_url").agg(
        F.max_by(F.struct(*payload), F.col("page_id")).alias("_d")
    ).select("run_id", "canonical_url", "_d.*")
    joined = deduped.join(one, ["run_id", "canonical_url"])
    return joined.select(
        "run_id",
        *(["fetched_at"] if with_fetch_time else []),
        "listing_code",
        "title",
        "street",
        "district",
        "city",
        "area_text",
        "price_text",
        "legal_text",
        "bedrooms_text",
        "bathrooms_text",
        "posted_text",
        "description",
        F.col("canonical_url").alias("detail_url"),
    )


def unmatched_cards(deduped: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicated cards without a fetched detail page, with the reason.

    'error_status' means that the URL was requested and never answered with a page.
    """
    url = canonical_url(F.col("url")).alias("canonical_url")
    details = ok_pages(pages).where(F.col("kind") == "detail")
    missing = deduped.join(details.select("run_id", url).distinct(), ["run_id", "canonical_url"], "left_anti")
    answered = (F.col("http_status") == 200) & F.col("html").isNotNull()
    seen = pages.groupBy("run_id", url).agg((F.count_if(answered) == 0).alias("_failed"))
    return missing.join(seen, ["run_id", "canonical_url"], "left").select(
        "run_id",
        "canonical_url",
        "page_url",
        "card_pos",
        F.when(F.col("_failed"), F.lit("error_status")).otherwise(F.lit("not_fetched")).alias("reason"),
    )


def seed_urls(runs: DataFrame, pages: DataFrame, first: int = 1, last: int = 44) -> DataFrame:
    """Each run's index-page URLs over a page range, flagged when fetched with status 200."""
    seeds = runs.select(
        "run_id",
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page_no"),
        "seed_template",
    ).select(
        "run_id",
        F.col("page_no").cast("int"),
        F.replace(F.col("seed_template"), F.lit("{n}"), F.col("page_no").cast("string")).alias("url"),
    )
    fetched = (
        pages.where(F.col("http_status") == 200)
        .select("run_id", "url")
        .distinct()
        .withColumn("fetched", F.lit(True))
    )
    return seeds.join(fetched, ["run_id", "url"], "left").select(
        "run_id", "page_no", "url", F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched")
    )


def page_fetch_health(pages: DataFrame, domains: Sequence[str] = SITE_DOMAINS) -> DataFrame:
    """Per (run_id, kind): fetches, distinct URLs, outcomes and re-fetched URLs."""
    host = url_host(F.col("url"))
    kind = (
        F.when(F.col("url").rlike(INDEX_URL_PATTERN), F.lit("index"))
        .when(host.isin(*[d.lower() for d in domains]), F.lit("detail"))
        .otherwise(F.lit("other"))
    )
    per_url = pages.groupBy("run_id", kind.alias("kind"), "url").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("http_status") == 200).alias("_ok"),
        F.count_if(F.col("http_status") == 404).alias("_nf"),
        F.count_if(F.col("http_status") == 503).alias("_un"),
    )
    return per_url.groupBy("run_id", "kind").agg(
        F.sum("_n").cast("bigint").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("_ok").cast("bigint").alias("n_ok"),
        F.sum("_nf").cast("bigint").alias("n_not_found"),
        F.sum("_un").cast("bigint").alias("n_unavailable"),
        F.count_if(F.col("_n") > 1).alias("n_refetched"),
    )

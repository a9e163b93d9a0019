"""Reference SQL (DuckDB dialect) for the page-archive jobs that need no HTML parsing."""

_INDEX = r"regexp_full_match(url, 'https://nhaban\.example/ban-nha/p[0-9]+')"
_HOST = r"nullif(lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)), '')"

SCAN_PAGES_SQL = f"""
SELECT run_id, url, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       CASE WHEN {_INDEX} THEN 'index' ELSE 'detail' END AS kind,
       arg_max(html, (fetched_at, page_id)) AS html
FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL
GROUP BY run_id, url
"""

SEED_URLS_SQL = """
SELECT r.run_id, CAST(t.n AS INTEGER) AS page_no, replace(r.seed_template, '{n}', CAST(t.n AS VARCHAR)) AS url,
       EXISTS (SELECT 1 FROM crawl_pages p WHERE p.run_id = r.run_id AND p.http_status = 200
               AND p.url = replace(r.seed_template, '{n}', CAST(t.n AS VARCHAR))) AS fetched
FROM crawl_runs r, range(1, 45) AS t(n)
"""

PAGE_FETCH_HEALTH_SQL = f"""
SELECT run_id, kind, CAST(sum(n) AS BIGINT) AS n_fetches, CAST(count(*) AS BIGINT) AS n_urls,
       CAST(sum(ok) AS BIGINT) AS n_ok, CAST(sum(nf) AS BIGINT) AS n_not_found,
       CAST(sum(un) AS BIGINT) AS n_unavailable, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_refetched
FROM (SELECT run_id, url,
        CASE WHEN {_INDEX} THEN 'index' WHEN {_HOST} = 'nhaban.example' THEN 'detail' ELSE 'other' END AS kind,
        count(*) AS n, count(*) FILTER (WHERE http_status = 200) AS ok,
        count(*) FILTER (WHERE http_status = 404) AS nf, count(*) FILTER (WHERE http_status = 503) AS un
      FROM crawl_pages GROUP BY ALL)
GROUP BY run_id, kind
"""

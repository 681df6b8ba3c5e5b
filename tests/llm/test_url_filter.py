"""Tests that URL verdicts match an exact blocklist lookup at any Bloom filter false positive rate."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from formbook import cli
from formbook.llm import bloom
from formbook.llm.__main__ import JOBS
from formbook.llm.url_filter import (
    SiteRule,
    canonical_url,
    drop_blocked_pages,
    classify_urls,
)
from tests.llm.corpora import CLASHING_NAMES

PAGES_SCHEMA = "page_id long, url string"


@pytest.fixture
def judged(stored):
    def classify(urls, blocklist=(), **options):
        pages, blocklist = (
            stored(list(enumerate(url_list)), PAGES_SCHEMA)
            for url_list in (urls, blocklist)
        )
        return sorted(
            classify_urls(pages, blocklist, **options).collect(),
            key=lambda row: row.page.page_id,
        )

    return classify


def test_equivalent_urls_have_same_canonical_form(table):
    expected = {
        "HTTP://WWW.Example.COM:80/a//b/?utm_source=x&z=1&a=2#top": "example.com/a/b?a=2&z=1",
        "https://guest@m.example.com.:443/a/b/index.html?a=2&z=1&": "example.com/a/b?a=2&z=1",
        "https://example.com:8080/A?reference=1": "example.com:8080/A?reference=1",
        "https://m.com/": "m.com",
        "https:///no-host": None,
        "example.com/no-scheme": None,
    }
    urls = table("url string", [(url,) for url in expected])
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


@pytest.mark.parametrize(
    ("bits_per_url", "false_hits"), [(12, range(40)), (1, range(1_000, 2_001))]
)
def test_exact_join_removes_all_false_positives(judged, bits_per_url, false_hits):
    urls = [f"https://site{i % 50}.example.com/{i}" for i in range(3_000)]
    blocklist = [
        url.replace("https://", "http://www.") + "/#top" for url in urls[::3]
    ] * 2
    rows = judged(urls, blocklist, bits_per_url=bits_per_url)
    assert [row.verdict for row in rows] == ["block", "allow", "allow"] * 1_000
    assert sum(row.possible_hit and not row.listed for row in rows) in false_hits


def test_sharded_bloom_filter_has_low_false_positive_rate(judged, monkeypatch):
    urls = [None, *[f"https://example.com/{i}" for i in range(3_000)]]
    single_shard_rows = judged(urls, urls[::3])
    monkeypatch.setattr(bloom, "SHARD_BLOCKS", 2)
    monkeypatch.setattr(bloom, "SHARDS_PER_READ", 5)
    assert judged(urls, urls[::3]) == single_shard_rows
    assert sum(row.possible_hit and not row.listed for row in single_shard_rows) < 40


def test_longest_matching_rule_applies_and_overrides_blocklist(judged):
    rules = [
        SiteRule("block", "net"),
        SiteRule("allow", "example.net", "/en/"),
        SiteRule("allow", "tie.org"),
        SiteRule("block", "tie.org"),
    ]
    expected = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "http://Éplanet/x://y.net/": ("Éplanet", "/x://y.net/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(list(expected), list(expected)[:1], rules=rules)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )
    assert rows[0].listed


def test_drop_blocked_pages_handles_edge_cases_and_preserves_columns(stored):
    long_url = "http://example.com/" + "a/" * 50_000
    allowed = [
        (None, None),
        (1, ""),
        (2, long_url + "b"),
        *[(3, "http://example.com/ok")] * 2,
    ]
    blocked = [(None, long_url), *[(4, "http://example.com/bad")] * 200]
    pages = stored(allowed + blocked, PAGES_SCHEMA, CLASHING_NAMES)
    blocklist = stored([*blocked, (None, None), (5, "")], PAGES_SCHEMA, CLASHING_NAMES)
    extra_values = ("extra",) * len(CLASHING_NAMES)
    assert Counter(drop_blocked_pages(pages, blocklist).collect()) == Counter(
        r + extra_values for r in allowed
    )


def test_handles_empty_blocklist_and_empty_input(judged):
    assert [row.verdict for row in judged(["http://example.com/"])] == ["allow"]
    assert judged([], ["http://example.com/"]) == []


def test_cli_classifies_pages_using_stored_blocklist(
    spark, stored, tmp_path, monkeypatch
):
    pages = stored(
        [(1, "http://example.com/a"), (2, "http://example.com/b")], PAGES_SCHEMA
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    pages.filter("page_id = 2").write.parquet(f"{tmp_path}/blocked_urls.parquet")
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["page_verdicts", "--data-dir", str(tmp_path), "--result", f"{tmp_path}/out"],
        JOBS,
    )
    verdicts = sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    assert verdicts == [(1, "example.com/a", "allow"), (2, "example.com/b", "block")]

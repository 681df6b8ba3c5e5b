"""Tests that salting hot keys (heavily duplicated texts or URLs) does not change results."""

import pytest

from formbook.llm.near_duplicates import find_near_duplicates
from formbook.llm.url_filter import classify_urls
from formbook.operators import joins
from tests.llm.corpora import generate_prose


@pytest.fixture(autouse=True)
def few_rows_per_salt(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)


def test_assigns_each_duplicate_of_hot_text_to_its_cluster_once(stored):
    texts = [generate_prose(1)] * 40 + [generate_prose(2)]
    result = find_near_duplicates(
        stored(list(enumerate(texts)), "doc_id long, text string")
    )
    assert sorted(result.collect()) == [
        *[(doc_id, 0, 40) for doc_id in range(40)],
        (40, 40, 1),
    ]


def test_classifies_each_page_of_hot_url_once_using_shuffled_hash_join(stored, capsys):
    urls = (
        ["http://example.com/bad"] * 40 + ["http://example.com/good"] * 20 + [None] * 10
    )
    pages = stored(list(enumerate(urls)), "page_id long, url string")
    result = classify_urls(
        pages, stored([("https://www.example.com/bad/",)], "url string")
    )
    expected = [
        (page_id, "block" if page_id < 40 else "allow") for page_id in range(70)
    ]
    assert sorted(result.select("page.page_id", "verdict").collect()) == expected
    result.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out

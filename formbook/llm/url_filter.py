"""Filter pages using site rules and a URL blocklist that may be far too large to broadcast.

Only a blocked Bloom filter built from the blocklist is broadcast. Pages with no Bloom filter match are
never shuffled, and the few possible hits go through an exact hash join that removes false positives.
URLs shared by very many pages are salted in that join to handle skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.values import evaluate_once, quoted
from formbook.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from formbook.llm.expressions import text_or_empty
from formbook.operators.joins import salted_join
from formbook.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's host and path prefix, such as ``example.com/de/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, default port, ``www.`` or ``m.`` prefix, duplicate and trailing slashes,
    index files, tracking parameters and fragment, and sorts the remaining parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(.*@)?((www|m)\.(?=.*\.[^:]))?|\.?(:80|:443)?$", ""
    )
    path = F.regexp_replace(
        F.regexp_replace(url_path(url), "/+", "/"), r"/(index\.(html?|php))?$", ""
    )
    raw_params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    params = F.sort_array(
        F.filter(
            raw_params,
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    query = F.nullif(F.array_join(params, "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    host = F.concat(F.lit("."), F.col("host"))
    path = F.col("path")
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[SiteRule] = (),
    passthrough_cols: Sequence[str] = ("page_id",),
    bits_per_url: float = BITS_PER_KEY,
) -> DataFrame:
    """Allow or block each page's ``url`` by the longest matching rule, falling back to the blocklist.

    ``listed`` is the blocklist; its ``url`` column may contain non-canonical and duplicate URLs.
    Returns ``page`` (a struct of ``passthrough_cols``, to avoid column name collisions), ``host``,
    ``path``, ``rule``, ``verdict``, ``canonical_url``, ``possible_hit`` and ``listed``. Block rules win
    ties on length. A URL that is null or lacks ``://`` has an empty host and path and is allowed.
    Duplicate pages are each classified, and an empty blocklist blocks nothing.
    """
    url = text_or_empty("url")
    join_key = evaluate_once(canonical_url(url)).alias("key")
    blocked_keys = materialize(
        listed.select(join_key).dropna().distinct(), "listed-urls"
    )
    url_parts = [url_host(url).alias("host"), url_path(url).alias("path")]
    page = F.struct(*map(quoted, passthrough_cols)).alias("page")
    parsed = materialize(pages.select(page, *url_parts, join_key), "parsed-urls")
    probed = BlockedBloomFilter.of(blocked_keys, bits_per_url).probe(parsed)
    bloom_misses = probed.filter(~F.col("possible_hit")).withColumn(
        "listed", F.lit(False)
    )
    bloom_hits = probed.filter("possible_hit")
    blocklist = blocked_keys.withColumn("listed", F.lit(True))
    checked = salted_join(
        bloom_hits, blocklist, "key", F.to_json("page"), "left", strategy="shuffle_hash"
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return (
        bloom_misses.unionByName(checked.na.fill({"listed": False}))
        .withColumn("fit", _longest_matching_rule(rules))
        .select(
            "page",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", blocklist_verdict).alias("verdict"),
            F.col("key").alias("canonical_url"),
            "possible_hit",
            "listed",
        )
    )


def drop_blocked_pages(
    pages: DataFrame, listed: DataFrame, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, with all their columns."""
    classified = classify_urls(pages, listed, rules, pages.columns)
    return classified.filter(F.col("verdict") == "allow").select("page.*")

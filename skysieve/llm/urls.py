"""URL filtering that propagates verdicts to a page's aliases, using only DataFrame operations."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.llm.components import connected_components, with_component
from skysieve.llm.frames import saved, sanitize_text, with_salted_aggregate
from skysieve.primitives.joins import join_lookup
from skysieve.primitives.shaping import prevent_filter_pushdown, alias_columns

_VERDICTS = "allow", "block"

# Captures the suffix after each dot, if it is within the maximum length of a domain name.
_PARENT_DOMAIN_PATTERN = r"(?s)\.(?=(.{1,253}+)\z)"

# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?:utm_[a-z]+|gclid|fbclid)=[^&]*"

# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)"
    r"""|(link(?=\s)[^<>]*?\srel\s*=\s*["']?canonical\b[^<>]*"""
    r"""|meta(?=\s)[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b[^<>]*))"""
)
_TARGET_URL_PATTERN = r"""(?i)(?:\shref|\scontent\s*=\s*["']?[\d.\s]*[;,]\s*url)\s*=\s*["']?\s*([^"'\s]+)"""


class UrlRule(NamedTuple):
    """Allows or blocks the URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# A short rule list is inlined into the query plan. For a blocklist of any size, use a DataFrame
# with the same fields.
Rules = Sequence[UrlRule] | DataFrame


def filter_urls(
    pages: DataFrame, rules: Rules, redirects: DataFrame | None = None
) -> DataFrame:
    """Return page_id, host, path, ``rule``, ``verdict`` and ``alias_rule`` for each page.

    The longest rule matching a page's own url sets the verdict, with ties resolved to allow.
    Unmatched pages inherit a verdict from their aliases: all URLs, crawled or not, transitively
    connected to them in either direction by `extract_alias_links` or a crawl log's ``redirects``
    (source, target). Such a page is blocked if a rule blocks an alias and none explicitly
    allows one; alias_rule holds the deciding rule. All other pages are allowed.

    All rows are preserved, including duplicates. A url that is null or lacks "://" has an empty
    host and path, no rule and no alias. Null html has no links. Other columns are ignored, as are
    rule table rows with a null field, an empty host or a verdict other than allow or block.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    url_pairs = links.select(
        _normalize_url(F.col("source")).alias("a"),
        _normalize_url(F.col("target")).alias("b"),
    )
    edges = saved(prevent_filter_pushdown(url_pairs).filter("a != b"))

    aliases = edges.select(F.explode(F.array("a", "b")).alias("address")).distinct()
    aliases = _with_matching_rule(aliases, F.col("address"), rules)
    aliases = with_component(aliases, "address", connected_components(edges))
    # "allow" sorts before "block", so taking the minimum gives it precedence.
    aliases = with_salted_aggregate(
        aliases, "component", "shared", F.min, "own", "address"
    )
    inherited_verdicts = saved(
        aliases.filter("own IS NULL").select("address", "shared").dropna()
    )

    url = sanitize_text("url")
    page_verdicts = _with_matching_rule(
        pages.select("page_id", "url", _normalize_url(url).alias("address")), url, rules
    )
    return page_verdicts.join(inherited_verdicts, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared.verdict", F.lit("allow")).alias("verdict"),
        F.col("shared.rule").alias("alias_rule"),
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return (source, target) for each canonical link and meta refresh in the pages' html.

    A url with tracking parameters also links to its canonical form with those parameters removed.
    """
    url = F.substring_index(sanitize_text("url"), "#", 1)
    tags = F.array_remove(
        F.regexp_extract_all(sanitize_text("html"), F.lit(_ALIAS_TAG_PATTERN)), ""
    )
    explicit_targets = F.transform(
        tags, lambda tag: F.regexp_extract(tag, _TARGET_URL_PATTERN, 1)
    )
    stripped_url = F.rtrim(
        F.regexp_replace(url, f"(?<=[?&]){_TRACKING_PARAM_PATTERN}&?", ""), F.lit("?&")
    )
    implicit_target = F.when(
        url.rlike(rf"\?(?:[^?]*&)?{_TRACKING_PARAM_PATTERN}"), stripped_url
    )
    references = F.array_append(explicit_targets, implicit_target)
    links = pages.select(url.alias("source"), F.explode(references).alias("to"))
    links = links.filter(F.col("source").contains("://") & (F.col("to") != ""))
    reference = F.replace(F.substring_index("to", "#", 1), F.lit("&amp;"), F.lit("&"))
    links = prevent_filter_pushdown(
        links.select("source", _resolve_url(F.col("source"), reference).alias("to"))
    )
    return links.select("source", _remove_dot_segments(F.col("to")).alias("target"))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first "://" up to "/", "?" or "#"."""
    return _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to "?" or "#"."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify a page; null if there is no host."""
    path_and_query = F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1)
    return F.concat(F.lit("://"), F.nullif(url_host(url), F.lit("")), path_and_query)


def _with_matching_rule(df: DataFrame, url: Column, rules: Rules) -> DataFrame:
    """Add host, path and ``own``: the (verdict, rule) of the longest matching rule, if any."""
    df = prevent_filter_pushdown(
        df.withColumns({"host": url_host(url), "path": url_path(url)})
    )
    if isinstance(rules, DataFrame):
        return _join_rule_table(df, rules)
    if any(rule.verdict not in _VERDICTS or not rule.host for rule in rules):
        raise ValueError("a rule needs a host, and the verdict allow or block")
    dotted_host = F.concat(F.lit("."), "host")
    cases = []
    for verdict, host, path in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        matches = dotted_host.endswith(_ascii_lower(F.lit("." + host))) & F.col(
            "path"
        ).startswith(path)
        cases.append(
            F.when(
                matches,
                F.struct(*alias_columns({"verdict": verdict, "rule": host + path})),
            )
        )
    no_match = F.lit(None).cast("struct<verdict: string, rule: string>")
    return df.withColumn("own", F.coalesce(*cases, no_match))


def _join_rule_table(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up rules by domain once per distinct host, then pick the longest match for each row."""
    entry = F.struct(
        -F.length(F.concat("host", "path")), "verdict", "host", "path"
    ).alias("entry")
    valid_rules = rules.filter(
        F.col("verdict").isin(*_VERDICTS) & (F.col("host") != "")
    )
    entries = valid_rules.select(
        _ascii_lower(F.col("host")).alias("domain"), entry
    ).distinct()
    domains = F.regexp_extract_all(
        F.concat(F.lit("."), "host"), F.lit(_PARENT_DOMAIN_PATTERN)
    )
    hosts = df.select("host").distinct().withColumn("domain", F.explode(domains))
    rules_by_host = (
        hosts.join(entries, "domain")
        .groupBy("host")
        .agg(F.collect_list("entry").alias("own"))
    )
    best = F.array_min(
        F.filter("own", lambda rule: F.col("path").startswith(rule.path))
    )
    matched_rule = F.struct(
        best.verdict.alias("verdict"), F.concat(best.host, best.path).alias("rule")
    )
    joined = join_lookup(df, rules_by_host, ["host"], "left", spread="address")
    return joined.withColumn("own", F.when(best.isNotNull(), matched_rule))


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative reference against the base URL."""
    origin, path = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), url_path(base)
    directory = F.when(path == "", "/").otherwise(
        F.regexp_extract(path, r"(?s)^.*/", 0)
    )
    prefix = (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "://", 1), F.lit(":")),
        )
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, path))
        .when(reference == "", base)
        .otherwise(F.concat(origin, directory))
    )
    return F.concat(prefix, reference)


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the "." and ".." segments of a URL's path."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        child = F.concat_ws("/", path, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", path).otherwise(child)
        )

    terminated_path = F.regexp_replace(url_path(url), r"/\.\.?\z", "$0/")
    path = F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    origin, query = (
        F.regexp_extract(url, r"(?s)^(.*?://[^/?]*)[^?]*(.*)", n) for n in (1, 2)
    )
    return F.when(
        url_path(url).contains("/."), F.concat(origin, path, query)
    ).otherwise(url)

"""Classifies URLs against a large rule set, indexing each rule by its rarest literal token.

A token is a run of ASCII letters and digits. A URL can match a rule only if it contains all of the
rule's complete tokens, so an equi-join on token yields a few candidate rules per URL, and only
their regular expressions are evaluated. Rules are a DataFrame, and only Spark built-ins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from airshed.functions import ColumnOrName
from airshed.llm.corpus import lower_ascii, text_or_empty
from airshed.operators.joins import BROADCAST_LIMIT_BYTES, join_null_safe, join_salted
from airshed.sizing import estimate_size_bytes
from airshed.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Added to every URL as the join key for rules that have no complete token.
_CATCH_ALL_TOKEN = ""
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile `verdict`, `host` and `path` rows into rules that take precedence over pattern rules.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path. A
    null path matches every path, and rows without a host are ignored.
    """
    host = lower_ascii("host")
    path = text_or_empty("path")
    regex_parts = (
        _HOST_OR_SUBDOMAIN,
        _escape_regex(host),
        r"(?![^/?])",
        _escape_regex(path),
    )
    delimited_rule = concat(lit("."), host, when(path == "", "/").otherwise(path))
    return sites.filter(~path.contains("?")).select(
        lit("site").alias("kind"),
        concat(host, path).alias("rule"),
        "verdict",
        concat(*map(lit, regex_parts)).alias("expression"),
        _extract_complete_tokens(delimited_rule, "").alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile `verdict` and `pattern` rows, written in ad blocker filter syntax, into rules.

    Patterns match case-insensitively anywhere in the host, path and query. `*` matches any text,
    `^` matches one non-alphanumeric character or either end of the string, and a leading `||`
    anchors the pattern to the start of the host or of one of its parent domains.
    """
    pattern = lower_ascii("pattern")
    anchor = when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    body = _escape_regex(regexp_replace(pattern, r"\A(\|\||\*+)|\*+\z", ""))
    for wildcard, replacement in ((r"\*", ".*?"), (r"\^", _SEPARATOR)):
        body = replace(body, lit(wildcard), lit(replacement))
    return patterns.select(
        lit("pattern").alias("kind"),
        col("pattern").alias("rule"),
        "verdict",
        concat(lit("(?is)"), anchor, body).alias("expression"),
        _extract_complete_tokens(pattern, "*").alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each page's `url` using a union of `compile_site_rules` and `compile_pattern_rules`.

    Returns one row per input row: `page_id`, `url`, `host`, `path`, and the winning rule's `kind`,
    `rule` and `verdict`, or nulls and `default` if no rule matches. Among matching rules of the
    same kind, the longest wins, then an allow rule, then the last in lexicographic order.

    The host runs from the first `://` to a `/`, `?` or `#`, with ASCII letters lower-cased, and the
    path from there to a `?` or `#`. Both are empty if the URL is null or has no `://`. Null and
    duplicate ids are classified normally, other columns are ignored, and empty input gives no rows.
    """
    urls = _parse_urls(pages)
    page_keys = ["page_id", "url"]
    candidates = _lookup_candidate_rules(
        _tokens(urls.select(*page_keys, "target")), build_rule_index(pages, rules)
    )
    precedence = col("kind") == "site", length("rule"), col("verdict") == ALLOW
    best_matches = (
        candidates.filter(regexp_like("target", "expression"))
        .groupBy(*page_keys)
        .agg(F.max(struct(*precedence, "rule", "kind", "verdict")).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return join_null_safe(urls, best_matches, page_keys, "left").select(
        *page_keys, "host", "path", "winner.kind", "winner.rule", verdict
    )


def build_rule_index(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each distinct rule by its `token` with the lowest document frequency in `pages`."""
    rule_cols = ["kind", "rule", "verdict", "expression"]
    rule_tokens = rules.dropna(subset=rule_cols).select(
        *rule_cols, explode(array_append("tokens", _CATCH_ALL_TOKEN)).alias("token")
    )
    rule_tokens = materialize(rule_tokens, "rule-tokens")
    frequencies = _tokens(_parse_urls(pages)).groupBy("token").count()
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    joined_df = join_salted(rule_tokens, frequencies, ["token"], "rule", "left")
    return materialize(
        joined_df.groupBy(*rule_cols).agg(F.min(sort_key)["token"].alias("token")),
        "rules",
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    parts = {"host": lower_ascii(host), "path": path, "query": query}
    urls = pages.select("page_id", "url").withColumns(parts)
    return urls.withColumn("target", concat("host", "path", "query"))


def _tokens(urls: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(lower_ascii("target"), lit("[a-z0-9]+"), 0)
    return urls.withColumn(
        "token", explode(array_union(tokens, array(lit(_CATCH_ALL_TOKEN))))
    )


def _lookup_candidate_rules(tokens: DataFrame, index: DataFrame) -> DataFrame:
    if estimate_size_bytes(index) <= BROADCAST_LIMIT_BYTES:
        return tokens.join(broadcast(index), "token")
    return join_salted(tokens, index, ["token"], "page_id")


def _escape_regex(literal: ColumnOrName) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(rule: Column, wildcards: str) -> Column:
    """Extract tokens delimited on both sides, which must appear whole in any matching URL."""
    delimiter = f"[^a-z0-9{wildcards}]"
    return regexp_extract_all(
        lower_ascii(rule), lit(f"(?<={delimiter})[a-z0-9]+(?={delimiter})"), 0
    )

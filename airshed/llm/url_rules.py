"""Default URL rules, used by jobs when no custom rules are supplied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from airshed.llm.url_filter import (
    ALLOW,
    BLOCK,
    compile_pattern_rules,
    compile_site_rules,
)

# (verdict, host, path)
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# One line per category: adult sites, gambling, pharmaceuticals, advertising, spam, piracy,
# non-content pages and downloads.
BLOCKED_PATTERNS = """
    ||adult. ||adult-x^ ^porn^ ^porno^ ^xxx^ ^nsfw^ ^escorts^ ^hentai^ ^camgirls^ ^sex-cams^
    ^casino^ ^casinos^ ^bets^ ^betting^ ^sportsbook^ ^jackpot^ ^free-spins^ ^online-poker^
    ^viagra^ ^cialis^ ^cheap^*pills^ ^diet-pills^ ^no-prescription^ ^buy^*steroids^
    ||ads^ ||adserver^ ||tracker. ||pixel. /adclick^ /banners/ /affiliate/*click^
    ||spam^ ^link-farm^ ^payday^*loans^ ^buy^*followers^ ^replica^*watches^ ^get-rich-quick^
    ^warez^ ^keygen^ ^nulled^ ^torrents^ ^free^*crack^
    /wp-admin/ /wp-login.php /xmlrpc.php /checkout/ ^add-to-cart= ^phpsessid= ^replytocom=
    /*.exe^ /*.apk^ /*.msi^ /*.dmg^ /*.torrent^
""".split()

# Allowlist for known false positives of the blocked patterns.
ALLOWED_PATTERNS = """
    ^casino-royale^ ^betting-addiction^ ^porn-addiction^ ^hedge-your-bets^ ^super-bowl-xxx^
""".split()


def build_default_rules(spark: SparkSession) -> DataFrame:
    patterns = [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS]
    patterns += [(ALLOW, pattern) for pattern in ALLOWED_PATTERNS]
    return compile_site_rules(
        _create_literal_df(spark, SITE_RULES, "verdict", "host", "path")
    ).union(
        compile_pattern_rules(_create_literal_df(spark, patterns, "verdict", "pattern"))
    )


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Build a DataFrame from literals; unlike `createDataFrame`, this starts no Python workers."""
    literals = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(literals)).toDF(*columns)

"""Allow or block pages by host and path rules, using only built-in Spark operations.

Reversing a host's labels makes it a prefix of all its subdomains, just as a rule's path is a prefix of every path it
matches. One range join finds the rule hosts that match each page, and a second finds the longest matching path for
each of them. Both sides are sorted and merged, so this scales to as many rules as pages, even on a single host.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickfold.llm.intervals import join_prefixes
from clickfold.runtime import create_local_dataframe, stage_to_parquet

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("verdict", "host", "path")]
)
# The host follows the first '://'. The path follows the host and ends before the query or fragment.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches credentials before the hostname, and a trailing dot or port after it.
HOST_TRIM_PATTERN = r"(?s)^.*@|\.?(?::[0-9]*)?\z"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of (verdict, host, path) tuples."""
    return create_local_dataframe(
        spark, [dict(zip(RULES_SCHEMA.names, rule)) for rule in rules], RULES_SCHEMA
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, trim_hosts: bool = True
) -> DataFrame:
    """Match ``pages`` (page_id, url) against ``rules`` (verdict, host, path).

    Returns (page_id, host, path, rule, verdict) for each input row. A rule matches its host and all subdomains,
    ignoring ASCII case, when its path is a prefix of the page's path. The longest rule takes precedence, with ties
    broken by the longer host. Unmatched pages get a null rule and the ``default`` verdict. ``trim_hosts`` strips
    credentials, port and trailing dot from the page's host so that they cannot be used to bypass a rule.

    A URL that is null or has no '://' gets an empty host and path. Rules without a host are ignored, a null path
    matches all paths, and a rule blocks unless all of its occurrences are 'allow'. Duplicate rows and null ids are
    preserved, other columns are ignored, and either input may be empty.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")), URL_PARTS_PATTERN, n
        )
        for n in (1, 2)
    )
    host = _ascii_lower(
        F.regexp_replace(host, HOST_TRIM_PATTERN, "") if trim_hosts else host
    )
    parsed_df = pages.select(
        F.struct("page_id", host.alias("host"), path.alias("path")).alias("row")
    )
    rules = stage_to_parquet(_normalize_rules(rules))

    rule_hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("value")
    ).distinct()
    host_matches = join_prefixes(
        parsed_df.withColumn("key", _host_key(F.col("row.host"))), rule_hosts
    )
    unmatched_df = host_matches.filter(F.size("stack") == 0).select(
        F.col("row").alias("page")
    )
    result_df = _match_longest_rules(host_matches, rules).unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return result_df.select(
        "page.*",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _match_longest_rules(host_matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (page, winner) for pages with a matching host. ``winner`` is null if no path matches."""
    probes = host_matches.select(
        F.col("row").alias("page"), F.posexplode("stack").alias("level", "host_key")
    ).select(_path_key(F.col("page.path")), F.struct("page", "level").alias("row"))
    rule_name = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("depth"),
        rule_name.alias("rule"),
        "verdict",
    )
    path_matches = join_prefixes(
        probes, rules.select(_path_key(F.col("path")), ranked_rule.alias("value"))
    )
    best_matches = path_matches.groupBy("row.page").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("winner"),
        F.count_if(F.col("row.level") == 0).alias("rows"),
    )
    return best_matches.select(
        "page",
        F.explode(F.array_repeat("winner", F.col("rows").cast("int"))).alias("winner"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by normalized host and path, and add the ``host_key`` join key."""
    grouped_rules = rules.filter("host <> ''").groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    verdict = F.when(F.bool_and(F.col("verdict").eqNullSafe(ALLOW)), ALLOW).otherwise(
        BLOCK
    )
    return grouped_rules.agg(verdict.alias("verdict")).withColumn(
        "host_key", _host_key(F.col("host"))
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Reverse the host's labels, so that 'www.example.com' becomes 'com.example.www.'.

    The trailing dot prevents 'example.com' from matching 'examples.com'.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path: Column) -> Column:
    """Build a join key from ``host_key`` and ``path``, delimited by a character that cannot appear in a host."""
    return F.concat("host_key", F.lit("#"), path).alias("key")

"""Score links and referring sites by how much of their traffic looks automated."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.periods import day_bucket, hour_start
from clickfold.functions.text import normalized_origin, referrer_origin
from clickfold.operators.joins import KEY_LOAD, lookup, bloom_prefilter
from clickfold.runtime import checkpointed, run_in_parallel, stage_to_parquet

# Maps each rule a visitor can violate to the grouping keys it is evaluated over.
VIOLATION_KEYS = {
    "flood": ("visitor", "url_id", "hour"),
    "roaming": ("visitor", "day"),
    "crawling": ("visitor",),
}
SIGNALS = (*VIOLATION_KEYS, "agent")


@dataclass(frozen=True)
class BotRules:
    """Rules for flagging a click as suspect.

    Attributes:
        flood_clicks: Minimum clicks by one visitor on the same link within a clock hour.
        roaming_links: Minimum distinct links clicked by one visitor within a day.
        crawling_links: Minimum distinct links clicked by one visitor overall, at any rate. Raise it for sites
            whose legitimate visitors follow many links.
        agent_pattern: Regex matched against the browser. Clicks with neither a browser nor an OS are also flagged.
    """

    flood_clicks: int = 10
    roaming_links: int = 10
    crawling_links: int = 20
    agent_pattern: str = (
        r"(?i)bot\b|crawl|spider|headless|curl/|wget/|python|http-?client"
    )


def score_bot_traffic(clicks: DataFrame, rules: BotRules | None = None) -> DataFrame:
    """Count suspect clicks, per signal and in total, for each link and referring site (``kind``, ``subject``).

    ``score`` is the lower bound of a 95% confidence interval for the suspect fraction, so that one suspect click out
    of two does not outrank a thousand out of three thousand.
    """
    rules = rules or BotRules()
    is_agent_missing = F.trim(F.concat_ws("", "browser", "os")) == ""
    by_visit = clicks.groupBy(
        F.when(F.isnotnull("visitor"), F.xxhash64("visitor")).alias("visitor"),
        "url_id",
        hour_start("clicked_at").alias("hour"),
        referrer_origin().alias("referrer"),
        (is_agent_missing | F.col("browser").rlike(rules.agent_pattern))
        .eqNullSafe(True)
        .alias("agent"),
    )
    visits = stage_to_parquet(by_visit.agg(F.count("*").alias("clicks"))).withColumn(
        "day", day_bucket("hour")
    )

    # Every visit gets a base row. Visits that violate a rule get a second row with only the additional counts.
    base_counts = visits.select(
        "url_id",
        "referrer",
        "clicks",
        _signal_clicks("agent", "agent"),
        _signal_clicks("suspect", "agent"),
    )
    violation_counts = _find_violations(visits, rules).select(
        "url_id",
        "referrer",
        *(_signal_clicks(name, name) for name in VIOLATION_KEYS),
        _signal_clicks("suspect", "NOT agent"),
    )
    count_cols = ["clicks", *(f"{name}_clicks" for name in (*SIGNALS, "suspect"))]
    combined = base_counts.unionByName(
        violation_counts, allowMissingColumns=True
    ).withColumns(
        {"link": F.col("url_id").cast("string"), "referrer": normalized_origin()}
    )
    subjects = combined.unpivot(
        count_cols, ["link", "referrer"], "kind", "subject"
    ).filter("subject IS NOT NULL")
    totals = subjects.groupBy("kind", "subject").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    return totals.withColumn(
        "score", wilson_lower_bound(F.col("suspect_clicks"), F.col("clicks"))
    )


def _signal_clicks(signal: str, condition: str) -> Column:
    return F.expr(f"if({condition}, clicks, 0) AS {signal}_clicks")


def _find_violations(visits: DataFrame, rules: BotRules) -> DataFrame:
    """Return the ``visits`` that violate a rule, with a flag per rule. A Bloom filter prunes visits before the joins."""
    identified_visits = visits.filter("visitor IS NOT NULL")
    conditions = {
        "flood": F.sum("clicks") >= rules.flood_clicks,
        "roaming": F.count_distinct("url_id") >= rules.roaming_links,
        "crawling": F.count_distinct("url_id") >= rules.crawling_links,
    }

    def evaluate_rule(name: str) -> DataFrame:
        evaluated = identified_visits.groupBy(*VIOLATION_KEYS[name]).agg(
            conditions[name].alias(name), F.count("*").alias(KEY_LOAD)
        )
        return checkpointed(evaluated.filter(name))

    rule_results = run_in_parallel(
        visits.sparkSession, *(partial(evaluate_rule, name) for name in VIOLATION_KEYS)
    )
    flagged_visitors = reduce(
        DataFrame.union, (violations.select("visitor") for violations in rule_results)
    )
    candidates = bloom_prefilter(identified_visits, flagged_visitors, ["visitor"])
    for violations, join_keys in zip(rule_results, VIOLATION_KEYS.values()):
        candidates = lookup(candidates, violations, join_keys)
    return candidates.filter(" OR ".join(VIOLATION_KEYS))


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion ``successes / trials``."""
    margin = z * F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return F.greatest((successes + z * z / 2 - margin) / (trials + z * z), F.lit(0.0))

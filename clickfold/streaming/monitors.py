"""Live aggregates and alerts over the click stream.

Monitors do not use watermarks: clicks can arrive years late or weeks early, and one future-dated click would advance
the watermark past all others. Each monitor keeps its checkpoint and results in its own store and resumes on restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfold.functions.periods import (
    day_bucket,
    epoch_minutes,
    from_epoch_minutes,
    hour_start,
)
from clickfold.functions.text import match_key, referrer_origin
from clickfold.operators.clicks import countable, is_countable
from clickfold.operators.joins import lookup
from clickfold.sources.store import Store
from clickfold.streaming.runner import write_stream_to_store

# Number of sliding windows that share one state store row.
WINDOWS_PER_ROW = 8


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a hot key to one task; an aggregation combines them before the
    shuffle. In a stream, ``current_timestamp`` is the micro-batch timestamp and is stable across retries.
    """
    by_key = stream_df.withColumn("batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        by_key.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _latest_value_aggs(*columns: str) -> list[Column]:
    return [F.max_by(name, "version").alias(name) for name in columns]


class Monitor(ABC):
    """Base class for running aggregates over a click stream, persisted as ``table`` in the store at ``root``.

    Each micro-batch appends only its own rows. Once the table has ``max_parts`` appended parts, they are compacted
    into their totals, so read and write costs do not grow with the number of batches.
    """

    table: str
    max_parts = 64

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def watch(self, clicks: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose updates are written to the store."""

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        """Post-process a micro-batch. Override for operations that require a non-streaming DataFrame."""
        return batch_df

    @abstractmethod
    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate the rows of multiple micro-batches into totals."""

    def start(
        self,
        clicks: DataFrame,
        interval: str | None = None,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process all available clicks and stop."""
        return write_stream_to_store(
            self.watch(clicks),
            self.root,
            self.table,
            self._write_batch,
            interval,
            after_batch,
        )

    def result(self) -> DataFrame:
        """Return the current totals."""
        return self.totals(Store(self.spark, self.root).read(self.table))

    def run(self, clicks: DataFrame) -> DataFrame:
        """Process all currently available ``clicks`` and return the totals."""
        self.start(clicks).awaitTermination()
        return self.result()

    def _write_batch(self, store: Store, batch_df: DataFrame) -> None:
        version = F.lit(store.version)
        updates_df = self.finish_batch(batch_df).withColumn("version", version)
        if len(store.locations(self.table)) < self.max_parts:
            store.append(self.table, updates_df)
        else:
            combined_df = updates_df.unionByName(
                store.read(self.table), allowMissingColumns=True
            )
            store.replace(
                self.table, self.totals(combined_df).withColumn("version", version)
            )


class SiteTraffic(Monitor):
    """Count site-wide clicks, rejected rows and distinct links (exact) per clock hour."""

    table = "site_traffic"
    # With one row per hour, the totals are small enough to be rewritten by every micro-batch.
    max_parts = 1
    kinds = ("clicks", "rejected", "links")

    def watch(self, clicks: DataFrame) -> DataFrame:
        clicks_df = clicks.filter("clicked_at IS NOT NULL").withColumn(
            "hour_start", hour_start("clicked_at")
        )
        new_links_df = deduplicate_stream(
            countable(clicks_df), ["hour_start", "url_id"]
        )
        labeled_df = clicks_df.select(
            "hour_start",
            F.when(is_countable(), "clicks").otherwise("rejected").alias("kind"),
        )
        return labeled_df.union(new_links_df.select("hour_start", F.lit("links")))

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("hour_start").agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in self.kinds)
        )

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(kind).alias(kind) for kind in self.kinds)
        )


class HourlyLinkClicks(Monitor):
    """Count clicks per link and clock hour, deduplicating a source that may redeliver a click at any time."""

    table = "hourly_link_clicks"

    def watch(self, clicks: DataFrame) -> DataFrame:
        return deduplicate_stream(
            countable(clicks), ["click_id", "url_id", "clicked_at"]
        )

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            "url_id", hour_start("clicked_at").alias("hour_start")
        ).agg(F.count("*").alias("clicks"))

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy("url_id", "hour_start").agg(F.sum("clicks").alias("clicks"))


class ClickFloodMonitor(Monitor):
    """Flag visitors with at least ``threshold`` clicks on one link in a ``steps * step_minutes`` sliding window."""

    table = "click_floods"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: int = 15,
        step_minutes: int = 5,
        steps: int = 2,
    ) -> None:
        super().__init__(spark, root)
        self.threshold = threshold
        self.step_minutes = step_minutes
        self.steps = steps

    def watch(self, clicks: DataFrame) -> DataFrame:
        # Most visitors click once, so a standard sliding window would need a state row per click and step. Instead,
        # one row holds the counts for a block of consecutive windows, and only clicks at a boundary span two blocks.
        valid_df = clicks.filter(
            "url_id IS NOT NULL AND visitor IS NOT NULL AND clicked_at IS NOT NULL"
        )
        steps_df = valid_df.withColumn(
            "step", F.floor(epoch_minutes("clicked_at") / self.step_minutes)
        )
        first_window = F.col("step") - (self.steps - 1)
        last_window = F.col("step")
        blocks = F.sequence(
            F.floor(first_window / WINDOWS_PER_ROW),
            F.floor(last_window / WINDOWS_PER_ROW),
        )
        by_block = steps_df.withColumn("block", F.explode(blocks)).groupBy(
            "url_id", "visitor", "block"
        )

        block_start = F.col("block") * WINDOWS_PER_ROW
        counts = F.array(
            *(
                F.count_if((block_start + offset).between(first_window, last_window))
                for offset in range(WINDOWS_PER_ROW)
            )
        )
        windows_df = by_block.agg(counts.alias("counts")).select(
            "*", F.posexplode("counts").alias("offset", "clicks")
        )
        window_start = from_epoch_minutes(
            (block_start + F.col("offset")) * self.step_minutes
        )
        floods_df = windows_df.filter(F.col("clicks") >= self.threshold)
        return floods_df.select(
            "url_id", "visitor", window_start.alias("window_start"), "clicks"
        )

    def totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy("url_id", "visitor", "window_start").agg(
            *_latest_value_aggs("clicks")
        )


class NewReferrerMonitor(Monitor):
    """Detect referrer origins that have no match in the ``referrers`` dictionary table."""

    table = "new_referrers"

    def __init__(self, spark: SparkSession, root: str, referrers: DataFrame) -> None:
        super().__init__(spark, root)
        self.known = referrers.select(match_key("value").alias("match_key"))

    def watch(self, clicks: DataFrame) -> DataFrame:
        referrals_df = clicks.filter("referrer IS NOT NULL").withColumn(
            "origin", referrer_origin()
        )
        return referrals_df.groupBy(match_key("origin").alias("match_key")).agg(
            F.min("origin").alias("origin"),
            F.count("*").alias("clicks"),
            F.min("click_id").alias("first_click_id"),
            F.min("clicked_at").alias("first_seen"),
        )

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        # Join after aggregating so that each origin has one row and popular origins cannot skew the join.
        return batch_df.join(self.known, "match_key", "left_anti")

    def totals(self, df: DataFrame) -> DataFrame:
        by_origin = df.groupBy(match_key("origin").alias("match_key"))
        return by_origin.agg(
            *_latest_value_aggs("origin", "clicks", "first_click_id", "first_seen")
        ).drop("match_key")


class DeadLinkClicksMonitor(Monitor):
    """Count clicks on expired or deleted links per link and day.

    ``read_links`` is called for every micro-batch, so links created after startup are not misclassified as deleted.
    """

    table = "dead_link_clicks"

    def __init__(
        self, spark: SparkSession, root: str, read_links: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, root)
        self.read_links = read_links

    def watch(self, clicks: DataFrame) -> DataFrame:
        return clicks.filter("url_id IS NOT NULL AND clicked_at IS NOT NULL").select(
            "url_id", "clicked_at"
        )

    def finish_batch(self, batch_df: DataFrame) -> DataFrame:
        # Join per micro-batch because a stream-static join cannot split a skewed url_id across tasks.
        links_df = self.read_links().selectExpr(
            "url_id", "expires_at", "true AS listed"
        )
        reason = F.when(F.isnull("listed"), "deleted").when(
            F.col("clicked_at") >= F.col("expires_at"), "expired"
        )
        dead_link_clicks_df = (
            lookup(batch_df, links_df, ["url_id"])
            .withColumn("reason", reason)
            .filter("reason IS NOT NULL")
        )
        by_day = dead_link_clicks_df.groupBy(
            "url_id", day_bucket("clicked_at").alias("bucket"), "reason"
        )
        return by_day.agg(
            F.count("*").alias("clicks"), F.max("clicked_at").alias("last_click")
        )

    def totals(self, df: DataFrame) -> DataFrame:
        by_day = df.groupBy("url_id", "bucket")
        return by_day.agg(
            *_latest_value_aggs("reason"),
            F.sum("clicks").alias("clicks"),
            F.max("last_click").alias("last_click")
        )

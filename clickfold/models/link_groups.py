"""Group links that depend on the same niche referring sites, such as campaigns and spam rings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.components import connected_components
from clickfold.operators.joins import lookup
from clickfold.operators.ordering import top_k_per_group, top_k_per_group_with_total
from clickfold.reports.links import link_referrers
from clickfold.runtime import checkpointed


def group_links_by_referrer(
    dimension_counts: DataFrame, share_denominator: int = 10, max_links: int = 20
) -> DataFrame:
    """Assign every link with referrers a ``group_id`` (the lowest link id in its group) and a ``group_size``.

    A link is associated with each site that sends at least ``1 / share_denominator`` of its referred clicks. Sites with
    more than ``max_links`` associated links are ignored as generic sources; the rest connect their links transitively.
    """
    referrers = link_referrers(dimension_counts)
    members = checkpointed(
        connected_components(
            _shared_site_edges(referrers, share_denominator, max_links)
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped_links = lookup(members, groups, ["component"]).withColumnRenamed(
        "node", "url_id"
    )
    links = referrers.select("url_id").distinct().join(grouped_links, "url_id", "left")
    return links.selectExpr(
        "url_id",
        "coalesce(group_id, url_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _shared_site_edges(
    referrers: DataFrame, share_denominator: int, max_links: int
) -> DataFrame:
    """Connect each link of a niche site to the site's lowest link id. A star gives the same components as all pairs."""
    # At most ``share_denominator`` sites can reach the minimum share, so only that many top referrers are needed.
    top_referrers = top_k_per_group_with_total(
        referrers, ["url_id"], [F.desc("clicks")], share_denominator, F.sum("clicks")
    )
    site_links = top_referrers.filter(
        F.col("clicks") * share_denominator >= F.col("total")
    ).select("value_id", "url_id")
    # One link over the limit is enough to identify a generic site, while niche sites keep all their links.
    capped_links = top_k_per_group(site_links, ["value_id"], ["url_id"], max_links + 1)
    site_window = Window.partitionBy("value_id")
    with_site_stats = capped_links.withColumns(
        {
            "links": F.count("*").over(site_window),
            "neighbour": F.min("url_id").over(site_window),
        }
    )
    return with_site_stats.filter(F.col("links") <= max_links).selectExpr(
        "url_id AS node", "neighbour"
    )

"""Test sketch accuracy against exact counts, sampling uniformity, and models against holdout weeks."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from clickfold.models import audiences, bots, forecast
from clickfold.queries import estimates, estimates_sql
from clickfold.queries.catalog import all_queries
from clickfold.queries.inputs import read_valid_history, read
from clickfold.reports import raw, sketches
from tests.comparison import assert_matches_sql, run_sql
from tests.sites import NOW, click, make_df, collect_row_counts

ESTIMATE_QUERIES = [
    query for query in all_queries().values() if query.__module__ == estimates.__name__
]


@pytest.fixture(params=["large_site", "awkward_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_exact(result, site: str, sql: str):
    """Join the estimates with the exact SQL results on their common columns, asserting a one-to-one match."""
    estimated = result.toArrow().to_pandas()
    exact = run_sql(site, sql).to_pandas()
    joined = estimated.merge(exact, validate="one_to_one")
    assert len(joined) == len(estimated) == len(exact) > 0
    return joined


@pytest.mark.parametrize("query", ESTIMATE_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_site, query):
    assert query(spark, empty_site).collect() == []


def test_unique_visitors(spark, site):
    rows = join_with_exact(
        estimates.approx_unique_visitors(spark, site),
        site,
        estimates_sql.EXACT_UNIQUE_VISITORS,
    )
    error = (rows.visitors - rows.exact).abs()
    assert rows.visitors.between(1, rows.clicks).all()
    assert (error <= np.maximum(0.05 * rows.exact, 1)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * rows.exact, 3)).all()


def test_visitor_sketches_are_bounded_and_mergeable_across_runs(spark):
    def build_sketches(start_id: int):
        columns = (
            "1 AS url_id",
            "DATE '2024-03-15' AS clicked_at",
            "hex(id) AS visitor",
        )
        return sketches.visitor_sketches(
            spark.range(start_id, start_id + 200_000).selectExpr(*columns)
        )

    overlapping = build_sketches(0).union(build_sketches(100_000))
    assert max(len(row.sketch) for row in overlapping.collect()) < 5000
    visitors_per_period = [
        row.visitors for row in sketches.unique_visitors(overlapping).collect()
    ]
    assert visitors_per_period == pytest.approx([300_000] * 2, rel=0.05)


def test_active_links(spark, site):
    rows = join_with_exact(
        estimates.approx_active_links(spark, site),
        site,
        estimates_sql.EXACT_ACTIVE_LINKS,
    )
    assert ((rows.links - rows.exact).abs() <= np.maximum(0.06 * rows.exact, 2)).all()


def assert_heavy_hitters_within_bounds(result, exact: dict[str, int]) -> None:
    total = sum(exact.values())
    estimated = dict(result.collect())
    assert {
        origin for origin, clicks in exact.items() if clicks >= 0.005 * total
    } <= set(estimated)
    assert all(exact[origin] >= 0.004 * total for origin in estimated)
    assert all(
        abs(clicks - exact[origin]) <= 0.001 * total
        for origin, clicks in estimated.items()
    )


def test_heavy_referrers(spark, site):
    exact = {
        row["origin"]: row["clicks"]
        for row in run_sql(site, estimates_sql.EXACT_ORIGIN_CLICKS).to_pylist()
    }
    assert_heavy_hitters_within_bounds(
        estimates.approx_heavy_referrers(spark, site), exact
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavy_referrers_are_found_in_high_cardinality_input(
    spark, as_if_huge, partitions
):
    repeated = "CASE WHEN id < 2000 THEN 'first' WHEN id < 3599 THEN 'light' WHEN id >= 398000 THEN 'last' END"
    clicks = spark.range(400_000, numPartitions=partitions).selectExpr(
        f"coalesce({repeated}, string(id)) AS referrer"
    )
    exact = Counter(clicks.toArrow()["referrer"].to_pylist())
    assert_heavy_hitters_within_bounds(sketches.heavy_referrers(clicks), exact)


def test_link_click_quantiles(spark, site):
    rows = join_with_exact(
        estimates.approx_link_click_quantiles(spark, site),
        site,
        estimates_sql.SORTED_LINK_CLICKS,
    )
    for row in rows.itertuples():
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(row.counts == getattr(row, name)) + 1
            assert np.abs(ranks - quantile * row.links).min() <= 0.002 * row.links + 1


def test_sample_is_uniform_and_weights_sum_to_totals(spark, site):
    sample = estimates.sample_raw_clicks(spark, site).toArrow().to_pandas()
    clicks = run_sql(site, estimates_sql.CLICK_POSITIONS).to_pandas()
    matched = sample.merge(clicks, validate="one_to_one")
    totals = clicks.groupby("url_id").size()

    assert len(matched) == len(sample)
    assert matched.groupby("url_id").size().equals(totals.clip(upper=100))
    assert np.allclose(matched.groupby("url_id").weight.sum(), totals)
    downsampled = matched[matched.link_clicks > 100]
    lower_half_fraction = (downsampled.position <= downsampled.link_clicks / 2).mean()
    assert abs(lower_half_fraction - 0.5) <= 0.005 + 2.5 / len(downsampled) ** 0.5


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_site):
    clicks = read_valid_history(spark, awkward_site)
    sample = collect_row_counts(raw.sample_raw_clicks(clicks, 5))
    assert (
        collect_row_counts(
            raw.sample_raw_clicks(clicks.repartition(7).sortWithinPartitions("os"), 5)
        )
        == sample
    )
    assert collect_row_counts(raw.sample_raw_clicks(clicks, 5, seed=1)) != sample


@pytest.mark.parametrize("hot_keys", [1, 100])
def test_cutoffs_prefilter_hot_keys_without_changing_sample(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(raw, "MAX_HOT_KEYS", hot_keys)
    clicks = spark.range(1, 30_000, numPartitions=6).selectExpr(
        "id AS click_id", "floor(log(3, id)) AS url_id"
    )
    sample_hash = F.xxhash64(F.lit(0), "click_id")
    hashed = clicks.withColumn("draw", sample_hash).toArrow().to_pandas()
    expected = hashed.sort_values("draw").groupby("url_id").head(20)
    assert sorted(
        row.click_id for row in raw.sample_raw_clicks(clicks, 20).collect()
    ) == sorted(expected.click_id)

    joined = hashed.merge(
        raw.compute_sampling_cutoffs(clicks.where("url_id >= 6"), sample_hash, 20)
        .toArrow()
        .to_pandas()
    )
    assert (
        (joined.draw <= joined.cutoff)
        .groupby(joined.url_id)
        .sum()
        .between(20, 300)
        .all()
    )


def test_forecast_beats_last_week_baseline(spark, site):
    result = estimates.forecast_link_clicks(spark, site)
    assert_matches_sql(result.drop("predicted"), site, estimates_sql.FORECAST_OUTCOMES)
    rows = result.toArrow().to_pandas()
    assert np.isfinite(rows.predicted).all() and (rows.predicted >= 0).all()
    if len(rows) >= 1000:
        assert (rows.predicted - rows.actual).abs().sum() < 0.9 * (
            rows.last_week - rows.actual
        ).abs().sum()


def test_forecast_beats_last_week_baseline_at_earlier_cutoff(spark, large_site):
    rows = (
        estimates.forecast_link_clicks(spark, large_site, date(2024, 2, 22))
        .toArrow()
        .to_pandas()
    )
    assert (rows.predicted - rows.actual).abs().sum() < 0.9 * (
        rows.last_week - rows.actual
    ).abs().sum()


def test_dormancy_model_beats_base_rate(spark, site):
    result = estimates.predict_dormant_links(spark, site)
    assert_matches_sql(
        result.drop("probability"), site, estimates_sql.DORMANCY_OUTCOMES
    )
    rows = result.toArrow().to_pandas()
    assert rows.probability.between(0, 1).all()
    if len(rows) >= 300:
        assert ((rows.probability - rows.dormant) ** 2).mean() < 0.8 * rows.dormant.var(
            ddof=0
        )


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (forecast.forecast_link_clicks, "predicted"),
        (forecast.predict_dormant_links, "probability"),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, sample_site, model, column
):
    counts = read(spark, sample_site, "time_counts")
    cutoff = date(2024, 2, 15)
    history = counts.where(F.col("bucket") <= cutoff)
    assert collect_row_counts(
        model(counts, cutoff), "url_id", column
    ) == collect_row_counts(model(history, cutoff), "url_id", column)


def test_models_fall_back_to_baselines_without_training_data(spark):
    counts = make_df(spark, "time_counts", [(1, 1, 1, NOW.date(), 6)])
    assert forecast.forecast_link_clicks(counts, NOW.date()).first().predicted == 6
    assert forecast.predict_dormant_links(counts, NOW.date()).first().probability == 0.5


def test_models_handle_very_large_constant_traffic(spark):
    daily_rows = [
        (1, link, 1, NOW.date() - timedelta(days=days_ago), 10**12)
        for link in (1, 2)
        for days_ago in range(70)
    ]
    counts = make_df(spark, "time_counts", daily_rows)
    assert forecast.forecast_link_clicks(
        counts, NOW.date()
    ).first().predicted == pytest.approx(7e12)
    assert forecast.predict_dormant_links(counts, NOW.date()).first().probability < 0.05


def test_links_lie_nearest_to_the_mean_of_their_own_segment(spark, site):
    links = (
        estimates.cluster_link_audiences(spark, site)
        .toArrow()
        .to_pandas()
        .set_index("url_id")
        .sort_index()
    )
    counts = run_sql(site, estimates_sql.OS_CLICKS).to_pandas()
    clicks = counts.pivot_table("clicks", "url_id", "value_id", "sum", fill_value=0)
    profiles = clicks.div(clicks.sum(axis=1), axis=0)
    centroids = profiles.groupby(links.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert links.clicks.equals(clicks.sum(axis=1))
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(
        links.distance, distances[np.arange(len(links)), links.segment - 1], atol=1e-12
    )
    assert (links.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98


@pytest.mark.parametrize("rare_profiles", [0, 2, 4])
def test_each_distinct_profile_gets_a_segment_in_skewed_data(spark, rare_profiles):
    common = [(1, link, "os", 1, 1000) for link in range(500)]
    rare = [(1, link, "os", 2, link + 1) for link in range(rare_profiles)]
    links = audiences.cluster_link_audiences(
        make_df(spark, "dimension_counts", common + rare)
    ).collect()
    assert {row.segment for row in links} == set(range(1, rare_profiles + 2))
    assert max(row.distance for row in links) < 1e-20


def test_clustering_converges_from_degenerate_initialization(
    spark, awkward_site, monkeypatch
):
    monkeypatch.setattr(
        KMeansModel,
        "transform",
        lambda model, profiles: profiles.withColumn("cluster", F.lit(3)),
    )
    test_links_lie_nearest_to_the_mean_of_their_own_segment(spark, awkward_site)


def test_clustering_separates_segments_that_differ_only_in_rare_values(spark):
    high_traffic = [(1, -1 - link, "os", 100 + link, 10**6) for link in range(70)]
    clustered = [
        (1, link, "os", value, 1 + link % 3)
        for link in range(3000)
        for value in (link % 5, 100 + link % 7)
    ]
    links = audiences.cluster_link_audiences(
        make_df(
            spark, "dimension_counts", high_traffic + clustered + clustered[::2] * 3
        )
    )
    pairs = {
        (row.url_id % 5, row.segment) for row in links.where("url_id >= 0").collect()
    }
    assert len(pairs) == len({segment for _, segment in pairs}) == 5


def test_clustering_handles_high_cardinality_dimension(spark, as_if_huge):
    columns = (
        "id % 4 AS url_id",
        "'os' AS dimension",
        "id DIV 2 AS value_id",
        "1 + id % 4 AS clicks",
    )
    links = sorted(
        audiences.cluster_link_audiences(
            spark.range(48_000).selectExpr(*columns)
        ).collect()
    )
    assert links[0].segment == links[1].segment != links[2].segment == links[3].segment
    assert max(link.distance for link in links) < 1e-20


def test_bot_traffic_scores_higher_than_human_traffic(spark):
    human = [click(n, url_id=1, referrer="https://news.example/a") for n in range(100)]
    flood = [
        click(100 + n, url_id=2, visitor="flooder", referrer="https://FARM.example/b")
        for n in range(40)
    ]
    roaming = [
        click(200 + n, url_id=100 + n, visitor="roamer", referrer=None)
        for n in range(12)
    ]
    anonymous = [
        click(300 + n, url_id=3, visitor=None, browser=None) for n in range(40)
    ]
    bot_agents = [
        click(400, url_id=4, browser="Examplebot/2.1"),
        click(401, url_id=4, browser=" ", os=None),
    ]
    scored = bots.score_bot_traffic(
        make_df(
            spark, "click_history", human + flood + roaming + anonymous + bot_agents
        )
    )
    rows = {(row.kind, row.subject): row for row in scored.collect()}

    assert (
        rows["link", "2"].flood_clicks
        == rows["referrer", "https://farm.example"].suspect_clicks
        == 40
    )
    assert (rows["link", "100"].roaming_clicks, rows["link", "4"].agent_clicks) == (
        1,
        2,
    )
    assert (
        1
        > rows["link", "2"].score
        > 0.9
        > rows["link", "4"].score
        > rows["link", "100"].score
        > 0
    )
    assert (
        rows["link", "1"].score
        == rows["link", "3"].score
        == rows["referrer", "https://news.example"].score
        == 0
    )
    assert sum(row.clicks for row in rows.values() if row.kind == "link") == 194


def test_flags_slow_crawler_but_not_returning_visitor(spark):
    days = [f"2024-01-{day:02} 12:00" for day in range(1, 26)]
    crawler = [click(n, day, url_id=n, visitor="crawler") for n, day in enumerate(days)]
    reader = [
        click(100 + n, day, url_id=100 + n % 3, visitor="reader")
        for n, day in enumerate(days)
    ]
    scored = bots.score_bot_traffic(
        make_df(spark, "click_history", crawler + reader)
    ).where("kind = 'link'")
    actual = {
        int(row.subject): (row.crawling_clicks, row.suspect_clicks)
        for row in scored.collect()
    }
    assert actual == dict.fromkeys(range(25), (1, 1)) | dict.fromkeys(
        range(100, 103), (0, 0)
    )


def test_bot_score_ranking_agrees_with_ground_truth_labels(spark, large_site):
    labelled = read_valid_history(spark, large_site).join(
        read(spark, large_site, "click_labels"), "click_id"
    )
    by_link = labelled.groupBy(F.col("url_id").cast("string").alias("subject"))
    ground_truth = by_link.agg(
        F.avg(F.col("automated").cast("int")).alias("share"),
        F.count("automated").alias("labels"),
    )
    scores = estimates.score_bot_traffic(spark, large_site).where("kind = 'link'")
    rows = (
        scores.join(ground_truth.where("labels >= 10"), "subject").toArrow().to_pandas()
    )
    bot_scores = rows.score[rows.share >= 0.3].to_numpy()
    human_scores = rows.score[rows.share < 0.1].to_numpy()
    assert len(bot_scores) >= 10 and (bot_scores[:, None] > human_scores).mean() >= 0.9

"""Test every exact query against its reference SQL on realistic, edge-case and empty datasets."""

import importlib
from functools import partial

import pytest

from clickfold.queries import estimates
from clickfold.queries.catalog import all_queries
from clickfold.runtime import run_in_parallel
from tests.comparison import assert_matches_sql

EXACT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ != estimates.__name__
}
# This query also reports file sizes. Its other columns are compared with SQL alongside the space reclamation tests.
del EXACT_QUERIES["reclaim_space"]

# Queries that use a different code path when a lookup table or a sort no longer fits on one executor.
SIZE_DEPENDENT_QUERIES = [
    "compact_incremental",
    "merge_counter_stores",
    "build_dictionary",
    "encode_clicks",
    "clicks_by_referrer",
    "reassign_owners",
    "drop_deleted_links",
    "link_stats_page",
    "link_top_referrers",
    "owner_country_shares",
    "site_dimension_shares",
    "referrer_hosts",
    "dimension_crosstab",
    "spelling_variants",
    "clicks_per_run",
    "stream_dead_link_clicks",
]


def check(spark, name: str, data_dir: str) -> None:
    sql = getattr(
        importlib.import_module(f"{EXACT_QUERIES[name].__module__}_sql"), name.upper()
    )
    assert_matches_sql(EXACT_QUERIES[name](spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(
    spark, sample_site, awkward_site, empty_site, name
):
    run_in_parallel(
        spark,
        *(
            partial(check, spark, name, site)
            for site in (sample_site, awkward_site, empty_site)
        ),
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_on_large_table_code_path(
    spark, awkward_site, as_if_huge, name
):
    check(spark, name, awkward_site)

"""Small test datasets and helpers. All clicks, visitors and URLs are synthetic."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickfold import schemas
from clickfold.reports.counters import list_counters
from clickfold.runtime import create_local_dataframe
from clickfold.sources.store import Store, open_tables

NOW = datetime(2024, 3, 15, 12)


def click(click_id: int, clicked_at: datetime | str | None = NOW, **columns) -> dict:
    """Build a valid click record for link 1 and owner 10. Values in ``columns`` override the defaults."""
    timestamp = (
        datetime.fromisoformat(clicked_at)
        if isinstance(clicked_at, str)
        else clicked_at
    )
    defaults = {
        "url_id": 1,
        "owner_id": 10,
        "browser": "Otter",
        "os": "Plan",
        "country": "Peru",
        "referrer": "",
    }
    return {
        "click_id": click_id,
        "clicked_at": timestamp,
        "visitor": f"v{click_id}",
        **defaults,
        **columns,
    }


def _to_records(table: str, rows) -> list[dict]:
    column_names = schemas.get_table_schema(table, schemas.VISITOR_CLICK_SCHEMA).names
    return [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]


def make_df(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from dictionaries or tuples."""
    return create_local_dataframe(
        spark,
        _to_records(table, rows),
        schemas.get_table_schema(table, schemas.VISITOR_CLICK_SCHEMA),
    )


def write_parquet_file(path: Path, table: str, rows) -> str:
    """Write rows to a single Parquet file with the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(
        schemas.get_table_schema(table, schemas.VISITOR_CLICK_SCHEMA)
    )
    pq.write_table(pa.Table.from_pylist(_to_records(table, rows), schema), path)
    return str(path)


def write_site(folder: Path, **tables) -> str:
    """Write one Parquet file per table to ``folder``. Tables that are not provided are written empty."""
    for table in (*schemas.STORE_TABLES, *schemas.EXTERNAL_TABLES):
        write_parquet_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_store(spark: SparkSession, folder: Path, **tables) -> Store:
    """Create and publish a store containing the given tables."""
    store = Store(spark, str(folder / "store"))
    store.adopt(
        open_tables(spark, write_site(folder / "given", **tables)), list(tables)
    )
    store.publish()
    return store


def reopen_store(store: Store) -> Store:
    """Reopen the store at its latest published version."""
    return Store(store.spark, store.root)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def read_click_ids(store: Store, table: str) -> list[int]:
    """Return the sorted click ids, including duplicates, from the latest published version of a raw table."""
    return sorted(
        row.click_id
        for row in reopen_store(store).read(table).select("click_id").collect()
    )


def read_click_counts(store: Store) -> dict[tuple, int]:
    """Return the published click counts keyed by (link, counter, period or value)."""
    store = reopen_store(store)
    counters_df = list_counters(
        store.read("time_counts"), store.read("dimension_counts"), store.dictionary()
    )
    return {
        (row.url_id, row.counter, row.item): row.clicks for row in counters_df.collect()
    }


LABELS = [
    *(
        None,
        "",
        "  ",
        " Otter",
        "Otter",
        "OTTER ",
        "otter",
        "Ottér",
        "Otte\u0301r",
        "Otter\t",
        "Zebu",
        "ápex",
        "Apex",
    ),
    *(
        "Ωμέγας",
        "ΩΜΕΓΑΣ",
        "Ёлка",
        "елка",
        "岚汐",
        "🦦" * 51,
        "x" * 50 + "a",
        "X" * 50 + "b",
        "y" * 49 + " z",
        "y" * 49,
    ),
]
REFERRERS = [
    *(
        None,
        "",
        " ",
        "direct",
        "DIRECT ",
        "/",
        "///",
        "a.example/p/q/r",
        "https://a.example",
        "HTTPS://A.EXAMPLE/x",
    ),
    *(
        "http://a.example/",
        "https://www.a.example:8443/?q=/",
        "https://é.example /x",
        "https://e.example",
        "\\N",
    ),
    *(
        'https://b.example?"q",\\t\tr\r\n\\',
        "https://" + "l" * 95 + "a/x",
        "https://" + "L" * 95 + "b/y",
    ),
]
# Covers both sides of every retention cutoff, a leap day, period boundaries, future dates and the New York DST gap.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *(
            "1970-01-01",
            "2022-02-15",
            "2022-03-01",
            "2024-01-01",
            "2024-01-04",
            "2024-01-13",
            "2024-01-26",
        ),
        *(
            "2024-02-14",
            "2024-02-15",
            "2024-03-01",
            "2024-03-10T02:00",
            "2024-03-10T03:00",
            "2024-03-16",
            "2024-04-20",
        ),
    )
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (-60.5, -30, -1e-6, 0, 0, 29.5, 30, 30.000001, 60, 300)
]
FIRST_QUEUED = 2**31 - 300_000
CHECKPOINT = 2**31 - 50_000


def _generate_edge_case_clicks(rng: random.Random, click_ids) -> list[dict]:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    return [
        click(
            click_id,
            maybe_null(rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(OFFSETS)),
            url_id=maybe_null(rng.choice([1] * 10 + [*range(2, 14), 2**40])),
            owner_id=maybe_null(rng.choice([10, 11, 12])),
            **{name: rng.choice(LABELS) for name in schemas.LABEL_DIMENSIONS},
            referrer=rng.choice(REFERRERS),
            visitor=rng.choice([None, "", "a", "A", "a "]),
        )
        for click_id in click_ids
    ]


def _generate_edge_case_counters(rng: random.Random) -> dict[str, list]:
    days = [
        date(2023, 12, 28) + timedelta(days=n) for n in range(70) if not 20 <= n < 29
    ] + [date(2024, 4, 20)]
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in (1, 2, 3, 12)
    ]
    periods = [(1, day) for day in days] + [(2, month) for month in months] * 3
    periods += [(3, date(year, 1, 1)) for year in (2022, 2024)] * 8
    time_counts = [
        (
            rng.randint(9, 13),
            rng.randint(1, 10),
            *rng.choice(periods),
            rng.randint(1, 4),
        )
        for _ in range(400)
    ]
    dictionary_keys = [
        (dimension, value_id)
        for dimension in schemas.DIMENSIONS
        for value_id in range(1, 13)
    ]
    dimension_counts = [
        (
            rng.randint(9, 13),
            rng.randint(3, 12),
            *rng.choice(dictionary_keys),
            rng.randint(1, 3),
        )
        for _ in range(400)
    ]
    expired_only_link_row = (9, 77, 1, date(2023, 1, 1), 5)
    return {
        "time_counts": [*time_counts, *time_counts[:30], expired_only_link_row],
        "dimension_counts": [
            *dimension_counts,
            *dimension_counts[:30],
            (9, 78, "os", 99, 1),
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate tables with nulls, duplicate rows and keys, ties, equivalent dictionary values and boundary clicks."""
    rng = random.Random(seed)
    burst_start = datetime(2024, 3, 10, 1, 58)
    burst_clicks = [
        click(900_000 + n, burst_start + timedelta(seconds=20 * n), visitor="f")
        for n in range(150)
    ]
    boundary_ids = {
        FIRST_QUEUED,
        FIRST_QUEUED + 200_000,
        CHECKPOINT,
        CHECKPOINT + 200_000,
        CHECKPOINT + 700_000,
    }
    queued_ids = sorted(
        {
            *rng.sample(range(FIRST_QUEUED, CHECKPOINT + 300_000), 300),
            *boundary_ids,
            *(n + 1 for n in boundary_ids),
        }
    )
    gap_boundary_ids = [FIRST_QUEUED - 10_000, FIRST_QUEUED - 20_001, -9_999]
    archive = [
        {**row, "archive_week": week, "slot": ("even", "odd")[week % 2]}
        for week in (2820, 2827, 2828)
        for row in _generate_edge_case_clicks(
            rng, [*rng.sample(range(1, 90), 40), *gap_boundary_ids, *queued_ids[:9]]
        )
    ]
    checkpoints = [0, 30, 30, 60, FIRST_QUEUED, CHECKPOINT, CHECKPOINT - 1000]
    history = [
        *_generate_edge_case_clicks(rng, rng.sample(range(1, 900_000), 700)),
        *burst_clicks,
    ]
    arrival_ids = [row["click_id"] for row in (*history[20:], *history[::9])] + [0]
    return {
        "click_history": history,
        "click_arrivals": list(zip(arrival_ids, cycle([None, *BOUNDARY_TIMESTAMPS]))),
        "click_queue": _generate_edge_case_clicks(rng, queued_ids),
        "click_archive": [*archive, *archive[::3]],
        **_generate_edge_case_counters(rng),
        "dict_browser": [
            (7, "OTTER"),
            (3, "ottér  "),
            (4, ""),
            (5, None),
            (9, "x" * 50),
            (10, " "),
            (40, None),
        ],
        "dict_os": [(2, "zebu"), (6, "zebu "), (8, "Ωμεγας"), (30, "unused")],
        "dict_country": [],
        "dict_referrer": [
            (1, "https://A.example"),
            (2, ""),
            (5, " HTTP://www.www.É.example:80#x"),
            (6, "a.example/p/q"),
        ],
        "run_log": [
            (
                n + 1,
                last_click_id,
                datetime(2024, 2, 13, 23, 59, 58) + timedelta(seconds=n),
                n % 2,
            )
            for n, last_click_id in enumerate(checkpoints)
        ],
        "short_links": [
            *(
                (1, 10, datetime(2024, 2, 14)),
                (2, None, None),
                (3, 12, NOW),
                (4, 12, NOW + timedelta(seconds=1)),
            ),
            *((5, 12, None), (11, 13, None), (99, 14, None)),
        ],
    }

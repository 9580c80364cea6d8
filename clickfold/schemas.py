"""Declared schemas and keys of the click statistics tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of the ``grain`` column in the time counters.
DAY, MONTH, YEAR = 1, 2, 3
GRAIN_NAMES = {DAY: "day", MONTH: "month", YEAR: "year"}
GRAINS = tuple(GRAIN_NAMES)

LABEL_DIMENSIONS = ("browser", "os", "country")
DIMENSIONS = (*LABEL_DIMENSIONS, "referrer")
DICTIONARY_TABLES = {dimension: f"dict_{dimension}" for dimension in DIMENSIONS}

# Counter keys are not enforced as unique: rows with the same key are summed.
TIME_KEY = ("url_id", "grain", "bucket")
DIMENSION_KEY = ("url_id", "dimension", "value_id")
COUNTER_KEYS = {"time_counts": TIME_KEY, "dimension_counts": DIMENSION_KEY}

# State tables that a scheduled run reads and writes.
STORE_TABLES = (
    "click_queue",
    "click_archive",
    "run_log",
    *COUNTER_KEYS,
    *DICTIONARY_TABLES.values(),
)
# Input tables owned by the application.
EXTERNAL_TABLES = ("click_history", "click_arrivals", "click_labels", "short_links")


class SchemaError(ValueError):
    """Raised when a table is missing a required column."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Required columns of every raw click table. Extra columns are ignored by the counters but preserved in every copy.
CLICK_SCHEMA = _build_schema(
    click_id=LongType(),
    url_id=LongType(),
    owner_id=LongType(),
    clicked_at=TimestampNTZType(),
    browser=StringType(),
    os=StringType(),
    country=StringType(),
    referrer=StringType(),
)
VISITOR_CLICK_SCHEMA = StructType([*CLICK_SCHEMA, StructField("visitor", StringType())])

# Tables that hold full raw click rows, mapped to the columns that each appends to the click schema.
RAW_TABLE_EXTRA_FIELDS = {
    "click_history": _build_schema(),
    "click_queue": _build_schema(),
    "safety_copy": _build_schema(),
    "released_clicks": _build_schema(),
    "click_archive": _build_schema(archive_week=LongType(), slot=StringType()),
    "quarantine": _build_schema(defect=StringType(), raw_line=StringType()),
}

FIXED_TABLE_SCHEMAS = {
    "time_counts": _build_schema(
        owner_id=LongType(),
        url_id=LongType(),
        grain=IntegerType(),
        bucket=DateType(),
        clicks=LongType(),
    ),
    "dimension_counts": _build_schema(
        owner_id=LongType(),
        url_id=LongType(),
        dimension=StringType(),
        value_id=LongType(),
        clicks=LongType(),
    ),
    **{
        table: _build_schema(value_id=LongType(), value=StringType())
        for table in DICTIONARY_TABLES.values()
    },
    "run_log": _build_schema(
        run_id=LongType(),
        last_click_id=LongType(),
        run_at=TimestampNTZType(),
        errors=ShortType(),
    ),
    "short_links": _build_schema(
        url_id=LongType(), owner_id=LongType(), expires_at=TimestampNTZType()
    ),
    "click_arrivals": _build_schema(click_id=LongType(), arrived_at=TimestampNTZType()),
    "click_labels": _build_schema(click_id=LongType(), automated=BooleanType()),
    "imported_ids": _build_schema(
        source=StringType(),
        dimension=StringType(),
        source_id=LongType(),
        value_id=LongType(),
    ),
}

# Output tables of the streaming monitors. In tables with a ``version`` column, the latest version of a key wins.
_TIME, _COUNT = TimestampNTZType(), LongType()
MONITOR_TABLE_SCHEMAS = {
    "site_traffic": _build_schema(
        hour_start=_TIME, clicks=_COUNT, rejected=_COUNT, links=_COUNT
    ),
    "hourly_link_clicks": _build_schema(
        url_id=LongType(), hour_start=_TIME, clicks=_COUNT
    ),
    "dead_link_clicks": _build_schema(
        url_id=LongType(),
        bucket=DateType(),
        reason=StringType(),
        clicks=_COUNT,
        last_click=_TIME,
        version=_COUNT,
    ),
    "click_floods": _build_schema(
        url_id=LongType(),
        visitor=StringType(),
        window_start=_TIME,
        clicks=_COUNT,
        version=_COUNT,
    ),
    "new_referrers": _build_schema(
        origin=StringType(),
        clicks=_COUNT,
        first_click_id=LongType(),
        first_seen=_TIME,
        version=_COUNT,
    ),
}


def get_table_schema(table: str, click_schema: StructType = CLICK_SCHEMA) -> StructType:
    """Return the schema of ``table``, using ``click_schema`` as the base for raw click tables."""
    if table in RAW_TABLE_EXTRA_FIELDS:
        return StructType([*click_schema, *RAW_TABLE_EXTRA_FIELDS[table]])
    return (
        MONITOR_TABLE_SCHEMAS[table]
        if table in MONITOR_TABLE_SCHEMAS
        else FIXED_TABLE_SCHEMAS[table]
    )


def require_columns(
    actual_schema: StructType, expected_schema: StructType, source_name: str
) -> None:
    """Raise ``SchemaError`` if an expected column is missing, since Parquet would silently read it as all null."""
    missing = [
        name for name in expected_schema.names if name not in actual_schema.names
    ]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")


def extend_click_schema(
    click_schema: StructType, actual_schema: StructType, table: str = "click_queue"
) -> StructType:
    """Extend ``click_schema`` with the columns of ``actual_schema`` that the raw ``table`` does not declare."""
    known_columns = get_table_schema(table, click_schema).names
    return StructType(
        [
            *click_schema,
            *(
                StructField(f.name, f.dataType)
                for f in actual_schema
                if f.name not in known_columns
            ),
        ]
    )

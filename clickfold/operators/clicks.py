"""Conform raw clicks to the declared schema and validate which of them can be counted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold import schemas
from clickfold.functions.text import LENGTH_LIMITS, dimension_text, untruncated_text

# Columns required for a click to be counted. The first null column determines the reported defect.
DEFECT_BY_COLUMN = {
    "url_id": "no_link",
    "owner_id": "no_owner",
    "clicked_at": "no_time",
}
NO_ID_DEFECT = "no_id"


def is_countable() -> Column:
    """Return a predicate that is true when a click has a link, an owner and a timestamp."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in DEFECT_BY_COLUMN))


def defect() -> Column:
    """Return the reason a click cannot be counted, or null if it is countable."""
    return F.coalesce(
        *(
            F.when(F.isnull(column), reason)
            for column, reason in DEFECT_BY_COLUMN.items()
        )
    )


def countable(clicks: DataFrame) -> DataFrame:
    """Filter to the clicks that can be counted."""
    return clicks.filter(is_countable())


def _should_quarantine() -> Column:
    return ~is_countable() | F.isnull("click_id")


def get_uncountable_clicks(clicks: DataFrame) -> DataFrame:
    """Return uncountable clicks and those without an id (which no checkpoint can cover), adding a ``defect`` column."""
    quarantined = clicks.filter(_should_quarantine())
    return quarantined.withColumn(
        "defect", F.when(F.isnull("click_id"), NO_ID_DEFECT).otherwise(defect())
    )


def trim_countable(clicks: DataFrame) -> DataFrame:
    """Strip the referrer path and null out extra columns, which no counter reads. Rows to quarantine stay intact."""
    should_quarantine = _should_quarantine()
    extra_cols = {
        name: "`" + name.replace("`", "``") + "`"
        for name in clicks.columns
        if name not in schemas.CLICK_SCHEMA.names
    }
    nulled_cols = {
        name: F.when(should_quarantine, F.col(quoted))
        for name, quoted in extra_cols.items()
    }
    origin = F.when(should_quarantine, F.col("referrer")).otherwise(
        untruncated_text("referrer")
    )
    return clicks.withColumns({**nulled_cols, "referrer": origin})


def cast_clicks(
    raw_df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast a site's raw columns to the declared schema (e.g. 64-bit ids). Extra columns are preserved."""
    renamed_df = raw_df.withColumnsRenamed(dict(renames or {}))
    schemas.require_columns(
        renamed_df.schema, schemas.CLICK_SCHEMA, "the raw click table"
    )
    return renamed_df.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType)
            for field in schemas.CLICK_SCHEMA
        }
    )


def conform_clicks(
    raw_df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply :func:`cast_clicks` and truncate browser, os and country. ``truncated`` flags the affected rows."""
    exceeds_limit = F.greatest(
        *(F.length(name) > LENGTH_LIMITS[name] for name in schemas.LABEL_DIMENSIONS),
        F.lit(False),
    )
    truncated_cols = {name: dimension_text(name) for name in schemas.LABEL_DIMENSIONS}
    return cast_clicks(raw_df, renames).withColumns(
        {**truncated_cols, "truncated": exceeds_limit}
    )

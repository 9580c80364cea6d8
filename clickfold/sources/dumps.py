r"""Text dumps of the raw click table.

A dump has one click per line, with tab-separated fields, ``\N`` for null and backslash escapes for tabs and line
breaks. Unlike quoted CSV it is splittable at any line, so a single large file loads in parallel and a malformed
line cannot corrupt adjacent records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickfold.schemas import VISITOR_CLICK_SCHEMA

DELIMITER = "\t"
NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_OCTAL_BACKSLASH = r"\134"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(text: Column) -> Column:
    return _replace_all(text, [("\\", r"\\"), *ESCAPES.items()])


def _unescape(text: Column) -> Column:
    # Replace escaped backslashes with a placeholder first, so the second backslash cannot start another escape.
    reverse_escapes = [(escape, character) for character, escape in ESCAPES.items()]
    unescaped = _replace_all(
        text, [(r"\\", _OCTAL_BACKSLASH), *reverse_escapes, (_OCTAL_BACKSLASH, "\\")]
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def write_dump(clicks: DataFrame, folder: str) -> None:
    """Export ``clicks`` to a new folder of text files, with the fields in column order."""
    fields = [
        F.coalesce(_escape(clicks[name].cast("string")), F.lit(NULL))
        for name in clicks.columns
    ]
    clicks.select(F.concat_ws(DELIMITER, *fields)).write.text(folder)


def _parse_field(text: Column, field: StructField) -> Column:
    value = (
        _unescape(text)
        if field.dataType == StringType()
        else text.try_cast(field.dataType)
    )
    return F.when(text != NULL, value).alias(field.name)


def parse_dump(
    lines: DataFrame, schema: StructType = VISITOR_CLICK_SCHEMA
) -> DataFrame:
    """Parse the dump lines in the ``value`` column into the columns of ``schema``, plus ``raw_line``.

    ``raw_line`` is null unless the line is malformed: invalid UTF-8, the wrong number of fields, a field that
    cannot be cast to its declared type, or a missing click id.
    """
    raw_fields = {
        field.name: F.get("_fields", position) for position, field in enumerate(schema)
    }
    split_lines = lines.select(
        F.col("value").alias("_line"), F.split("value", DELIMITER).alias("_fields")
    )
    parsed = split_lines.select(
        "*", *(_parse_field(raw_fields[field.name], field) for field in schema)
    )

    is_valid = (
        F.is_valid_utf8("_line")
        & (F.size("_fields") == len(schema))
        & F.isnotnull("click_id")
    )
    for field in schema:
        if field.dataType != StringType():
            is_valid &= F.isnotnull(field.name) | raw_fields[field.name].eqNullSafe(
                NULL
            )
    return parsed.select(
        *schema.names, F.when(~is_valid, F.make_valid_utf8("_line")).alias("raw_line")
    )

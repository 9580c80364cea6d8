"""Synthetic corpora and shared helpers for the tests."""

import io
import random
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickfold.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 ... 678",
    "no\u00a0break\u2003em\x1cseparators\x00nul",
    "\U0001f600 \U0001d518nicode İstanbul ÄÖÜ straße \ufeff",
    "汉字没有空格 かな",
    "<s> </s> <unk> <|endoftext|>",
    "line\nline\n\n \n \nline\r\nline\r\n",
]


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    struct_type = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from texts, with doc_id starting at 0 and nulls in the other columns."""
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def awkward(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns to ``docs`` whose names collide with the operators' output or intermediate columns."""
    colliding_columns = (
        "row",
        "record",
        "count",
        "key",
        "place",
        "label",
        "unit",
        "stratum",
        "weight",
        "a.b",
        *extra_columns,
    )
    return docs.withColumns({name: F.lit("extra") for name in colliding_columns})


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo wu an er in"
) -> str:
    """Generate deterministic pseudo-random text from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def by_id(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that doc_id is unique."""
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()

"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er an re on ing ed tion wh ly".split(),
    "de": "sch ung keit ei ä ö ver ge pf tz".split(),
    "ru": "ст но ов ра ли ко ж ще ть ы".split(),
}


def prose(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() for i in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def make_df(spark: SparkSession, ddl: str, rows: list[dict] | list[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns.

    Also add `row` and `a.b`, which can trip up any operator.
    """
    return df.withColumns(dict.fromkeys([*names, "row", "a.b"], lit("theirs")))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

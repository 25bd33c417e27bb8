from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import make_df


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts or dicts of column values.

    `doc_id` defaults to the row index.
    """

    def build(*docs: str | dict | None) -> DataFrame:
        rows = [row if isinstance(row, dict) else {"text": row} for row in docs]
        defaults = {"lang": "en", "source": "web"}
        records = [{"doc_id": i, **defaults, **row} for i, row in enumerate(rows)]
        return make_df(
            spark, "doc_id long, text string, lang string, source string", records
        )

    return build

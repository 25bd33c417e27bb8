"""Tool vocabulary for vectorizing model features."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

# Limit the vocabulary size because it is held on the driver and sent to every executor.
MOST_TOOLS = 500_000


def build_tool_vectorizer(
    stacks: DataFrame, input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a vectorizer that encodes the arrays in `input_col` with one dimension per tool.

    Raises ValueError if there are more than `MOST_TOOLS` distinct tools, since truncating the
    vocabulary would silently change the model.
    """
    tool_rows = stacks.select(explode(input_col)).distinct().take(MOST_TOOLS + 1)
    if len(tool_rows) > MOST_TOOLS:
        raise ValueError(
            f"Stores run more than {MOST_TOOLS} tools; is entity_id a tool's id?"
        )
    return CountVectorizerModel.from_vocabulary(
        sorted(tool for (tool,) in tool_rows), input_col, output_col
    )

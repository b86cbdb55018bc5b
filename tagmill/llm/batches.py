"""Apply a Python function to a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tagmill.llm.words import null_to_empty


def map_texts(
    text: Column | str, func_factory: Callable[[], Callable], result_type: str
) -> Column:
    """Apply a function to each text, calling `func_factory` once per task to create it.

    Nulls are treated as empty strings. Texts are converted to Python strings one at a time.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(apply, data_type)(null_to_empty(text))

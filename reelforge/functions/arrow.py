"""Arrow UDF wrapper for the few steps that need Python to traverse a document recursively."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_text_udf(
    func: Callable[..., object], return_ddl: str, text: Column | str, *args: object
) -> Column:
    """Apply ``func(text, *args)`` in Arrow batches, returning null for null text.

    The module that defines ``func`` is pickled by value, so executors don't need it installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def read_documents(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if doc is None else func(doc, *args) for doc in texts.to_pylist()],
            arrow_type,
        )

    return F.arrow_udf(read_documents, result_type)(text)

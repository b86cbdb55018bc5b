"""Arrow UDF that validates XML documents and extracts fields from them."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tagmill.functions.dom import WHITE_SPACE, parse
from tagmill.functions.fields import Field

_WHITESPACE_BYTES = WHITE_SPACE.encode()
_STATUS_FIELDS = [
    StructField("verdict", StringType()),
    StructField("detail", StringType()),
    StructField("fault_offset", LongType()),
    StructField("root_name", StringType()),
]
# Yield results to Spark after roughly this many bytes of XML to limit worker memory usage.
_CHUNK_BYTES = 512 << 10


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause cyclic GC, which takes a tenth of parse time although element trees have no cycles."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _chunk_documents(documents: pa.Array) -> Iterator[list[bytes | None]]:
    """Yield documents as bytes in chunks of roughly `_CHUNK_BYTES`, never splitting a document."""
    contents = documents.cast(pa.large_binary())
    sizes = pc.binary_length(contents).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, return_index=True)
    for start, end in pairwise([*starts, len(contents)]):
        yield contents[start:end].to_pylist()


def parse_xml(
    document: Column, field: Field, root: str | None = None, salvage: bool = False
) -> Column:
    """Parse a string or binary column to `struct<verdict, detail, fault_offset, root_name, value>`.

    `verdict` is null for a valid document, otherwise `missing`, `blank`, `malformed` or, if the
    root tag does not match `root`, `wrong_root`. `value` is `field` extracted from a valid
    document's root. With `salvage`, it is instead extracted only from malformed documents, using
    the root's children that were fully parsed before the error.
    """
    result_type = StructType([*_STATUS_FIELDS, StructField("value", field.data_type)])
    arrow_type = to_arrow_type(result_type)
    read, keep_text = field.read, field.needs_text

    def parse_document(data: bytes | None, encoding: str | None) -> tuple:
        if data is None:
            return "missing", "there is no document", None, None, None
        if not data.lstrip(_WHITESPACE_BYTES):
            return "blank", "there is nothing but white space", None, None, None
        element, failure = parse(data, encoding, keep_text)
        root_matches = element is not None and root in (None, element.tag)
        if failure:
            return (
                "malformed",
                *failure,
                None,
                read(element) if salvage and root_matches else None,
            )
        if not root_matches:
            return (
                "wrong_root",
                f"the root is {element.tag}, not {root}",
                None,
                element.tag,
                None,
            )
        return None, None, None, element.tag, None if salvage else read(element)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            # String input is already decoded, so ignore its declared encoding.
            encoding = (
                "utf-8" if documents.type in (pa.string(), pa.large_string()) else None
            )
            for chunk in _chunk_documents(documents):
                with _gc_disabled():
                    results = pa.array(
                        [parse_document(data, encoding) for data in chunk], arrow_type
                    )
                yield results

    return arrow_udf(parse_batches, result_type)(document)

"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts
    (one entry more than texts). Null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), starts


def text_groups(batches: Iterable[pa.RecordBatch], column: int, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in groups with up to `size` bytes of text in `column`, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def boxed(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` as two columns: `text`, and `document` with all others. What an operator adds beside
    them cannot clash with a column of the documents."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != text]
    return docs.select(F.struct(*others).alias("document"), F.col(f"`{text}`").alias("text"))


def unboxed(rows: DataFrame, docs: DataFrame, results: Sequence[str] = (), text: str = "text") -> DataFrame:
    """The columns of `docs`, in their order, and `results`, which replace columns of the same name."""
    kept = [F.col("text").alias(name) if name == text else F.col(f"document.`{name}`")
            for name in docs.columns if name not in results]
    return rows.select(*kept, *results)

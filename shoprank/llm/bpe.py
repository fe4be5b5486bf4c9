"""Byte-level BPE encoding and decoding of a text column.

Each task finds the distinct words of its texts and folds the ranked merges
over their byte arrays, all words at once (`tokens.RankedMerges`); texts are then
put together from their words' ids. This is an Arrow UDF over single rows, so there is
no shuffle. Decoding looks each id up in a literal table of the tokens' bytes and
concatenates them with Spark's own functions.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.llm.tokens import merged_parts, parse_ranks, task_encoder


def encode_column(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with `ids`, the token ids of each whole text, without special tokens.
    Null and empty texts have no tokens. A column of that name is replaced."""
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = task_encoder(content.value, merged_parts).encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                        pa.array(np.frombuffer(b"".join(found), np.int32)))

    # so marked, it runs once however often the column is used
    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_column(docs: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with `decoded`, the bytes that the token ids stand for. Null ids give no bytes;
    an id outside the vocabulary fails."""
    ranks = parse_ranks(Path(ranks_path).read_bytes())
    # each byte is written as the character of the same number, so that pieces can be joined as text
    names = {rank: token.decode("latin-1") for token, rank in ranks.items()}
    gap = "\u0100"
    pieces = F.split(F.lit(gap.join(names[rank] for rank in range(len(names)))), gap)
    text = F.array_join(F.transform(F.col(ids), lambda i: F.element_at(pieces, i + 1)), "")
    return docs.withColumn(decoded, F.coalesce(F.encode(text, "ISO-8859-1"), F.lit(b"")))

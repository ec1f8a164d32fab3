"""Small helpers shared by the text operators: Arrow columns, word splitting, scratch tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from rowgate.session import CODEC, scratch_path

#: Parquet looks at the size of a page, and of a row group, from the first row on. It would wait for
#: 100 rows otherwise: a gigabyte or more, where each row holds a block of documents.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null text reads as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def str_texts(column: pa.Array) -> list[str]:
    """A string column as Python strings; a null text reads as the empty text."""
    return [value or "" for value in column.to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage with files that outlive any executor, so several consumers (or a retry
    after a lost executor) reuse the result instead of computing it again. Rows may be large.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**LARGE_ROWS).parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)

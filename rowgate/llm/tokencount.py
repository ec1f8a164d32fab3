"""Token counts without token ids: pieces are counted once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import stored, str_texts
from rowgate.llm.words import count_words, sums_by_document


def word_pieces(words: DataFrame, tokenizer_file: str) -> DataFrame:
    """``words`` with ``pieces``: the number of tokens of each word (binary UTF-8)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            texts = str_texts(batch.column(0).cast(pa.string()))
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            pieces = pa.array([float(len(e)) for e in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["word", "n", "pieces"])

    return words.select("word", "n").mapInArrow(count, "word binary, n long, pieces double")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    For tokenizers that drop white space and split at it, so that a text's tokens are its
    words' tokens one after another (a text's count is then the sum over its words). Special
    strings inside a text count as the library treats them by default. NULL and empty texts
    have no tokens; repeated rows stay repeated. ``tokenizer_file`` must exist on every
    executor.
    """
    pieces = stored(word_pieces(count_words(docs, lower=False), tokenizer_file), "word-pieces")
    sums = sums_by_document(docs, pieces, ["pieces"], lower=False)
    tokens = F.round("pieces").cast("long")
    return sums.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))

"""Token counts of whole texts without materialising token ids.

Each worker tokenizes a distinct pre-token once for as long as it remembers the
piece count, looks the count up for every document that holds the pre-token, and
sums the counts with the pre-token's frequency in the document.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.llm.shared import read_table

SPACE = "▁"  # how the model writes a space
PRE_TOKENS = re.compile(" +[^ ]*")
CACHED_PRE_TOKENS = 200_000  # counts remembered between batches; the memory is emptied beyond
LIMIT = 4096


class PieceCounter:
    """Piece counts under a SentencePiece BPE model with the identity normalizer.

    Such a model puts a space before the text, and none of its pieces has a
    space after another character.  So no merge crosses the start of a run of
    spaces, and a text's count is the sum over the parts that begin there.
    """

    def __init__(self, model: bytes):
        self.model = model
        self._open()
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece spans two pre-tokens, so their counts do not add up")

    def _open(self) -> None:
        self.processor = spm.SentencePieceProcessor(model_proto=self.model)
        self.counts = {" ": 1}

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.model = model
        self._open()

    def count(self, text: str) -> int:
        if not text:
            return 0
        frequency = Counter(PRE_TOKENS.findall(" " + text.replace(SPACE, " ")))
        if new := [t for t in frequency if t not in self.counts]:
            if len(self.counts) > CACHED_PRE_TOKENS:
                self.counts = {" ": 1}
                new = [t for t in frequency if t != " "]
            # The model itself adds each pre-token's first space.
            self.counts.update(zip(new, map(len, self.processor.encode([t[1:] for t in new], num_threads=1))))
        return sum(self.counts[t] * n for t, n in frequency.items())


def count_tokens(text: Column, model_path: str) -> Column:
    """Number of tokens of a text column as ``bigint``; null and empty texts have 0."""
    with open(model_path, "rb") as f:
        counter = PieceCounter(f.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((counter.count(t.as_py()) for t in texts), pa.int64())

    return count(text)


def token_counts(docs: DataFrame, model_path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    Null and empty texts have 0 bytes and 0 tokens.  Other columns are left out.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts(read_table(spark, folder, "documents"))

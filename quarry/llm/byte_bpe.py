"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are stored packed: a binary of little-endian unsigned 32-bit integers,
four bytes a token. :func:`token_array` unpacks them into an array.

A long text is cut into pieces before encoding, only where white space follows a
character that is none: every match of the split pattern ends there, so the ids
are those of the whole text, while the tokenizer never holds a whole long text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.worker import ship_module

#: How text is split into words before merging, as published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters after which the next safe boundary ends a piece.
PIECE_CHARS = 50_000
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def build_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content (lines of a base64 token and its rank)."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pack_ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    return b"".join(np.asarray(encoding.encode_ordinary(piece), dtype="<u4").tobytes() for piece in pieces(text))


def _encoder(rank_lines) -> Callable:
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = build_encoding(rank_lines.value)
        for texts in batches:
            yield pd.Series([None if text is None else pack_ids(encoding, text) for text in texts], dtype=object)
    return encode


def _decoder(rank_lines) -> Callable:
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = build_encoding(rank_lines.value)
        for packed in batches:
            yield pd.Series([None if ids is None else encoding.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())
                             for ids in packed], dtype=object)
    return decode


class BytePairCodec:
    """Column builders for one rank file, read on the driver and broadcast (under 1 MB)."""

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        ship_module(__name__)
        with open(rank_file or default_rank_file(), "rb") as lines:
            ranks = spark.sparkContext.broadcast(lines.read())
        self._encode = F.pandas_udf(_encoder(ranks), "binary")
        self._decode = F.pandas_udf(_decoder(ranks), "binary")

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text; strings that look like special tokens are ordinary
        text. Null gives null, an empty text an empty binary."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The exact bytes that packed ids stand for, also where they are no valid UTF-8."""
        return self._decode(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def token_array(ids: Column) -> Column:
    """Packed ids as an array of integers."""
    byte = lambda at: F.hex(F.substring(ids, at, 1))
    number = lambda i: F.conv(F.concat(*[byte(i * 4 + at) for at in (4, 3, 2, 1)]), 16, 10).cast("int")
    numbers = F.sequence(F.lit(0), F.greatest(token_count(ids).cast("int") - 1, F.lit(0)))
    return F.when(ids.isNull(), None).when(F.octet_length(ids) == 0, F.array().cast("array<int>")).otherwise(
        F.transform(numbers, number))


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id`` with the packed ``ids`` and ``n_tokens`` of its whole text (null: empty).

    One row per input row, repeated rows included; other columns are left out.
    """
    codec = BytePairCodec(docs.sparkSession, rank_file)
    return (docs.select("doc_id", codec.encode(F.coalesce("text", F.lit(""))).alias("ids"))
            .withColumn("n_tokens", token_count(F.col("ids"))))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, base, "documents")
    decode = BytePairCodec(spark).decode
    return (encode_documents(docs).withColumn("decoded", decode(F.col("ids")))
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))

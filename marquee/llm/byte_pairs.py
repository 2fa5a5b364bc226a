"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.batches import small_batches

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern that belongs to the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts longer than this many characters are encoded in pieces.
PIECE_CHARS = 100_000

# Places where a match of the split pattern always ends, whatever surrounds them:
# before white space that follows something else, and, in ASCII, between letters and
# digits and before punctuation that follows either.
SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])"
)


def default_rank_path() -> str:
    """The multi-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding without special tokens, made from the contents of a rank file."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one text, the same as if it were encoded in one piece."""
    parts = [encoding.encode_to_numpy(part, disallowed_special=()) for part in pieces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([field for field in schema if field.name != name] + [T.StructField(name, kind)])


def encode(
    docs: DataFrame,
    text_column: str = "text",
    ids_column: str = "token_ids",
    rank_path: str | None = None,
    decoded_column: str | None = None,
) -> DataFrame:
    """Add ``ids_column`` with the token ids of the text; a null text has none, as an empty one.

    A column of that name is replaced. With ``decoded_column`` the ids are also decoded
    again into that column, in the same pass and by the same workers. The rank file (under 1 MB) is read where the
    job starts and travels with it, so executors need no copy.
    """
    with open(rank_path or default_rank_path(), "rb") as file:
        rank_file = file.read()
    schema = _with_column(docs.schema, ids_column, T.ArrayType(T.IntegerType(), False))
    if decoded_column:
        schema = _with_column(schema, decoded_column, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(rank_file)
        for batch in small_batches(batches, text_column):
            ids = [encode_text(encoding, text or "") for text in batch[text_column].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
            batch = _replaced(batch, ids_column, pa.ListArray.from_arrays(ends, flat))
            if decoded_column:
                decoded = [encoding.decode_bytes(row.tolist()) for row in ids]
                batch = _replaced(batch, decoded_column, pa.array(decoded, pa.binary()))
            yield batch

    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, ids_column: str = "token_ids", bytes_column: str = "decoded", rank_path: str | None = None) -> DataFrame:
    """Add ``bytes_column`` with the raw bytes that the token ids stand for.

    Ids need not end on a character, hence bytes. Null ids give no bytes.
    """
    with open(rank_path or default_rank_path(), "rb") as file:
        rank_file = file.read()
    schema = _with_column(tokens.schema, bytes_column, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(rank_file)
        for batch in batches:
            texts = [encoding.decode_bytes([] if ids.as_py() is None else ids.values.to_pylist()) for ids in batch[ids_column]]
            yield _replaced(batch, bytes_column, pa.array(texts, pa.binary()))

    return tokens.mapInArrow(run, schema)


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in names), column], [*names, name])


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Encode and decode every text; return doc_id, n_tokens and SHA-256 digests of the
    comma-joined ids and of the decoded bytes."""
    tokens = encode(docs.select("doc_id", "text"), rank_path=rank_path, decoded_column="decoded")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )

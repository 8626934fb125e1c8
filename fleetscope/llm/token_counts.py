"""Tokens per section of a document, with the whole document encoded once.

Encoding sections one by one gives other tokens than the model will see. Here the whole text is
encoded, each token's place in the text follows from the lengths of the tokens, and the places
are matched with the sections. A token that crosses a boundary counts for one section by rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space so long that matching it with PATTERN needs too deep a stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# Section that a boundary-crossing token counts for: the one with its first, middle or last byte.
RULES = {"first": lambda start, size: start, "middle": lambda start, size: start + (size - 1) // 2, "last": lambda start, size: start + size - 1}


def read_ranks(path: str) -> dict[bytes, int]:
    """A tokenizer's vocabulary: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sections_of(data: np.ndarray) -> np.ndarray:
    """First byte of each section: a section is a line with its line break. An empty text has none."""
    starts = np.flatnonzero(data == ord("\n")) + 1
    return np.concatenate([[0], starts[starts < len(data)]])[:len(data)]


def encoded(text: str, words: tiktoken.Encoding, whole: tiktoken.Encoding) -> np.ndarray:
    """The tokens of a text. ``words`` cuts it by ``PATTERN``, ``whole`` not at all.

    The pattern takes white space in one piece, but for a last sign before other text. Long white space is cut off likewise.
    """
    parts, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts += [words.encode_to_numpy(text[at:space.start()], disallowed_special=()), whole.encode_to_numpy(text[space.start():end], disallowed_special=())]
        at = end
    return np.concatenate([*parts, words.encode_to_numpy(text[at:], disallowed_special=())])


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", rule: str = "first") -> DataFrame:
    """``doc_id, section, start, end, n_tokens`` per line of each text.

    ``section`` counts from 0, ``start`` and ``end`` are code points, the end exclusive. The
    sections' tokens add up to those of the whole text. Null and empty texts have no sections;
    repeated rows each give theirs.
    """
    anchor = RULES[rule]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names, types = ["doc_id", "section", "start", "end", "n_tokens"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, whole_text = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
                             for name, pattern in (("words", PATTERN), ("whole", r"(?s).+")))
        sizes = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            sizes[rank] = len(token)
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in names]
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = value.as_py()
                if not whole:
                    continue
                data = np.frombuffer(whole.encode(), np.uint8)
                size = sizes[encoded(whole, words, whole_text)]
                bounds = sections_of(data)
                counts = np.bincount(np.searchsorted(bounds, anchor(np.cumsum(size) - size, size), "right") - 1, minlength=len(bounds))
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.append(bounds, len(data))]
                for part, column in zip(parts, (np.full(len(bounds), doc_id), np.arange(len(bounds)), letters[:-1], letters[1:], counts)):
                    part.append(column)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p) if p else [], t) for p, t in zip(parts, types)], names)

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col(text)).mapInArrow(
        run, "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint")


def token_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens in every line of every document, by the byte-level tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)

"""Byte-pair encoding and decoding of whole texts with a ready tokenizer file.

A pair of bytes that stands inside no vocabulary token is a certain token boundary. Where such a pair
is an ASCII character followed by white space, the tokenizer's word pattern breaks there too, so the
text can be cut without changing its encoding. Long fragments, as in scripts that write no spaces, are also cut between two
non-ASCII characters that meet in such a pair. The fragments are encoded independently, each short distinct
one once while it stays in the cache, and their ids are put together again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.text import add_columns
from starload.sources.tables import read_table

#: The word pattern of byte-level tokenizers of this kind.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of a fragment that is remembered at most, and of all remembered ones together.
LONG_FRAGMENT, CACHED_CHARS = 64, 4_000_000

#: First bytes of characters that are never white space; the white space of U+3000 begins like others and is told apart by its second byte.
INKED = np.isin(np.arange(256), [b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2)])


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(spec: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The tokens as bytes and the special tokens, both with their ids, from a tokenizer file's text.

    The file writes each byte as one printable character: itself where it has a visible Latin-1
    form, else the next character from U+0100 on.
    """
    parsed = json.loads(spec)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    to_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items()}
    return tokens, {t["content"]: t["id"] for t in parsed["added_tokens"]}


def fragment_pattern(tokens: dict[bytes, int]) -> re.Pattern:
    """Matches a text's fragments: each starts at a forced boundary before white space, or at the text's start."""
    joined = {pair for token in tokens for pair in zip(token, token[1:], strict=False)}
    spaces = " \n\t\r"
    ends = "".join(chr(b) for b in range(0x21, 0x7F) if not any((b, ord(s)) in joined for s in spaces))
    unsure = f"(?<=[^{re.escape(ends)}])" if ends else ""
    return re.compile(f"[{spaces}]*[^{spaces}]+(?:{unsure}[{spaces}]+[^{spaces}]+)*|[{spaces}]+")


def long_fragment_cutter(tokens: dict[bytes, int]) -> Callable[[str], list[str]]:
    """Cuts a fragment at forced boundaries between two non-ASCII characters other than white space.

    A run of the word pattern that goes over such a cut goes on behind it as before, so nothing else changes.
    """
    free = np.ones((256, 256), bool)
    for token in tokens:
        data = np.frombuffer(token, np.uint8)
        free[data[:-1], data[1:]] = False

    def cut(fragment: str) -> list[str]:
        data = np.frombuffer(fragment.encode() + b"\0", np.uint8)
        starts = np.flatnonzero((data[:-1] & 0xC0) != 0x80)
        inked = INKED[data[starts]] & ~((data[starts] == 0xE3) & (data[starts + 1] == 0x80))
        places = np.flatnonzero(inked[1:] & inked[:-1] & free[data[starts[1:] - 1], data[starts[1:]]]) + 1
        edges = [0, *places.tolist(), len(fragment)]
        return [fragment[a:b] for a, b in zip(edges, edges[1:], strict=False)]

    return cut


@lru_cache(maxsize=2)  # a Python worker serves many tasks
def encoder(spec: str) -> Callable[[pa.Array], pa.Array]:
    """The function from texts to their token ids."""
    import tiktoken

    tokens, special = read_vocabulary(spec)
    encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=special)
    cut, cut_long = fragment_pattern(tokens).findall, long_fragment_cutter(tokens)
    known: dict[str, bytes] = {}
    cached = 0

    def encode_new(fragment: str, whole: bool = True) -> bytes:
        nonlocal cached
        if whole and len(fragment) > LONG_FRAGMENT:
            return b"".join([known.get(part) or encode_new(part, whole=False) for part in cut_long(fragment)])
        ids = np.array(encoding.encode(fragment, allowed_special="all"), np.int32).tobytes()
        if len(fragment) <= LONG_FRAGMENT:
            cached += len(fragment) + 16  # what a short one takes besides its characters
            if cached > CACHED_CHARS:
                known.clear()
                cached = 0
            known[fragment] = ids
        return ids

    def encode(texts: pa.Array) -> pa.Array:
        packed, ends = [], [0]
        for text in texts:
            packed.append(b"".join([known.get(fragment) or encode_new(fragment) for fragment in cut(text.as_py() or "")]))
            ends.append(ends[-1] + len(packed[-1]) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode


@lru_cache(maxsize=2)
def decoder(spec: str) -> Callable[[pa.Array], pa.Array]:
    """The function from token ids to texts."""
    tokens, special = read_vocabulary(spec)
    by_id = {i: token for token, i in tokens.items()} | {i: s.encode() for s, i in special.items()}
    table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def decode(arrays: pa.Array) -> pa.Array:
        texts = []
        for ids in arrays:
            ids = ids.values.fill_null(-1).to_numpy() if ids.is_valid else np.empty(0, np.int32)
            known = ids[(ids >= 0) & (ids < len(table))]
            texts.append(b"".join(map(table.__getitem__, known.tolist())).decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return decode


def read_file(df: DataFrame, tokenizer: str | None):
    """The tokenizer file's text, read where the job is defined and shared with its tasks."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(
    df: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the token ids of ``text_col`` as an array of ints; a null text counts as empty.

    ``tokenizer`` is the path of a byte-level BPE file. Special tokens written out in a text get their own
    id, and none are added. With ``decoded_col`` the ids are also decoded again in the same pass, to check the
    round trip. Existing columns of these names are replaced; all other columns and all rows stay. An empty table stays empty.
    """
    spec = read_file(df, tokenizer)
    added = T.StructType().add(ids_col, T.ArrayType(T.IntegerType()))
    if decoded_col:
        added.add(decoded_col, T.StringType())

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = encoder(spec.value)(texts)
            return [ids, decoder(spec.value)(ids)] if decoded_col else [ids]

        return compute

    return add_columns(df, [text_col], added, make)


def decode_ids(
    df: DataFrame, tokenizer: str | None = None, ids_col: str = "token_ids", text_col: str = "decoded"
) -> DataFrame:
    """Add the text that an array of token ids stands for, special tokens included.

    Null arrays give an empty text, null and unknown ids are left out, and bytes that are no UTF-8 become U+FFFD.
    """
    spec = read_file(df, tokenizer)
    return add_columns(
        df, [ids_col], T.StructType().add(text_col, T.StringType()), lambda: lambda ids: [decoder(spec.value)(ids)]
    )


def token_digests(spark, folder: str) -> DataFrame:
    """Every document encoded and decoded again: its token count, and digests of its ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, decoded_col="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

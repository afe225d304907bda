"""Remove passages that occurred earlier in the corpus, however short the documents around them.

A window is a fixed number of consecutive words. A word goes when a window that covers it also starts at an earlier
place: in a document with a smaller identifier, or earlier in the same one.

Every window has a 64-bit hash, and a second, independent one that deals it to a bucket. A bucket finds the earliest place of
each of its hashes and reports all later places. Buckets keep their size as the corpus grows, so the chance that two different
windows meet with equal hashes grows only in proportion to it: about one window in 10^13. Reports and documents then meet by groups of documents, where the covered words are cut.
Hashes and places travel as packed arrays. A task first settles the windows that repeat among its own documents, so that a
passage which a third of all documents share reaches its bucket once per task and not once per document. Settled places need
no comparison; they pass through the buckets by group of documents, so that none receives more of them than a group has words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.text import BATCH_ROWS
from starload.operators.keys import with_dense_key
from starload.sources.tables import read_table

#: Bytes of text whose windows share a bucket, and whose documents share a group, on average.
GROUP_BYTES = 12_000_000

#: Windows that a task gathers before it sends them on.
GATHERED = 2_000_000

#: Stands for a null identifier, before all others.
NO_ID = -(1 << 63)

#: Odd multipliers of the two hashes.
HASH, DEAL = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03

PLACES = "docs binary, counts binary, starts binary"


class WordHashes(dict):
    """Hashes of words, each short one computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            if len(self) > 500_000:
                self.clear()
            self[word] = found
        return found


def window_hashes(words: np.ndarray, size: int, base: int = HASH) -> np.ndarray:
    """A hash for each window of ``size`` word hashes, put together from windows of half the length."""
    hashes, covered, found, done = words, 1, None, 0
    while True:
        if size & covered:
            if found is None:
                found = hashes
            else:
                count = len(words) - done - covered + 1
                found = found[:count] * np.uint64(pow(base, covered, 1 << 64)) + hashes[done : done + count]
            done += covered
        if done == size:
            return found ^ found >> np.uint64(31)
        hashes = hashes[:-covered] * np.uint64(pow(base, covered, 1 << 64)) + hashes[covered:]
        covered *= 2


def pack_places(docs: np.ndarray, starts: np.ndarray) -> dict[str, bytes]:
    """Places in order of document: each document once, its count of places, and the starts with like bytes side by side."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(docs))).astype(np.int32)
    planes = np.ascontiguousarray(starts.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return {"docs": docs[first].tobytes(), "counts": counts.tobytes(), "starts": planes.tobytes()}


def unpack_places(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The documents and starts of all rows."""
    docs = [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.int32)) for d, c in zip(rows["docs"], rows["counts"], strict=True)]
    starts = [np.ascontiguousarray(np.frombuffer(s, np.uint8).reshape(4, -1).T).view("<i4").ravel() for s in rows["starts"]]
    return np.concatenate([np.empty(0, np.int64), *docs]), np.concatenate([np.empty(0, np.int32), *starts])


def repeats(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the places whose hash also occurs at an earlier place."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    shared = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]
    shared = shared[np.lexsort((starts[shared], docs[shared], hashes[shared]))]
    opens = np.concatenate([[True], hashes[shared][1:] != hashes[shared][:-1]])[: len(shared)]
    earliest = shared[np.maximum.accumulate(np.where(opens, np.arange(len(shared)), 0))] if len(shared) else shared
    later = np.zeros(len(hashes), bool)
    later[shared] = (docs[shared] != docs[earliest]) | (starts[shared] != starts[earliest])
    return later


def split_by(keys: np.ndarray) -> list[np.ndarray]:
    """The positions of each distinct key, in their order."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(order) else []


def deal_windows(window: int, buckets: int):
    """From documents to their packed windows by bucket; those settled in the task have no hashes and are dealt by document."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        gathered: list[tuple[int, np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pd.DataFrame]:
            gathered.sort(key=lambda x: x[0])
            hashes, bucket = (np.concatenate([g[i] for g in gathered]) for i in (1, 2))
            docs = np.repeat([d for d, _, _ in gathered], [len(h) for _, h, _ in gathered])
            starts = np.concatenate([np.arange(len(h), dtype=np.int32) for _, h, _ in gathered])
            gathered.clear()
            settled = repeats(hashes, docs, starts)
            bucket = np.where(settled, group_of(docs, buckets), bucket)
            rows = []
            for chosen in (np.flatnonzero(settled), np.flatnonzero(~settled)):
                for part in (chosen[p] for p in split_by(bucket[chosen])):
                    sent = b"" if settled[part[0]] else hashes[part].tobytes()
                    rows.append({"bucket": int(bucket[part[0]]), "hashes": sent, **pack_places(docs[part], starts[part])})
            yield pd.DataFrame(rows)

        waiting = 0
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                words = text.encode().split()
                if len(words) >= window:
                    hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    bucket = (window_hashes(hashed, window, DEAL) % np.uint64(buckets)).astype(np.int32)
                    gathered.append((doc, window_hashes(hashed, window), bucket))
                    waiting += len(words)
                if waiting > GATHERED:
                    yield from send()
                    waiting = 0
        if gathered:
            yield from send()

    return deal


def group_of(doc, groups: int):
    """A document's group, from its identifier; the same for columns and arrays."""
    if isinstance(doc, Column):
        return F.pmod(doc.bitwiseXOR(F.shiftright(doc, 9)), F.lit(groups)).cast("int")
    return (doc ^ doc >> 9) % groups


def report_repeats(groups: int):
    """From a bucket's windows to the places that repeat an earlier one, packed by group of documents."""

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["hashes"].map(len) == 0
        docs, starts = unpack_places(rows[~settled])
        hashes = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(h, np.uint64) for h in rows["hashes"][~settled]]])
        later = repeats(hashes, docs, starts)
        more_docs, more_starts = unpack_places(rows[settled])
        docs, starts = np.concatenate([docs[later], more_docs]), np.concatenate([starts[later], more_starts])
        group = group_of(docs, groups)
        order = np.lexsort((starts, docs, group))
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
        packed = [{"group": int(group[p[0]]), **pack_places(docs[p], starts[p])} for p in parts]
        return pd.DataFrame(packed, columns=["group", "docs", "counts", "starts"])

    return report


def cut_windows(window: int):
    """Cut the reported windows out of a group of documents."""

    def cut(texts: pd.DataFrame, reports: pd.DataFrame) -> pd.DataFrame:
        docs, starts = unpack_places(reports)
        order = np.argsort(docs, kind="stable")
        docs, starts = docs[order], starts[order]
        from_, to = np.searchsorted(docs, texts["doc"]), np.searchsorted(docs, texts["doc"], side="right")
        rows = []
        for text, a, b in zip(texts["text"], from_, to, strict=True):
            words = text.encode().split()
            kept = words
            if a < b:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts[a:b], 1)
                np.add.at(edges, starts[a:b] + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        found = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
        return pd.concat([texts[["id"]].reset_index(drop=True), found], axis=1)

    return cut


def with_own_numbers(rows: DataFrame) -> DataFrame:
    """Add ``doc``, a number of each row's own that follows the order of ``id``. Identifiers that occur once each serve as they are."""
    if rows.groupBy("id").count().filter("count > 1").isEmpty():
        return rows.withColumn("doc", F.col("id"))
    # Rows that share an identifier go by a hash of their text, so that they spread over tasks.
    order = ["id", "_text", "_part"]
    hashed = rows.withColumns({"_text": F.xxhash64("text"), "_part": F.spark_partition_id()})
    return with_dense_key(hashed, "doc", order).drop("_text", "_part")


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per input row; ``text`` is the kept words joined by one space.

    Words end at ASCII white space and are compared as they are. Null texts have no words. Rows with a
    null identifier come before all others. Rows that share an identifier are documents of their own, one before the other.
    All windows are judged on the input. An empty table gives an empty result.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = with_own_numbers(rows)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    windows = rows.select("doc", "text").mapInPandas(deal_windows(window, groups), f"bucket int, hashes binary, {PLACES}")
    reports = windows.groupBy("bucket").applyInPandas(report_repeats(groups), f"group int, {PLACES}")
    grouped = rows.withColumn("group", group_of(F.col("doc"), groups))
    kept = grouped.groupBy("group").cogroup(reports.groupBy("group")).applyInPandas(
        cut_windows(window), "id long, n_words long, n_removed long, text string"
    )
    return kept.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "text")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occurred before, as counts and a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

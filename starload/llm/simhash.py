"""Near-duplicate texts by SimHash, joined by walking binary tries of the fingerprints in pairs.

Two fingerprints link when at most ``max_distance`` of their 64 bits differ. A trie holds the distinct
fingerprints by their leading bits. The self-join starts from the root paired with itself, goes down to pairs
of children, adds up the bits in which the two paths differ, and drops a pair of nodes once they exceed the budget.

Linked fingerprints differ in at most half the budget in their first or in their last 32 bits. So there are
two tries, one with the halves swapped, and each walk may spend only half the budget on the first 32 levels. That keeps
the number of node pairs near the number of fingerprints.

To spread the work, each trie is cut into subtrees of at most SUBTREE fingerprints, whatever their density. Subtrees whose
paths are within budget are joined pair by pair, each pair on its own. A pair returns a spanning forest of its
links, never all of them, so that a crowd of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.graph import connected_components
from starload.llm.lookup import look_up
from starload.llm.text import BATCH_ROWS, add_columns
from starload.session import materialize
from starload.sources.tables import read_table

BITS, HALF = 64, 32

#: Fingerprints in a subtree at most.
SUBTREE = 8192

#: Pairs of nodes are compared fingerprint by fingerprint once they hold this many pairs at most.
FEW_PAIRS = 64

#: Node pairs that a walk holds at once.
FRONTIER = 200_000


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint: each bit is the majority among the hashes of all shingles, 0 at a tie.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def add_fingerprints(df: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a long) of whole texts; a null text counts as empty."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = np.array([simhash(t.as_py() or "", shingle_words) for t in texts], np.uint64)
            return [pa.array(found.view(np.int64))]

        return compute

    return add_columns(df, [text_col], T.StructType().add("fingerprint", T.LongType()), make)


def cut_subtrees(keys: np.ndarray, least_depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cut sorted distinct keys into trie nodes of at most SUBTREE keys, each with its depth."""
    nodes = [(0, keys)]
    while nodes:
        depth, inside = nodes.pop()
        if len(inside) <= SUBTREE and depth >= least_depth:
            yield depth, inside
            continue
        ones = int((inside >> np.uint64(BITS - 1 - depth) & np.uint64(1)).sum())
        nodes += [(depth + 1, part) for part in (inside[: len(inside) - ones], inside[len(inside) - ones :]) if len(part)]


def close_pairs(a: np.ndarray, b: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in two sorted subtrees of keys that differ in few bits, found by walking both tries together.

    A node pair is a row: the ends of both nodes' ranges and the bits in which their paths differ.
    """
    same = len(a) == len(b) and a[0] == b[0]
    waiting = [(0, np.array([[0, len(a), 0, len(b), 0]]))]
    while waiting:
        depth, pairs = waiting.pop()
        few = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= FEW_PAIRS
        if few.any():
            a_from, a_to, b_from, b_to, _ = pairs[few].T
            width = b_to - b_from
            sizes = (a_to - a_from) * width
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            i, j = a_from[row] + place // width[row], b_from[row] + place % width[row]
            near = np.bitwise_count(a[i] ^ b[j]) <= max_distance
            yield i[near], j[near]
        pairs = pairs[~few]
        if not len(pairs):
            continue
        middle = []
        for keys, first, last in ((a, 0, 1), (b, 2, 3)):
            ones = np.concatenate([[0], np.cumsum(keys >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)])
            middle.append(pairs[:, last] - ones[pairs[:, last]] + ones[pairs[:, first]])
        a_from, a_to, b_from, b_to, differ = pairs.T
        a_parts, b_parts = ((a_from, middle[0]), (middle[0], a_to)), ((b_from, middle[1]), (middle[1], b_to))
        children = np.concatenate(
            [np.stack([*a_parts[x], *b_parts[y], differ + (x != y)], axis=1) for x in (0, 1) for y in (0, 1)]
        )
        depth += 1
        budget = max_distance // 2 if depth <= HALF else max_distance
        useful = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        if same:
            useful &= children[:, 0] <= children[:, 2]
        children = children[useful]
        waiting += [(depth, children[i : i + FRONTIER]) for i in range(0, len(children), FRONTIER)]


def unite(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the trees of linked places; ``roots`` names each place's smallest place so far."""
    while len(i):
        x, y = roots[i], roots[j]
        apart = x != y
        i, j, low, high = i[apart], j[apart], np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        np.minimum.at(roots, high, low)
        while (roots != (up := roots[roots])).any():
            roots = up
    return roots


def swap_halves(keys: np.ndarray) -> np.ndarray:
    return keys << np.uint64(HALF) | keys >> np.uint64(HALF)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_distance`` of each other, directly or in steps."""
    spark = fingerprints.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    total = fingerprints.count()
    shared_depth = max(1, (total // SUBTREE).bit_length())
    swapped = F.shiftleft("fingerprint", HALF).bitwiseOR(F.shiftrightunsigned("fingerprint", HALF))
    keys = fingerprints.select(F.posexplode(F.array("fingerprint", swapped)).alias("trie", "key"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"trie": [], "key": []}, dtype=np.int64), *batches])
        for trie, inside in rows.groupby("trie")["key"]:
            for depth, part in cut_subtrees(np.sort(inside.to_numpy(np.int64).view(np.uint64)), shared_depth):
                first = part[:1].view(np.int64)
                yield pd.DataFrame({"trie": trie, "first": first, "depth": depth, "keys": [part.tobytes()]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = keys.repartitionByRange(parts, "trie", "key")
    subtrees = materialize(ranges.mapInPandas(cut, "trie int, first long, depth int, keys binary"))

    # Subtrees meet when the first bits of their paths, as many as all paths have, differ in few enough.
    half = max_distance // 2
    flips = [0] + [sum(1 << i for i in c) for n in range(1, half + 1) for c in combinations(range(min(shared_depth, HALF)), n)]
    paths = subtrees.select("trie", "first", "depth", F.shiftrightunsigned("first", BITS - shared_depth).alias("path"))
    left = paths.select("trie", F.col("first").alias("a"), F.col("depth").alias("a_depth"), F.explode(F.lit(flips)).alias("flip"), "path")
    left = left.withColumn("path", F.col("path").bitwiseXOR(F.col("flip").cast("long"))).drop("flip")
    right = paths.select("trie", F.col("first").alias("b"), F.col("depth").alias("b_depth"), "path")
    unlike = F.expr("bit_count(shiftrightunsigned(a ^ b, 64 - least(a_depth, b_depth, 32)))")
    meeting = left.join(right, ["trie", "path"]).filter((F.col("a") <= F.col("b")) & (unlike <= half)).select("trie", "a", "b")

    one, other = (subtrees.select("trie", F.col("first").alias(x), F.col("keys").alias(f"{x}_keys")) for x in "ab")
    pairs = meeting.join(one, ["trie", "a"]).join(other, ["trie", "b"])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for trie, a, b in zip(batch["trie"], batch["a_keys"], batch["b_keys"], strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                same = a[0] == b[0]
                roots = np.arange(len(a) if same else len(a) + len(b))
                for i, j in close_pairs(a, b, max_distance):
                    roots = unite(roots, i, j if same else j + len(a))
                found = np.flatnonzero(roots != np.arange(len(roots)))
                both = a if same else np.concatenate([a, b])
                both = swap_halves(both) if trie else both
                yield pd.DataFrame({"a": both[found].view(np.int64), "b": both[roots[found]].view(np.int64)})

    return pairs.select("trie", "a_keys", "b_keys").mapInPandas(walk, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is the SimHash in hex; ``component_id`` the smallest identifier reachable over fingerprints that
    differ in at most ``max_distance`` bits, the document's own included. Null and empty texts have fingerprint zero and
    link like others. Rows with a null identifier take part, but never name a component. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = materialize(add_fingerprints(rows, shingle_words).drop("text"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    named = groups.join(distinct, groups["node"] == distinct["fingerprint"]).groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = look_up(groups, named, "component").select(F.col("node").alias("fingerprint"), "component_id")
    named = materialize(
        distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "smallest").alias("component_id"))
    )
    in_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return look_up(prints, named, "fingerprint").select("doc_id", in_hex.alias("fingerprint"), "component_id")


def near_copies(spark, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, folder, "documents"))

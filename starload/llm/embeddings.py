"""Near-duplicate vectors by an exact range join in the angle between them.

A bounded sample of vectors serves as pivots. Each vector lives in the cell of its nearest pivot. The triangle
inequality says which other cells can hold a vector within range: those whose pivot is at most twice
the range farther away than its own. The vector visits these cells too, as a copy, if they come before its own
cell, so that each pair meets once. Cells are then joined independently, and large ones in a grid of blocks, so that no task holds more than
two blocks of vectors whatever the cell's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.graph import connected_components
from starload.llm.lookup import look_up
from starload.llm.simhash import unite
from starload.llm.text import BATCH_ROWS
from starload.session import materialize
from starload.sources.tables import read_table

#: Vectors in one side of a block join.
BLOCK = 2048

#: Pivots at most, whatever the size of the table.
MOST_PIVOTS = 256


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def assign_cells(vectors: DataFrame, pivots: list, reach: float) -> DataFrame:
    """Add each vector's ``home`` cell and the earlier cells that it ``visits``."""
    by_length: dict[int, list] = {}
    for pivot in pivots:
        by_length.setdefault(len(pivot), []).append(pivot)
    by_length = {n: unit_rows(pd.Series(p)) for n, p in by_length.items()}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                home, visits = np.zeros(len(rows), int), [[]] * len(rows)
                if length in by_length:
                    angles = np.arccos(np.clip(unit_rows(rows["vector"]) @ by_length[length].T, -1, 1))
                    home = angles.argmin(axis=1)
                    near = angles <= angles.min(axis=1, keepdims=True) + 2 * reach + 1e-9
                    visits = [np.flatnonzero(n[:h]).tolist() for n, h in zip(near, home, strict=True)]
                yield rows.assign(home=home, visits=visits)

    columns = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInPandas(assign, f"{columns}, home int, visits array<int>")


def join_block(least_cosine: float):
    """The join of one block of a cell's own vectors with one block of its visitors.

    Returns a row for each linked vector: how many links it has here and the smallest vector it hangs together
    with. Own vectors also come as visitors, so that each sees all of its links in the cell.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        own, others = rows[rows["own"]], rows[~rows["own"]]
        if own.empty or others.empty:
            return pd.DataFrame({"node": [], "root": [], "links": []}, dtype=np.int64)
        linked = unit_rows(own["vector"]) @ unit_rows(others["vector"]).T >= least_cosine
        own_nodes, other_nodes = own["node"].to_numpy(), others["node"].to_numpy()
        linked &= own_nodes[:, None] != other_nodes
        from_afar = ~others["at_home"].to_numpy()
        links = pd.concat(
            [pd.Series(linked.sum(axis=1), own_nodes), pd.Series(linked.sum(axis=0) * from_afar, other_nodes)]
        )
        nodes, places = np.unique(np.concatenate([own_nodes, other_nodes]), return_inverse=True)
        i, j = np.nonzero(linked)
        roots = unite(np.arange(len(nodes)), places[i], places[len(own_nodes) + j])
        links = links.groupby(level=0).sum().reindex(nodes).to_numpy()
        tied = (links > 0) | (roots != np.arange(len(nodes)))
        return pd.DataFrame({"node": nodes[tied], "root": nodes[roots[tied]], "links": links[tied]})

    return join


def similar_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per input row: ``vec_id, n_links, component_id, kept``.

    Vectors link when their labels are equal and their cosine is at least ``least_cosine`` (above 0).
    ``component_id`` is the smallest identifier reachable over links, and ``kept`` marks the vector that has it.
    Null labels, vectors of different length, and vectors that are null, zero or hold a null or non-finite number
    link with nothing. Repeated rows are vectors of their own, which link. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    reach = math.acos(least_cosine)
    rows = materialize(
        vectors.select(
            F.monotonically_increasing_id().alias("node"),
            F.col(id_col).alias("vec_id"),
            F.col(label_col).alias("label"),
            F.col(vector_col).alias("vector"),
        )
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usable = usable.select("node", "label", F.size("vector").alias("length"), "vector")

    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MOST_PIVOTS, largest // (2 * BLOCK) + 1)
    pivots = [r[0] for r in usable.orderBy(F.xxhash64("node"), "node").select("vector").limit(wanted).collect()]
    placed = materialize(assign_cells(usable, pivots, reach))

    cell = ["label", "length", "cell"]
    own = placed.select("node", "label", "length", F.col("home").alias("cell"), "vector")
    visitors = placed.select(
        "node", "label", "length", F.explode(F.concat("visits", F.array("home"))).alias("cell"), "home", "vector"
    )
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    grid = materialize(
        own.groupBy(*cell).agg(blocks.alias("own_blocks")).join(
            visitors.groupBy(*cell).agg(blocks.alias("visitor_blocks")), cell
        )
    )

    def block(count: str):
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    shared = [*cell, "node", "vector"]
    own = own.join(grid, cell).select(
        *shared, F.lit(True).alias("own"), F.lit(True).alias("at_home"), block("own_blocks").alias("x"), every("visitor_blocks").alias("y")
    )
    visitors = visitors.join(grid, cell).select(
        *shared, F.lit(False).alias("own"), (F.col("home") == F.col("cell")).alias("at_home"),
        block("visitor_blocks").alias("y"), every("own_blocks").alias("x"),
    )
    found = materialize(
        own.unionByName(visitors).groupBy(*cell, "x", "y").applyInPandas(join_block(least_cosine), "node long, root long, links long")
    )

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    names = groups.join(rows.select("node", "vec_id"), "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    groups = look_up(groups, names, "component").select("node", "component_id")
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.drop("vector", "label")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def near_vectors(spark, folder: str) -> DataFrame:
    """Every embedding with its links and its group of near copies."""
    return similar_vectors(read_table(spark, folder, "embeddings"))

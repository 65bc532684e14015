"""Near-duplicate vectors by cosine: k-means cells, then blocked products within the cells.

A vector lives in the cell of its nearest centre.  For linked unit vectors x and y in cells a and b,
the distances to the plane between the two centres add up to at most |x - y|, so vectors farther from
it need no comparing.  No link is lost, whatever the centres; good centres only save work.

Vectors within half the linking angle of their centre (the core of a cell) are all linked to each
other, so a large group of near copies is counted instead of multiplied.  All other pairs go
through blocks of bounded size, so that a hot cell spreads over many tasks.  A block is stored once, in
the shared checkpoint folder, and read by every task that compares it, so disk use follows the input.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.components import connected_components, smallest_reachable
from chargeline.llm.storage import file_system, read_table
from chargeline.llm.tasks import map_batches
from chargeline.session import checkpoint_dir, cut_lineage

MIN_COSINE = 0.9
CELL_ROWS, MAX_CELLS = 2048, 1024  # vectors a cell should hold; most cells
SAMPLE_ROWS = 20_000  # vectors that the centres are fitted on
BLOCK_ROWS, PART_ROWS = 4096, 512  # most vectors in a block; of those, how many are multiplied at once
TASK_BLOCKS = 32  # about how many blocks a block is compared with in one go
EPS = 1e-7  # far above rounding errors of angles, far below any angle that matters


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Centres of length 1 for unit rows.  Each start is drawn by its distance from those before it."""
    rng = np.random.default_rng(seed)
    centres = rows[:1]
    far = 1 - rows @ centres[0]
    while len(centres) < min(cells, len(rows)) and far.max() > EPS:
        new = rows[rng.choice(len(rows), p=np.clip(far, 0, None) / np.clip(far, 0, None).sum())]
        centres = np.vstack([centres, new])
        far = np.minimum(far, 1 - rows @ new)
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > EPS, sums / np.maximum(size, EPS), centres)
    return centres


def _place(centres: np.ndarray, min_cosine: float):
    """Cell of every vector, and whether it is in the core."""
    half = math.cos(math.acos(min_cosine) / 2 - EPS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                dots = unit_rows(batch.column(1)) @ centres.T
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(dots.argmax(axis=1).astype(np.int32)),
                                                  pa.array(dots.max(axis=1) >= half)], ["vec_id", "vector", "home", "core"])

    return run


def _linked(x: np.ndarray, y: np.ndarray, across: np.ndarray | None, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked unit rows of ``x`` and ``y``, in parts.

    ``across`` is the direction from the centre of ``y`` to that of ``x``.  Only rows whose distances to the plane
    between the centres add up to little enough are multiplied."""
    dx, dy = (np.zeros(len(x)), np.zeros(len(y))) if across is None else (x @ across, -(y @ across))
    rows, columns = np.argsort(dx), np.argsort(dy)
    x, dx, y, dy = x[rows], dx[rows], y[columns], dy[columns]
    reach = math.sqrt(2 - 2 * min_cosine) + EPS
    for at in range(0, len(x), PART_ROWS):
        near = np.searchsorted(dy, reach - dx[at], "right")
        if not near:
            return
        a, b = np.nonzero(x[at : at + PART_ROWS] @ y[:near].T >= min_cosine)
        if len(a):
            yield rows[a + at], columns[b]


def _compare(folder: str, centres: np.ndarray, min_cosine: float):
    """Links between stored blocks: per vector their number and one vector of the same group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, top = file_system(folder)

        def block(number: int) -> tuple[np.ndarray, np.ndarray]:
            rows = parquet.read_table(f"{top}/block={number}", filesystem=storage, partitioning=None, columns=["vec_id", "vector"])
            return rows["vec_id"].to_numpy(), unit_rows(rows["vector"].combine_chunks())

        for task in (t for batch in batches for t in batch.to_pylist()):
            ids, x = block(task["block"])
            for other in task["others"]:
                same = other["block"] == task["block"]
                other_ids, y = (ids, x) if same else block(other["block"])
                across = centres[task["home"]] - centres[other["home"]]
                length = np.linalg.norm(across)
                both = np.concatenate([ids, other_ids])
                n, ties = np.zeros(len(both), np.int64), []
                for a, b in _linked(x, y, across / length if length > EPS else None, min_cosine):
                    counts = (ids[a] != other_ids[b]) & (not same or a < b)
                    a, b = a[counts], b[counts] + len(ids)
                    n += np.bincount(a, minlength=len(n)) + np.bincount(b, minlength=len(n))
                    root = smallest_reachable(len(n), a, b)
                    ties.append(np.stack([np.arange(len(n)), root])[:, root != np.arange(len(n))])
                if n.any():
                    root, some = smallest_reachable(len(n), *np.concatenate(ties, axis=1)), np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array(both[some]), pa.array(n[some]), pa.array(both[root[some]])], ["vec_id", "n", "other"])

    return run


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every id.

    Vectors are linked if their cosine, in double precision, is ``min_cosine`` or more.  The component is
    the smallest id reachable by links, and that vector is kept.  Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing; vectors of different length do not link.  Rows without an id link with nothing and have a null component.  Repeated equal rows
    count as one vector.
    """
    value = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & finite)
    lengths = usable.groupBy(F.size("vector").alias("size")).count().collect()
    every = rows.select("vec_id").distinct()
    if len(lengths) > 1:  # each length by itself
        found = reduce(DataFrame.unionByName, (near_vectors(usable.where(F.size("vector") == r["size"]), min_cosine, "vec_id", "vector") for r in lengths))
        found = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
        component = F.coalesce("component_id", "vec_id")
        return every.join(found, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                                                          component.eqNullSafe(F.col("vec_id")).alias("kept"))
    if not lengths:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    spark, usable = vectors.sparkSession, usable.distinct()
    cells = max(1, min(MAX_CELLS, lengths[0]["count"] // CELL_ROWS))
    sample = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    centres = spherical_kmeans(unit_rows(sample), cells)
    kind = usable.schema["vector"].dataType.simpleString()
    placed = map_batches(usable, _place(centres, min_cosine), f"vec_id long, vector {kind}, home int, core boolean")

    # Every cell is stored once, in blocks of bounded size; tasks read the blocks that they compare.
    parts = placed.groupBy("home", "core").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).collect()
    parts = F.broadcast(spark.createDataFrame(parts, "home int, core boolean, parts long"))  # two rows per cell, so at most 2 * MAX_CELLS
    part = F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1)))
    number = (part * MAX_CELLS + F.col("home")) * 2 + F.col("core").cast("int")
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    (placed.join(parts, ["home", "core"], "left").select("vec_id", "vector", "home", "core", number.alias("block"))
     .repartition("block").write.partitionBy("block").parquet(folder))
    stored = spark.read.schema("vec_id long, home int, core boolean, block long").parquet(folder)
    blocks = cut_lineage(stored.select("block", "home", "core").distinct())
    other = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    in_one_core = F.col("core") & F.col("other_core") & (F.col("home") == F.col("other_home"))  # all linked
    pairs = blocks.join(F.broadcast(other), (F.col("block") <= F.col("other_block")) & ~in_one_core)
    pairs = pairs.groupBy("block", "home", F.pmod(F.xxhash64("other_block"), F.ceil(F.lit(blocks.count() / TASK_BLOCKS))).alias("part")).agg(
        F.collect_list(F.struct(F.col("other_block").alias("block"), F.col("other_home").alias("home"))).alias("others"))
    tasks = 8 * spark.sparkContext.defaultParallelism
    links = cut_lineage(map_batches(pairs.select("block", "home", "others").repartition(tasks), _compare(folder, centres, min_cosine), "vec_id long, n long, other long"))
    cores = stored.where("core")
    sizes = cores.groupBy("home").agg((F.count("*") - 1).alias("n"), F.min("vec_id").alias("other"))
    links = links.unionByName(cores.join(F.broadcast(sizes), "home").select("vec_id", "n", "other"))  # a row per cell

    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(links.select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (every.join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near copies, group and keep-or-drop of every embedding."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))

"""Find near copies among embeddings: cosine at or above a threshold, over all rows.

Vectors are rotated by random signs and fast Hadamard transforms; the axis that a rotated vector is nearest to is its
cross-polytope hash. Each vector lies in one bucket of every table and looks into the next likely ones too, and the pairs
that meet are compared exactly.

Dense groups are not compared pair by pair. Vectors within half the allowed angle of one centre are all linked with each
other, so they form a cell that is hashed and compared as one: by the triangle inequality the angle between two centres
settles all pairs between their cells, save for cells at the edge of the threshold, whose members are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.common import cut
from hrlake.llm.components import components

#: Hash tables, hashes that make up a bucket, and buckets of a table that a vector looks into besides its own.
TABLES, HASHES, PROBES = 4, 3, 5
#: Vectors that share a bucket of this many hashes look for a common centre if there are at least so many of them.
CELL_HASHES, CELL_LEAST = 3, 8
#: Angles that are settled by the triangle inequality keep this far from the threshold.
MARGIN = 1e-6
ROWS = 1024


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of the column's vectors: their rows and the vectors scaled to length 1, in double precision.

    Leaves out vectors that are NULL, empty or zero or hold NULL or a value that is not finite.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        largest = np.abs(values).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        values = values[good] / largest[good, None]
        yield rows[good], values / np.linalg.norm(values, axis=1)[:, None]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of rows whose length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        half *= 2
    return x


def buckets(units: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """For each vector the codes of its own bucket in a table and of the ``probes`` next likely ones."""
    size = max(8, 1 << (units.shape[1] - 1).bit_length())
    rng = np.random.default_rng([table, units.shape[1]])
    signs = rng.choice(np.float32([-1, 1]), (hashes, 3, size))
    near = 3 if probes else 1
    choices = np.array(sorted(product(range(near), repeat=hashes), key=sum))
    codes = np.empty((len(units), probes + 1), np.int64)
    for at in range(0, len(units), ROWS):
        some = np.zeros((len(units[at : at + ROWS]), size), np.float32)
        some[:, : units.shape[1]] = units[at : at + ROWS]
        axes, losses = [], []
        for turn in signs:
            x = some
            for sign in turn:
                x = hadamard(x * sign) / np.float32(math.sqrt(size))
            best = np.argpartition(-np.abs(x), near - 1, axis=1)[:, :near]
            value = np.take_along_axis(x, best, axis=1)
            order = np.argsort(-np.abs(value), axis=1, kind="stable")
            best, value = np.take_along_axis(best, order, axis=1), np.take_along_axis(value, order, axis=1)
            axes.append(2 * best + (value < 0))
            losses.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        loss = sum(cost[:, choices[:, k]] for k, cost in enumerate(losses))
        taken = np.argsort(loss, axis=1, kind="stable")[:, : probes + 1]
        code = np.full(taken.shape, table, np.int64)
        for k, axis in enumerate(axes):
            code = code * (2 * size) + np.take_along_axis(axis, choices[:, k][taken], axis=1)
        codes[at : at + ROWS] = code
    return codes


def cell_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each usable vector the bucket in which it looks for a centre; NULL for the others."""
    for batch in batches:
        codes, used = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool)
        for rows, units in unit_vectors(batch.column("vector")):
            codes[rows], used[rows] = buckets(units, TABLES, CELL_HASHES, 0)[:, 0], True
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, mask=~used)], ["vec_id", "vector", "code"])


def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of unit vectors by code and length, one or more rows of each."""
    sums: dict[tuple[int, int], np.ndarray] = {}

    def given() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in sums], pa.int64()), pa.array([n for _, n in sums], pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["code", "size", "total"])

    for batch in batches:
        for rows, units in unit_vectors(batch.column("vector")):
            codes, place = np.unique(batch.column("code").to_numpy()[rows], return_inverse=True)
            totals = np.zeros((len(codes), units.shape[1]))
            np.add.at(totals, place, units)
            for code, total in zip(codes.tolist(), totals, strict=True):
                key = (code, units.shape[1])
                sums[key] = sums[key] + total if key in sums else total
        if len(sums) > 10_000:
            yield given()
            sums.clear()
    if sums:
        yield given()


def angle(a: Column, b: Column) -> Column:
    """Angle between two columns of vectors and its cosine, in double precision.

    Both are NULL if a vector cannot be used or the two differ in length.
    """
    by_length = lambda side: {units.shape[1]: (rows, units) for rows, units in unit_vectors(pa.array(side, pa.list_(pa.float64())))}

    @F.pandas_udf("angle double, cosine double")
    def between(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        found, lefts, rights = np.full((len(left), 2), np.nan), by_length(left), by_length(right)
        for size in lefts.keys() & rights.keys():
            (rows, x), (others, y) = lefts[size], rights[size]
            both, at_x, at_y = np.intersect1d(rows, others, assume_unique=True, return_indices=True)
            x, y = x[at_x], y[at_y]
            found[both, 0] = 2 * np.arcsin(np.minimum(np.linalg.norm(x - y, axis=1) / 2, 1))
            found[both, 1] = np.einsum("ij,ij->i", x, y)
        return pd.DataFrame(found, columns=["angle", "cosine"])

    found = between(a, b)
    return F.when(~F.isnan(found["cosine"]), found)


def cells(keyed: DataFrame, widest: float) -> DataFrame:
    """``keyed`` (vec_id, vector, code) with the centre that each vector lies within half of ``widest`` of, and that angle.

    Both are NULL for vectors without one. Only centres of several vectors are looked for.
    """
    dense = keyed.where("code IS NOT NULL").groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") >= CELL_LEAST).select("code")
    sums = keyed.join(dense, "code").select("code", "vector").mapInArrow(partial_sums, "code long, size int, total array<double>")
    added = lambda rows: pd.DataFrame({"code": [rows["code"].iloc[0]], "size": [rows["size"].iloc[0]], "centre": [np.sum(list(rows["total"]), axis=0)]})
    centres = cut(sums.groupBy("code", "size").applyInPandas(added, "code long, size int, centre array<double>"))
    placed = keyed.withColumn("size", F.size("vector")).join(centres, ["code", "size"], "left")
    off = F.when(F.col("centre").isNotNull(), angle(F.col("vector"), F.col("centre"))["angle"])
    placed = placed.select("vec_id", "vector", "code", "size", "centre", off.alias("off"))
    inside = F.col("off") <= widest / 2 - MARGIN
    return placed.select("vec_id", "vector", "code", "size", F.when(inside, F.col("centre")).alias("centre"), F.when(inside, F.col("off")).alias("off"))


def item_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item (item, centre) its bucket in every table, marked as its own, and the other buckets it looks into."""
    for batch in batches:
        items = batch.column("item").to_numpy()
        for rows, units in unit_vectors(batch.column("centre")):
            for table in range(TABLES):
                codes = buckets(units, table, HASHES, PROBES)
                own = np.zeros(codes.shape, bool)
                own[:, 0] = True
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items[rows], codes.shape[1])), pa.array(codes.ravel()), pa.array(own.ravel())], ["item", "code", "own"])


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    ``n_links`` counts the other vectors found with a cosine of at least ``least_cosine``, ``component_id`` is the smallest id
    that links lead to, its own included, and a vector is kept if that is its own. Vectors that are NULL, empty or zero, or
    hold NULL or a value that is not finite, link with nothing, nor do vectors of different lengths. Equal vectors link.
    Of rows with the same id one counts and is returned; rows without an id are returned as one without links.
    """
    widest = math.acos(least_cosine)
    given = vectors.select("vec_id", F.col("embedding").alias("vector"))
    if not given.groupBy("vec_id").count().where("count > 1").isEmpty():
        given = given.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    kinds = {f.name: f.dataType.simpleString() for f in given.schema}
    keyed = given.mapInArrow(cell_codes, f"vec_id {kinds['vec_id']}, vector {kinds['vector']}, code long")
    placed = cut(cells(cut(keyed.withColumn("code", F.when(F.col("vec_id").isNotNull(), F.col("code")))), widest))

    held = placed.where("centre IS NOT NULL").groupBy("code", "size").agg(F.min("vec_id").alias("item"), F.count("*").alias("members"), F.max("off").alias("radius"))
    centres = placed.where("centre IS NOT NULL").select("code", "size", "vec_id", "centre")
    alone = placed.where("centre IS NULL AND code IS NOT NULL")
    one = alone.select(F.col("vec_id").alias("item"), F.lit(1).cast("long").alias("members"), F.lit(0.0).alias("radius"), F.col("vector").cast("array<double>").alias("centre"))
    many = held.join(centres.withColumnRenamed("vec_id", "item"), ["code", "size", "item"]).select("item", "members", "radius", "centre")
    items = cut(one.unionByName(many))

    codes = cut(items.select("item", "centre").mapInArrow(item_codes, "item long, code long, own boolean"))
    met = codes.where("own").select("code", F.col("item").alias("a")).join(codes.select("code", F.col("item").alias("b")), "code").where("a != b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda name: items.select(*[F.col(c).alias(name if c == "item" else f"{name}_{c}") for c in items.columns])
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    between = angle(F.col("a_centre"), F.col("b_centre"))
    both = both.select("a", "b", "a_members", "b_members", (F.col("a_radius") + F.col("b_radius")).alias("radii"), between.alias("found"))
    single = F.col("radii") == 0
    sure = F.when(single, F.col("found.cosine") >= least_cosine).otherwise(F.col("found.angle") + F.col("radii") <= widest - MARGIN)
    maybe = ~single & (F.col("found.angle") - F.col("radii") <= widest + MARGIN)
    settled = cut(both.withColumn("sure", sure).where(F.col("sure") | maybe).select("a", "b", "a_members", "b_members", "sure"))

    # Members of cells at the edge of the threshold are compared one by one.
    member = placed.join(held.select("code", "size", F.col("item").alias("cell")), ["code", "size"], "left")
    member = member.where("code IS NOT NULL").select("vec_id", "vector", F.when(F.col("centre").isNotNull(), F.col("cell")).otherwise(F.col("vec_id")).alias("item"))
    part = lambda name: member.select(F.col("item").alias(name), F.col("vec_id").alias(f"{name}_id"), F.col("vector").alias(f"{name}_vector"))
    edge = settled.where(~F.col("sure")).select("a", "b").join(part("a"), "a").join(part("b"), "b")
    edge = cut(edge.where(angle(F.col("a_vector"), F.col("b_vector"))["cosine"] >= least_cosine).select("a", "b", "a_id", "b_id"))

    linked = settled.where("sure")
    roots = components(linked.select("a", "b").unionByName(edge.select("a", "b")).distinct())
    ends = lambda df, a, b, n: df.select(F.col(a).alias("at"), F.col(n[0]).alias("n") if n else F.lit(1).alias("n")).unionByName(df.select(F.col(b).alias("at"), F.col(n[1]).alias("n") if n else F.lit(1).alias("n")))
    by_item = ends(linked, "a", "b", ("b_members", "a_members")).groupBy(F.col("at").alias("item")).agg(F.sum("n").alias("item_links"))
    by_vector = ends(edge, "a_id", "b_id", None).groupBy(F.col("at").alias("vec_id")).agg(F.sum("n").alias("own_links"))
    known = items.select("item", "members").join(by_item, "item", "left").join(roots.withColumnRenamed("node", "item"), "item", "left")
    found = member.select("vec_id", "item").join(known, "item").join(by_vector, "vec_id", "left")
    links = F.col("members") - 1 + F.coalesce("item_links", F.lit(0)) + F.coalesce("own_links", F.lit(0))
    found = found.select("vec_id", links.alias("n_links"), F.coalesce("root", "item").alias("component_id"))
    rows = placed.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))

"""Near-duplicate embeddings: all pairs above a cosine threshold, by cover trees.

On unit vectors a cosine threshold is a distance threshold. A cover tree has nested
levels of centres: each level halves the radius within which a centre's points lie.
Two trees are searched together from their roots: a pair of nodes is dropped when
the distance of the centres, less both covering radii, exceeds the threshold, and
the leaves that remain are compared exactly.

Vectors are only compared within their label. A label with more vectors than one task
should hold is first dealt into cells around a few centres (the tree's upper levels),
and a large cell into blocks; every two blocks that may hold a link are searched by
one task. Equal vectors count as one, with their number, so neither a common vector
nor a large cluster makes more rows than it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.operators.components import connected_components

from .scratch import map_batches, ship_package, written

#: Vectors of a block, of which a task holds two at a time.
BLOCK = 4096
#: Centres of cells in all labels together, and vectors they are chosen from.
MOST_CENTRES = 1024
MOST_SAMPLED = 16_384
LEAF = 16


def units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


class Node:
    """Some points around a centre; ``radius`` is the farthest one's distance."""

    __slots__ = ("centre", "points", "radius", "children")

    def __init__(self, centre: int, points: np.ndarray, away: np.ndarray):
        self.centre, self.points, self.radius, self.children = centre, points, float(away.max()), []


def cover_tree(vectors: np.ndarray) -> Node:
    """The tree over unit vectors, split until a node has few points or none away from its centre."""
    root = Node(0, np.arange(len(vectors)), distances(vectors[:1], vectors)[0])
    open_nodes = [(root, root.radius / 2)]
    while open_nodes:
        node, reach = open_nodes.pop()
        if len(node.points) <= LEAF or node.radius < 1e-6:
            continue
        left, centre = node.points, node.centre
        while len(left):
            away = distances(vectors[centre : centre + 1], vectors[left])[0]
            near = away <= reach
            near[left == centre] = True
            child = Node(centre, left[near], away[near])
            node.children.append(child)
            open_nodes.append((child, reach / 2))
            left = left[~near]
            centre = int(left[0]) if len(left) else -1
    return root


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``a`` (rows) and ``b`` (columns) have at least this cosine."""
    found = np.zeros((len(a), len(b)), dtype=bool)
    if not len(a) or not len(b):
        return found
    most = np.sqrt(2 - 2 * cosine) + 1e-7
    tree = cover_tree(a)
    pairs = [(tree, tree if b is a else cover_tree(b))]
    while pairs:
        x, y = pairs.pop()
        if not x.children and not y.children:
            found[np.ix_(x.points, y.points)] = a[x.points] @ b[y.points].T >= cosine
            continue
        xs, ys = x.children or [x], y.children or [y]
        away = distances(a[[n.centre for n in xs]], b[[n.centre for n in ys]])
        away -= np.array([n.radius for n in xs])[:, None] + np.array([n.radius for n in ys])
        pairs += [(xs[i], ys[j]) for i, j in np.argwhere(away <= most).tolist()]
    return found


def groups_of(found: np.ndarray) -> np.ndarray:
    """For each point, the first point of its component under a symmetric link matrix."""
    group = np.arange(len(found))
    seen = ~found.any(axis=1)
    for i in range(len(found)):
        if seen[i]:
            continue
        reached = front = np.arange(len(found)) == i
        while front.any():
            front = found[front].any(axis=0) & ~reached
            reached = reached | front
        group[reached], seen[reached] = i, True
    return group


def spread_centres(vectors: np.ndarray, number: int) -> np.ndarray:
    """Centres picked one after the other, each the vector farthest from those before."""
    chosen = [0]
    away = distances(vectors[:1], vectors)[0]
    while len(chosen) < min(number, len(vectors)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(vectors[chosen[-1:]], vectors)[0])
    return vectors[chosen]


def cell_centres(classes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Centres for the labels with the most vectors, from a bounded sample."""
    large = classes.groupBy("label", "dim").count().where(F.col("count") > BLOCK).orderBy(F.desc("count"), "label", "dim").limit(MOST_CENTRES // 2)
    rows = large.collect()
    if not rows:
        return {}
    each = MOST_SAMPLED // len(rows)
    order = Window.partitionBy("label", "dim").orderBy(F.xxhash64("rep"), "rep")
    picked = classes.join(F.broadcast(large.select("label", "dim")), ["label", "dim"]).select("label", "dim", "rep")
    picked = picked.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= each).select("rep")
    sample = classes.join(F.broadcast(picked), "rep").select("label", "dim", "rep", "vector").toPandas()
    vectors = {key: np.stack(part.sort_values("rep")["vector"]) for key, part in sample.groupby(["label", "dim"])}
    total = sum(r["count"] for r in rows)
    out = {}
    for r in rows:
        number = min(-(-r["count"] // BLOCK), max(1, MOST_CENTRES * r["count"] // total))
        out[r["label"], r["dim"]] = spread_centres(units(vectors[r["label"], r["dim"]]), int(number))
    return out


def with_distances(batch: pa.RecordBatch, centres: dict) -> list[np.ndarray]:
    """For each vector, its distance to all centres of its label."""
    none = np.zeros((1, 0))
    out = []
    for label, dim, vector in zip(*(batch.column(c).to_pylist() for c in ("label", "dim")), batch.column("vector")):
        own = centres.get((label, dim), none)
        out.append(distances(units(vector.values.to_numpy(zero_copy_only=False))[None], own)[0] if own.shape[1] else np.zeros(1))
    return out


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and the cosine of their vectors is at
    least ``cosine``. n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable. Rows with a NULL label, and vectors that are NULL, empty,
    zero or hold a NULL or non-finite component, are linked with nothing; nor are vectors
    of different lengths.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    valid = embeddings.where(usable).select("vec_id", "label", F.col("embedding").alias("vector"))
    classes = written(
        valid.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).withColumn("dim", F.size("vector")),
        "distinct-vectors",
    )
    spark = embeddings.sparkSession
    centres = cell_centres(classes)
    shared = spark.sparkContext.broadcast(centres)

    def place(batches):
        for batch in batches:
            away = with_distances(batch, shared.value)
            cell = pa.array([int(d.argmin()) for d in away], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cell, pa.array([float(d.min()) for d in away])], names=[*batch.schema.names, "cell", "away"])

    placed = written(map_batches(classes, place, classes.withColumns({"cell": F.lit(0), "away": F.lit(0.0)}).schema), "placed-vectors")
    cells = placed.groupBy("label", "dim", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.max("away").alias("radius"))
    known = cells.join(F.broadcast(spark.createDataFrame(list(centres) or [(0, 0)], "label long, dim int")), ["label", "dim"], "left_semi")
    partners: dict[tuple[int, int], list] = {}
    for r in known.orderBy("cell").collect():
        partners.setdefault((r["label"], r["dim"]), []).append((r["cell"], r["blocks"], r["radius"]))
    around = spark.sparkContext.broadcast(partners)
    most = float(np.sqrt(2 - 2 * cosine)) + 1e-7

    def deal(batches):
        """A row for each pair of blocks in which the vector may have a link."""
        for batch in batches:
            away = with_distances(batch, shared.value)
            rows, low, high, side = [], [], [], []
            own = zip(*(batch.column(c).to_pylist() for c in ("label", "dim", "cell", "block", "blocks")))
            for i, (label, dim, cell, block, blocks) in enumerate(own):
                mine = (cell << 32) | block
                for other, number, radius in around.value.get((label, dim), [(cell, blocks, 0.0)]):
                    if other == cell or away[i][other] <= radius + most:
                        for k in range(number):
                            unit = (other << 32) | k
                            rows.append(i)
                            low.append(min(mine, unit))
                            high.append(max(mine, unit))
                            side.append(mine > unit)
            taken = batch.select(["label", "dim", "rep", "copies", "vector"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(side, pa.bool_())],
                names=[*taken.schema.names, "low", "high", "side"],
            )

    blocked = placed.join(cells.drop("radius"), ["label", "dim", "cell"]).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    kinds = placed.select("label", "dim", "rep", "copies", "vector")
    dealt = map_batches(blocked, deal, kinds.withColumns({"low": F.lit(0).cast("long"), "high": F.lit(0).cast("long"), "side": F.lit(True)}).schema)

    def search(group: pa.Table) -> pa.Table:
        rep, copies = (group.column(c).to_numpy() for c in ("rep", "copies"))
        vectors = units(np.stack([v.values.to_numpy(zero_copy_only=False) for v in group.column("vector")]))
        side = group.column("side").to_numpy()
        a, b = np.flatnonzero(~side), np.flatnonzero(side)
        found = np.zeros((len(rep), len(rep)), dtype=bool)
        if group.column("low")[0].as_py() == group.column("high")[0].as_py():
            found = linked_pairs(vectors, vectors, cosine)
            np.fill_diagonal(found, False)
        else:
            found[np.ix_(a, b)] = linked_pairs(vectors[a], vectors[b], cosine)
            found |= found.T
        links = found @ copies
        order = np.argsort(rep)
        first = np.empty(len(rep), np.int64)
        first[order] = rep[order][groups_of(found[np.ix_(order, order)])]
        some = links > 0
        return pa.table({"rep": rep[some], "links": links[some], "first": first[some]})

    ship_package(spark)
    searched = written(dealt.groupBy("label", "dim", "low", "high").applyInArrow(search, "rep long, links long, first long"), "vector-links")
    links = searched.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(searched.select(F.col("rep").alias("a"), F.col("first").alias("b")))
    found = (
        classes.join(links, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("found"))
    )
    rows = embeddings.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("embedding")).alias("vector"))
    component = F.coalesce("found", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )

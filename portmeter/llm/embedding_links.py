"""All pairs of embeddings above a cosine threshold, found with cover trees.

On unit vectors a cosine threshold is a distance.  A cover tree holds nested
sets of centres with halving radii.  Two trees, or one with itself, are walked
down together, and a pair of nodes is dropped as soon as their centres are
further apart than the threshold and both covering radii allow.  The top of the
tree cuts the vectors into cells, which Spark deals out; equal vectors count as
one with a weight.  Where vectors are spread too evenly for centres to gather
them, the tree ends early and its leaves are compared as whole matrices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmeter.llm.components import connected_components
from portmeter.llm.storage import written

ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector isn't null or zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of unit length, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Nested centres of unit vectors; each level's centres lie within its radius of all points below them."""

    def __init__(self, points: np.ndarray, finest: float):
        self.points = points
        parent, radius = np.zeros(len(points), np.int64), 1.0
        self.levels = []  # of each level: its centres, their covering radii and the parents of its nodes
        while self._gathers(parent, radius):
            centres, node = self._net(parent, radius)
            away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[centres[node]]), 0))
            cover = np.zeros(len(centres))
            np.maximum.at(cover, node, away)
            self.levels.append((centres, cover, parent[centres]))
            parent = node
            if radius <= finest:
                break
            radius /= 2
        self.leaf = parent

    def _gathers(self, parent: np.ndarray, radius: float) -> bool:
        """Whether centres of this radius hold two points or more on average, judged by ROWS points."""
        some = np.linspace(0, len(parent) - 1, min(len(parent), ROWS)).astype(np.int64)
        close = distance(self.points[some], self.points[some]) <= radius
        close &= parent[some][:, None] == parent[some]
        return bool(np.count_nonzero(close) >= 2 * len(some))

    def _net(self, parent: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Centres that leave no point further than ``radius`` from one under the same parent, and each point's."""
        centres, node = [], np.full(len(parent), -1)
        order = np.argsort(parent, kind="stable")
        for family in np.split(order, np.flatnonzero(np.diff(parent[order])) + 1):
            own: list[int] = []
            for begin in range(0, len(family), ROWS):
                block = family[begin : begin + ROWS]
                if own:
                    away = distance(self.points[block], self.points[[centres[c] for c in own]])
                    near = away.argmin(axis=1)
                    held = away[np.arange(len(block)), near] <= radius
                    node[block[held]] = np.array(own)[near[held]]
                    block = block[~held]
                if len(block) == 1:
                    away = np.zeros((1, 1))
                else:
                    away = distance(self.points[block], self.points[block])
                for i, p in enumerate(block.tolist()):
                    if node[p] < 0:
                        own.append(len(centres))
                        centres.append(p)
                        free = block[(away[i] <= radius) & (node[block] < 0)]
                        node[free] = node[p] = own[-1]
        return np.array(centres), node

    def near_leaves(self, reach: float):
        """(leaf, leaves) whose points may be within ``reach``, each pair of leaves in one order only."""
        partners = {0: np.zeros(1, np.int64)}
        for centres, cover, parent in self.levels:
            order = np.argsort(parent, kind="stable")
            ends = np.searchsorted(parent[order], np.arange(int(parent.max()) + 2))
            below, found = [order[a:b] for a, b in zip(ends, ends[1:])], {}
            for node, others in partners.items():
                right = np.concatenate([below[o] for o in others.tolist()])
                for begin in range(0, len(below[node]), ROWS):
                    left = below[node][begin : begin + ROWS]
                    if len(left) == len(right) == 1:
                        near = np.ones((1, 1), bool) if left[0] == right[0] else distance(self.points[centres[left]], self.points[centres[right]]) <= cover[left] + cover[right] + reach
                    else:
                        near = distance(self.points[centres[left]], self.points[centres[right]]) <= cover[left][:, None] + cover[right] + reach
                        near &= (right >= left[:, None]) | ~np.isin(right, below[node])
                    for i, row in zip(left.tolist(), near):
                        if row.any():
                            found[i] = right[row]
            partners = found
        return partners


def link_group(points: np.ndarray, weights: np.ndarray, home: np.ndarray, side: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the weight of its links here and a point of the same component here (by number).

    Pairs count where at least one is at ``home``; if ``side`` is given, only pairs across the two sides do.
    """
    reach = np.sqrt(2 - 2 * cosine) + 1e-7
    tree = CoverTree(points, reach / 2)
    order = np.argsort(tree.leaf, kind="stable")
    ends = np.searchsorted(tree.leaf[order], np.arange(int(tree.leaf.max()) + 2))
    links, group, rough = np.zeros(len(points), np.int64), np.arange(len(points)), points.astype(np.float32)

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for leaf, others in tree.near_leaves(reach).items():
        a_all = order[ends[leaf] : ends[leaf + 1]]
        b_all = np.concatenate([order[ends[o] : ends[o + 1]] for o in others.tolist()])
        if len(b_all) == 1:
            continue
        for a in np.split(a_all, range(ROWS, len(a_all), ROWS)):
            for b in np.split(b_all, range(ROWS, len(b_all), ROWS)):
                if (rough[a] @ rough[b].T).max() < cosine - 1e-3:  # single precision is twice as fast, and most find nothing
                    continue
                near = (points[a] @ points[b].T >= cosine) & (home[a][:, None] | home[b])
                same = tree.leaf[b] == leaf
                near &= ~same | (a[:, None] < b)
                if side is not None:
                    near &= side[a][:, None] != side[b]
                if near.any():
                    links[a] += near @ weights[b]
                    links[b] += weights[a] @ near
                    i, j = np.nonzero(near)
                    roots = np.fromiter(map(top, np.concatenate([a, b]).tolist()), np.int64, len(a) + len(b))
                    for x, y in np.unique(np.stack([roots[: len(a)][i], roots[len(a) :][j]]), axis=1).T.tolist():
                        x, y = top(x), top(y)
                        group[max(x, y)] = min(x, y)
    return links, np.fromiter(map(top, range(len(points))), np.int64, len(points))


def _cells_help(pool: np.ndarray, centres: np.ndarray, cosine: float) -> bool:
    """Whether the vectors of a sample would visit less than half of the cells around ``centres``."""
    away = distance(pool, centres)
    own = away.argmin(axis=1)
    radius = np.zeros(len(centres))
    np.maximum.at(radius, own, away.min(axis=1))
    return bool((away <= radius + np.sqrt(2 - 2 * cosine)).mean() < 0.5)


def link(vectors: DataFrame, cosine: float, cell_size: int = 20_000, block: int = 8192, most_cells: int = 256) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Rows link if they have one label, not null, and a cosine of at least
    ``cosine``.  Vectors that are null, zero or not finite link with nothing.
    A component is named by its smallest ``vec_id``, which is ``kept``.  Repeated
    rows link with each other; other columns are ignored.

    The centres of the top cells come from a hash sample of at most about 4,000
    vectors; each cell is compared in blocks of about ``block`` vectors.  If cells
    would hardly keep vectors apart, a label is one cell.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    good = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    equal = rows.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    points = written(equal, "vector_points")
    n = points.count()
    cells = int(np.clip(-(-n // cell_size), 1, most_cells))
    sample = points.where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < 4000 / max(n, 1) * 1_000_003).select("embedding").toPandas() if cells > 1 else []
    if len(sample) > cells:
        pool = unit(sample["embedding"])
        chosen, away = [0], distance(pool, pool[:1])[:, 0]
        while len(chosen) < cells:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distance(pool, pool[chosen[-1:]])[:, 0])
        centres = pool[chosen] if _cells_help(pool, pool[chosen], cosine) else None
    else:
        centres = None

    @F.pandas_udf("array<float>")
    def from_centres(v: pd.Series) -> pd.Series:
        return pd.Series(list(distance(unit(v), centres).astype(np.float32)))

    if centres is None:
        placed = points.withColumns({"cell": F.lit(0), "home": F.lit(True)})
    else:
        away = points.withColumn("away", from_centres("embedding"))
        away = written(away.withColumn("own", (F.array_position("away", F.array_min("away")) - 1).cast("int")), "vector_cells")
        radius = {r["own"]: r["r"] for r in away.groupBy("own").agg(F.max(F.array_min("away")).alias("r")).collect()}
        # A vector also visits the earlier cells that may hold a neighbour.
        bounds = F.array(*[F.lit(float(radius.get(c, -9.0) + np.sqrt(2 - 2 * cosine) + 1e-4)) for c in range(len(centres))])
        visited = F.filter(F.sequence(F.lit(0), F.col("own")), lambda c: (c == F.col("own")) | (F.get("away", c) <= F.get(bounds, c)))
        placed = away.withColumn("cell", F.explode(visited)).withColumn("home", F.col("cell") == F.col("own")).drop("away", "own")
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = placed.join(sizes.withColumnsRenamed({"label": "l", "cell": "c"}), (F.col("label") == F.col("l")) & (F.col("cell") == F.col("c"))).drop("l", "c")
    placed = placed.withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")})

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["node"].to_numpy()
        side = None if pdf["i"].iat[0] == pdf["j"].iat[0] else pdf["side"].to_numpy()
        links, group = link_group(unit(pdf["embedding"]), pdf["weight"].to_numpy(), pdf["home"].to_numpy(), side, cosine)
        found = links > 0
        return pd.DataFrame({"a": ids[found], "b": ids[group[found]], "links": links[found]})

    near = placed.select("label", "cell", "i", "j", "side", "home", "node", "weight", "embedding").groupBy("label", "cell", "i", "j")
    near = written(near.applyInPandas(compare, "a long, b long, links long"), "vector_links")
    parts = connected_components(near.select("a", "b"))
    counts = near.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = points.select("label", "embedding", "node", "weight").join(counts, "node", "left").join(parts, "node", "left")
    found = found.select(*[F.col(c).alias(f"_{c}") for c in ("label", "embedding")], "node", "component", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    same = good & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    out = rows.join(found, same, "left")
    component = F.coalesce("component", "node", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))

"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Vectors are gathered in lists around centroids.  One near the boundary of
several lists is put in each of them.  A graph that links every centroid with
its nearest ones is held in memory and finds the centroids near a vector.  A query
first reads the few nearest lists whole.  Of the others near it, those whose centroids
are much further away than the nearest are pruned, and the rest return only vectors
that beat what was found before.
Long lists are dealt out in shards of equal size.  Largest inner product becomes
smallest distance by giving every vector one more component that brings all to
the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portmeter.llm.embedding_links import usable
from portmeter.llm.storage import written


class CentroidGraph:
    """Centroids, each linked with its nearest ones, for searching from neighbour to neighbour."""

    def __init__(self, points: np.ndarray, size: int, degree: int = 16, rounds: int = 8, seed: int = 0):
        """Cluster ``points`` around at most ``size`` centroids by k-means."""
        centres = points[np.random.default_rng(seed).choice(len(points), min(size, len(points)), replace=False)]
        for _ in range(rounds):
            near = self._away(points, centres).argmin(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, points)
            counts = np.bincount(near, minlength=len(centres))[:, None]
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        self.centres = centres
        order = np.argsort(self._away(centres, centres), axis=1)[:, : degree + 1]
        # A ring through all centroids keeps the graph connected.
        self.links = np.concatenate([order[:, 1:], (np.arange(len(centres)) + 1)[:, None] % len(centres)], axis=1)

    @staticmethod
    def _away(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T), 0)

    def search(self, points: np.ndarray, width: int, least: int = 8, beam: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point, nearest first, and their distances.

        From the first centroid on, the links of the ``beam`` nearest ones not yet opened are
        followed, while these are among the nearest ``width`` (or ``least``) seen.
        """
        n, rows = len(self.centres), np.arange(len(points))[:, None]
        kept, beam = min(max(width, least), n), min(beam, n)
        away = np.full((len(points), n), np.inf)
        opened = np.zeros((len(points), n), bool)
        away[:, 0] = ((points - self.centres[0]) ** 2).sum(axis=1)
        while True:
            limit = np.partition(away, kept - 1, axis=1)[:, kept - 1 : kept]
            closed = np.where(opened, np.inf, away)
            best = np.argpartition(closed, beam - 1, axis=1)[:, :beam]
            point, place = np.nonzero((closed[rows, best] <= limit) & np.isfinite(closed[rows, best]))
            if not len(point):
                break
            node = best[point, place]
            opened[point, node] = True
            new = np.zeros(away.shape, bool)
            new[point[:, None], self.links[node]] = True
            point, node = np.nonzero(new & np.isinf(away))
            away[point, node] = ((points[point] - self.centres[node]) ** 2).sum(axis=1)
        near = np.argsort(away, axis=1)[:, : min(width, n)]
        return near, np.sqrt(away[rows, near])


def lists_to_read(lists: int) -> int:
    """How many of ``lists`` posting lists a query reads at most, unless they hold too few vectors.

    The neighbours of a vector spread over more lists as the index grows, though
    over a smaller share of them.  This many held at least 0.97 of the 20 nearest
    in indexes of 12 to 4,096 lists of random vectors with 64 dimensions.
    """
    return math.ceil(lists**0.7)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    list_size: int = 800,
    most_lists: int = 4096,
    sample: int = 20_000,
    copies: int = 4,
    boundary: float = 1.1,
    first: int = 4,
    reach: float = 1.4,
) -> DataFrame:
    """The ``k`` nearest of all other vectors for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the inner product of the original vectors in double precision;
    equal scores go to the smaller ``vec_id``.  Vectors that are null, zero or
    not finite, and rows without ``vec_id``, take no part; repeated rows count once.
    Where different vectors share a ``vec_id``, each is indexed and the best score counts;
    as queries they are answered together.

    Centroids are fitted on a hash sample of about ``sample`` vectors; every
    vector is indexed, in up to ``copies`` lists no further than ``boundary``
    times its nearest centroid.  A query reads the ``first`` nearest lists, then
    others no further than ``reach`` times the nearest, up to ``lists_to_read``.
    Should these hold fewer than ``k`` vectors, it reads all lists.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("query")).distinct()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = written(rows.withColumn("length", length), "search_vectors")
    n, longest = rows.agg(F.count("*"), F.max("length")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) <= sample / n * 1_000_003).select("embedding", "length").toPandas()
    if not len(chosen):
        chosen = rows.select("embedding", "length").limit(1).toPandas()

    def level(embedding: pd.Series, lengths: np.ndarray) -> np.ndarray:
        return np.column_stack([np.stack(embedding.to_numpy()).astype(float), np.sqrt(np.maximum(longest**2 - lengths**2, 0))])

    graph = CentroidGraph(level(chosen["embedding"], chosen["length"].to_numpy()), int(np.clip(n // list_size, 1, most_lists)))
    probed = lists_to_read(len(graph.centres))

    @F.pandas_udf("array<int>")
    def lists_of(embedding: pd.Series, lengths: pd.Series, as_query: pd.Series) -> pd.Series:
        out = np.empty(len(embedding), object)
        for query in (False, True):
            own = np.flatnonzero(as_query.to_numpy() == query)
            for at in np.split(own, range(512, len(own), 512)):
                if len(at):
                    points = level(embedding.iloc[at], np.full(len(at), longest) if query else lengths.to_numpy()[at])
                    near, away = graph.search(points, probed if query else copies)
                    held = away <= away[:, :1] * (reach if query else boundary) + 1e-12
                    held |= query & (np.arange(near.shape[1]) < first)
                    for i, row, keep in zip(at.tolist(), near, held):
                        out[i] = row[keep].astype(np.int32)
        return pd.Series(out)

    stored = rows.select("vec_id", "embedding", F.explode(lists_of("embedding", "length", F.lit(False))).alias("list"))
    stored = written(stored, "posting_lists")
    shards = stored.groupBy("list").agg(F.ceil(F.count("*") / F.lit(4 * list_size)).cast("int").alias("shards"))
    shards = written(shards, "list_sizes")
    stored = stored.join(shards, "list").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))

    def best(_, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best candidates for each query, without those below its ``floor``."""
        found = []
        if len(queries) and len(candidates):
            ids, points = candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"].to_numpy()).astype(float)
            for at in range(0, len(queries), 1024):
                part = queries.iloc[at : at + 1024]
                asked_points = np.stack(part["embedding"].to_numpy()).astype(float)
                rough = asked_points @ points.T
                rough[part["query_id"].to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                least = np.maximum(least, part["floor"].to_numpy())
                for q, point, row, low in zip(part["query_id"].tolist(), asked_points, rough, least):
                    near = np.flatnonzero((row >= low - 1e-9 * (1 + abs(low))) & (row > -np.inf)) if np.isfinite(low) else np.flatnonzero(row > -np.inf)
                    score = (points[near] * point).sum(axis=1)  # the same for equal vectors, wherever they stand
                    top = np.lexsort((ids[near], -score))[:k]
                    found.append(pd.DataFrame({"query_id": q, "vec_id": ids[near[top]], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def read(asked: DataFrame) -> DataFrame:
        """What the lists return for ``asked`` (``query_id``, ``embedding``, ``floor``, ``list``)."""
        asked = asked.join(shards, "list").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        shape = stored.select("list", "shard", "vec_id", "embedding").groupBy("list", "shard")
        found = asked.select("list", "shard", "query_id", "embedding", "floor").groupBy("list", "shard").cogroup(shape)
        return written(found.applyInPandas(best, "query_id long, vec_id long, score double"), "list_answers")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    asked = rows.where("query").select(F.col("vec_id").alias("query_id"), "embedding", lists_of("embedding", "length", F.lit(True)).alias("lists"))
    asked = written(asked, "queries")
    anything = F.lit(float("-inf"))
    found = read(asked.select("query_id", "embedding", anything.alias("floor"), F.explode(F.slice("lists", 1, first)).alias("list")))
    floors = ranked(found).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    others = asked.withColumn("list", F.explode(F.slice("lists", first + 1, probed))).join(floors, "query_id", "left")
    found = found.union(read(others.select("query_id", "embedding", F.coalesce("floor", anything).alias("floor"), "list")))
    result = written(ranked(found), "nearest")
    short = asked.join(result.where(F.col("rank") == k), "query_id", "left_anti")
    if short.isEmpty():
        return result
    everywhere = short.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(graph.centres) - 1))))
    return ranked(found.union(read(everywhere.select("query_id", "embedding", anything.alias("floor"), "list"))))

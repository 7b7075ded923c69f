"""Exact top-k search by inner product with M-trees: pages of vectors around a pivot, searched best first.

The inner product is no metric, but one more coordinate turns it into one: vectors are padded to equal length,
so that the largest product is the smallest distance. Each page of a tree keeps its pivot, a covering
radius, and the pivot's distance to its parent's pivot. The triangle inequality then rules out pages,
often without computing a single distance in them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.session import read_table, stage

SCALE = 256
#: Vectors of one tree, of one leaf page, children of one inner page, and queries of one block.
TREE_ROWS, PAGE_ROWS, FAN_OUT, BLOCK_ROWS = 16384, 128, 16, 4096

TREE = "tree long, page int, parent int, radius double, to_parent double, pivot binary, ids binary, vectors binary"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> pd.DataFrame:
    """The pages of an M-tree over integer ``vectors``, none longer than ``longest``; parents come first."""
    spare = np.sqrt(np.maximum(0, longest**2 - (vectors.astype(float) ** 2).sum(1)))
    points, pages = np.column_stack([vectors, spare]), []
    todo = [(np.arange(len(ids)), points[0], -1, 0.0)]
    while todo:
        rows, pivot, parent, to_parent = todo.pop()
        away = _distances(points[rows], pivot[None])[:, 0]
        page, radius = len(pages), float(away.max())
        leaf = len(rows) <= PAGE_ROWS or radius == 0
        pages.append((page, parent, radius, to_parent, pivot.tobytes(), ids[rows].tobytes() if leaf else None,
                      vectors[rows].astype(np.int32).tobytes() if leaf else None))
        if leaf:
            continue
        # Evenly spaced by distance, the chosen pivots differ from each other unless all rows are equal.
        chosen = np.unique(points[rows[np.argsort(away, kind="stable")[np.linspace(0, len(rows) - 1, FAN_OUT).astype(int)]]], axis=0)
        nearest = _distances(points[rows], chosen).argmin(1)
        for i, child in enumerate(chosen):
            own = rows[nearest == i]
            if len(own):
                todo.append((own, child, page, float(np.linalg.norm(child - pivot))))
    return pd.DataFrame(pages, columns=["page", "parent", "radius", "to_parent", "pivot", "ids", "vectors"])


class Tree:
    """Best-first search in the pages of one tree."""

    def __init__(self, pages: pd.DataFrame, longest: float):
        pages = pages.sort_values("page")
        self.longest, self.radius, self.to_parent = longest, pages["radius"].to_numpy(), pages["to_parent"].to_numpy()
        self.pivots = np.vstack([np.frombuffer(p, float) for p in pages["pivot"]])
        width = self.pivots.shape[1] - 1
        self.leaves = {page: (np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int32).reshape(-1, width).astype(float))
                       for page, ids, vectors in zip(pages["page"], pages["ids"], pages["vectors"]) if ids is not None}
        children = pages[pages["parent"] >= 0].groupby("parent")["page"]
        self.children = {parent: own.to_numpy() for parent, own in children}

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The k best (product, -id) of other vectors, best first; equal products go to smaller ids."""
        length = float(query @ query)
        point = np.append(query, 0.0)
        slack = 1e-6 * (1 + length + self.longest**2)

        def product_bound(nearest):
            """The largest product of vectors no nearer than this."""
            return (length + self.longest**2 - np.maximum(0, nearest) ** 2) / 2 + slack

        away = float(np.linalg.norm(self.pivots[0] - point))
        queue, best = [(-product_bound(away - self.radius[0]), 0, away)], []
        while queue:
            bound, page, away = heapq.heappop(queue)
            worst = best[0][0] if len(best) == k else -np.inf
            if -bound < worst:
                break
            if page in self.leaves:
                ids, vectors = self.leaves[page]
                products = vectors @ query
                for i in np.flatnonzero((products >= worst) & (ids != query_id)):
                    found = (products[i], -int(ids[i]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
                continue
            children = self.children[page]
            # The parent's distance bounds that of the child from below; only children that pass get their own computed.
            least = np.abs(away - self.to_parent[children]) - self.radius[children]
            children = children[product_bound(least) >= worst]
            distances = np.linalg.norm(self.pivots[children] - point, axis=1)
            for child, distance, bound in zip(children.tolist(), distances.tolist(), product_bound(distances - self.radius[children]).tolist()):
                if bound >= worst:
                    heapq.heappush(queue, (-bound, child, distance))
        return sorted(best, reverse=True)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query (vec_id, embedding) the ``k`` rows of ``vectors`` with the largest inner product.

    Components x count as floor(256 * x). Rows with the query's own vec_id are no candidates; ties go to
    the smaller vec_id. Returns query_id, rank (from 1), vec_id and score; fewer than ``k`` rows if there are no more.

    Rows that are null or hold a null or non-finite component take no part; shorter vectors are
    filled up with zeros. Repeated rows of one id count once. Of equal vectors only the k + 1
    smallest ids can be in a result, so the index holds no more of them. It consists of trees of
    bounded size; each block of queries searches each tree, and the best of all trees remain.
    """
    usable = lambda df: df.select("vec_id", "embedding").where(
        "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    ).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    of_vector = Window.partitionBy("vector").orderBy("vec_id")
    kept = stage(usable(vectors).dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(of_vector)).where(F.col("copy") <= k + 1), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows, longest, width = kept.agg(F.count(F.lit(1)), F.sqrt(F.max(squares)), F.max(F.size("vector"))).first()
    trees = max(1, -(-rows // TREE_ROWS))
    longest, width = longest or 0.0, max(1, width or 1)

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, vector in zip(out, column):
            row[:min(width, len(vector))] = vector[:width]
        return out

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pages = build_tree(rows["vec_id"].to_numpy(np.int64), matrix(rows["vector"]), longest)
        pages.insert(0, "tree", key[0])
        return pages

    numbered = kept.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)))
    index = stage(numbered.groupBy("tree").applyInPandas(build, TREE), "metric-trees")

    def search(key: tuple, asked: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(pages):
            tree = Tree(pages, longest)
            for query_id, query in zip(asked["vec_id"], matrix(asked["vector"])):
                found += [(query_id, -minus_id, int(product)) for product, minus_id in tree.search(query_id, query, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    asked = usable(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).select("vec_id", "vector", "block", every(trees, "tree"))
    pages = index.select("*", every(blocks, "block"))
    found = asked.groupBy("tree", "block").cogroup(pages.groupBy("tree", "block")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))

"""Hard negatives: for an anchor and each of its positives, the rows of other labels
that score almost as high.

Anchors are clustered by direction. An angle bounds what a row can score with any
member of a cluster: at least the angle between row and centre, less the widest
angle between centre and members, lies between them. For each cluster a block of
rows is sorted by that bound once, and every member walks the shared list until no
later row can enter its results. Results are exact, whatever the clusters.

Anchors are taken in portions of a fixed size, so that each portion can be sent to
all tasks; every portion reads the rows twice, once for positives and once for
negatives.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.plans.workspace import stage_table

#: About so many anchors are sent to the tasks at once.
ANCHORS_AT_ONCE = 20_000
#: Rows of a block, and rows that a cluster's members walk between two looks at the bound.
BLOCK, STEP = 8192, 1024
#: No label is this number, and no score that small.
NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floats are faster where they are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and widest angle of clusters of similar direction."""
    ways, _ = _directions(vectors)
    centres = ways[:: max(1, round(len(ways) ** 0.5))]
    for _ in range(5):
        own = (ways @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, ways)
        centres = _directions(sums)[0]
    own = (ways @ centres.T).argmax(1)
    angle = np.arccos(np.clip((ways * centres[own]).sum(1), -1, 1))
    groups = [np.flatnonzero(own == k) for k in range(len(centres))]
    return [(g, centres[k], float(angle[g].max())) for k, g in enumerate(groups) if len(g)]


class Searches:
    """Searches for the ``k`` best rows each, walked cluster by cluster.

    Search s belongs to anchor ``of[s]``. It takes rows that score from ``low[s]`` to
    ``high[s]``, of the anchor's own label if ``same`` and of other labels if not.
    """

    def __init__(self, ids, labels, vectors, of, low, high, same: bool, k: int):
        self.ids, self.labels, self.vectors, self.same, self.k = ids, labels, vectors, same, k
        self.of, self.low, self.high = of, low, high
        self.clusters = [(m, np.flatnonzero(np.isin(of, m)), c, wide) for m, c, wide in _clusters(vectors)]
        self.clusters = [c for c in self.clusters if len(c[1])]

    def walk(self, best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Merge a block of rows into ``best``: scores and row ids of every search, best first."""
        width = max(rows.shape[1], self.vectors.shape[1])
        pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
        rows, anchors = pad(rows), pad(self.vectors)
        ways, lengths = _directions(rows)
        reach = np.linalg.norm(anchors.astype(float), axis=1)
        for members, searches, centre, wide in self.clusters:
            angle = np.arccos(np.clip(ways @ np.pad(centre, (0, width - len(centre))), -1, 1))
            bound = lengths * np.cos(np.maximum(0, angle - wide)) + 1e-6 * lengths
            order = np.argsort(-bound, kind="stable")
            for at in range(0, len(order), STEP):
                # A search ends when its last place is safe from all rows that follow.
                needed = np.maximum(best[0][searches, -1], self.low[searches])
                length = reach[self.of[searches]]
                searches = searches[np.where(length > 0, length * bound[order[at]], 0) + 1 >= needed]
                if not len(searches):
                    break
                part = order[at : at + STEP]
                walking, place = np.unique(self.of[searches], return_inverse=True)
                scores = _products(anchors[walking], rows[part])[place]
                fits = (scores >= self.low[searches, None]) & (scores <= self.high[searches, None])
                fits &= (labels[part] == self.labels[self.of[searches], None]) == self.same
                fits &= ids[part] != self.ids[self.of[searches], None]
                fits &= scores >= best[0][searches, -1:]
                for s in np.flatnonzero(fits.any(1)):
                    self._merge(best, searches[s], scores[s, fits[s]], ids[part[fits[s]]])

    def _merge(self, best, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        held = best[0][search] != NONE
        pairs = np.stack([-np.append(best[0][search][held], scores), np.append(best[1][search][held], ids)], 1)
        pairs = np.unique(pairs, axis=0)[: self.k]
        best[0][search, : len(pairs)], best[1][search, : len(pairs)] = -pairs[:, 0], pairs[:, 1]

    def run(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """The best rows of every search, in order: (search, rank, found, score)."""
        sent = spark.sparkContext.broadcast(self)

        def tasks(batches):
            searches = sent.value
            shape = (len(searches.of), searches.k)
            best = np.full(shape, NONE), np.zeros(shape, np.int64)
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    part = batch.slice(at, BLOCK)
                    ids, labels = (part[c].to_numpy() for c in ("vec_id", "label"))
                    searches.walk(best, ids, labels, _matrix(part["vector"]))
            search, place = np.nonzero(best[0] != NONE)
            columns = [search, best[1][search, place], best[0][search, place]]
            yield from pa.table([pa.array(c) for c in columns], ["search", "found", "score"]).to_batches()

        order = Window.partitionBy("search").orderBy(F.desc("score"), "found")
        found = rows.mapInArrow(tasks, "search long, found long, score long").distinct()
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= self.k)


def usable_rows(rows: DataFrame, label: Column) -> DataFrame:
    """Rows with an id, a label and a finite vector, in steps of 1/256: (vec_id, label, vector)."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    wide = F.transform("embedding", lambda x: x.cast("double"))
    return (
        rows.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"), wide.alias("wide"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("wide").isNotNull())
        .filter(F.forall("wide", finite))
        .select("vec_id", "label", F.transform("wide", lambda x: F.floor(x * 256)).alias("vector"))
    )


def mine(
    spark: SparkSession, rows: DataFrame, anchor: Column, label: Column | None = None,
    positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """Hard negatives of all rows for which ``anchor`` holds.

    ``rows`` has vec_id, embedding and label; ``label`` may give another expression
    for the label, and other columns play no part. Components are counted in steps
    of 1/256, and a score is the inner product of two such vectors; it must fit 64
    bits. Each anchor's positives are the ``positives`` rows of its label that score
    highest. For each of them come the ``negatives`` best rows of other labels that
    score at most as high and at least ``least_percent`` percent of it.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Higher scores come first, then smaller ids. Rows without an id,
    label or vector, or with a null or non-finite component, take no part. A shorter
    vector counts as ending in zeros. Rows that repeat an id are one row if their
    scores are equal, and none is a partner of its own id. An empty table, and
    anchors without a partner, return no rows.
    """
    usable = stage_table(spark, usable_rows(rows, F.col("label") if label is None else label), "vectors")
    chosen = usable.filter(anchor).dropDuplicates(["vec_id"])
    portions = -(-chosen.count() // ANCHORS_AT_ONCE)
    chosen = stage_table(spark, chosen.withColumn("portion", F.expr(f"pmod(xxhash64(vec_id), {max(1, portions)})")), "anchors", "portion")
    none = usable.select(
        F.col("vec_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.lit(0).alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("vec_id").alias("positive_score"), F.col("vec_id").alias("negative_score"),
    ).limit(0)
    mined = [none]
    for portion in range(portions):
        held = chosen.filter(F.col("portion") == portion).orderBy("vec_id").toArrow().combine_chunks()
        if not len(held):
            continue
        ids, labels = (held[c].to_numpy() for c in ("vec_id", "label"))
        anchors = ids, labels, _matrix(held["vector"].combine_chunks())
        any_score = np.full(len(ids), NONE + 1), np.full(len(ids), np.iinfo(np.int64).max)
        near = Searches(*anchors, np.arange(len(ids)), *any_score, True, positives).run(spark, usable).toArrow()
        of, positive, score = (near[c].to_numpy() for c in ("search", "found", "score"))
        # The lowest whole score that is at least so many percent; a negative one is above its own positive.
        low = -(-score * least_percent // 100)
        found = Searches(*anchors, of, low, score, False, negatives).run(spark, usable)
        pairs = pa.table([pa.array(c) for c in (np.arange(len(of)), ids[of], positive, score)], ["search", "anchor_id", "positive_id", "positive_score"])
        named = found.join(F.broadcast(spark.createDataFrame(pairs)), "search").select(
            "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        mined.append(stage_table(spark, named, "negatives"))
    return reduce(DataFrame.unionByName, mined)

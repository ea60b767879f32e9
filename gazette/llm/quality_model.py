"""Score documents by two classifiers that teach each other.

One sees only the text, by its words and its form, the other only what is known about the page: language,
source, length and layout. Both start from few labelled documents. In every
round each labels those of all unlabelled documents that it is surest of, and the
other learns from them. At the end both scores are calibrated together on labels
that neither has seen, which gives the weaker view its due weight.

What the classifiers see is worked out once and written in a compact form. Every
round scores all of it in the tasks; only labelled documents, and those chosen for
a pseudo-label, reach the fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.llm.quality_rules import measure
from gazette.plans.workspace import stage_table

#: About so many labelled documents are used for training at most.
SAMPLE = 20_000
#: Rounds, how sure a pseudo-label must be, and how many of each class a view gives the other in a round.
ROUNDS, SURE, PER_ROUND = 4, 0.95, 500
SOURCES = 16
#: Buckets over which the words of a text are counted, and the weight of these counts beside the other shares.
WORDS = 512
WORD_SCALE = 16.0
#: Rows that a fit works on at a time.
BLOCK = 4096


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")


def text_view(q: Column) -> Column:
    """What the text itself shows, as shares that do not depend on its length."""
    words = q["n_words"]
    shares = [
        _share(q["n_symbols"], words), _share(q["n_repeat_words"], words), _share(q["n_dup_lines"], q["n_lines"]),
        _share(q["n_stutters"], words), _share(q["n_letters"], q["word_chars"]), _share(q["word_chars"], words) / 10,
    ]
    return F.array(*shares, *[F.sqrt(s) for s in shares[:4]])


def word_buckets(text: Column) -> Column:
    """The bucket of every word of a text, whatever its case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(WORDS)).cast("short"))


def pack(form: pa.Array, buckets: pa.Array) -> pa.Array:
    """A text's shares and the scaled share of every bucket among its words, as 32-bit floats."""
    lengths = buckets.value_lengths().to_numpy()
    at = np.repeat(np.arange(len(buckets)) * WORDS, lengths) + buckets.flatten().to_numpy()
    counts = np.bincount(at, minlength=len(buckets) * WORDS).reshape(-1, WORDS)
    shares = counts * (WORD_SCALE / np.maximum(1, lengths))[:, None]
    view = np.hstack([form.flatten().to_numpy().reshape(len(form), -1), shares]).astype(np.float32)
    return pa.array([row.tobytes() for row in view], pa.binary())


def page_view(lang: Column, source: Column, q: Column) -> Column:
    """What is known about the page: language, source, length and lines."""
    lang, source = F.coalesce(lang, F.lit("")), F.coalesce(source, F.lit(""))
    flags = [F.pmod(F.xxhash64(lang), F.lit(8)) == k for k in range(8)]
    flags += [F.pmod(F.xxhash64(source), F.lit(SOURCES)) == k for k in range(SOURCES)]
    size = F.log1p(q["word_chars"].cast("double"))
    return F.array(*[f.cast("double") for f in flags], size / 10, F.log1p(q["n_lines"].cast("double")), (size < 5).cast("double"))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept."""
    n = x.shape[1] + 1
    w = np.zeros(n)
    ridge = np.eye(n) * penalty
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        curve, slope = ridge.copy(), -ridge @ w
        for k in range(0, len(x), BLOCK):  # only a block at a time is held in full precision
            part = np.column_stack([x[k : k + BLOCK], np.ones(len(x[k : k + BLOCK]))])
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            curve += (part * (p * (1 - p) + 1e-9)[:, None]).T @ part
            slope += part.T @ (y[k : k + BLOCK] - p)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    parts = [x[k : k + BLOCK] @ w[:-1] for k in range(0, max(1, len(x)), BLOCK)]
    return np.clip(np.concatenate(parts) + w[-1], -30, 30)


def _views(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """What each classifier sees of every row."""
    text = np.frombuffer(b"".join(table["text_view"].to_pylist()), np.float32)
    page = np.array(table["page_view"].to_pylist(), np.float32)
    return [v.reshape(len(table), -1) for v in (text, page)]


def _scored(seen: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """Both classifiers' scores of every row, as logits: (doc_id, text_score, page_score)."""

    def run(batches):
        for batch in batches:
            if len(batch):
                scores = [pa.array(logit(v, w)) for v, w in zip(_views(batch), weights, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *scores], ["doc_id", "text_score", "page_score"])

    return seen.mapInArrow(run, f"doc_id {seen.schema['doc_id'].dataType.simpleString()}, text_score double, page_score double")


def _surest(scores: DataFrame, taught: DataFrame) -> DataFrame:
    """New pseudo-labels: (doc_id, pupil, y). A pupil (0 text, 1 page) is taught no row twice."""
    kinds = [(1, 1.0, F.col("text_score")), (1, 0.0, -F.col("text_score")), (0, 1.0, F.col("page_score")), (0, 0.0, -F.col("page_score"))]
    lessons = F.array(*[F.struct(F.lit(p).alias("pupil"), F.lit(y).alias("y"), s.alias("sure")) for p, y, s in kinds])
    certain = scores.select("doc_id", F.inline(lessons)).filter(F.col("sure") >= float(np.log(SURE / (1 - SURE))))
    order = Window.partitionBy("pupil", "y").orderBy(F.desc("sure"), "doc_id")
    fresh = certain.join(F.broadcast(taught), ["doc_id", "pupil"], "left_anti")
    return fresh.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PER_ROUND).select("doc_id", "pupil", "y")


def co_train(spark: SparkSession, seen: DataFrame, labels: DataFrame, sample: int) -> tuple[list[np.ndarray], np.ndarray] | None:
    """Weights of both views and those that combine their scores; None without both classes.

    A fifth of the labelled rows is kept aside for the calibration.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("draw")), 11) / float(1 << 53)
    drawn = labels.filter(draw < sample / max(1, labels.count()))
    rows = seen.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    y = rows["y"].to_numpy().astype(float)
    aside = np.arange(len(y)) % 5 == 0
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        return None
    views = _views(rows)
    kept = [v[aside] for v in views]
    x, known = [v[~aside] for v in views], [y[~aside], y[~aside]]
    weights = [fit_logistic(a, b) for a, b in zip(x, known, strict=True)]
    taught = spark.createDataFrame([], f"doc_id {seen.schema['doc_id'].dataType.simpleString()}, pupil int")
    for _ in range(ROUNDS):
        unlabelled = _scored(seen, weights).filter("doc_id is not null").join(labels, "doc_id", "left_anti")
        lessons = stage_table(spark, _surest(unlabelled, taught), "pseudo_labels")
        new = seen.join(F.broadcast(lessons), "doc_id").dropDuplicates(["doc_id", "pupil"]).orderBy("doc_id", "pupil").toArrow()
        if not len(new):
            break
        taught = taught.union(lessons.select("doc_id", "pupil"))
        for pupil in (0, 1):
            part = new.filter(pa.compute.equal(new["pupil"], pupil))
            x[pupil] = np.vstack([x[pupil], _views(part)[pupil]]) if len(part) else x[pupil]
            known[pupil] = np.append(known[pupil], part["y"].to_numpy())
        weights = [fit_logistic(a, b) for a, b in zip(x, known, strict=True)]
    scores = np.column_stack([logit(v, w) for v, w in zip(kept, weights, strict=True)])
    return weights, fit_logistic(scores, y[aside], 0.1)


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Quality of every row: (doc_id, text_score, page_score, probability, kept).

    ``labels`` (doc_id, quality 0 or 1) may cover any part of the rows; about
    ``sample`` of them at most are drawn by a hash of the id. All rows without a label
    can get a pseudo-label. NULL columns count as empty, repeated rows are scored
    alike, and other columns play no part. Without labels of both classes nothing can
    be learnt: scores are 0, the probability is 0.5 and every row is kept.
    """
    q = F.col("quality")
    measured = measure(docs.select("doc_id", "text", "lang", "source"))
    packed = F.arrow_udf(pack, "binary")(text_view(q), word_buckets(F.col("text")))
    page = page_view(F.col("lang"), F.col("source"), q)
    seen = stage_table(spark, measured.select("doc_id", packed.alias("text_view"), page.alias("page_view")), "document_views")
    labels = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("y"))
    learnt = co_train(spark, seen, labels, sample)
    if learnt is None:
        scores, chance = seen.select("doc_id", F.lit(0.0).alias("text_score"), F.lit(0.0).alias("page_score")), F.lit(0.5)
    else:
        scores, (by_text, by_page, start) = _scored(seen, learnt[0]), map(float, learnt[1])
        chance = 1 / (1 + F.exp(-(F.col("text_score") * by_text + F.col("page_score") * by_page + start)))
    return scores.withColumn("probability", chance).withColumn("kept", F.col("probability") >= 0.5)

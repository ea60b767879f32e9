"""Collocations: the phrases of each language whose words belong together.

A phrase of a words is scored by its weakest cut: ``2000000 * a / (l + r)``, where
``a``, ``l`` and ``r`` count the phrase and the two parts of the cut. Phrases grow
from frequent pairs, best first: however a phrase is continued, its score stays
under what the counts of its beginning allow, and likewise for its ending. Only
beginnings and endings that may still reach the bar of their language grow. The
bar falls until enough phrases at or above it survive.

Words travel as 63-bit keys of language and word, so counting needs no table of
words in the tasks. Which phrases grow is sent to the tasks as sets of bits of a
fixed size; a false member only costs a count that is not used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.plans.workspace import stage_table

#: Every set of bits that is sent to the tasks has 2 to this power of bits (4 MB).
SET_BITS = 25
#: Texts that a task takes apart at a time, and words in which it counts phrases at a time; both bound its memory.
TEXTS, BLOCK = 1000, 500_000
#: Words to a row of keys, about; rows end between pieces.
ROW = 100
BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))
_TOKEN = re.compile(rb"[^ \n]+|\n")


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Language and tokens of every text; a break between pieces is one newline."""
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
        yield lang, _TOKEN.findall(text.translate(_PLAIN))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.slice(start, TEXTS)


def _key(lang: str, word: bytes, seed: int) -> int:
    """A positive number for a word of a language; 0 is left for breaks."""
    return (xxhash.xxh3_64_intdigest(lang.encode() + b"\0" + word, seed) >> 1) or 1


def _count_words(texts: DataFrame, seed: int) -> DataFrame:
    """Every word of every language with its key and count: (lang, word, key, a)."""

    def run(batches):
        for batch in _parts(batches):
            found: dict[str, Counter] = {}
            for lang, tokens in _tokens(batch):
                found.setdefault(lang, Counter()).update(tokens)
            rows = [(g, w.decode(), _key(g, w, seed), n) for g, c in found.items() for w, n in c.items() if w != b"\n"]
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "word", "key", "a"]
            )

    counted = texts.mapInArrow(run, "lang string, word string, key long, a long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("a").alias("a"))


def _encode(texts: DataFrame, seed: int) -> DataFrame:
    """The keys of all words in order, with 0 for breaks and at the end of every row."""

    def run(batches):
        for batch in _parts(batches):
            known: dict[str, dict[bytes, int]] = {}
            keys = []
            for lang, tokens in _tokens(batch):
                seen = known.setdefault(lang, {b"\n": 0})
                for w in set(tokens):
                    if w not in seen:
                        seen[w] = _key(lang, w, seed)
                keys.append(np.fromiter(map(seen.__getitem__, tokens), np.int64, len(tokens)))
                keys.append(np.zeros(1, np.int64))
            flat = np.concatenate(keys)
            breaks = np.flatnonzero(flat == 0) + 1
            ends = breaks[np.append(np.diff(breaks // ROW) > 0, True)]
            offsets = pa.array(np.append(0, ends), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(flat))], ["keys"])

    return texts.mapInArrow(run, "keys array<long>")


def _slots(columns: list[np.ndarray]) -> np.ndarray:
    """The bit that stands for each phrase, given its keys column by column."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        mixed = (mixed ^ c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed >> np.uint64(64 - SET_BITS)


def _has(bits: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    slots = _slots(columns)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _set_of(spark: SparkSession, phrases: DataFrame) -> Broadcast:
    """The phrases as a set of bits in every task; its size does not depend on them."""

    def run(batches):
        for batch in batches:
            words = batch["words"]
            if len(words):
                slots = np.unique(_slots(list(words.flatten().to_numpy().reshape(len(words), -1).T)))
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64))], ["slot"])

    blocks = (
        phrases.select("words").mapInArrow(run, "slot long")
        .groupBy(F.shiftright("slot", 6).alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (SET_BITS - 6), np.uint64)
    bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(bits)


def _count_phrases(
    texts: DataFrame, size: int, least: int, common: Broadcast, common_size: int, grows: tuple[Broadcast, Broadcast] | None = None
) -> DataFrame:
    """Count the phrases of ``size`` words made of common parts: (words, a).

    With ``grows``, only phrases whose beginning is in the first set or whose ending
    is in the second are counted. A phrase is counted everywhere or nowhere.
    """
    names = [f"w{k}" for k in range(size)]

    def count(keys: np.ndarray) -> pa.Table:
        at = np.flatnonzero(keys[: max(0, len(keys) - size + 1)])
        for k in range(1, size):
            at = at[keys[at + k] != 0]
        for k in range(size - common_size + 1):
            at = at[_has(common.value, [keys[at + k + j] for j in range(common_size)])]
        if grows:
            begins, ends = (_has(s.value, [keys[at + k + j] for j in range(size - 1)]) for k, s in enumerate(grows))
            at = at[begins | ends]
        found = pa.table([keys[at + k] for k in range(size)], names).group_by(names, use_threads=False).aggregate([([], "count_all")])
        words = np.stack([found[n].to_numpy() for n in names], 1).ravel()
        offsets = pa.array(np.arange(0, len(words) + 1, size, dtype=np.int32))
        return pa.table([pa.ListArray.from_arrays(offsets, pa.array(words)), found["count_all"].combine_chunks()], ["words", "a"])

    def run(batches):
        for batch in batches:
            keys = batch["keys"].flatten().to_numpy()
            for start in range(0, len(keys), BLOCK):
                yield from count(keys[start : start + BLOCK + size - 1]).to_batches(100_000)

    counted = texts.mapInArrow(run, "words array<long>, a long").groupBy("words").agg(F.sum("a").alias("a"))
    return counted.filter(F.col("a") >= least)


def ratio(a: Column, parts: Column) -> Column:
    """``floor(2000000 * a / parts)``, exact for all 64-bit counts."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * wide(a), wide(parts))


def _join_parts(counts: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Give phrases the counts of their parts, and what longer phrases may reach.

    ``heads[k]`` counts the first k + 1 words and ``tails[k]`` the rest. Phrases with
    an uncounted part are left out; they are under the bar.
    """
    side = lambda n: shorter.select(*[F.col(c).alias(f"{n}_{c}") for c in ("words", "lang", "phrase", "a", "heads", "tails")])
    total = lambda x, y: x.cast("decimal(20,0)") + y
    cut = lambda head, k: F.struct(
        ratio(F.col("a"), total(head, F.col("tails")[k])).alias("score"), k.alias("k"), head.alias("l"), F.col("tails")[k].alias("r")
    )
    most = lambda parts: F.array_min(F.transform(parts, lambda n: ratio(F.col("a"), total(n, F.col("a")))))
    return (
        counts.join(side("begin"), F.slice("words", 1, size - 1) == F.col("begin_words"))
        .join(side("end"), F.slice("words", 2, size - 1) == F.col("end_words"))
        .select(
            "words", F.col("begin_lang").alias("lang"),
            F.concat_ws(" ", "begin_phrase", F.substring_index("end_phrase", " ", -1)).alias("phrase"), "a",
            F.concat("begin_heads", F.array("begin_a")).alias("heads"), F.concat(F.array("end_a"), "end_tails").alias("tails"),
        )
        .withColumns({"cut": F.array_min(F.transform("heads", cut)), "begins": most(F.col("heads")), "ends": most(F.col("tails"))})
    )


def _bars(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language, the score that ``wanted`` pairs reach, or 0: (lang, bar).

    Pairs are counted by score first, so a language has a bounded number of rows.
    """
    scores = pairs.groupBy("lang", F.col("cut.score").alias("score")).agg(F.count("*").alias("rows"))
    above = F.sum("rows").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = F.max(F.when(F.col("above") >= wanted, F.col("score")))
    return scores.withColumn("above", above).groupBy("lang").agg(F.coalesce(reached, F.lit(0)).alias("bar"))


def _survivors(phrases: DataFrame, longer: DataFrame | None, size: int, percent: int) -> DataFrame:
    """Phrases without a longer one around them that is nearly as frequent.

    Phrases one word longer suffice: they are as frequent as any longer one in which they lie.
    """
    kept = phrases.select("lang", "phrase", "a", "cut", "words")
    if longer is None:
        return kept.drop("words")
    around = longer.select(F.explode(F.array(F.slice("words", 1, size), F.slice("words", 2, size))).alias("words"), F.col("a").alias("around"))
    around = around.groupBy("words").agg(F.max("around").alias("around"))
    hidden = F.lit(100).cast("decimal(3,0)") * F.col("around") >= F.lit(percent).cast("decimal(3,0)") * F.col("a")
    return kept.join(around, "words", "left").filter(~F.coalesce(hidden, F.lit(False))).select("lang", "phrase", "a", "cut")


def _above_bar(spark, texts, pairs, common, bars, longest, least, percent) -> DataFrame:
    """All surviving phrases at or above the bar of their language."""
    phrases = stage_table(spark, pairs.join(F.broadcast(bars), "lang"), "pairs_above_bar")
    kept = []
    for size in range(2, longest + 1):
        longer = None
        if size < longest:
            grows = tuple(_set_of(spark, phrases.filter(F.col(side) >= F.col("bar"))) for side in ("begins", "ends"))
            longer = stage_table(spark, _count_phrases(texts, size + 1, least, common, 2, grows), "longer_phrases")
        kept.append(_survivors(phrases.filter(F.col("cut.score") >= F.col("bar")), longer, size, percent))
        if longer is not None:
            grown = _join_parts(longer, phrases, size + 1).join(F.broadcast(bars), "lang")
            phrases = stage_table(spark, grown, "phrases")
    return stage_table(spark, reduce(DataFrame.unionByName, kept), "surviving_phrases")


def mine_phrases(
    spark: SparkSession, docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, percent: int = 80
) -> DataFrame:
    """The ``top`` best phrases of two to ``longest`` words of every language.

    ``docs`` has lang and text; other columns play no part. Returns lang, rank,
    phrase, a (its count), l and r (the counts of the two parts at its weakest cut),
    n (all words of the language) and score. Phrases that occur fewer than ``least``
    times, and those inside a longer such phrase with ``percent`` percent of their
    count, are left out.

    A null language is ``und``; null and empty texts have no words, an empty table no
    phrases, and repeated rows count each time. Equal scores rank by count, then by
    phrase in byte order. A language that has fewer phrases returns all of them.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    seed = 0
    while True:
        words = stage_table(spark, _count_words(texts, seed), "words")
        if words.groupBy("key").count().filter("count > 1").isEmpty():
            break
        seed += 1  # two words shared a key
    keys = stage_table(spark, _encode(texts, seed), "word_keys")
    none = F.array().cast("array<long>")
    single = words.filter(F.col("a") >= least).select(
        F.array("key").alias("words"), "lang", F.col("word").alias("phrase"), "a", none.alias("heads"), none.alias("tails")
    )
    counted = stage_table(spark, _count_phrases(keys, 2, least, _set_of(spark, single), 1), "pair_counts")
    pairs = stage_table(spark, _join_parts(counted, single, 2), "pairs")
    common = _set_of(spark, pairs)

    settled, wanted, bars = [], 2 * top, _bars(pairs, 2 * top)
    while True:
        bars = stage_table(spark, bars, "bars")
        kept = _above_bar(spark, keys, pairs, common, bars, longest, least, percent)
        enough = kept.groupBy("lang").agg(F.count("*").alias("rows"))
        judged = bars.join(enough, "lang", "left").withColumn("done", (F.col("bar") == 0) | (F.coalesce("rows", F.lit(0)) >= top))
        judged = stage_table(spark, judged, "judged_bars")
        settled.append(kept.join(F.broadcast(judged.filter("done").select("lang")), "lang"))
        if judged.filter("not done").isEmpty():
            break
        wanted *= 4
        bars = _bars(pairs.join(F.broadcast(judged.filter("not done").select("lang")), "lang"), wanted)

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return (
        reduce(DataFrame.unionByName, settled)
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )

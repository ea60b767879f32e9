"""Language identification by the letter groups that each language uses.

A table of ``2 ** SLOT_BITS`` numbers holds one Bloom filter per language, bit by
bit: the numbers at the two slots of a letter group, joined by AND, name all
languages that contain the group. A text's language is the one that contains the
largest share of its groups, after taking out what its filter's false positives
add by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazette.plans.workspace import stage_table

#: Letters in a group, spaces between words included.
GROUP = 4
SLOT_BITS = 20
#: A language contains a group if it makes up this share of its groups. A language
#: so has at most 100,000 groups, and at most a fifth of its filter's bits are set.
LEAST_SHARE = 1e-5
#: And if it is at least this often used as in the language that uses it most.
LEAST_OF_BEST = 0.3
#: Groups are cut from a text in steps of so many letters, and merged in a task at so many.
STEP, MERGE_AT = 1_000_000, 4_000_000

_OTHER = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def _groups(text: str | None) -> Iterator[np.ndarray]:
    """Numbers for the letter groups of a text; none without a letter."""
    if not text or not _LETTER.search(text):
        return
    letters = np.frombuffer(f"  {_OTHER.sub(' ', text.lower()).strip()}  ".encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(letters) - GROUP + 1, STEP):
        part = letters[at : at + STEP + GROUP - 1].astype(np.uint64)
        mixed = np.zeros(len(part) - GROUP + 1, np.uint64)
        for k in range(GROUP):
            mixed = (mixed ^ part[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        yield mixed >> np.uint64(1)


def _slots(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return group & mask, (group >> np.uint64(SLOT_BITS)) & mask


def _count_groups(texts: DataFrame) -> DataFrame:
    """How often every language uses every letter group: (lang, letters, n)."""

    def merged(parts):
        letters, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return letters, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def run(batches):
        held: dict[str, list] = {}
        waiting: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for groups in _groups(text):
                    held.setdefault(lang, []).append((groups, np.ones(len(groups))))
                    waiting[lang] = waiting.get(lang, 0) + len(groups)
                    if waiting[lang] >= MERGE_AT:
                        held[lang], waiting[lang] = [merged(held[lang])], 0
        for lang, parts in held.items():
            letters, n = merged(parts)
            columns = [pa.array([lang] * len(n)), pa.array(letters.astype(np.int64)), pa.array(n)]
            yield from pa.table(columns, ["lang", "letters", "n"]).to_batches(100_000)

    counted = texts.mapInArrow(run, "lang string, letters long, n long")
    return counted.groupBy("lang", "letters").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Languages:
    """The filters of all learnt languages; language k has bit k % 64 of row k // 64.

    ``by_chance`` says how likely each filter contains a group that was never put in.
    """

    names: list[str]
    bits: np.ndarray
    by_chance: np.ndarray

    def shares(self, text: str | None) -> np.ndarray | None:
        """The share of a text's groups in each language; None without a letter."""
        hits, n = np.zeros(64 * len(self.bits)), 0
        for groups in _groups(text):
            first, second = _slots(groups)
            both = np.ascontiguousarray((self.bits[:, first] & self.bits[:, second]).T)
            hits += np.unpackbits(both.view(np.uint8), bitorder="little").reshape(len(groups), -1).sum(0)
            n += len(groups)
        if not n:
            return None
        return np.clip((hits[: len(self.names)] / n - self.by_chance) / (1 - self.by_chance), 0, 1)


def learn(spark: SparkSession, labelled: DataFrame) -> Languages:
    """Learn the letter groups of each language from all rows with a lang and a text.

    Rows without either, and texts without letters, teach nothing. More common
    languages come first and win ties.
    """
    known = labelled.select("lang", "text").filter("lang is not null and text is not null")
    counted = stage_table(spark, _count_groups(known), "letter_groups")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    names = [r["lang"] for r in totals]
    bits = np.zeros((len(names) // 64 + 1, 1 << SLOT_BITS), np.uint64)
    if names:
        rows = [(r["lang"], k, r["total"]) for k, r in enumerate(totals)]
        numbered = spark.createDataFrame(rows, "lang string, k int, total long")
        share = F.col("n") / F.col("total")
        best = F.max("share").over(Window.partitionBy("letters"))
        slots = F.array(*[F.shiftright("letters", s).bitwiseAND((1 << SLOT_BITS) - 1) for s in (0, SLOT_BITS)])
        contained = (
            counted.join(F.broadcast(numbered), "lang").withColumn("share", share).filter(F.col("share") >= LEAST_SHARE)
            .withColumn("best", best).filter(F.col("share") >= LEAST_OF_BEST * F.col("best"))
            .select(F.explode(slots).alias("slot"), F.expr("k div 64").alias("row"), F.expr("shiftleft(1L, k % 64)").alias("bit"))
            .groupBy("row", "slot").agg(F.expr("bit_or(bit)").alias("bits"))
            .toArrow()
        )
        bits[contained["row"].to_numpy(), contained["slot"].to_numpy()] = contained["bits"].to_numpy().view(np.uint64)
    filled = [np.mean((bits[k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(names))]
    return Languages(names, bits, np.array(filled) ** 2)


def predict(spark: SparkSession, docs: DataFrame, languages: Languages, into: str = "language") -> DataFrame:
    """Add a struct column with each text's language and the share of its groups there.

    Only ``text`` is read; all columns stay, and one named ``into`` is replaced. The
    language of null, of texts without a letter, and of all texts where no language
    was learnt is ``und``, with share 0.
    """
    sent = spark.sparkContext.broadcast(languages)

    def name_of(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts.to_pylist():
            shares = sent.value.shares(text) if sent.value.names else None
            best = None if shares is None else int(shares.argmax())
            names.append("und" if best is None else sent.value.names[best])
            scores.append(0.0 if best is None else float(shares[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "share"])

    udf = F.arrow_udf(name_of, "name string, share double")
    return docs.withColumn(into, udf(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids that no language is learnt from; null counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2

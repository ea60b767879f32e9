"""Find the property of a listed address by its postcode and the words of its text.

An address is held against the variants of the flat table that share its postcode.
The share of common words says how alike two texts are. So that a large site does not
compare all its addresses with each other, the search there goes down in steps: texts
that are at least so much alike have one of their rarest words in common, and only
addresses without a match that good are looked for among more words. Addresses with
numbers must have one in common, so such texts meet by a number and a word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of common words to look for, one after the other; 0 finds all that is left.
STEPS = (0.75, 0.5, 0.0)
TEXT = ["place", "words"]
#: Postcodes with more variants than this are searched by words; elsewhere an address meets all variants.
LARGE_PLACE = 1000


def postcode_key(postcode: Column) -> Column:
    """A postcode without white space and case."""
    return F.upper(F.regexp_replace(postcode, r"(?U)\s+", ""))


def address_words(text: Column) -> Column:
    """The distinct words of an address in upper case, sorted; apostrophes do not part words."""
    plain = F.upper(F.translate(text, "'", ""))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))))


def _is_number(word: Column) -> Column:
    return word.rlike("[0-9]")


def _rare_first(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``rare``: the words from the rarest to the most frequent of their postcode."""
    words = texts.withColumn("word", F.explode("words")).join(counts, ["place", "word"], "left")
    ordered = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    return words.groupBy(texts.columns).agg(ordered["word"].alias("rare"))


def _keys(least: float, listed: bool) -> Column:
    """Keys of which two texts share one if at least ``least`` of their words are common.

    Two texts with numbers share one of those too. They meet by a number among their
    rarest words, or by a number and one of these words.
    """
    words, size = F.col("rare"), F.size("rare")
    numbers = F.filter(words, _is_number)
    own = F.when(F.size(numbers) > 0, "1").otherwise("0")
    pair = (lambda other: F.concat(own, F.lit(other))) if listed else (lambda other: F.concat(F.lit(other), own))
    if least:
        words = F.slice(words, 1, (size - F.ceil(size * least) + 1).cast("int"))
        with_number = F.flatten(
            F.transform(words, lambda w: F.when(_is_number(w), F.array(w)).otherwise(F.transform(numbers, lambda n: F.concat(n, F.lit(" "), w))))
        )
    else:
        with_number = numbers
    # A text without numbers, and one with numbers, may have any word in common but a number.
    names = F.filter(words, lambda w: ~_is_number(w))
    to_numbered = F.when(F.size(numbers) > 0, with_number).otherwise(names)
    return F.concat(
        F.transform(to_numbered, lambda k: F.concat(pair("1"), k)), F.transform(names, lambda w: F.concat(pair("0"), w))
    )


def _best(texts: DataFrame, variants: DataFrame, on: list[str], least: float = 0.0) -> DataFrame:
    """The best score of every text that reaches ``least``, and the properties that have it.

    Texts are compared with the variants that are equal in the columns ``on``.
    """
    listed = texts.withColumn("numbers", F.filter("words", _is_number))
    known = variants.select(*on, "uprn", F.col("words").alias("other"), F.filter("words", _is_number).alias("other_numbers"))
    a, b = F.size("words"), F.size("other")
    unnumbered = (F.size("numbers") == 0) | (F.size("other_numbers") == 0)
    best_first = Window.partitionBy(*TEXT).orderBy(F.desc("score"))
    return (
        listed.join(known, on)
        .where((a >= b * least) & (b >= a * least))
        .where(unnumbered | F.arrays_overlap("numbers", "other_numbers"))
        .withColumn("common", F.size(F.array_intersect("words", "other")))
        .where("common > 0")
        .select(*TEXT, "uprn", (F.col("common") / (a + b - F.col("common"))).alias("score"))
        .where(F.col("score") >= least)
        .withColumn("rank", F.rank().over(best_first))
        .where("rank = 1")
        .groupBy(*TEXT)
        .agg(F.max("score").alias("score"), F.count_distinct("uprn").alias("properties"), F.min("uprn").alias("uprn"))
    )


def _best_in_steps(texts: DataFrame, variants: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> list[DataFrame]:
    """``_best`` for large postcodes, in one table per step."""
    counts = variants.select("place", F.explode("words").alias("word")).groupBy("place", "word").agg(F.count("*").alias("n"))
    counts = keep(counts, "address_words")
    variants, open_texts = keep(_rare_first(variants, counts), "known_addresses"), keep(_rare_first(texts, counts), "open_addresses")
    found = []
    for least in STEPS:
        listed = open_texts.select(*TEXT, F.explode(_keys(least, True)).alias("key"))
        known = variants.select("place", "uprn", "words", F.explode(_keys(least, False)).alias("key"))
        found.append(keep(_best(listed, known, ["place", "key"], least), "matched_addresses"))
        open_texts = open_texts.join(found[-1], TEXT, "left_anti")
    return found


def match_addresses(addresses: DataFrame, flat: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The property of every distinct (postcode, raw_address) of ``addresses``.

    A variant fits if its postcode is the same, ignoring case and white space, and it
    shares a word with the address; where both have words with digits, one of those.
    ``score`` is the number of common words over that of all words of the two texts.
    ``uprn`` is the property with the highest score, NULL if several share it or none
    fits; ``properties`` says how many do. ``keep`` stores an intermediate table.
    """
    listed = keep(
        addresses.select("postcode", "raw_address").distinct().withColumns(
            {"place": postcode_key(F.col("postcode")), "words": address_words(F.col("raw_address"))}
        ),
        "listed_addresses",
    )
    texts = listed.where("size(words) > 0").select(*TEXT).distinct()
    variants = (
        flat.where("uprn IS NOT NULL")
        .select("uprn", postcode_key(F.col("postcode")).alias("place"), address_words(F.col("address_concat")).alias("words"))
        .join(texts.select("place").distinct(), "place", "left_semi")
        .distinct()
    )
    variants = keep(variants, "known_addresses")
    large = keep(variants.groupBy("place").count().where(F.col("count") > LARGE_PLACE).select("place"), "large_places")
    ordinary = _best(texts.join(large, "place", "left_anti"), variants.join(large, "place", "left_anti"), ["place"])
    found = _best_in_steps(texts.join(large, "place", "left_semi"), variants.join(large, "place", "left_semi"), keep)
    found.append(keep(ordinary, "matched_addresses"))
    return listed.join(reduce(DataFrame.union, found), TEXT, "left").select(
        "postcode",
        "raw_address",
        F.when(F.col("properties") == 1, F.col("uprn")).alias("uprn"),
        "score",
        F.coalesce("properties", F.lit(0)).cast("bigint").alias("properties"),
    )

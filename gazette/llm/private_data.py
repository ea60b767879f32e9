"""Find personal data: fixed patterns first, then contexts learnt from them.

E-mail addresses, IP addresses, payment cards and phone numbers that fixed
patterns find are seeds. The words before them become patterns of their own: a
context such as ``call us on`` that stands before known phone numbers, and
hardly ever before strings that can be none, is trusted: other strings after it
that look like phone numbers are taken for such. These are seeds in turn, which
may make further contexts trusted in the next round. All work is done by Spark's
own functions; offsets are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import let, stage_small_side, text_key
from gazette.plans.workspace import stage_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms, and starts only where a run starts, keep long runs cheap.
PATTERNS = {
    "email": f"(?:(?<!{LOCAL})|\\G){LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}",
    "card": "[0-9](?:[ -]?+[0-9])++",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
#: Runs of words that hold a digit or an at sign: what could be an identifier.
NUMBERLIKE = "(?<!\\S)[^\\s0-9@]*+[0-9@]\\S*+(?: [^\\s0-9@]*+[0-9@]\\S*+)*+"
DATE = "(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})"
#: Looser forms by which an unseen string may belong to a kind.
LOOSE = {
    "email": "^[^@\\s]+@[^@\\s]+$",
    "ip": "^[0-9]{1,3}(?:[.:-][0-9]{1,3}){3}$",
    "card": "^(?:[0-9][ -]?){12,18}[0-9]$",
    "phone": f"^(?!{DATE}$)[+(]?(?:[0-9][ ().-]{{0,2}}){{6,11}}[0-9]$",
}
#: The kind of strings that fit none.
OTHER = "other"
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"


SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _running_sums(sizes: Column) -> Column:
    """The sum of each element and all before it, in as many passes as the size has bits."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(sizes))).cast("int"))
    add = lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0).cast("long"))
    )
    return F.aggregate(passes, sizes, add)


def _last_words(text: Column) -> Column:
    """The last word of a text, and its last two, in lower case."""

    def of(line: Column) -> Column:
        last = F.substring_index(line, " ", -1)
        before = F.substring_index(F.rtrim(F.left(line, F.length(line) - F.length(last))), " ", -1)
        return F.array(F.lower(last), F.lower(F.ltrim(F.concat_ws(" ", before, last))))

    return let(F.rtrim(F.translate(text, "\n\t\r", "   ")), of)


def _matches(text: Column, pattern: str, contexts: bool = False) -> Column:
    """Leftmost non-overlapping matches with their place, and the words before them if asked for."""
    pieces_and_hits = F.struct(
        F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")
    )

    def placed(found: Column) -> Column:
        piece = lambda i: F.get(found["pieces"], i)
        sizes = F.transform(found["hits"], lambda hit, i: (F.length(piece(i)) + F.length(hit)).cast("long"))

        def one(ends: Column, hit: Column, i: Column) -> Column:
            end = F.get(ends, i)
            words = [_last_words(piece(i)).alias("contexts")] if contexts else []
            return F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value"), *words)

        return let(let(sizes, _running_sums), lambda ends: F.transform(found["hits"], lambda hit, i: one(ends, hit, i)))

    return let(pieces_and_hits, placed)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int"),
    )
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(f"^{OCTET}(?:\\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def known_spans(text: Column) -> Column:
    """Spans (start, rank, kind, end) that the fixed patterns find, in text order."""
    text = F.coalesce(text, F.lit(""))

    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(
            valid,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
            ),
        )

    found = F.sort_array(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(SPANS))


def _candidates(text: Column) -> Column:
    """Number-like strings with their context words and the kind they have or may have, else ``OTHER``."""

    def holds(kind: str, value: Column) -> Column:
        return F.exists(F.regexp_extract_all(value, F.lit(PATTERNS[kind]), F.lit(0)), lambda v: _valid(kind, v))

    def one(m: Column) -> Column:
        core = F.regexp_extract(m["value"], "[\\p{L}0-9+(](?:.*[\\p{L}0-9])?", 0)
        start = m["start"] + F.instr(m["value"], core) - 1
        known = F.coalesce(*[F.when(holds(k, m["value"]), F.lit(k)) for k in KINDS])
        loose = F.coalesce(*[F.when(core.rlike(LOOSE[k]), F.lit(k)) for k in KINDS])
        return F.struct(
            start.cast("long").alias("start"),
            (start + F.length(core)).cast("long").alias("end"),
            F.xxhash64(core).alias("value"),
            known.isNotNull().alias("known"),
            F.coalesce(known, loose, F.lit(OTHER)).alias("kind"),
            m["contexts"].alias("contexts"),
        )

    found = F.filter(F.transform(_matches(text, NUMBERLIKE, contexts=True), one), lambda c: c["end"] > c["start"])
    return F.when(text.rlike("[0-9@]"), found)


def discover(
    spark: SparkSession, scanned: DataFrame, min_seeds: int = 5, trust: float = 0.8
) -> DataFrame:
    """Identifiers that the fixed patterns miss: (doc_id, text_key, discovered).

    ``scanned`` has doc_id, text_key and candidates. A context is trusted for a
    kind when at least ``min_seeds`` different identifiers stand in it, known or
    found in an earlier round, and they make up the share ``trust`` of these and
    of the strings there that cannot be of that kind. Unseen strings of fitting
    form say nothing against a context: they are what it is to find. A string
    found in one place is an identifier wherever it stands. Rounds go on until one
    finds nothing new.
    """
    places = stage_table(
        spark,
        scanned.select("doc_id", "text_key", F.inline("candidates")).withColumn("context", F.explode("contexts")).drop("contexts"),
        "identifier_places",
    )
    links = stage_table(
        spark, places.groupBy("kind", "context", "value").agg(F.max("known").alias("known")), "identifier_links"
    )
    strings = links.groupBy("context").agg(F.count("*").alias("strings"))
    fitting = links.groupBy("kind", "context").agg(F.count("*").alias("fitting"))
    against = stage_table(
        spark,
        fitting.filter(F.col("kind") != OTHER)
        .join(strings, "context")
        .select("kind", "context", (F.col("strings") - F.col("fitting")).alias("against")),
        "context_strings",
    )
    links = links.filter(F.col("kind") != OTHER)
    seeds = stage_table(
        spark, links.filter("known").select("kind", "value", F.lit(1.0).alias("score"), F.lit(True).alias("known")).distinct(), "identifiers"
    )
    while True:
        share = F.round(F.col("score") / (F.col("seeds") + F.col("against")), 9)
        contexts = (
            links.join(seeds.drop("known"), ["kind", "value"])
            .groupBy("kind", "context")
            .agg(F.count("*").alias("seeds"), F.sum("score").alias("score"))
            .filter(F.col("seeds") >= min_seeds)
            .join(against, ["kind", "context"])
            .select("kind", "context", share.alias("trust"))
            .filter(F.col("trust") >= trust)
        )
        found = stage_table(
            spark,
            links.join(contexts, ["kind", "context"])
            .groupBy("kind", "value")
            .agg(F.max("trust").alias("score"))
            .join(seeds, ["kind", "value"], "left_anti")
            .withColumn("known", F.lit(False)),
            "found_identifiers",
        )
        if found.isEmpty():
            break
        seeds = stage_table(spark, seeds.unionByName(found), "identifiers")
    found, _ = stage_small_side(spark, seeds.filter(~F.col("known")).select("kind", "value"), "new_identifiers")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")) - 1
    span = F.struct("start", rank.cast("int").alias("rank"), "kind", "end")
    return (
        places.filter(~F.col("known"))
        .join(found, ["kind", "value"], "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(span).alias("discovered"))
    )


def annotate(spark: SparkSession, docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``known`` spans of the fixed patterns and ``private``, all spans.

    NULL and empty texts have no spans. Rows that repeat an id and text get the
    same spans, and an empty table stays empty. The columns ``text_key``,
    ``known``, ``candidates`` and ``private`` must not be in ``docs`` yet.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.withColumn("text_key", text_key(F.col("text"))).withColumn("known", known_spans(text))
    scanned = scanned.withColumn("candidates", _candidates(text))
    scanned = stage_table(spark, scanned if keep_text else scanned.drop("text"), "scanned_texts")
    found = stage_table(spark, discover(spark, scanned), "discovered_identifiers").withColumnsRenamed(
        {"doc_id": "found_id", "text_key": "found_key"}
    )
    same = scanned["doc_id"].eqNullSafe(found["found_id"]) & (scanned["text_key"] == found["found_key"])
    return (
        scanned.drop("candidates")
        .join(found, same, "left")
        .withColumn(
            "private",
            F.when(F.col("discovered").isNull(), F.col("known")).otherwise(
                F.sort_array(F.array_union("known", "discovered"))
            ),
        )
        .drop("found_id", "found_key", "discovered")
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``[EMAIL]``."""
    zero = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(a: Column, s: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        gap = F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))
        return F.struct(
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], gap, label)).alias("out"),
            F.greatest(a["at"], s["end"]).cast("long").alias("at"),
        )

    rest = lambda a: F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, zero, step, rest))

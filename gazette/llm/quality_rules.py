"""Quality filtering by weak supervision: rules vote, and their votes are weighed.

Every rule looks at simple counts of a text and votes *good* (1), *bad* (-1)
or abstains (0). No labels are needed: expectation-maximisation over the
combinations of votes estimates what each vote is worth, and a text is
kept by its posterior probability of being good, not by passing every rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import covered, let
from gazette.plans.workspace import stage_table

SYMBOLS = "#*$%&|<>"
#: Words per window when looking for repeated passages inside one text.
WINDOW = 8
#: Texts whose words are longer than this on average have no words, or a script without spaces.
LONG_WORD = 20
#: Scripts that do not part words by spaces.
UNSPACED = "".join(f"\\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
RULES = ("length", "symbols", "passages", "lines", "stutter", "word_length", "letters")


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""

    def of_windows(windows: Column) -> Column:
        def of_sorted(rows: Column) -> Column:
            twice = F.filter(
                rows,
                lambda r, i: F.coalesce(F.get(rows, i - 1)["h"] == r["h"], F.lit(False))
                | F.coalesce(F.get(rows, i + 1)["h"] == r["h"], F.lit(False)),
            )
            spans = F.transform(
                twice,
                lambda r: F.struct(r["i"].alias("start"), (r["i"] + WINDOW).alias("end")),
            )
            return covered(F.sort_array(spans))

        pairs = F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))
        )
        distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(distinct, F.lit(0).cast("long")).otherwise(
            let(F.sort_array(pairs), of_sorted)
        )

    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        ),
    )
    return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(
        let(windows, of_windows)
    )


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct of counts over each whole text (NULL counts as empty).

    Words are runs between ASCII white space. ``n_dup_lines`` counts lines
    that hold a word and equal an earlier line; ``n_repeat_words`` the words in
    eight-word windows that occur twice or more; ``n_stutters`` the words equal
    to the word before them. Vowel signs and accents count as letters; ``n_unspaced``
    counts the characters of scripts that do not part words by spaces, and only
    where words are long on average.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    step = docs.withColumn(f"{into}_words", words).withColumns(
        {
            f"{into}_hashes": F.transform(F.col(f"{into}_words"), lambda w: F.xxhash64(w)),
            f"{into}_chars": F.length(F.array_join(f"{into}_words", "")),
            f"{into}_lines": lines,
            f"{into}_marks": F.regexp_replace(body, "[\\p{L}\\p{M} \\t-\\r]+", ""),
        }
    )
    hashes, lines = F.col(f"{into}_hashes"), F.col(f"{into}_lines")
    stutters = let(
        hashes,
        lambda h: F.size(F.filter(h, lambda x, i: F.coalesce(F.get(h, i - 1) == x, F.lit(False)))),
    )
    marks = F.col(f"{into}_marks")
    counts = {
        "n_words": F.size(hashes),
        "word_chars": F.col(f"{into}_chars"),
        "n_symbols": F.length(marks) - F.length(F.translate(marks, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(hashes),
        "n_stutters": stutters,
        "n_letters": F.col(f"{into}_chars") - F.length(marks),
        "n_unspaced": F.when(
            F.col(f"{into}_chars") > LONG_WORD * F.size(hashes), F.length(F.regexp_replace(body, f"[^{UNSPACED}]+", ""))
        ).otherwise(0),
    }
    return step.withColumn(
        into, F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])
    ).drop(*[f"{into}_{part}" for part in ("words", "hashes", "chars", "lines", "marks")])


def fails_limits(q: Column) -> Column:
    """Texts that no vote can save: too few words, or mostly repeated passages."""
    return (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])


def votes(q: Column) -> Column:
    """One vote for each of ``RULES``, as an array of -1, 0 and 1."""

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)

    def share(part: str, whole: str) -> Column:
        return F.try_divide(q[part], q[whole])

    symbols, passages = share("n_symbols", "n_words"), share("n_repeat_words", "n_words")
    lines, stutter = share("n_dup_lines", "n_lines"), share("n_stutters", "n_words")
    mean, letters = share("word_chars", "n_words"), share("n_letters", "word_chars")
    spaced = 2 * q["n_unspaced"] < q["word_chars"]
    return F.array(
        vote(q["n_words"], q["n_words"] >= 50, q["n_words"] < 20),
        vote(symbols, symbols < 0.05, symbols > 0.2),
        vote(passages, passages < 0.1, passages > 0.3),
        vote(lines, lines < 0.1, lines > 0.3),
        vote(stutter, stutter < 0.05, stutter > 0.2),
        vote(mean, (mean >= 3) & (mean <= 10), (mean < 2) | (mean > LONG_WORD) & spaced),
        vote(letters, letters > 0.93, letters < 0.9),
    )


def posterior(ballot: Column, model: dict) -> Column:
    """Probability that a text with these votes is good, under the model."""
    odds = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for k, (good, bad) in enumerate(zip(model["good"], model["bad"], strict=True)):
        v = F.get(ballot, F.lit(k))
        odds = odds + F.when(v == 1, good).when(v == -1, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(
    spark: SparkSession, ballots: DataFrame, ballot: str, rounds: int = 25
) -> dict:
    """Estimate from all votes what each rule's votes are worth.

    A vote's weight is the logarithm of how much more often good texts get it
    than bad ones: a fault that good texts hardly show counts for much, a
    missing fault for little, as many bad texts lack it too. Texts are
    first counted by their combination of votes (at most 3 to the number of
    rules), so each round aggregates a small table whatever the number of
    texts. A *good* vote never speaks against a text nor a *bad* one for it,
    which settles which class is which. An empty table leaves the starting values.
    """
    counts = stage_table(
        spark, ballots.groupBy(F.col(ballot).alias("ballot")).count().coalesce(1), "ballots"
    )
    model = {"prior": 0.85, "good": [0.0] * len(RULES), "bad": [-4.0] * len(RULES)}
    for _ in range(rounds):
        p, n = posterior(F.col("ballot"), model), F.col("count")
        sums = [F.sum(n).alias("n"), F.sum(n * p).alias("good")]
        for k in range(len(RULES)):
            for vote in (1, -1):
                cast = F.when(F.get("ballot", F.lit(k)) == vote, n).otherwise(0)
                sums += [F.sum(cast).alias(f"cast{k}_{vote}"), F.sum(cast * p).alias(f"good{k}_{vote}")]
        got = counts.agg(*sums).first()
        if not got["n"]:
            break

        def weight(k: int, vote: int) -> float:
            good = got[f"good{k}_{vote}"]
            among_good = (good + 0.5) / (got["good"] + 1)
            among_bad = (got[f"cast{k}_{vote}"] - good + 0.5) / (got["n"] - got["good"] + 1)
            return vote * min(6.0, max(0.0, vote * math.log(among_good / among_bad)))

        new = {
            "prior": min(0.95, max(0.05, (got["good"] + 1) / (got["n"] + 2))),
            "good": [weight(k, 1) for k in range(len(RULES))],
            "bad": [weight(k, -1) for k in range(len(RULES))],
        }
        moved = max(abs(a - b) for side in ("good", "bad") for a, b in zip(new[side], model[side], strict=True))
        model = new
        if moved < 0.01:
            break
    return model


def judge(
    spark: SparkSession, docs: DataFrame, text: str = "text", into: str = "quality",
    threshold: float = 0.5, keep_text: bool = True,
) -> DataFrame:
    """Add the struct ``into``: counts, votes, ``probability`` and ``kept``.

    NULL and empty texts fail the limits and are not kept. Repeated rows are
    judged alike, other columns pass through, and an empty table stays empty.
    """
    q = F.col(into)
    measured = measure(docs, text, into).withColumn(into, q.withField("votes", votes(q)))
    measured = stage_table(spark, measured if keep_text else measured.drop(text), "measured_texts")
    # Texts that fail the limits are settled; among the others, votes on the same fault agree less.
    open_texts = measured.filter(~fails_limits(q)).select(q["votes"].alias("votes"))
    model = estimate_accuracies(spark, open_texts, "votes")
    good = posterior(q["votes"], model)
    return measured.withColumn(
        into,
        q.withField("failed", fails_limits(q))
        .withField("probability", good)
        .withField("kept", ~fails_limits(q) & (good >= threshold)),
    )

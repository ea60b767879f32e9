"""Corpus operators against plain restatements, on the test tables and on odd rows."""

import hashlib
import sys
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

import plain
from gazette.llm import private_data, quality_rules, queries

# Made up for the test: personal data, broken patterns and odd white space.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a@b.co_x@y.zz then 1.2.3.4.5.6.7.8 and 999.1.1.1 or 0001.002.3.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and " + "7" * 5000,
    "+1 (555) 010-0199 +44 20 7946 0958\x0b+1 2 " + "+1" * 50,
    "ÀÉ 😀 mail é.x@y-z.example 😀 10.0.0.1 end",
    "x" * 30000 + " " + "y." * 20000 + "@",
    ("one two three four five six seven eight nine\n" * 5) + "tail",
    "same line\nsame line\n \n \nsame line " * 30,
    "$$$ ### <b>|</b> &&& 100% *** " * 9,
]


@pytest.fixture(scope="module", params=["odd", "sf0.01", "made"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param != "made":
        return str(data_dir / request.param)
    items = ["only five short words here", None, "", "seven eight nine one two three four five six seven eight nine one"]
    top = str(tmp_path_factory.mktemp("run"))
    rows = [(k, t, "x") for k, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "x"), (None, "Only FIVE short words: here!", None)]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(f"{top}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{top}/benchmark.parquet")
    return top


def texts(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()


def ordered(rows):
    return sorted(rows, key=repr)


def test_private_spans(spark, folder):
    got = queries.private_spans(spark, folder).collect()
    want = []
    for doc, text in texts(spark, folder):
        spans = plain.private_spans(text)
        want.append((doc, *[sum(s[0] == k for s in spans) for k in plain.CODES], plain.digest(spans)))
    assert ordered(tuple(r)[:6] for r in got) == ordered(want)
    for r in got:
        assert r["spans"].count(":") >= 2 * sum(r[1:5])


def test_unseen_identifiers_are_found_from_their_contexts(spark):
    # Made-up numbers: ten known phone numbers, and others in a national form that no fixed pattern finds.
    known = [f"Ask. phone: +44 20 7946 0{k:03d} thanks" for k in range(10)]
    unseen = [f"020 7946 1{k:03d}" for k in range(12)]
    first = [f"Ask. phone: {u} thanks" for u in unseen]
    second = [f"Reach desk {u} today" for u in unseen[:6]] + ["Reach desk 030 1234 567 today"]
    other = ["It was sold on 2026-07-01 for 1234567 coins", "Only 12 of 30 came", "phone: 7"]
    rows = list(enumerate(known + first + second + other))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["private"]] for r in private_data.annotate(spark, docs).collect()}
    want = [[f"+44 20 7946 0{k:03d}"] for k in range(10)] + [[u] for u in unseen + unseen[:6]] + [["030 1234 567"], [], [], []]
    assert got == dict(enumerate(want))


def test_contexts_lead_from_one_to_the_next(spark):
    # Made-up numbers: five known ones stand in the first context, and each context shares five with the next.
    number = lambda k: f"020 7946 {k:04d}"
    words = ["first", "second", "third", "fourth" * 20, "fifth"]
    texts = [f"at first +44 20 7946 0{k:03d} ok" for k in range(25)]
    texts += [f"at {words[c]} {number(10 * c + k)} ok" for c in range(5) for k in range(-10 if c else 0, 10)]
    docs = spark.createDataFrame(list(enumerate([*texts, f"see {number(49)} there", "at sixth 020 7946 9999 ok"])), "doc_id long, text string")
    got = {r["doc_id"]: len(r["private"]) for r in private_data.annotate(spark, docs).collect()}
    assert got == {k: 1 for k in range(len(texts) + 1)} | {len(texts) + 1: 0}


def test_hindi_and_chinese_texts_get_no_bad_vote(spark):
    hindi = " ".join(["यह किताब बहुत अच्छी है और मुझे पढ़ना पसंद है", *(f"हिन्दी में लिखी कहानी{chr(0x915 + k)} सुनी" for k in range(20))])
    chinese = " ".join(chr(0x4E00 + k) * 2 + "这是一个没有空格的句子我们都喜欢读书写字和听故事" for k in range(30))
    docs = spark.createDataFrame([(hindi,), (chinese,)], "text string")
    got = quality_rules.measure(docs).select(quality_rules.votes(F.col("quality")).alias("v")).collect()
    assert all(-1 not in r["v"] for r in got)


def test_text_quality(spark, folder):
    got = [tuple(r)[:7] for r in queries.text_quality(spark, folder).collect()]
    assert ordered(got) == ordered((d, *plain.quality_counts(t)) for d, t in texts(spark, folder))


def test_benchmark_overlap(spark, folder):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    rows = texts(spark, folder)
    want = [
        (d, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
        for (d, _), (n, hit, found) in zip(rows, plain.overlaps([t for _, t in rows], items), strict=True)
    ]
    assert ordered(map(tuple, queries.benchmark_overlap(spark, folder).collect())) == ordered(want)


def test_shard_plan(spark, folder):
    got = queries.shard_plan(spark, folder).collect()
    want = [(d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in texts(spark, folder)]
    assert ordered(tuple(r)[:3] for r in got) == ordered(want)
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for shard in range(24):
        rows = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - total / 24) <= largest


def test_votes_tell_good_texts_from_bad(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.text_quality(spark, folder).join(labels, "doc_id").filter("not base_failed").collect()
    good, bad = ([r["kept"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)

"""Languages of texts kept out of learning, and of odd texts."""

import zlib

from gazette.llm import language_id, queries


def test_held_out_languages_are_found(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.text_languages(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(langs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in rows)
    apart = [r for r in rows if r["held_out"]]
    for lang in set(langs.values()):
        own = [r["lang_pred"] == lang for r in apart if langs[r["doc_id"]] == lang]
        assert sum(own) >= 0.97 * len(own)


def test_odd_texts_and_many_languages(spark):
    # Made-up languages, each with letters of its own, more of them than one number has bits.
    letters = {f"l{k:02d}": "".join(chr(0x4E00 + 5 * k + j) for j in range(5)) for k in range(70)}
    known = [(lang, f"{t} {t[::-1]} {t}") for lang, t in letters.items()] + [(None, "abc"), ("l00", None), ("none", "12 !"), ("hi", "नमस्ते दुनिया")]
    languages = language_id.learn(spark, spark.createDataFrame(known, "lang string, text string"))
    assert set(languages.names) == {*letters, "hi"}
    long = letters["l69"] * 500_000
    texts = [*letters.values(), long, "नमस्ते", "zzzz", None, "", " 12\n"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "k int, text string, lang string").repartition(3)
    got = [tuple(r["language"]) for r in sorted(language_id.predict(spark, docs, languages).drop("text").collect())]
    assert [g[0] for g in got[:72]] == [*letters, "l69", "hi"]
    assert got[72][0] in languages.names and got[72][1] < 0.01
    assert got[73:] == [("und", 0.0)] * 3


def test_nothing_learnt_names_no_language(spark):
    none = spark.createDataFrame([], "lang string, text string")
    docs = spark.createDataFrame([("some text",)], "text string")
    assert language_id.predict(spark, docs, language_id.learn(spark, none)).first()["language"]["name"] == "und"
    assert language_id.predict(spark, none, language_id.learn(spark, none)).count() == 0

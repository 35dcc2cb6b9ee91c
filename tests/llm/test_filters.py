import numpy as np
import pandas as pd

from quarry.llm import language, quality_rules, resampling, url_filter


def test_statistics_of_a_small_text():
    text = "a b c a b c!\nA | b\nA | b\n\n"
    words, chars, symbols, lines, repeated, capitals, marks = quality_rules.statistics_of(text)
    assert (words, chars, symbols, lines, capitals, marks) == (12, 13, 2, 1, 2, 1)
    assert repeated == 6  # "A | b" twice
    assert quality_rules.statistics_of(None) == quality_rules.statistics_of("") == (0,) * 7
    assert quality_rules.repeated_words([b"x"] * 5) == 5


def test_rules_are_learned_and_turned_into_expressions(spark):
    random = np.random.default_rng(1)
    table = pd.DataFrame({name: random.random(3000) for name in quality_rules.FEATURES})
    table["poor"] = (table["symbols_per_word"] > 0.8) | ((table["word_length"] < 0.2) & (table["marks_per_word"] > 0.5))
    rules = quality_rules.learn_rules(table)
    covered = np.logical_or.reduce([quality_rules._covered(rule, table) for rule in rules])
    assert (covered == table["poor"]).mean() > 0.97
    assert quality_rules.learn_rules(table.assign(poor=False)) == []
    assert quality_rules.learn_rules(table[:0]) == []


def test_quality_of_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (7, None)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(odd, labels)
    judged, name = quality_rules.judge_quality(odd, rules)
    assert name not in odd.columns and judged.count() == odd.count()
    kept = {r["doc_id"] for r in judged.where(f"{name}.kept").collect()}
    assert {1, 10} <= kept and not kept & {3, 4, 5, 6, 9, 11}
    assert quality_rules.judge_quality(empty, rules)[0].count() == 0
    assert quality_rules.fit_quality_rules(empty, labels.where("false")) == []


def test_learned_rules_on_held_out_labels(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rules = quality_rules.fit_quality_rules(documents, labels.where("doc_id % 2 = 0"))
    judged, name = quality_rules.judge_quality(documents.select("doc_id", "text"), rules)
    table = judged.where(f"not {name}.base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", f"{name}.kept").toPandas()
    assert (table["kept"] == (table["quality"] == 1)).mean() > 0.95


def test_words_are_parted_as_the_pattern_says():
    # Made-up texts: digits, underscores, numerals, accents that stand alone and half of a surrogate pair.
    for text in ("", " ", "a", "--a", "a_b  c1d", "½ ² ٣ ⅷ", "e\u0301\xa0漢字\n😀𐐨", "x\ud800y", "a\x00\U0010ffff"):
        words = language.GAPS.sub(" ", text).strip()
        want = f" {words} " if words else " "
        assert "".join(map(chr, language.spaced_words(text))) == want
    for text in (None, "", "½ 1 _", "\ud800"):
        assert not len(language.gram_counts(text)[0])


def test_languages(spark, odd, empty, medium):
    profiles = language.language_profiles(odd)
    assert set(profiles) == {"en", "de", "fr"}
    found = odd.select("doc_id", language.identify_language(odd["text"], profiles).alias("f")).select("doc_id", "f.*").collect()
    assert {r["doc_id"] for r in found if r["lang"] == "und"} == {3, 4, 5, 11}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.language_profiles(empty) == {}
    assert {r[0]["lang"] for r in odd.select(language.identify_language(odd["text"], {})).collect()} == {"und"}
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    profiles = language.language_profiles(documents.where("doc_id % 3 > 0"))
    table = documents.where("doc_id % 3 = 0").select("lang", language.identify_language(documents["text"], profiles)["lang"].alias("found")).toPandas()
    assert (table["lang"] == table["found"]).mean() > 0.98


RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_url_rules_and_models(spark):
    urls = [f"https://good{i}.org/en/{i}" for i in range(40)] + [f"https://bad{i}.com/de/{i}" for i in range(40)]
    odd_urls = [None, "", "no scheme", "HTTP://A.Example.ORG/es/1?q#f", "x://example.org", "x://notorg/", "x://" + "ab/" * 4000]
    new = ["https://good99.net/en/5", "https://bad99.net/de/5"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + odd_urls * 2 + new)], "page_id long, url string, verdict string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(found) == pages.count()
    assert [found[len(urls) + i]["rule"] for i in range(6)] == [None, None, None, "example.org/es/", None, None]
    assert (found[len(urls) + 3]["host"], found[len(urls) + 3]["path"]) == ("a.example.org", "/es/1")
    assert [found[len(found) - 2]["verdict"], found[len(found) - 1]["verdict"]] == ["allow", "block"]
    assert url_filter.judge_urls(pages.where("false"), RULES).count() == 0
    assert url_filter.judge_urls(pages.where("url is null"), RULES).count() == 2
    assert set(url_filter.judge_urls(pages.selectExpr("*", "7 as judged_url"), RULES).select("judged_url").toPandas()["judged_url"]) == {7}


def test_importance_sample(spark, odd, empty):
    good, bad = "calm river under old trees", "!!! buy $$$ now %%%"
    rows = [(i, " ".join([good if i % 2 else bad] * 12)) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    table = resampling.importance_sample(documents, labels).toPandas()
    assert table["kept"].sum() == 30 and set(table[table["kept"]]["doc_id"] % 2) == {1}
    assert resampling.importance_sample(documents, labels, share=0.1).where("kept").count() == 6
    assert resampling.importance_sample(odd, labels).count() == odd.count()
    assert resampling.importance_sample(odd, labels.where("false")).where("kept").count() == odd.count()
    assert resampling.importance_sample(empty, labels).count() == 0

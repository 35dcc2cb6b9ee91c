import re

from quarry.llm import decontamination
from quarry.llm.staging import numbered


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, width):
    """(n_words, n_hit, items) for each document text."""
    for text in documents:
        own, hit, found = words(text), set(), set()
        for key, item in items:
            theirs = words(item)
            size = min(width, len(theirs))
            for at in range(len(theirs) - size + 1 if theirs else 0):
                for start in range(len(own) - size + 1):
                    if own[start : start + size] == theirs[at : at + size]:
                        hit |= set(range(start, start + size))
                        found |= {key} - {None}
        yield len(own), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark, odd, empty):
    passage = "Rain falls-on the FAR stone wall tonight, again and again"
    texts = [f"x {passage} y", f"{passage} {passage}", "rain falls on the far", "again and again and again and", "naïve été", None, ""]
    items = [("q1", passage), ("q10", passage + " more"), ("q2", "été"), ("q3", "and again and again"), ("q4", None), ("q5", "?"), (None, "naïve"), ("q2", "été")]
    documents = spark.createDataFrame([(7 if i < 2 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows, number = numbered(documents, "test")
    found = {r[number]: r for r in decontamination.contamination(rows, benchmark, 5, number).collect()}
    order = [r[number] for r in rows.collect()]
    want = list(brute_force([r["text"] for r in rows.collect()], items, 5))
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) for i in order] == want
    assert all(found[i]["contaminated"] == (found[i]["n_hit"] > 0) for i in order)
    assert decontamination.contamination(odd, benchmark, 5, "doc_id").count() == odd.count()
    assert decontamination.contamination(odd, benchmark.where("false"), 5, "doc_id").where("contaminated").count() == 0
    assert decontamination.contamination(empty, benchmark, 5, "doc_id").count() == 0


def test_proximity_matches(spark):
    texts = ["red x fox", "fox red", "red x x x fox", "red red"]
    documents = spark.createDataFrame([(i, t.split()) for i, t in enumerate(texts)], "doc long, words array<string>")
    terms = decontamination.phrase_terms(spark.createDataFrame([("red fox",)], "phrase string"))
    postings = decontamination.index_words(documents, terms)
    near = decontamination.proximity_matches(postings, terms, 3).select("doc").distinct().collect()
    assert {r["doc"] for r in near} == {0, 1}
    assert decontamination.phrase_matches(postings, terms).count() == 0

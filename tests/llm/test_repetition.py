import random

from quarry.llm.periodicity import find_runs, repetition, without_repeats


def plain_runs(words):
    """Every run by trying all periods."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            stretch = words[first - period : at]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(12, 2 * period) and not smaller:
                found.append((first - period, len(stretch), period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_are_those_of_a_plain_search():
    chance = random.Random(4)
    for _ in range(3000):
        kinds, words = chance.choice([1, 2, 3, 9]), []
        for _ in range(chance.randint(0, 6)):
            unit = [chance.randrange(kinds) for _ in range(chance.randint(1, 30))]
            words += (unit * chance.randint(1, 4))[: chance.randint(1, 80)]
        assert find_runs(words) == plain_runs(words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert find_runs(list(fibonacci[-1])) == plain_runs(fibonacci[-1])


def test_overlapping_runs_collapse():
    words = list("xabcabcabcabcy")
    assert find_runs(words) == [(1, 12, 3)]
    assert "".join(without_repeats(words, [(1, 12, 3)])) == "xabcy"
    assert "".join(without_repeats(list("aaaabbbbb"), [(0, 4, 1), (2, 6, 2)])) == "ab"


def test_repetition_of_odd_texts(odd, empty, spark):
    found = odd.select("doc_id", "text", repetition(odd["text"]).alias("found")).select("doc_id", "text", "found.*").collect()
    assert len(found) == odd.count() and all(r["starts"] == r["lengths"] == r["periods"] == [] for r in found if r["doc_id"] not in (7, 8))
    assert all(r["collapsed"] == " ".join((r["text"] or "").encode().decode("utf-8").split()) for r in found if r["doc_id"] in (None, 1, 3, 4, 5, 6, 11))
    assert empty.select(repetition(empty["text"])).count() == 0
    long = spark.createDataFrame([("so " * 100_000 + "it\tends",)], "text string")
    row = long.select(repetition(long["text"]).alias("found")).first()["found"]
    assert (row["starts"], row["lengths"], row["periods"], row["collapsed"]) == ([0], [100_000], [1], "so it ends")

"""Every column of the ready-made corpus jobs against plain Python, on small made-up tables."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import queries

HARBOUR = "every evening the keeper of the small harbour lamp wrote one line about weather and boats in his blue book"


@pytest.fixture(scope="module")
def texts(odd):
    made = {r["doc_id"] or 0: r["text"] for r in odd.dropDuplicates(["doc_id"]).collect()}
    lines = "\n".join(["Buy now! #1 | 100%", "a plain line of words", "", "a plain line of words"] * 9)
    made |= {20: "x <|endoftext|> y <|ENDOFTEXT|>", 21: "½ ²", 22: lines, 23: f"So: {HARBOUR.upper()}! Twice: {HARBOUR}", 24: "tiny quiz"}
    made |= {25: made[1] + " end", 26: "the cat " * 40, 27: " ".join(f"w{i}" for i in range(5000))}
    return made


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, text, ("en", "de", None)[i % 3], "web") for i, text in texts.items()]
    items = [("i2", HARBOUR), ("i10", HARBOUR + " again"), ("i1", "Tiny quiz"), ("i3", None), ("i4", "no such passage"), ("i5", "...")]
    page = "<p>" + "long enough to be worth a revisit record " * 4
    pages = [(3, "http://A.example.org/es/1?x", page), (1, "x://example.org/en/12", "short"), (2, None, None), (5, "http://shop.com/fr/#/de", page),
             (4, "shop.com/de/", "short"), (6, "http://notexample.org", "é" * 50), (7, "http://b.com/de/1", "é" * 50)]
    labels = [(i, i % 2, 0) for i in texts]
    for name, rows, schema in (
        ("documents", documents, "doc_id long, text string, lang string, source string"), ("benchmark", items, "item_id string, text string"),
        ("pages", pages, "page_id long, url string, html string"), ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(df, key="doc_id"):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r.pop(key): r for r in rows}


def test_near_duplicate_documents(spark, tables, texts, plain_words):
    prints = {}
    for i, text in texts.items():
        words = plain_words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = by_id(queries.near_duplicate_documents(spark, tables))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_document_quality(spark, tables, texts, plain_words):
    found = by_id(queries.document_quality(spark, tables))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, own = plain_words(text), found[i]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {at + k for at, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if plain_words(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(own[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert own["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert own["kept"] == (not own["base_failed"] and own["rule"] is None)


def test_benchmark_overlap(spark, tables, texts):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    items = {r["item_id"]: words_of(r["text"]) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    found = by_id(queries.benchmark_overlap(spark, tables))
    assert found.keys() == texts.keys() and found[23]["n_items"] == 2 and found[24]["contaminated"]
    for i, text in texts.items():
        words, hit, names = words_of(text), set(), set()
        for name, own in items.items():
            for window in {tuple(own[k : k + 10]) for k in range(max(1, len(own) - 9))} if own else ():
                for at in range(len(words) - len(window) + 1):
                    if words[at] == window[0] and tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert found[i] == {"n_words": len(words), "n_hit": len(hit), "n_items": len(names), "items_sha256": digest, "contaminated": bool(hit)}


def encoded(path, text, end):
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_document_tokens(spark, tables, texts, tokenizer):
    found, start = by_id(queries.document_tokens(spark, tables)), 0
    for i in sorted(texts):
        ids = encoded(tokenizer("byte_bpe_50k.json"), texts[i], 2)
        assert found[i] == {"start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)


def test_packed_documents(spark, tables, texts, tokenizer):
    table = queries.packed_documents(spark, tables).toPandas()
    want = []
    for i, text in texts.items():
        ids = encoded(tokenizer("word_bpe_49k.json"), text, 1)
        want += [(i, at // 4096, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for at in range(0, len(ids), 4096)]
    assert sorted(table[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    for _, own in table.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 4096


def test_url_verdicts(spark, tables):
    found = by_id(queries.url_verdicts(spark, tables), "page_id")
    want = {
        1: ("example.org", "/en/12", "example.org/en/1", "block"), 2: ("", "", None, None), 3: ("a.example.org", "/es/1", "example.org/es/", "block"),
        4: ("", "", None, None), 5: ("shop.com", "/fr/", "com/fr/", "allow"), 6: ("notexample.org", "", None, None), 7: ("b.com", "/de/1", "com/de/", "block"),
    }
    for i, (host, path, rule, verdict) in want.items():
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] in ((verdict,) if verdict else ("allow", "block"))


def test_document_languages(spark, tables, texts):
    found = by_id(queries.document_languages(spark, tables))
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {i for i, t in texts.items() if not any(map(str.isalpha, t or ""))} >= {11, 21}
    assert {i: r["held_out"] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert {r["lang_pred"] for r in found.values()} <= {"en", "de", "und"} and all(0 <= r["score"] <= 1 for r in found.values())


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = by_id(queries.archived_pages(spark, tables), "page_id")
    for i, payload in pages.items():
        first = min(j for j, other in pages.items() if other == payload) if len(payload) >= 100 else i
        kind = ("response", None) if first == i else ("revisit", first)
        assert tuple(found[i].values()) == (len(payload), hashlib.sha256(payload).hexdigest(), *kind)


def test_resampled_documents(spark, tables, texts):
    table = queries.resampled_documents(spark, tables).toPandas()
    assert set(table["doc_id"]) == texts.keys()
    share = sum(i % 2 for i in texts) / len(texts)
    assert table["kept"].sum() == round(share * len(texts))
    assert table[table["kept"]]["key"].min() >= table[~table["kept"]]["key"].max()


def test_document_shards(spark, tables, texts):
    table = queries.document_shards(spark, tables).toPandas().sort_values("doc_id")
    sizes = [len((texts[i] or "").encode()) + 1 for i in sorted(texts)]
    assert table["size"].tolist() == sizes and set(table["law"]) == {"bytes"} and table["grown_shard"].isna().all()
    assert table["text_crc32"].tolist() == [zlib.crc32((texts[i] or "").encode()) for i in sorted(texts)]
    middles = (np.cumsum(sizes) * 2 - sizes) * 16 // (2 * sum(sizes))
    assert table["shard"].tolist() == middles.tolist()
    assert table["slot"].tolist() == table.groupby("shard").cumcount().tolist()


def test_document_token_counts(spark, tables, texts, tokenizer):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    counts = {i: len(model.encode(text or "")) for i, text in texts.items()}
    want = {i: {"n_bytes": len((texts[i] or "").encode()), "n_tokens": n, "over_limit": n > 4096} for i, n in counts.items()}
    assert by_id(queries.document_token_counts(spark, tables)) == want
    assert {r["over_limit"] for r in want.values()} == {True, False}

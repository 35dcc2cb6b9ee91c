import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import packing, sharding, token_files, tokens, warc

TEXTS = ["It's  a test.\nDon't\u00a0stop!! 12,5 e\u0301te\u0301 \u4f60\u597d", "a.-b ..!x ?\u00bf 'tis", " lead\t\ttrail  ", "<|endoftext|>x <|endoftext|> <|startoftext|><|ENDOFTEXT|>", "\x1c!!\x1c!!", "Abc,Def;ghi*** ###"]


def test_pieces_give_the_ids_of_the_whole_text(tokenizer):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole, pieces = Tokenizer.from_file(tokenizer(name)), tokens.TextEncoder(tokenizer(name))
        for text in TEXTS:
            assert np.frombuffer(pieces.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert pieces.ids(None) == b""


def test_simple8b_round_trip():
    random = np.random.default_rng(2)
    cases = [[], [0], [1] * 500, [(1 << 64) - 1, 5, 1 << 60, (1 << 60) - 1], random.integers(0, 1 << 16, 5000)]
    cases.append([int(x) >> int(s) for x, s in zip(random.integers(0, 1 << 63, 5000), random.integers(0, 64, 5000), strict=True)])
    for case in cases:
        ids = np.array(case, np.uint64)
        words, escaped = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(words, escaped, len(ids)) == ids).all()
    assert len(token_files.pack_ids(np.ones(600, np.uint64))[0]) == 10


def test_token_files_round_trip(odd, empty, tokenizer, scratch):
    path = tokenizer("byte_bpe_50k.json")
    found = token_files.read_token_files(token_files.write_token_files(odd, scratch, path, 2)).orderBy("start").collect()
    encoder = tokens.TextEncoder(path)
    want = sorted((r["doc_id"] or 0, encoder.ids(r["text"]) + b"\2\0\0\0") for r in odd.collect())
    assert sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in found) == want
    starts = np.cumsum([0] + [len(r["ids"]) // 4 for r in found])
    assert [r["start"] for r in found] == starts[:-1].tolist()
    assert [r["doc_id"] or 0 for r in found] == [x for x, _ in want]
    assert token_files.read_token_files(token_files.write_token_files(empty, scratch, path, 2)).count() == 0


def check_packed(table, capacity):
    for _, own in table.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"].to_numpy() == np.cumsum(own["length"]) - own["length"]).all()
        assert own["length"].sum() <= capacity


def test_packing(odd, empty, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    table = packing.pack_documents(odd, path, 1, 64).toPandas()
    check_packed(table, 64)
    encoder = tokens.TextEncoder(path)
    want = sorted(encoder.ids(r["text"]) + b"\1\0\0\0" for r in odd.collect())
    assert table["length"].sum() == sum(map(len, want)) // 4
    assert all(zlib.crc32(x) == c for x, c in zip(table["ids"], table["ids_crc32"], strict=True))
    assert packing.pack_documents(empty, path, 1, 64).count() == 0


def test_underfull_sequences_merge_over_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_ROWS", 40)
    lengths = np.random.default_rng(3).integers(1, 60, 300)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "local_id long, used long")
    table = packing.merge_underfull(rows, 100).toPandas().rename(columns={"shift": "offset"})
    table["length"] = lengths[table["local_id"]]
    check_packed(table, 100)
    assert len(table) == 300 and table["sequence_id"].nunique() <= 1.1 * lengths.sum() / 100


def test_underfull_sequences_of_different_groups_meet(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_ROWS", 10)
    lengths = np.array([80] * 400 + [30] * 12 + [15] * 3)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "local_id long, used long")
    table = packing.merge_underfull(rows, 100).toPandas().rename(columns={"shift": "offset"})
    table["length"] = lengths[table["local_id"]]
    check_packed(table, 100)
    assert len(table) == len(lengths) and table["sequence_id"].nunique() == 404


def test_best_fit_prefers_the_tightest_room():
    sequences, offsets = packing.best_fit(np.array([7, 6, 3, 4, 10]), 10)
    assert sequences[2] == sequences[0] and sequences[3] == sequences[1] and sorted(offsets) == [0, 0, 0, 6, 7]


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "ü" * 300_000
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (2, "u", long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (6, "u", "x" * 100), (7, "u", "x" * 100), (8, "u", "a\r\n\r\nb")]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    found = warc.read_archives(warc.write_archives(table, scratch)).collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found)
    assert kinds == sorted([(1, "response", 0), (2, "revisit", 1), (2, "revisit", 1), (0, "revisit", 1), (6, "response", 0), (7, "revisit", 6), *((i, "response", 0) for i in (3, 4, 5, 8))])
    texts = {p[0]: (p[2] or "").encode() for p in pages}
    assert all(r["payload_bytes"] == len(texts[r["page_id"]]) for r in found)
    assert all(bytes(r["payload"]) == texts[r["page_id"]] for r in found if r["record_type"] == "response")
    assert warc.read_archives(warc.write_archives(table.where("false"), scratch)).count() == 0


def test_dictionary_learns_from_all_parts_of_distinct_pages(spark, caplog):
    random = np.random.default_rng(5)
    footer = " ".join(f"footer{x}" for x in random.integers(0, 10_000, 120))
    pages = [(f"u{i}", " ".join(map(str, random.integers(0, 1 << 40, 1500))) + footer) for i in range(200)]
    made = spark.createDataFrame(pages, "url string, html string")
    first = made.orderBy(F.xxhash64("html")).first()["html"]
    copies = spark.range(2500).select(F.concat(F.lit("copy"), "id").alias("url"), F.lit(first).alias("html"))
    assert footer[300:400].encode() in warc.train_dictionary(made.union(copies))
    assert not caplog.records
    assert warc.train_dictionary(made.limit(1)) == b""
    assert "no dictionary" in caplog.text


def test_shards_are_balanced_runs(spark, odd, empty):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    table = sharding.balanced_shards(odd, size, [F.col("doc_id")], 3).toPandas()
    assert len(table) == odd.count() and set(table["shard"]) <= {0, 1, 2}
    rows = spark.range(1000).selectExpr("id % 3 as key", "1 + id % 7 as size")  # a third of the rows share a key
    table = sharding.balanced_shards(rows, F.col("size"), [F.col("key")], 8).toPandas()
    sizes = table.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 14
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in table.groupby("shard"))
    assert table.sort_values(["shard", "slot"])["key"].is_monotonic_increasing
    assert sharding.balanced_shards(empty, size, [F.col("doc_id")], 3).count() == 0
    clashing = rows.selectExpr("*", *(f"'x' as {name}" for name in ("own_bytes", "before_rows", "first_row", "TIE", "own_shard_bytes")))
    again = sharding.balanced_shards(clashing, F.col("size"), [F.col("key")], 8).toPandas()
    assert (again["own_bytes"] == "x").all() and (again.groupby("shard")["size"].sum() == sizes).all()

"""Greymap decoding, tag ids, project routing, default versions and multi-version scoring."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.annotate import detect_faces
from quarry.plans.vision import Registry
from quarry.operators.vision import (
    decode_greymap,
    default_versions,
    first_result,
    fit_tagger,
    format_score,
    model_table,
    resolve_projects,
    tag_dictionary,
    tag_probabilities,
)

T0 = dt.datetime(2026, 2, 1)


def pgm(pixels: np.ndarray) -> bytes:
    return b"P5\n24 24\n255\n" + pixels.astype(np.uint8).tobytes()


def test_decode_greymap_cases():
    # Made-up picture bytes, some deliberately corrupted.
    good = pgm(np.full(576, 255))
    assert decode_greymap(good)[0].max() == 1.0
    assert decode_greymap(b"")[1] == "empty"
    assert decode_greymap(b"hello")[1] == "not_a_greymap"
    assert decode_greymap(b"P5 24 24 65535\n" + bytes(576))[1] == "unexpected_shape"
    assert decode_greymap(good[:-1])[1] == "bad_length"
    assert decode_greymap(b"P5\t24 24\r255 " + bytes(576))[1] is None


def test_decoded_pictures_of_a_batch_share_one_buffer():
    import pyarrow as pa

    from quarry.operators.vision import _greymap_batch

    good = [pgm(np.full(576, level)) for level in (255, 0, 51)]
    batch = _greymap_batch(pa.array([good[0], b"junk", None, good[1], good[2]], pa.binary()))
    assert batch.field("error").to_pylist() == [None, "not_a_greymap", "empty", None, None]
    assert [p and (len(p), round(p[0], 6)) for p in batch.field("pixels").to_pylist()] == [(576, 1.0), None, None, (576, 0.0), (576, 0.2)]
    assert len(batch.field("pixels").values) == 3 * 576
    assert len(_greymap_batch(pa.array([], pa.binary()))) == 0


def test_tag_dictionary_code_point_order(spark):
    tags = ["b", "B", "crème tray", "a", "a", "crème tray", "Zed"]
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    got = [(r["tag"], r["tag_id"], r["image_count"]) for r in tag_dictionary(df).orderBy("tag_id").collect()]
    assert got == [("B", 1, 1), ("Zed", 2, 1), ("a", 3, 2), ("b", 4, 1), ("crème tray", 5, 2)]


def test_resolve_projects_first_created_wins(spark):
    projects = spark.createDataFrame(
        [(1, "p-260101", T0), (2, "p-260101", T0 - dt.timedelta(days=1)), (3, "q-260101", T0), (4, "q-260101", T0)],
        "project_id bigint, project_name string, created_at timestamp")
    requests = spark.createDataFrame([(10, "p-260101"), (11, "q-260101"), (12, "q-260101 "), (13, "P-260101")],
                                     "request_id bigint, project_name string")
    got = {r["request_id"]: r["project_id"] for r in resolve_projects(requests, projects).collect()}
    assert got == {10: 2, 11: 3, 12: None, 13: None}


def test_default_versions_only_completed(spark):
    projects = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (3, "c", T0)],
                                     "project_id bigint, project_name string, created_at timestamp")
    later = T0 + dt.timedelta(days=2)
    iterations = spark.createDataFrame([
        (1, 1, "Completed", T0, T0 + dt.timedelta(days=1)),
        (2, 1, "Failed", T0, later + dt.timedelta(days=5)),
        (3, 1, "Completed", T0, later),
        (4, 1, "Completed", T0, later),
        (5, 2, "Training", T0, later),
        (6, 9, "Completed", T0, later),
    ], "iteration_id bigint, project_id bigint, status string, trained_at timestamp, promoted_at timestamp")
    got = {r["project_id"]: r["iteration_id"] for r in default_versions(projects, iterations).collect()}
    assert got == {1: 4, 2: None, 3: None}


def test_scoring_by_version_sums_to_one(spark):
    rng = np.random.default_rng(1)
    rows = [(f"img{i}", [float(x) for x in rng.random(576) + (i % 2)], 1 + i % 2) for i in range(40)]
    train = spark.createDataFrame(rows, "path string, pixels array<float>, tag_id int")
    model = fit_tagger(train, max_iter=20)
    tags = spark.createDataFrame([("alpha", 1), ("beta", 2)], "tag string, tag_id int")
    table = model_table(model, tags)
    models = table.withColumn("iteration_id", F.lit(7).cast("bigint"))
    images = train.withColumn("iteration_id", F.lit(7).cast("bigint"))
    scored = tag_probabilities(images, models).select(
        "path", "predictions", format_score(first_result(F.col("predictions"))["tag_name"],
                                            first_result(F.col("predictions"))["probability"]).alias("summary"))
    for r in scored.collect():
        probs = [p["probability"] for p in r["predictions"]]
        assert abs(sum(probs) - 1) < 1e-9 and probs == sorted(probs, reverse=True)
        assert r["summary"].startswith(r["predictions"][0]["tag_name"] + ": ") and r["summary"].endswith("%")


def test_format_score_rounding(spark):
    df = spark.createDataFrame([("hat", 0.1234567), ("cone", 1.0)], "t string, p double")
    assert [r[0] for r in df.select(format_score(F.col("t"), F.col("p"))).collect()] == ["hat: 12.35%", "cone: 100.00%"]


def test_request_errors_in_order(spark):
    from quarry.plans.vision import Registry, score_requests

    projects = spark.createDataFrame([(1, "a", T0), (2, "b", T0)], "project_id bigint, project_name string, created_at timestamp")
    iterations = spark.createDataFrame([(10, 1, "Completed", T0, T0), (11, 2, "Failed", T0, T0)],
                                       "iteration_id bigint, project_id bigint, status string, trained_at timestamp, "
                                       "promoted_at timestamp")
    good = pgm(np.arange(576) % 256)
    # Made-up pictures; the second is deliberately unreadable.
    images = spark.createDataFrame([("in/ok.pgm", good), ("in/bad.pgm", b"junk")], "path string, content binary")
    requests = spark.createDataFrame([(1, "zzz", "in/ok.pgm"), (2, "b", "in/ok.pgm"), (3, "a", "in/none.pgm"),
                                      (4, "a", "in/bad.pgm"), (5, "a", "in/ok.pgm")],
                                     "request_id bigint, project_name string, image_path string")
    rows = spark.createDataFrame([(f"t{i}", [float(i % 2)] * 576, 1 + i % 2) for i in range(10)],
                                 "path string, pixels array<float>, tag_id int")
    tags = spark.createDataFrame([("alpha", 1), ("beta", 2)], "tag string, tag_id int")
    models = model_table(fit_tagger(rows, max_iter=5), tags).withColumn("iteration_id", F.lit(10).cast("bigint"))
    got = {r["request_id"]: (r["error"], r["predictions"] is None, r["summary"])
           for r in score_requests(requests, projects, iterations, images, models).collect()}
    assert got[1] == ("project_not_found", True, None)
    assert got[2] == ("no_default_iteration", True, None)
    assert got[3] == ("image_missing", True, None)
    assert got[4] == ("image_unreadable", True, None)
    assert got[5][0] is None and not got[5][1] and got[5][2].endswith("%")


def test_tag_probabilities_match_the_softmax(spark):
    rows = [(f"img{i}", [float((i * j) % 7) / 7 for j in range(576)], 1 + i % 2) for i in range(30)]
    train = spark.createDataFrame(rows, "path string, pixels array<float>, tag_id int")
    # No picture of the last tag: it still gets a probability, of zero.
    tags = spark.createDataFrame([("alpha", 1), ("beta", 2), ("unseen", 3)], "tag string, tag_id int")
    model = fit_tagger(train, max_iter=10)
    models = model_table(model, tags).withColumn("iteration_id", F.lit(3).cast("bigint"))
    images = train.withColumn("iteration_id", F.lit(3).cast("bigint"))
    images = images.unionByName(images.limit(1).withColumns({"iteration_id": F.lit(None).cast("bigint"), "path": F.lit("none")}))
    got = {r["path"]: r["predictions"] for r in tag_probabilities(images, models).collect()}
    assert got.pop("none") is None and len(got) == 30
    for path, pixels, _ in rows:
        logits = model.coefficientMatrix.toArray() @ np.array(pixels, np.float32) + model.interceptVector.toArray()
        want = np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()
        found = {p["tag_name"]: p["probability"] for p in got[path]}
        assert np.allclose([found["alpha"], found["beta"], found["unseen"]], [*want, 0])


def test_registry_ids_go_on_and_damage_is_reported(spark, scratch):
    registry = Registry(spark, scratch)
    assert [registry.register_project("a", T0)[0] for _ in range(2)] == [1, 2]
    with open(f"{scratch}/iterations", "w") as damaged:  # made up: a table that can't be read
        damaged.write("junk")
    with pytest.raises(Exception):
        registry.new_iteration_id()


def test_face_model_failures_are_reported(spark):
    images = spark.createDataFrame([("a", b"1"), ("b", b"0"), ("c", b"")], "path string, content binary")

    def load():
        return lambda content: [[1 / int(content)]] if content else []

    rows = {r["path"]: r for r in detect_faces(images, load).collect()}
    assert rows["a"]["embedding"] == [1.0] and rows["a"]["error"] is None
    assert rows["b"]["face_idx"] is None and rows["b"]["error"].startswith("ZeroDivisionError") and "c" not in rows


def test_no_tagger_predicts_a_picture_it_saw(spark, monkeypatch):
    from quarry.operators import vision

    pictures = [(f"p{i}", "ab"[i % 2], i % 2 + 1, [float(i % 6), 1.0 - i % 2]) for i in range(24)]  # every picture four times
    rows = spark.createDataFrame(pictures, "path string, tag string, tag_id int, pixels array<double>")
    tags = vision.tag_dictionary(rows)
    trained = []
    fit = vision.fit_tagger
    monkeypatch.setattr(vision, "fit_tagger", lambda own: trained.append({tuple(r["pixels"]) for r in own.collect()}) or fit(own))
    found = vision.held_out_predictions(rows, tags)
    assert found.count() == 24 and len(trained) == 3
    assert all(sum(tuple(p) not in seen for seen in trained) == 1 for *_, p in pictures)
    same = vision.held_out_predictions(rows.where("path = 'p1'"), tags).collect()
    assert [r["predicted_tag"] for r in same] == ["a"]


def test_tag_report(spark):
    from quarry.operators.vision import tag_report

    confusion = spark.createDataFrame([("a", "a", 3), ("a", "b", 1), ("c", "b", 2)], "tag string, predicted_tag string, files long")
    found = {r["tag"]: tuple(r)[1:] for r in tag_report(confusion).collect()}
    assert found == {"a": (4, 3, 3, 1.0, 0.75), "b": (0, 3, 0, 0.0, None), "c": (2, 0, 0, None, 0.0)}

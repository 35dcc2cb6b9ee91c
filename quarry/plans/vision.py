"""Tagged-image jobs over a folder holding ``image_files`` and the project tables.

``image_files`` (and ``digit_files``) are file listings with content, as Spark's
``binaryFile`` source gives them. Training images sit under
``<landing>/photos/train/<tag>/``; images to score under ``<landing>/photos/inbox/``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.vision import (
    decode_images,
    default_versions,
    first_result,
    fit_tagger,
    format_score,
    held_out_predictions,
    model_table,
    resolve_projects,
    tag_dictionary,
    tag_probabilities,
    tag_report,
    train_predictions,
)
from quarry.session import checkpoint_root, path_exists, read_table, work_dir
from quarry.sources.files import inventory, labelled_files

log = logging.getLogger(__name__)

TRAIN_ROOT = "file:/landing/photos/train"
INBOX = "file:/landing/photos/inbox"
TAGGER_STEM = "tagger"


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Both stored file listings, without content."""
    cols = ["path", "modificationTime", "length"]
    return read_table(spark, root, "image_files").select(*cols).unionByName(
        read_table(spark, root, "digit_files").select(*cols)
    )


def landing_file_inventory(spark: SparkSession, root: str, folder: str = INBOX, pattern: str = "*.pgm") -> DataFrame:
    """Files directly in ``folder`` whose name matches ``pattern``."""
    return inventory(listings(spark, root), folder, pattern)


def labelled(spark: SparkSession, root: str, train_root: str = TRAIN_ROOT) -> DataFrame:
    return labelled_files(read_table(spark, root, "image_files"), train_root)


def labelled_image_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every file of ``train/<tag>/<file>`` with its tag and size."""
    return labelled(spark, root).select("path", "tag", "length")


def tag_dictionary_report(spark: SparkSession, root: str) -> DataFrame:
    """Tag ids in code-point order and image counts."""
    return tag_dictionary(labelled(spark, root))


def default_versions_report(spark: SparkSession, root: str) -> DataFrame:
    """The iteration each project scores with."""
    return default_versions(read_table(spark, root, "vision_projects"), read_table(spark, root, "model_iterations"))


def project_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each scoring request routed to its project, or null when no project has that name."""
    requests = read_table(spark, root, "scoring_requests")
    routed = resolve_projects(requests, read_table(spark, root, "vision_projects"))
    return routed.select("request_id", "project_name", "project_id")


class Registry:
    """Append-only project and iteration tables of the tagger runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _next_id(self, table: str, column: str) -> int:
        path = f"{self.path}/{table}"
        if not path_exists(self.spark, path):
            return 1
        return (self.spark.read.parquet(path).agg(F.max(column)).first()[0] or 0) + 1

    def _append(self, table: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).write.mode("append").parquet(f"{self.path}/{table}")

    def register_project(self, stem: str, when: dt.datetime) -> tuple[int, str]:
        name = f"{stem}-{when:%y%m%d}"
        project_id = self._next_id("projects", "project_id")
        self._append("projects", (project_id, name, when), "project_id bigint, project_name string, created_at timestamp")
        return project_id, name

    def record_iteration(self, iteration_id: int, project_id: int, status: str, trained_at: dt.datetime,
                         promoted_at: dt.datetime | None) -> None:
        self._append(
            "iterations",
            (iteration_id, project_id, status, trained_at, promoted_at),
            "iteration_id bigint, project_id bigint, status string, trained_at timestamp, promoted_at timestamp",
        )

    def new_iteration_id(self) -> int:
        return self._next_id("iterations", "iteration_id")


def train_tagger(spark: SparkSession, files: DataFrame, registry_path: str, train_root: str = TRAIN_ROOT,
                 stem: str = TAGGER_STEM) -> tuple[LogisticRegressionModel, DataFrame, DataFrame, int]:
    """Train a tagger from tag folders as a new project iteration.

    Undecodable files go to a quarantine table with a reason. The iteration is
    recorded as Training, then Completed and promoted, or Failed and not
    promoted. The model is saved under the iteration id.
    """
    tagged = labelled_files(files, train_root)
    decoded = decode_images(tagged).persist()
    decoded.filter(F.col("pixels").isNull()).select("path", F.col("error").alias("reason")).write.mode(
        "append"
    ).parquet(f"{registry_path}/quarantine")
    tags = tag_dictionary(tagged)
    rows = decoded.filter(F.col("pixels").isNotNull()).join(F.broadcast(tags.select("tag", "tag_id")), "tag")

    registry = Registry(spark, registry_path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    project_id, _ = registry.register_project(stem, now)
    iteration_id = registry.new_iteration_id()
    registry.record_iteration(iteration_id, project_id, "Training", now, None)
    try:
        model = fit_tagger(rows)
    except Exception:
        registry.record_iteration(iteration_id, project_id, "Failed", now, None)
        raise
    model.write().overwrite().save(f"{registry_path}/models/{iteration_id}")
    done = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    registry.record_iteration(iteration_id, project_id, "Completed", now, done)
    return model, rows, tags, iteration_id


def tag_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the tagger and report each training image's predicted tag and its probability."""
    registry_path = f"{checkpoint_root(spark)}/vision-registry"
    model, rows, tags, _ = train_tagger(spark, read_table(spark, root, "image_files"), registry_path)
    return train_predictions(model, rows, tags)


def tag_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the tagger per tag, on pictures that it was not trained on.

    The file counts per true and predicted tag are written to the table confusion in a fresh work folder.
    """
    rows = decode_images(labelled(spark, root)).where("pixels is not null").persist()
    try:
        tags = tag_dictionary(rows)
        predicted = held_out_predictions(rows.join(F.broadcast(tags.select("tag", "tag_id")), "tag"), tags)
        out = f"{work_dir(spark, 'tag-evaluation')}/confusion"
        predicted.groupBy("tag", "predicted_tag").agg(F.count(F.lit(1)).alias("files")).write.parquet(out)
    finally:
        rows.unpersist()
    return tag_report(spark.read.parquet(out))


def score_requests(requests: DataFrame, projects: DataFrame, iterations: DataFrame, images: DataFrame,
                   models: DataFrame, model_of: Column | None = None) -> DataFrame:
    """Score each request's image with its project's default model version.

    ``models`` holds one row per (iteration_id, tag) with the tagger's
    coefficients. ``model_of`` maps an ``iteration_id`` to the key of its rows
    in ``models`` when versions share a model (by default each iteration is its
    own key). ``error`` names the first failing check, and then ``predictions``
    is null.
    """
    routed = resolve_projects(requests, projects)
    versions = default_versions(projects, iterations).select("project_id", "iteration_id")
    with_version = routed.join(versions, "project_id", "left")
    # Join first, so only the requested pictures are decoded.
    files = images.select(F.col("path").alias("image_path"), F.lit(True).alias("_found"), "content")
    joined = decode_images(with_version.join(files, "image_path", "left"))
    error = (
        F.when(F.col("project_id").isNull(), "project_not_found")
        .when(F.col("iteration_id").isNull(), "no_default_iteration")
        .when(F.col("_found").isNull(), "image_missing")
        .when(F.col("pixels").isNull(), "image_unreadable")
    )
    keyed = joined.withColumn("error", error).withColumn(
        "_model", F.col("iteration_id") if model_of is None else model_of
    )
    scored = tag_probabilities(keyed, models.withColumnRenamed("iteration_id", "_model"), key="_model")
    predictions = F.when(F.col("error").isNull(), F.col("predictions"))
    top = first_result(F.col("predictions"))
    return scored.select(
        "request_id", "project_id", "iteration_id", predictions.alias("predictions"),
        F.when(F.col("error").isNull(), format_score(top["tag_name"], top["probability"])).alias("summary"),
        "error",
    )




DEFAULT_VERSIONS_SQL = """
WITH served AS (
  SELECT * FROM model_iterations WHERE status = 'Completed' AND promoted_at IS NOT NULL
), ranked AS (
  SELECT project_id, iteration_id, promoted_at,
         row_number() OVER (PARTITION BY project_id ORDER BY promoted_at DESC, iteration_id DESC) AS rn
  FROM served
)
SELECT p.project_id, p.project_name, r.iteration_id, r.promoted_at
FROM vision_projects p LEFT JOIN ranked r ON r.project_id = p.project_id AND r.rn = 1
"""

PROJECT_RESOLUTION_SQL = """
WITH first AS (
  SELECT project_name, project_id,
         row_number() OVER (PARTITION BY project_name ORDER BY created_at, project_id) AS rn
  FROM vision_projects
)
SELECT r.request_id, r.project_name, f.project_id
FROM scoring_requests r LEFT JOIN first f ON f.project_name = r.project_name AND f.rn = 1
"""

LABELLED_SCAN_SQL = """
SELECT path, regexp_extract(path, '^file:/landing/photos/train/([^/]+)/[^/]+$', 1) AS tag, length
FROM image_files
WHERE regexp_matches(path, '^file:/landing/photos/train/[^/]+/[^/]+$')
"""

TAG_DICTIONARY_SQL = f"""
WITH l AS ({LABELLED_SCAN_SQL})
SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS tag_id,
       CAST(count(*) AS BIGINT) AS image_count
FROM l GROUP BY tag
"""

INVENTORY_SQL = """
SELECT path, length, modificationTime FROM (
  SELECT path, length, modificationTime FROM image_files
  UNION ALL SELECT path, length, modificationTime FROM digit_files)
WHERE regexp_matches(path, '^file:/landing/photos/inbox/[^/]*[.]pgm$')
"""

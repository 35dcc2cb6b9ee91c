"""Distributed inference with caller-supplied image models.

The caller passes ``load_model``, a no-argument factory returning the model as
a plain function over raw image bytes; no weights ship with this package. Each
task calls the factory once and then feeds it Arrow batches, so a heavy model
loads once per partition, not once per row. A failure on one image is recorded
in that row's ``error`` column instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

ANNOTATION_SCHEMA = (
    "path string, captions array<struct<text:string,confidence:double>>, "
    "tags array<struct<name:string,confidence:double>>, error string"
)
FACE_SCHEMA = "path string, face_idx int, embedding array<float>, error string"

# An annotator maps (image bytes, requested features) to
# {"captions": [(text, confidence), ...], "tags": [(name, confidence), ...]}.
Annotator = Callable[[bytes, tuple[str, ...]], dict]
# A face model maps image bytes to a list of embeddings, one per face found.
FaceModel = Callable[[bytes], list]


def annotate_images(images: DataFrame, load_model: Callable[[], Annotator],
                    features: tuple[str, ...] = ("tags", "description")) -> DataFrame:
    """Captions and tags with confidences per image, for the requested features only.

    ``description`` fills ``captions``; ``tags`` fills ``tags``; a feature not
    requested stays null.
    """
    ship_package(images.sparkSession)
    wanted = tuple(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    result = model(content, wanted)
                    captions = [{"text": t, "confidence": float(c)} for t, c in result.get("captions", [])]
                    tags = [{"name": n, "confidence": float(c)} for n, c in result.get("tags", [])]
                    out.append((path, captions if "description" in wanted else None,
                                tags if "tags" in wanted else None, None))
                except Exception as exc:
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "captions", "tags", "error"])

    return images.select("path", "content").mapInPandas(run, ANNOTATION_SCHEMA)


def detect_faces(images: DataFrame, load_model: Callable[[], FaceModel]) -> DataFrame:
    """Zero or more faces per image, each with its 0-based index and embedding.

    An image on which the model fails gives one row with the error and no face.
    """
    ship_package(images.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows += [(path, i, [float(x) for x in emb], None) for i, emb in enumerate(model(content))]
                except Exception as exc:
                    rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            table = pd.DataFrame(rows, columns=["path", "face_idx", "embedding", "error"])
            yield table.astype({"face_idx": "Int32"})

    return images.select("path", "content").mapInPandas(run, FACE_SCHEMA)


def tag_rows(annotations: DataFrame) -> DataFrame:
    """One row per image and tag in array order, with the image's first caption.

    An image with an empty or null tag list keeps one row with null tag fields.
    """
    caption = F.get(F.col("captions"), 0).getField("text")
    return annotations.select(
        "path", caption.alias("caption"), F.posexplode_outer("tags").alias("tag_pos", "tag")
    ).select(
        "path",
        "caption",
        F.col("tag_pos").cast("int").alias("tag_pos"),
        F.col("tag.name").alias("tag"),
        F.col("tag.confidence").alias("confidence"),
    )

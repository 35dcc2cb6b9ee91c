"""Token sequences of a fixed capacity, packed from whole documents by best fit.

Every partition packs its own documents, longest first, each into the fullest sequence
that still has room. Nearly full sequences are finished. The others are merged in groups,
and a last group then merges what the groups left and could still fit together.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import broadcast_if_small, ready_workers, staged
from quarry.llm.tokens import TextEncoder, encoder

#: Tokens that a partition packs at once.
TOKENS_AT_ONCE = 3_000_000
#: Encoded words that a task remembers if none are kept for the next.
FEW_WORDS = 100_000
#: A sequence with no more room than this share of its capacity is finished.
SPARE = 0.002
#: Underfull sequences that one task merges.
MERGED_ROWS = 100_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, best fit with the longest first.

    Open sequences are kept by the room they have left; bit r of ``rooms`` is set while
    one with room r is open, so the tightest fit is a bit operation away.
    """
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: dict[int, list[int]] = defaultdict(list)
    rooms = count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            room, sequence, count = capacity, count, count + 1
        sequences[item], offsets[item] = sequence, capacity - room
        if room > length:
            waiting[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return sequences, offsets


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text",
    keep_ids: bool = True, keep_words: bool = False,
) -> DataFrame:
    """Encode every document, end it with ``end_id`` and pack all into sequences of ``capacity`` tokens.

    Returns one row per piece: ``id_col``, piece (from 0), start (the document's tokens before
    it), length, ids (little-endian 32-bit integers; only with ``keep_ids``), ids_crc32,
    sequence_id and offset. Only documents longer than ``capacity`` are cut, into pieces of
    full length but for the last. A null or empty text is its end token alone. Ids are
    carried, never compared, so they may be null or repeated. Other columns aren't read.
    With ``keep_words`` a worker remembers encoded words from task to task, which is faster
    but leaves less memory to whatever the session runs next.
    """
    ready_workers(documents.sparkSession)
    kind = documents.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def packed(pieces: list[tuple], part: int, first: int) -> pd.DataFrame:
        table = pd.DataFrame(pieces, columns=["id", "piece", "start", "length", "ids"])
        sequences, table["offset"] = best_fit(table["length"].to_numpy(), capacity)
        table["local_id"] = (part << 36) + first + sequences
        table["ids_crc32"] = [zlib.crc32(x) for x in table["ids"]]
        return table if keep_ids else table.drop(columns="ids")

    def locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[tuple] = []
        part = held = used = 0
        texts = encoder(tokenizer) if keep_words else TextEncoder(tokenizer, FEW_WORDS)
        for batch in batches:
            for key, text, part in zip(batch["id"], batch["text"], batch["part"], strict=True):
                ids = texts.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    pieces.append((key, piece, at // 4, len(own) // 4, own))
                held += len(ids) // 4
                if held >= TOKENS_AT_ONCE:
                    yield packed(pieces, part, used)
                    used, held, pieces = used + len(pieces), 0, []
        if pieces:
            yield packed(pieces, part, used)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
    ids = "ids binary, " * keep_ids
    schema = f"id {kind}, piece int, start long, length long, {ids}offset long, local_id long, ids_crc32 long"
    pieces = staged(texts.mapInPandas(locally, schema), "packed-pieces")
    moved = merge_underfull(pieces.groupBy("local_id").agg(F.sum("length").alias("used")), capacity)
    placed = pieces.join(broadcast_if_small(moved), "local_id", "left")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", *["ids"] * keep_ids, "ids_crc32",
        F.coalesce("sequence_id", "local_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def merge_underfull(sequences: DataFrame, capacity: int) -> DataFrame:
    """Pack underfull sequences together, as (local_id, sequence_id, shift) of each one that had room.

    ``sequences`` has local_id and used. A sequence of the result is named after one of its parts.
    No two underfull ones of the result fit together. Two sequences only do if one of them is at
    most half full, and a merged group has at most one such sequence left. So the last group
    needs these few and, as places for them, as many others with the most room.
    """

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame({"root": [], "used": []}, dtype="int64"), *batches])
        groups, shifts = best_fit(table["used"].to_numpy(), capacity)
        names = pd.Series(table["root"].to_numpy()).groupby(groups).transform("min")
        yield pd.DataFrame({"root": table["root"].to_numpy(), "into": names.to_numpy(), "by": shifts})

    room = capacity - int(capacity * SPARE)
    moved = staged(
        sequences.where(F.col("used") < room).select("local_id", F.col("local_id").alias("sequence_id"), F.lit(0).cast("long").alias("shift"), "used"),
        "underfull",
    )
    for last in (False, True):
        open_ones = staged(moved.groupBy(F.col("sequence_id").alias("root")).agg(F.sum("used").alias("used")).where(F.col("used") < room), "underfull")
        if last:
            half_full = open_ones.where(F.col("used") * 2 <= capacity).count()
            open_ones = open_ones.orderBy("used", "root").limit(2 * half_full)
        count = open_ones.count()
        groups = 1 if last else -(-count // MERGED_ROWS)
        if count < 2:
            break
        joined = staged(open_ones.repartition(groups, "root").mapInPandas(merged, "root long, into long, by long"), "underfull")
        moved = staged(
            moved.join(broadcast_if_small(joined), F.col("sequence_id") == F.col("root"), "left").select(
                "local_id", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"), "used"
            ),
            "underfull",
        )
        if groups == 1:
            break
    return moved.drop("used")

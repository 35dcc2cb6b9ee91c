"""Token ids in binary files: Simple-8b words in blocks that can be read on their own.

A 64-bit word holds a 4-bit selector and as many ids as fit its 60 other bits at the
selector's width, so runs of small ids take little space. Ids of 2^60 or more are
escapes: their word holds a place in the block's list of escaped ids.

A file is a run of blocks and a footer: the blocks' byte offsets, their number and the
magic. A block, all little-endian: magic, then five 64-bit counts (documents, ids, words,
escapes, first id's place in the file), document ids, their null flags, token counts,
words and escaped ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.files import read_range, store_of
from quarry.llm.positions import running_sums
from quarry.llm.staging import ready_workers, staged
from quarry.llm.tokens import encoder

MAGIC = b"QTOKENS1"
#: Ids in a word by selector, and their width in bits; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], np.int64)
ESCAPE = 14
_LIMITS = np.array([1 << int(w) for w in WIDTHS[:ESCAPE]], np.uint64)
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)
#: A block ends with the document that fills it up to so many ids.
BLOCK_IDS = 1 << 20


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words and escaped ids; each word takes as many ids as it can."""
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(60, np.uint64)])
    small = len(ids) == 0 or int(ids.max()) < 1 << 16
    need = _SMALL[padded] if small else np.searchsorted(_LIMITS, padded, side="right").astype(np.uint8)
    choice, widest, reach = need.copy(), need, 1  # widest[i]: most width needed by ids i to i + reach - 1
    for selector in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[selector])
        if count > reach:
            widest = np.maximum(widest[: len(widest) - (count - reach)], widest[count - reach :])
            reach = count
        fits = widest <= selector
        choice[: len(fits)][fits] = selector
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < len(ids):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts].astype(np.uint64)
    words = selectors << np.uint64(60)
    for selector in np.unique(selectors).astype(int):
        chosen = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            words[chosen] |= np.arange(len(chosen), dtype=np.uint64)
            continue
        for place in range(COUNTS[selector]):
            words[chosen] |= padded[starts[chosen] + place] << np.uint64(place * WIDTHS[selector])
    return words, padded[starts[selectors == ESCAPE]]


def unpack_ids(words: np.ndarray, escaped: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of Simple-8b words, all words of a selector at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        chosen = selectors == selector
        places = np.arange(COUNTS[selector])
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        values = (words[chosen, None] >> (places * WIDTHS[selector]).astype(np.uint64)) & mask
        ids[starts[chosen, None] + places] = escaped[values] if selector == ESCAPE else values
    return ids[:count]


def encode_block(keys: list, texts: list[bytes], first: int) -> tuple[bytes, int]:
    """A block of whole documents, each given by its ids as little-endian 32-bit integers."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    words, escaped = pack_ids(ids)
    missing = np.array([pd.isna(k) for k in keys], np.uint8)
    numbers = np.array([0 if pd.isna(k) else int(k) for k in keys], "<i8")
    lengths = np.array([len(t) // 4 for t in texts], "<i8")
    head = np.array([len(keys), len(ids), len(words), len(escaped), first], "<i8")
    parts = [MAGIC, *(x.tobytes() for x in (head, numbers, missing, lengths, words.astype("<u8"), escaped.astype("<u8")))]
    return b"".join(parts), len(ids)


def decode_block(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of a block."""
    if not block.startswith(MAGIC):
        raise ValueError("not a block of token ids")
    at = len(MAGIC)

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(block, kind, count, at)
        at += found.nbytes
        return found

    documents, ids, words, escaped, _ = take(5, "<i8").tolist()
    numbers, missing, lengths = take(documents, "<i8"), take(documents, "u1"), take(documents, "<i8")
    packed = take(words, "<u8")
    keys = [None if gone else key for key, gone in zip(numbers.tolist(), missing.tolist(), strict=True)]
    return keys, lengths, unpack_ids(packed, take(escaped, "<u8"), ids)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids into files under ``folder``, by ascending id.

    Returns the stored index of blocks: part and block (their order), file, offset, size and
    ids. Each attempt of a task writes a file of its own and the index names only those of
    finished tasks, so lost executors leave unread files at most. Null ids come first;
    repeated ids are neighbours; null and empty texts are their end token alone. The ids
    must be integers. Other columns aren't read.
    """
    ready_workers(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, index, keys, waiting = encoder(tokenizer), [], [], []
        part = held = first = 0
        store, top = store_of(folder)
        store.create_dir(top)
        name = f"tokens-{uuid.uuid4().hex}.bin"
        with store.open_output_stream(f"{top}/{name}", compression=None) as file:

            def flush() -> None:
                nonlocal held, first, keys, waiting
                block, count = encode_block(keys, waiting, first)
                index.append((part, len(index), f"{folder}/{name}", file.tell(), len(block), count))
                file.write(block)
                held, first, keys, waiting = 0, first + count, [], []

            for batch in batches:
                for key, text, part in zip(batch["id"], batch["text"], batch["part"], strict=True):
                    keys.append(key)
                    waiting.append(texts.ids(text) + end)
                    held += len(waiting[-1]) // 4
                    if held >= BLOCK_IDS:
                        flush()
            if keys:
                flush()
            offsets = np.array([x[3] for x in index] + [len(index)], "<i8")
            file.write(offsets.tobytes() + MAGIC)
        yield pd.DataFrame(index, columns=["part", "block", "file", "offset", "size", "ids"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dealt = texts.repartitionByRange(F.col("id")).sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    return staged(dealt.mapInPandas(written, "part int, block int, file string, offset long, size long, ids long"), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read the indexed blocks back: doc_id, start (ids of all documents before it) and ids of each document.

    ids are little-endian 32-bit integers. Blocks are read apart from each other, so one
    large file keeps many tasks busy.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, offset, size, before in zip(batch["file"], batch["offset"], batch["size"], batch["before_ids"], strict=True):
                keys, lengths, ids = decode_block(read_range(file, offset, size))
                ends = np.cumsum(lengths)
                plain = ids.astype("<u4")
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(keys, "Int64"),
                        "start": before + ends - lengths,
                        "ids": [plain[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)],
                    }
                )

    ready_workers(index.sparkSession)
    placed = running_sums(index, [F.col("part"), F.col("block")], {"ids": F.col("ids")}, "token-blocks")
    tasks = max(1, placed.sparkSession.sparkContext.defaultParallelism)
    tasks = max(tasks, index.count() // 16)
    return placed.repartition(tasks).mapInPandas(read, "doc_id long, start long, ids binary")

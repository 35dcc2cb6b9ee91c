"""Stretches of words that repeat with a fixed period, found while a text is read word by word.

Every completed block of 1, 2, 4, ... words is a catcher for periods of about its own size
to four times that. Each appended word is compared, with the words before it, to the catchers
in reach. A match is followed back to where it began, which tells when a square (a stretch
said twice in a row) will be complete. Complete squares grow word by word into runs.
"""

from __future__ import annotations

from array import array
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.staging import ready_workers

#: Words in the shortest run that is reported.
SHORTEST = 12
#: A run's words agree with those one period earlier at least this many times in a row.
AGREEING = SHORTEST // 2
WIDTH = 4  # bytes of a word's number

Run = tuple[int, int, int]


def agreeing_since(words: bytes, end: int, period: int) -> int:
    """First of the words up to ``end`` that all equal the word a period earlier."""
    first, step, growing = end, 1, True
    while step:
        to = first - step
        same = to >= period and words[WIDTH * to : WIDTH * first] == words[WIDTH * (to - period) : WIDTH * (first - period)]
        if same:
            first = to
        growing &= same
        step = step * 2 if growing else step // 2
    return first


def caught_periods(words: bytes, end: int, nearest: int, agreeing: int, runs: dict[int, int]) -> list[int]:
    """Distances at which blocks completed earlier equal the words just before ``end``.

    A run's shortest guaranteed agreement holds a whole block of the size that its period
    calls for. ``nearest`` is the distance to the last occurrence of the newest ``AGREEING``
    words; no more than ``agreeing`` words can agree. Distances that an open run explains are left out.
    """
    found = [nearest] if nearest <= AGREEING else []
    size, low, high = 2, AGREEING + 1, 8
    while size <= agreeing and low + size <= end:
        if not any(period <= size and start <= end - 5 * size for period, start in runs.items()):
            newest = words[WIDTH * (end - size) : WIDTH * end]
            for block_end in range((end - low) // size * size, max(size, end - high) - 1, -size):
                if words[WIDTH * (block_end - size) : WIDTH * block_end] == newest:
                    found.append(end - block_end)
        size, low = 2 * size, high + 1
        high = 4 * size - 2
    return [x for x in found if not any(x % period == 0 and start <= end - x - 1 for period, start in runs.items())]


def find_runs(words: list) -> list[Run]:
    """(start, length, period) of every run, by start, then period.

    A run is a stretch with smallest period p, at least ``SHORTEST`` and 2p words long, that
    can't be made longer in either direction without breaking the period.
    """
    numbers: dict = {}
    text = array("I", [numbers.setdefault(word, len(numbers)) for word in words]).tobytes()
    last: dict[bytes, int] = {}  # where the newest occurrence of every AGREEING words ends
    runs: dict[int, int] = {}  # open runs: period -> start
    due: dict[int, set[tuple[int, int]]] = defaultdict(set)  # end of a square -> period, start of its second half
    finished: list[Run] = []
    seen = 0  # newest words in a row that ended a known gram

    def finish(period: int, end: int) -> None:
        start = runs.pop(period)
        if end - start >= max(SHORTEST, 2 * period):
            finished.append((start, end - start, period))

    for end in range(AGREEING, len(words) + 1):  # word end - 1 is appended
        at = WIDTH * end
        if runs:
            newest = text[at - WIDTH : at]
            for period in [p for p in runs if text[at - WIDTH * (p + 1) : at - WIDTH * p] != newest]:
                finish(period, end - 1)
        gram = text[at - WIDTH * AGREEING : at]
        before = last.setdefault(gram, end)
        if before == end:
            seen = 0
        else:
            last[gram] = end
            seen += 1
            for period in caught_periods(text, end, end - before, seen + AGREEING - 1, runs):
                second = agreeing_since(text, end, period)
                due[max(end, second + period)].add((period, second))
        if end in due:
            for period, second in sorted(due.pop(end)):
                start, middle = WIDTH * (second - period), WIDTH * second
                explained = any(period % p == 0 and first <= second - period for p, first in runs.items())
                if not explained and text[start:middle] == text[middle : 2 * middle - start]:
                    runs[period] = second - period
    for period in list(runs):
        finish(period, len(words))
    return sorted(finished, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[Run]) -> list:
    """The words that no run contains after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def repetition(text: Column) -> Column:
    """Struct of runs (array of start, length and period, counted in words) and collapsed.

    Words are what white space (ASCII) separates. collapsed is the text with one space between
    words and only the first period of each run left. Null and empty texts, or those of white
    space, have no runs and collapse to an empty text. Texts are read whole, whatever their length.
    """

    ready_workers()

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = (value or "").encode(errors="replace").split()
            runs = find_runs(words)
            columns = [list(column) for column in zip(*runs, strict=True)] or [[], [], []]
            rows.append((*columns, b" ".join(without_repeats(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return found(text)

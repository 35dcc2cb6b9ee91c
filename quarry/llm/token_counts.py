"""Token counts of whole texts by a SentencePiece BPE model, mostly without encoding them.

A text is cut where the model never joins characters. Most of these pre-tokens are
strings that the vocabulary holds whole and that were shown beforehand to encode as one
token; they are counted by looking them up. Only the rest goes through the model's merges.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.staging import ready_workers

#: The model's sign for a space.
SPACE = "▁"
#: Letters, and the other characters that aren't spaces or line breaks.
NUMERALS = r"\d_¹²³¼½¾"
LETTER, OTHER = rf"[^\W{NUMERALS}]", rf"(?:[^\w \n]|[{NUMERALS}])"
#: Only letters are joined to a letter before them, nothing to a line break, and spaces to what follows.
PRE_TOKENS = re.compile(rf" *{LETTER}+| *{OTHER}+{LETTER}*|\n| +")
ACROSS = re.compile(rf"{LETTER}{OTHER}|[^{SPACE}]{SPACE}|\n")
#: Merged pre-tokens whose counts a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 400_000, 100


class TokenCounter(dict):
    """Counts tokens of texts; maps pre-tokens to their number of tokens."""

    def __init__(self, model_file: str, whole_tokens: frozenset[str] = frozenset()):
        from sentencepiece import SentencePieceProcessor

        super().__init__(dict.fromkeys(whole_tokens, 1))
        self.model = SentencePieceProcessor(model_file=model_file)
        self.room = len(self) + REMEMBERED

    def __missing__(self, pre_token: str) -> int:
        # The model puts a space before every text, so one is taken away here, or kept apart by a line break.
        if pre_token[0] == " ":
            count = len(self.model.encode(pre_token[1:])) if len(pre_token) > 1 else 1
        else:
            count = len(self.model.encode("\n" + pre_token)) - 2
        if len(pre_token) <= LONGEST and len(self) < self.room:
            self[pre_token] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text, without begin or end; 0 for null or an empty text."""
        if not text:
            return 0
        return sum(map(self.__getitem__, PRE_TOKENS.findall(" " + text.replace(SPACE, " "))))


def whole_tokens(model_file: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as one token, as they stand in a text.

    Each string is put through the model, so a string that its merges never reach is left out.
    Raises ValueError for a model that joins characters across pre-tokens or that rewrites
    texts, as pre-tokens couldn't be counted on their own.
    """
    counter = TokenCounter(model_file)
    model = counter.model
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
    if any(map(ACROSS.search, pieces)):
        raise ValueError(f"{model_file} has tokens that reach across pre-tokens")
    sample = " ½  ﬁ　é\tA \n"
    if model.normalize(sample) != (" " + sample).replace(" ", SPACE):
        raise ValueError(f"{model_file} rewrites texts before it encodes them")
    return frozenset(x for x in (piece.replace(SPACE, " ") for piece in pieces) if counter[x] == 1)


_COUNTERS: dict[str, TokenCounter] = {}


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each text, exactly as the model encodes it whole.

    Strings of special tokens in a text are ordinary text. Null and empty texts have 0 tokens.
    ``model_file`` must be readable on every executor.
    """
    ready_workers()
    known = whole_tokens(model_file)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        if model_file not in _COUNTERS:
            _COUNTERS[model_file] = TokenCounter(model_file, known)
        return pd.Series([_COUNTERS[model_file].count(x) for x in texts], dtype="int64")

    return counted(text)

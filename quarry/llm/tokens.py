"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import re
from array import array
from itertools import zip_longest

#: Unicode white space, as the tokenizers' own patterns see it.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and marks between which words surely end: a letter and a mark are never one token.
LETTERS, MARKS = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF", ".,;:!?*#$%&|"
WORD = re.compile(f" ?[{LETTERS}]+")
PIECES = re.compile(f"[{SPACE}]*(?:[{LETTERS}]+(?=[{SPACE}{MARKS}]|\\Z)|[^{SPACE}]+)|[{SPACE}]+")
#: Pieces that a worker remembers: the first that it meets, which are the frequent ones.
REMEMBERED = 400_000


class TextEncoder(dict):
    """Encodes texts piece by piece and remembers the pieces' ids as bytes (32-bit, little-endian).

    A piece is a word, or what follows it, with the white space before it. Tokenizers that split
    texts into words never join characters across the end of a word, so the ids are those of
    the whole text; the same few words make up most of a corpus and are encoded once. As in the library,
    the string of a special token in a text becomes that token.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        super().__init__()
        self.remembered = remembered
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.special = {token.content: array("I", [i]).tobytes() for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("Aa") == "aa"
        letters = filter(re.compile(f"[{LETTERS}]").match, map(chr, range(256)))
        self.spelling = {ord(letter): "".join(self._parts(letter)) for letter in letters}
        self.spelling[ord(" ")] = "".join(self._parts(" a")).removesuffix("a")

    def _parts(self, piece: str) -> list[str]:
        """What the model encodes of a piece, as the tokenizer splits and spells it."""
        plain = self.normalizer.normalize_str(piece) if self.normalizer else piece
        return [part for part, _ in self.splitter.pre_tokenize_str(plain)]

    def __missing__(self, piece: str) -> bytes:
        # a word is never split, and is spelled letter by letter
        parts = [piece.translate(self.spelling)] if WORD.fullmatch(piece) else self._parts(piece)
        ids = array("I", [t.id for part in parts for t in self.model.tokenize(part)]).tobytes()
        if len(self) < self.remembered:
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers; none for null."""
        text = text or ""
        if any(map(text.__contains__, self.special)):
            found = [self.special[x] for x in self.specials.findall(text)]
            between = map(self._plain_ids, self.specials.split(text))
            return b"".join(x for pair in zip_longest(between, found, fillvalue=b"") for x in pair)
        return self._plain_ids(text)

    def _plain_ids(self, text: str) -> bytes:
        if self.lowers:  # A-Z at once, so that a word is encoded once for all its spellings
            text = text.encode(errors="replace").lower().decode()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]

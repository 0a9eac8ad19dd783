"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from operator import itemgetter

import numpy as np

BYTE_LEVEL = "byte_bpe_50k.json"
LOWER_WORDS = "word_bpe_49k.json"

#: Texts are cut at a space that a letter or digit follows.  Both vocabularies
#: start a new word there, so the ids of the pieces in a row, each with its
#: space, are the ids of the text.
CUT = re.compile(r" (?=[^\W_])")
OTHER_SPACE = re.compile(r" (?![^\W_])")

#: Both vocabularies part letters from these.
ENDINGS = ",.;:!?"


def cut_words(text: str) -> list[str]:
    """The pieces of a text without their spaces; the first, which has none, is marked by a zero byte."""
    return ("\0" + text).split(" ") if not OTHER_SPACE.search(text) else CUT.split("\0" + text)


class WordTokenizer:
    """Encodes texts piece by piece and remembers the ids of pieces seen.

    Corpora repeat their words, so most pieces cost one dictionary lookup.
    ``remembered`` bounds the bytes of these pieces and their ids in a task;
    the memory starts afresh when it is full, which changes the speed only.
    """

    def __init__(self, path: str, remembered: int = 64 << 20):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces.  A word before a comma or full stop is encoded
        without it, as it often comes with others too."""
        new = pieces.difference(self.known)
        ended = [piece for piece in new if piece[-1] in ENDINGS and piece[:-1].isalpha()]
        first = [piece for piece in new if piece[0] == "\0"]
        stems = {piece[:-1] for piece in ended}.difference(self.known)
        inner = list(new.difference(ended, first) | stems)
        first += [end for end in map("\0".__add__, ENDINGS) if end not in self.known]
        for start in range(0, len(first), 200):
            some = first[start:start + 200]
            for piece, found in zip(some, self._ids([piece[1:] for piece in some])):
                self.known[piece] = np.array(found.ids, "<u2").tobytes()
        # Many words in one call; where each token starts tells their ids apart.
        rows = [inner[i:i + 500] for i in range(0, len(inner), 500)]
        for start in range(0, len(rows), 200):
            some = rows[start:start + 200]
            for row, found in zip(some, self._ids([" " + " ".join(row) for row in some])):
                ids = np.array(found.ids, "<u2").tobytes()
                token_at = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(ids) // 2)
                ends = 2 * np.searchsorted(token_at, np.cumsum([len(piece) + 1 for piece in row]))
                last = 0
                for piece, end in zip(row, ends.tolist()):
                    self.known[piece] = ids[last:end]
                    last = end
        for piece in ended:
            self.known[piece] = self.known[piece[:-1]] + self.known["\0" + piece[-1]]
        # Besides its text, a piece takes about 200 bytes: two objects' heads and its place in the table.
        self.held += sum(200 + 3 * len(piece) for piece in new)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 16-bit integers."""
        if self.held > self.remembered:
            self.known.clear()
            self.held = 0
        cut = [cut_words(text or "") for text in texts]
        self._learn(set().union(*cut))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker and file."""
    return WordTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """``folder`` defaults to the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Cut texts into pieces that a BPE tokenizer never merges across, and encode each piece once.

A piece is a run of characters other than white space together with the one
space before it, or a run of white space. The tokenizers used here split text
at least at these places before they merge, so the token ids of a text are
those of its pieces in a row. Natural text repeats its pieces, so a lookup
table answers most of them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: Unicode white space as the tokenizers' own patterns define it (Python's \\s has four more).
SPACE = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = re.compile(f"[^{SPACE}]+")
LONGEST_KEPT = 64


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer stored at ``path``, loaded once per Python process, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=4)
def special_pattern(path: str) -> re.Pattern | None:
    """Matches the tokenizer's special strings, which it finds before it splits a text."""
    names = [re.escape(t.content) for t in tokenizer(path).get_added_tokens_decoder().values()]
    return re.compile(f"({'|'.join(names)})") if names else None


#: Marks that end a word without joining it: patterns cut between a letter and these.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class PieceTable(dict):
    """Answers per piece, where the answer of two joined pieces is the sum of theirs.

    A missing piece is computed and kept, up to ``limit`` pieces at a time;
    marks after a word are looked up apart. ``fixed`` holds the answers that
    are never given up. Pieces longer than ``LONGEST_KEPT`` characters are
    computed each time, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[str], object], fixed: dict | None = None, limit: int = 600_000):
        super().__init__(fixed or {})
        self.compute, self.fixed, self.limit = compute, fixed or {}, limit

    def __missing__(self, piece: str):
        word = piece.rstrip(MARKS)
        if word != piece and word[-1:].isalpha():
            answer = self[word] + self[piece[len(word) :]]
        else:
            answer = self.compute(piece)
        if len(piece) <= LONGEST_KEPT:
            self.keep({piece: answer})
        return answer

    def keep(self, answers: dict) -> None:
        """Add answers; when the table is full, start again from the fixed ones."""
        if len(self) + len(answers) > self.limit + len(self.fixed):
            self.clear()
            self.update(self.fixed)
        self.update(answers)

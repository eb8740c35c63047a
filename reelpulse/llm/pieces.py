"""Encoding of texts piece by piece, with a bounded memory of pieces seen before.

Words repeat, and a tokenizer spends nearly all its time on merging the bytes
of words.  Texts are therefore cut where the tokenizer is sure to start a new
word, and each distinct piece is encoded once.  New pieces are encoded many at
a time, joined by a mark that the tokenizer keeps apart from its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

#: Pieces that a Python worker remembers; beyond, it starts afresh.
REMEMBERED = 600_000
#: Characters of text that are cut and looked up at a time.
SLICE_CHARS = 2_000_000
MARK = "\x02"


class Pieces(dict):
    """Maps pieces of text to ``finish(ids)``.

    ``joint`` holds ``MARK`` and the spaces that a tokenizer needs around it
    to see the neighbouring pieces as they are.
    """

    def __init__(self, path: str, finish: Callable[[np.ndarray], object], joint: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.finish, self.joint = finish, joint
        self.mark = self.tokenizer.encode(joint, add_special_tokens=False).ids
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = re.compile("|".join([MARK, *added]))

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def learn(self, pieces: set[str], prefix: str = "") -> None:
        """Make every one of ``pieces`` known; ``prefix`` goes before each in its text."""
        new = list(pieces.difference(self))
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(pieces)
        joined = [p for p in new if not self.apart.search(p)]
        if len(joined) < len(new):
            self.update((p, self.finish(self.ids(prefix + p))) for p in new if self.apart.search(p))
        groups = [joined[i:i + 500] for i in range(0, len(joined), 500)]
        texts = ["".join(prefix + p + self.joint for p in group) for group in groups]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(coded.ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            start = 0
            for piece, end in zip(group, ends.tolist()):
                self[piece] = self.finish(ids[start:end - len(self.mark)])
                start = end


def slices(texts: Iterable[str], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive lists of texts of about ``size`` characters, or one longer text."""
    held: list[str] = []
    chars = 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held

"""Encoding with a byte-level BPE tokenizer file, word by word.

The tokenizer always ends a token where white space follows other text, so
each word with the white space before it can be encoded by itself.  A Python
worker remembers the words it has met and asks the tokenizers library only
for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

from tokenizers import Encoding, Tokenizer

# White space as Unicode defines it; Python's \s has four control characters more.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(rf"{_SPACE}*{_OTHER}+|{_SPACE}+")
SAFE_CUT = re.compile(rf"(?<={_OTHER})(?={_SPACE})")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation and padding, loaded once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def segments(text: str, size: int) -> Iterator[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class WordEncoder:
    """Encodes texts and remembers ``keep(encoding)`` of their words, in about ``max_bytes`` of memory."""

    def __init__(self, path: str, keep: Callable[[Encoding], Any], max_bytes: int = 48_000_000):
        self.tokenizer, self.keep, self.max_bytes = load_tokenizer(path), keep, max_bytes
        self.known: dict[str, Any] = {}
        self.held = 0

    def words(self, texts: list[str], batch_chars: int = 200_000) -> list[Iterator[Any]]:
        """For each text the kept values of its words, in order."""
        split = [WORD.findall(text) for text in texts]
        if self.held > self.max_bytes:
            self.known, self.held = {}, 0
        known, batch, held = self.known, [], 0
        for word in set().union(*split):
            if word in known:
                continue
            batch.append(word)
            held += len(word)
            if held >= batch_chars:
                self._learn(batch)
                batch, held = [], 0
        self._learn(batch)
        return [map(known.__getitem__, words) for words in split]

    def _learn(self, batch: list[str]) -> None:
        encodings = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.known.update(zip(batch, map(self.keep, encodings), strict=True))
        # A word and its value take some 200 bytes besides their own text.
        self.held += 200 * len(batch) + 2 * sum(map(len, batch))

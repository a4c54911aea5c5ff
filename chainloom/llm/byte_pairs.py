"""Byte-level tokenizers read from their rank files.

They give the ids of the ``tokenizers`` library several times faster. A run
of very many blanks exhausts the splitting pattern's limit, so such runs are
cut out and encoded by themselves, at the places where the pattern would
have cut the text anyway.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken

#: How the vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: A blank run of this length is encoded by itself.
LONG_RUN = 50_000
#: The characters that ``\s`` means in the pattern.
LONG_BLANKS = re.compile(r"[\x09-\x0D\x20\x85\xA0  -     　]{%d,}" % LONG_RUN)


class ByteTokenizer:
    """The vocabulary of one rank file; ``<|endoftext|>`` gets the first free id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.token_bytes = sorted(ranks, key=ranks.__getitem__)
        # an encoding without special tokens looks for an empty one at every character
        end = {END_OF_TEXT: len(ranks)}
        self._text = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=end)
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens=end)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; ``special`` gives the end-of-text marker its own id."""
        if len(text) < LONG_RUN or not LONG_BLANKS.search(text):
            return self._text.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        if special and END_OF_TEXT in text:
            end = np.array([len(self.token_bytes)], np.uint32)
            parts = [x for part in text.split(END_OF_TEXT) for x in (self.encode(part), end)]
            return np.concatenate(parts[:-1])
        return np.concatenate(list(self._parts(text)))

    def _parts(self, text: str) -> Iterator[np.ndarray]:
        at = 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank goes with what follows
            yield self._text.encode_to_numpy(text[at : run.start()], disallowed_special=())
            yield self._blanks.encode_to_numpy(text[run.start() : end])
            at = end
        yield self._text.encode_to_numpy(text[at:], disallowed_special=())


@cache
def byte_tokenizer(folder: str | None = None, ranks: str = RANKS) -> ByteTokenizer:
    """The tokenizer of a rank file in ``folder``, by default TOKENIZER_DIR."""
    return ByteTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks))

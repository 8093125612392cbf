"""Byte-level BPE of whole texts with a memory of the words seen before."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

#: The split pattern that belongs to the vocabulary file.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the vocabulary's pattern knows it, and the parts that it never joins.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_END = "<|endoftext|>"
_MEMORY_WORDS = 600_000
_LONGEST_KEPT = 64


def tokenizer_dir(path: str | None) -> str:
    """The folder with the vocabulary files: ``path``, or else $TOKENIZER_DIR."""
    return path or os.environ["TOKENIZER_DIR"]


class ByteBpe(dict):
    """Token ids of texts as packed little-endian 32-bit integers.

    The split pattern never joins a word to the white space after it, so a text
    is cut into words, each with one space before it, and runs of white space.
    Most were met before; their ids come from memory, which is emptied when it
    holds 600,000 of them. Very long words are encoded anew each time.
    """

    def __init__(self, ranks_file: bytes):
        super().__init__()
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines())}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={_END: len(ranks)})

    def ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        found = np.array(self.encoding.encode_ordinary(part), "<u4").tobytes()
        if len(part) <= _LONGEST_KEPT:
            if len(self) >= _MEMORY_WORDS:
                self.clear()
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        if _END in text:  # white space before this mark is split differently
            return self.ids(text)
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))

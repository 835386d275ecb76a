"""Token ids of whole text columns from a public byte-pair vocabulary."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

# How the vocabulary's authors split text before merging byte pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space. No token crosses from one chunk, a word with the one
# white-space character before it, into the next, so chunks are encoded alone.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf"[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]?[^{_WHITE}]+")

# Chunks whose ids a task remembers, about 150 bytes each.
REMEMBERED = 250_000


class Tokenizer(dict):
    """Encodes texts; as a dictionary it holds the id bytes of chunks seen before.

    ``vocabulary`` is the content of a rank file: a base64 token and its rank per
    line. The id after the last rank is free and serves as the end of a document.
    """

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.end = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self._encoding.encode_ordinary(chunk), self.dtype).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; strings that name special tokens are ordinary text."""
        return np.frombuffer(b"".join(map(self.__getitem__, _CHUNK.findall(text))), self.dtype)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``."""
        return self._encoding.decode(ids.tolist())

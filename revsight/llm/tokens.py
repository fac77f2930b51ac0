"""Token ids from a vocabulary file."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

# how the vocabulary's texts are cut before their bytes are merged
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_MARK = "<|endoftext|>"
# white space runs of this length and more are cut out before the pattern sees them: it remembers each blank
LONG_RUN = 100_000
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


class TextTokenizer:
    """Byte-level token ids of whole texts.

    ``ranks`` is the content of a rank file: a line for each token, its bytes in
    base 64 and its id. The end mark, where a text spells it out, is the one id
    after these.
    """

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("texts", pat_str=PIECES, mergeable_ranks=ids,
                                          special_tokens={END_MARK: len(ids)})
        self.ranks = ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        parts, at = [], 0
        for run in BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
            # the last blank belongs to what follows, the others are one piece
            stop = run.end() - (run.end() < len(text))
            blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})
            parts += [self._pieces(text[at:run.start()]), blanks.encode_to_numpy(text[run.start():stop])]
            at = stop
        return np.concatenate([*parts, self._pieces(text[at:])]).astype("<u4").tobytes()

    def _pieces(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

"""Byte-level BPE ids of whole texts, from the vocabulary file of a ``tokenizers`` tokenizer.

The file's ids are in the order of its merges, so they serve as ranks for ``tiktoken``,
which gives the same ids several times faster.
"""

from __future__ import annotations

import os
import re

VOCABULARY = "byte_bpe_50k.json"
#: How a text is cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the pattern would run out of stack.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokens:
    """A vocabulary that can be sent to tasks; each Python worker builds its encoder once."""

    def __init__(self, path: str | None = None):
        from tokenizers import Tokenizer

        model, letters = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), byte_letters()
        special = {t.content: i for i, t in model.get_added_tokens_decoder().items()}
        self.ranks = {bytes(letters[c] for c in token): i for token, i in model.get_vocab().items() if token not in special}
        self.special = special
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def encode(self, text: str, special: bool = False) -> list[int]:
        """Ids of ``text``; with ``special`` the strings of special tokens in it get their own ids."""
        if self._encoding is None:
            import tiktoken

            self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        if special and any(s in text for s in self.special):
            marks = "|".join(map(re.escape, self.special))
            parts = re.split(f"({marks})", text)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode(p))]
        out, start = [], 0
        for gap in LONG_GAP.finditer(text) if len(text) >= 10000 else ():
            # What stands before a word keeps its last blank for it; the rest of the gap is merged as one.
            cut = gap.end() if gap.end() == len(text) else gap.end() - 1
            out += self._encoding.encode_ordinary(text[start : gap.start()]) + self._encoding._encode_single_piece(text[gap.start() : cut])
            start = cut
        return out + self._encoding.encode_ordinary(text[start:])

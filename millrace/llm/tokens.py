"""Byte-level BPE token ids, with whole words remembered."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from itertools import chain

import tiktoken

#: The split pattern of the byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_ENDS = re.compile(r"(?<=\S)(?= )")


class _Irregular(Exception):
    """White space stands beside a word's space, so words can't be cut at spaces."""


class _Words(dict):
    """Ids of words by their text, as little-endian 32-bit numbers."""

    def __init__(self, encode, before: str, most: int):
        super().__init__()
        self.encode, self.before, self.most = encode, before, most

    def __missing__(self, word: str) -> bytes:
        if not word.strip() or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = array("I", self.encode(self.before + word)).tobytes()
        return ids


class Encoder:
    """Token ids of a rank file's vocabulary; equal to encoding the text in one piece.

    The split pattern always starts a new piece at a space that follows a
    character other than white space, so a text can be cut there and the ids
    of each part looked up.  If the tokenizer's JSON file stands beside the rank file, under the
    same name, the tokens that it adds get their own ids where a text holds their names.
    ``most_words`` bounds the memory for remembered words.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.encode = encode
        self.first, self.next = _Words(encode, "", most_words), _Words(encode, " ", most_words)
        described, self.added = os.path.splitext(path)[0] + ".json", {}
        if os.path.exists(described):
            with open(described, encoding="utf-8") as file:
                self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.load(file)["added_tokens"]}
        names = sorted(self.added, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, names))})")

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not any(name in text for name in self.added):
            return self.plain(text)
        return b"".join(self.added.get(part) or self.plain(part) for part in self.cut.split(text) if part)

    def plain(self, text: str) -> bytes:
        """The ids of a text in which no added token stands."""
        first, *rest = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.next.__getitem__, rest))
        except _Irregular:
            parts = map(self.encode, _WORD_ENDS.split(text))
            return array("I", chain.from_iterable(parts)).tobytes()

"""Fast encoding with a vocabulary file of the ``tokenizers`` library.

The ids are those that the library gives. Texts of Latin letters and common
punctuation are merged by ``tiktoken``, which is several times as fast, over
the vocabulary read from the file; all others go to ``tokenizers`` itself,
since libraries may differ in what they take for a letter or its lower case.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import count

import tiktoken
from tokenizers import Tokenizer

#: Characters on whose class and lower case all libraries agree.
_OTHER = re.compile("[^\t-\r -~À-įı-ſ‐-‧]")
#: The units that byte-level vocabularies merge within.
_BYTE_UNITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: The units of vocabularies that mark word ends, in lower case.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: Runs of white space from this length on go to ``tokenizers``: looking ahead in them takes long.
_LONG_SPACE = re.compile(r"\s{5000}")
_WORD_END = "\0"
_encoders: dict[str, "TextEncoder"] = {}


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones are themselves, others count from 256."""
    spare = count(256)
    return {chr(b) if b != 32 and chr(b).isprintable() else chr(next(spare)): b for b in range(256)}


class TextEncoder:
    """Token ids of texts as bytes: little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        letters, suffix = byte_letters(), self._tokenizer.model.end_of_word_suffix or ""
        special = {token.content for token in self._tokenizer.get_added_tokens_decoder().values()}
        #: The bytes of each token; a word's end is marked by a zero byte.
        self.token_bytes: dict[int, bytes] = {}
        for token, i in self._tokenizer.get_vocab().items():
            if token not in special:
                ends = bool(suffix) and token.endswith(suffix)
                plain = token[:-len(suffix)] if ends else token
                self.token_bytes[i] = bytes(letters[c] for c in plain) + (_WORD_END.encode() if ends else b"")
        self._words = bool(suffix)
        self._merge = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00" if suffix else _BYTE_UNITS, special_tokens={},
                                        mergeable_ranks={b: i for i, b in self.token_bytes.items()}).encode_ordinary

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def ids(self, text: str) -> list[int]:
        if _OTHER.search(text) or _LONG_SPACE.search(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        if self._words:
            text = _WORD_END.join([*_WORDS.findall(text.lower()), ""])
        return self._merge(text)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; no ids for null or empty text. Special tokens' names are ordinary text."""
        return array("I", self.ids(text)).tobytes() if text else b""


def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]

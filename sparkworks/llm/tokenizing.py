"""Byte-level BPE encoding of whole texts at corpus speed.

Encoding a long text in one call spends most of its time on splitting and bookkeeping, not
on merges. A byte-level BPE vocabulary never merges across a single space between two
non-space characters, so every text can be encoded word by word and the ids of a word looked
up when it comes again. The ids are the same as for the whole text; the tests compare them.
"""

from __future__ import annotations

import re
import struct
from functools import cache

ID_BYTES = 4  # ids are held as little-endian unsigned 32-bit integers
MAX_CACHED_WORDS = 1_000_000  # about 200 MB in each Python worker
MAX_CACHED_ENDINGS = 10_000  # short runs of punctuation and the like

_LETTERS = re.compile(r" ?[^\W\d_]+")
# Inside a word: before punctuation that follows a letter.
_CLOSING = frozenset(",.!?;:%$&*#|)")
_INNER_BOUNDARY = re.compile(r"(?<=[^\W\d_])(?=[,.!?;:%$&*#|)])")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _WordIds(dict):
    """Packed ids of each word as it stands after a space; None where a word can't stand alone."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(word)
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    Strings of special tokens inside a text become those tokens, as the library does it. With ``plain`` they
    are ordinary text, so that no text can hold a token that marks structure.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [] if plain else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._special_ids = {t: self._tokenizer.token_to_id(t).to_bytes(ID_BYTES, "little") for t in special}
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._words = _WordIds(self._encode_new)
        self._endings: dict[str, bytes] = {}
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def _encode_new(self, word: str) -> bytes | None:
        """The ids of a word that follows a space. Most are letters alone, or with one mark behind them."""
        if word.isalpha():
            return self._encode_letters(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if word[-1] in _CLOSING and word[:-1].isalpha():
            return self._words[word[:-1]] + self._encode_part(word[-1])
        return self._encode_word(" " + word)

    def _encode_letters(self, part: str) -> bytes:
        symbols = "\u0120" + part[1:] if part.isascii() and part[0] == " " else \
            part.encode().decode("latin-1").translate(self._alphabet)
        ids = [t.id for t in self._model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        letters, *rest = _INNER_BOUNDARY.split(word)
        if rest:  # the bare word is likely to come again, with other punctuation or none
            head = self._words[letters[1:]] if letters[0] == " " and letters[1:] else None
            return (head or self._encode_part(letters)) + b"".join(map(self._encode_part, rest))
        return self._encode_part(letters)

    def _encode_part(self, part: str) -> bytes:
        if part in self._endings:
            return self._endings[part]
        if _LETTERS.fullmatch(part):
            return self._encode_letters(part)
        ids = self._tokenizer.encode(part, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) < 5 and len(self._endings) < MAX_CACHED_ENDINGS:
            self._endings[part] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``, four bytes each; nothing for a null or empty text."""
        if not text:
            return b""
        if self._special and self._special.search(text):
            return b"".join([self._special_ids.get(part) or self._encode_plain(part) for part in self._special.split(text)])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._encode_word(first) + b"".join(map(self._words.__getitem__, rest))
            except TypeError:  # a word that can't stand alone
                pass
        # White space beside a space belongs together: cut at the other spaces only.
        first, *rest = _SAFE_SPACE.split(text)
        return self._encode_word(first) + b"".join([self._words[w] or self._encode_word(" " + w) for w in rest])


@cache
def encoder_for(tokenizer_file: str, plain: bool = False) -> TextEncoder:
    """The encoder of this Python process, loaded once for each file."""
    return TextEncoder(tokenizer_file, plain)

"""Tokenising whole texts with a public tokenizer, fast enough for a corpus.

Words recur, so the ids of each part of a text are kept in a dictionary and only
new parts reach the tokenizer. Texts are cut only where the tokenizer's own
pre-tokenisation always cuts, so the ids equal those of the whole text.
"""

from __future__ import annotations

import re
import sys
from array import array

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_SPACES = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
_BYTE_SPACE = "\u0120"  # how byte-level vocabularies write a space
_AFTER_LETTER = re.compile(r"(?<=\S) ")
_LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the letters of Latin-1 that are not ASCII."""
    write = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {code: write(chr(code))[0][0] for code in range(0xC0, 0x100)}


def _split_at_spaces(text: str) -> list[str]:
    """Parts between single spaces that each follow a character other than white space."""
    if any(space + " " in text for space in _SPACES):
        return _AFTER_LETTER.split(text)
    return text.split(" ")


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    For BPE over bytes. ``spaces_in_tokens``: a token may start with the space
    before its word; else white space only separates words. A special token that is
    written out in a text gets its own id, as the library does by default. At most
    twice ``max_parts`` parts are remembered: when that many are new, those not used
    since the last time are forgotten.
    """

    def __init__(self, definition: str, spaces_in_tokens: bool, max_parts: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._lead = " " if spaces_in_tokens else ""
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._letters = _byte_letters()
        self._line_end = self._encoded("\n")
        self._stops: dict[str, bytes] = {"": b""}
        self._max_parts = max_parts
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encoded(self, part: str) -> bytes:
        return array("I", self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _plain(self, line: str, mark: str) -> bytes | None:
        """Ids of a word of Latin letters with full stops and commas after it; null for anything else.

        Such a word is one pre-token that normalisation at most lowers, and the
        stops are another, so it can go straight to the model, which is several
        times faster.
        """
        word = line.rstrip(".,")
        if not _LATIN.fullmatch(word):
            return None
        stops = line[len(word):]
        if stops not in self._stops:
            self._stops[stops] = self._encoded(stops)
        if self._lower:
            word = word.lower()
        if not word.isascii():
            word = word.translate(self._letters)
        return array("I", [token.id for token in self._tokenizer.model.tokenize(mark + word)]).tobytes() + self._stops[stops]

    def _learn(self, part: str) -> None:
        """Remembers the ids of a new part. A line end between two words is a token of its own."""
        mark = _BYTE_SPACE if self._lead else ""
        if "\n" in part:
            first, *lines = part.split("\n")
            found = [self._plain(first, mark), *(self._plain(line, "") for line in lines)]
        else:
            found = [self._plain(part, mark)]
        self._recent[part] = self._encoded(self._lead + part) if None in found else self._line_end.join(found)

    def encode(self, text: str) -> bytes:
        if self._lead:
            first, *parts = _split_at_spaces(text)
            head = [self._encoded(first)]
        else:
            parts, head = text.replace("\n", " ").split(" "), []
        if len(self._recent) > self._max_parts:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        for part in set(parts):
            if part not in recent:
                if part in older:
                    recent[part] = older[part]
                else:
                    self._learn(part)
        return b"".join([*head, *map(recent.__getitem__, parts)])


_encoders: dict[tuple[int, bool, int], TextEncoder] = {}


def worker_encoder(definition: str, spaces_in_tokens: bool, max_parts: int = 500_000) -> TextEncoder:
    """This Python worker's encoder, kept from task to task with what it remembers (some 250 bytes a part)."""
    key = (hash(definition), spaces_in_tokens, max_parts)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition, spaces_in_tokens, max_parts)
    return _encoders[key]

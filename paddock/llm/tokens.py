"""Token ids of whole texts by a public word-level BPE vocabulary, fast enough for every document.

The vocabulary drops white space and never joins words across it, so a text's ids are its words'
ids in a row. Each task keeps the ids of the words it has met.
"""

from __future__ import annotations

from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

# Words kept per task before it starts afresh; about 50 MB.
CACHED_WORDS = 350_000
_LATIN = "ɐ"  # letters below it are the same in every Unicode version
_MARKS = ".,;:!?*#$%&"  # split from the letters before them
_MARK_BYTES = _MARKS.encode()


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b if b in shown else 0x100 + hidden.index(b) for b in range(256)}


class WordIds(dict):
    """Ids of words (bytes without ASCII white space), as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isalpha():  # of bytes: letters that are the same in the vocabulary
            lower = word.lower()
            ids = self._pieces(lower.decode()) if lower == word else self[lower]
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def _pieces(self, spelt: str) -> bytes:
        """Ids of a word in the vocabulary's letters that it would not split."""
        ids = [t.id for t in self.model.tokenize(spelt)]
        return pack(f"<{len(ids)}I", *ids)

    def _ids(self, word: bytes) -> bytes:
        if b"<|" in word:  # may be a special token, which is told by its case
            return self._encode(word)
        own = word.rstrip(_MARK_BYTES)
        if own != word and own[-1:].isalpha():
            return self[own] + self[word[len(own) :]]
        lower = word.lower()
        if lower != word:
            return self[lower]
        text = word.decode("utf-8", "replace").lower()
        if text.isalpha() and max(text) < _LATIN:
            return self._pieces(text.encode().decode("latin-1").translate(self.letters))
        stem = text.rstrip(_MARKS)
        if stem and stem != text and stem[-1].isalpha() and stem[-1] < _LATIN:
            own = stem.encode()
            return self[own] + self[text[len(stem) :].encode()]
        return self._encode(word)

    def _encode(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def of(self, text: bytes | None) -> bytes:
        """Ids of a whole text, four bytes each."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The vocabulary of a file, loaded once per Python process."""
    return WordIds(path)

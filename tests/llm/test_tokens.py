"""Token ids by word; all words are made up for the tests."""

from __future__ import annotations

import numpy as np

from paddock.llm.packing import tokenizer_file
from paddock.llm.tokens import WordIds


def test_new_words_before_marks_are_not_read_by_the_slow_way(monkeypatch):
    """Ids equal those of the whole tokenizer, which reads runs of marks only."""
    ids = WordIds(tokenizer_file())
    words = ["retionha***", "Erorhe,$$$", "shannté&&&", "thor#", "orblely%%%", "eaea.***"]
    expected = [np.array(ids.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    slow, encode = [], WordIds._encode
    monkeypatch.setattr(WordIds, "_encode", lambda self, word: slow.append(word) or encode(self, word))
    assert [ids.of(w.encode()) for w in words] == expected
    assert not any(c.isalpha() for word in slow for c in word.decode())

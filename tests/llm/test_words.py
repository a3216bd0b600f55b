"""Words of long texts, which are hashed piece by piece."""

import numpy as np

from hirescope.llm import text as t


def test_pieces_leave_words_as_they_are(monkeypatch):
    texts = ["", "one two  THREE\n", "x" * 500, "é ü one", "", " two", "a b c " * 100 + "end"]
    flat = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(text.encode()) for text in texts])
    inside = t.word_bytes(letters_and_digits=False)
    whole = t.words(flat, offsets, inside)
    assert np.diff(whole[3]).tolist() == [len(text.split()) for text in texts]
    for size in (1, 7, 100):
        monkeypatch.setattr(t, "SLICE_BYTES", size)
        assert all((a == b).all() for a, b in zip(whole, t.words(flat, offsets, inside)))

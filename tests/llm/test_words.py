import tracemalloc

import numpy as np
import pyarrow as pa

from alarmscope.llm import words


def test_hashes_do_not_depend_on_where_text_is_cut(monkeypatch):
    texts = pa.array(["one two  three", None, "", "TWO " + "long" * 30, "é one"])
    whole = words.word_hashes(words.split_words(texts))
    assert len(whole) == 7 and whole[1] == whole[3] and whole[0] == whole[6] and len(np.unique(whole)) == 5
    for size in (1, 7, 64):
        monkeypatch.setattr(words, "HASHED_BYTES", size)
        assert np.array_equal(words.word_hashes(words.split_words(texts)), whole)
    assert len(words.word_hashes(words.split_words(pa.array(["", None])))) == 0


def test_hashing_takes_little_more_room_for_more_text():
    found = words.split_words(pa.array([("x" * 99 + " ") * 40_000]))
    tracemalloc.start()
    words.word_hashes(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * len(found.data)

"""Word hashes tell words apart wherever they stand and however texts are cut."""

import re
import string

from hypothesis import given
from hypothesis import strategies as st

from clickpulse.llm.common import WORD_PATTERN, WordHashes

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
whole, in_blocks = WordHashes(), WordHashes(block=8)


@given(st.lists(st.text("abAB é\t\n\v\f\r\x1c.", max_size=60), max_size=8))
def test_equal_hashes_mean_equal_words(texts):
    seen = {}
    for text in texts:
        found = whole(text).tolist()
        assert found == in_blocks(text).tolist()
        for word, value in zip(re.findall(WORD_PATTERN, text.translate(LOWER)), found, strict=True):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_null_and_blank_texts_have_no_words():
    assert [len(whole(text)) for text in (None, "", " \n")] == [0, 0, 0]

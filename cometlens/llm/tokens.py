"""Token ids of whole texts, as little-endian 32-bit numbers.

The vocabulary's tokenizer drops white space and never joins words across it, so
a text's ids are those of its words one after another.  Words are looked up in a
table that each Python worker fills as it reads and keeps for its next task.  The
vocabulary has no capitals and never joins a letter with the full stop or comma
after it, so those forms need no entry of their own.  That holds for letters that
stay one letter when lower-cased and normalised; other scripts have letters that
end in a mark, which does join, so only the Latin letters up to U+00FF are split.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

END_ID = np.array([1], "<u4").tobytes()

# The table is emptied when it holds this many words.
MOST_WORDS = 600_000


@cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The worker's table for one vocabulary."""
    return WordTokenizer(tokenizer_file)


class WordTokenizer(dict):
    """Maps words to the bytes of their ids; called with a text, returns the bytes of the text's ids."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and word[-2] <= "\u00ff" and word[-2].isalpha():
            return self[word[:-1]] + self[word[-1]]
        if word.isascii() and word != word.lower() and "<|" not in word:
            return self[word.lower()]
        if word.isascii() and word.isalpha():  # nothing to normalise or split
            ids = [token.id for token in self.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def __call__(self, text: str | None) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

"""Token ids of whole texts from a public tokenizer file, word by word.

The tokenizer never joins characters across white space, so a text's ids are
those of its words in turn. Words repeat, so each worker process keeps the ids
of words it has met and asks the tokenizers library only for new ones.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts; ids are unsigned 32-bit little-endian numbers in bytes.
    Strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str, memory_bytes: int = 400_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Spelling that the tokenizer ignores need not be remembered twice.
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.memory_bytes = memory_bytes
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text in UTF-8; null counts as empty."""
        words = [((text or b"").lower() if self.folds_case else text or b"").split() for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if self.held > self.memory_bytes:
            self.known, self.held = {}, 0
            new = list(set(chain.from_iterable(words)))
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            ids = [np.array(x.ids, "<u4").tobytes() for x in found]
            self.known.update(zip(part, ids))
            self.held += sum(map(len, part)) + sum(map(len, ids)) + 180 * len(part)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One per worker process and file."""
    return WordTokenizer(path)

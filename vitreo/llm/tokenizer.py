"""A tokenizer file applied word by word, so that a repeated word is encoded once per worker.

Tokenizers that drop white space and never let a token span it give the same ids for a text
as for its white-space separated words one after the other. Texts may then be cut at any
ASCII white space, and the ids of a word can be kept and reused.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np


class WordTokenizer:
    """The ids and decoded form of words under the tokenizer file at ``path``.

    At most ``keep`` distinct words are remembered; beyond that the memory starts afresh.
    """

    def __init__(self, path: str, keep: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids(" a\n b") != self._ids("a") + self._ids("b") or self.tokenizer.decoder is not None:
            raise ValueError(f"{path}: tokens of this tokenizer depend on white space between words")
        self.keep = keep
        self.ids: dict[bytes, bytes] = {}
        self.lengths: dict[str, int] = {}
        self.tokens = np.array([self.tokenizer.id_to_token(i) or "" for i in range(self._largest_id() + 1)], object)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _largest_id(self) -> int:
        return max(self.tokenizer.get_vocab(with_added_tokens=True).values())

    def _encoded(self, words: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Ids of many words, with the number of ids of each, a thousand words at a time."""
        for start in range(0, len(words), 1000):
            part = words[start:start + 1000]
            made = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            yield np.array(made.ids, "<u4"), np.bincount(np.array(made.word_ids, np.int64), minlength=len(part))

    def learn(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Word -> ids (little-endian unsigned 32-bit) for at least the given words."""
        wanted = set(words)
        if len(self.ids) + len(wanted) > self.keep:
            self.ids = {}
        new = list(wanted.difference(self.ids))
        at = 0
        for ids, counts in self._encoded([w.decode() for w in new]):
            raw, ends = ids.tobytes(), (counts.cumsum() * 4).tolist()
            self.ids.update(zip(new[at:], (raw[s:e] for s, e in zip([0, *ends], ends))))
            at += len(ends)
        return self.ids

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each of the given distinct words."""
        if len(self.lengths) + len(words) > self.keep:
            self.lengths = {}
        new = [w for w in words if w not in self.lengths]
        at = 0
        for _, counts in self._encoded(new):
            self.lengths.update(zip(new[at:], counts.tolist()))
            at += len(counts)
        return np.fromiter(map(self.lengths.__getitem__, words), np.int64, len(words))

    def decode(self, ids: np.ndarray) -> str:
        """Without a decoder step the library joins the tokens by one space."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One instance per Python worker, shared by the tasks that the worker runs."""
    return WordTokenizer(path)

"""Byte-level BPE over whole columns of text.

A byte-level tokenizer first cuts text into words, each with the blank before
it, and then encodes every word by itself.  Here the cut runs over a block of
texts at once in NumPy, and the ``tokenizers`` library encodes only words that
were not seen before.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from pricelake.llm.hashes import word_hashes
from pricelake.llm.text_blocks import ragged_ranges

UNKNOWN, WHITE, LETTER, NUMBER, OTHER = 255, 0, 1, 2, 3


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class WordSplitter:
    """Cuts texts into the words of a byte-level tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def _kind(self, character: str) -> int:
        """The class of a character, learnt from what the tokenizer joins it with."""
        for kind, other in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self.cut(other + character)) == 1:
                return kind
        return WHITE

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        new = kinds == UNKNOWN
        if new.any():
            for point in np.unique(points[new]):
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        return kinds

    def word_starts(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Positions where words start; ``bounds`` are those of the texts."""
        n = len(points)
        if not n:
            return np.zeros(0, np.int64)
        kinds = self._kinds_of(points)
        first = np.zeros(n + 1, bool)
        first[bounds] = True
        start = first.copy()
        start[1:n] |= kinds[1:] != kinds[:-1]
        # The last white-space character before a word stands alone; a blank joins the word.
        white = kinds == WHITE
        last = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:n])
        start[last] = True
        start[last[points[last] == ord(" ")] + 1] = False
        self._contractions(points, kinds, first, start)
        return np.flatnonzero(start[:n])

    @staticmethod
    def _contractions(points: np.ndarray, kinds: np.ndarray, first: np.ndarray, start: np.ndarray) -> None:
        """English endings such as 's and 'll are words of their own."""
        n = len(points)
        quote = np.flatnonzero((points == ord("'")) & start[:n])
        quote = quote[quote + 1 < n]
        quote = quote[start[quote + 1] & ~first[quote + 1] & (kinds[quote + 1] == LETTER)]
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            k = len(ending)
            at = quote[quote + k < n]
            for i, letter in enumerate(ending, 1):
                at = at[(points[at + i] == ord(letter)) & ~first[at + i]]
            start[at + 1] = False
            start[at + k + 1] = True


class WordIds:
    """Token ids of distinct words, looked up by word hash."""

    def __init__(self, keys: np.ndarray | None = None, counts: np.ndarray | None = None, ids: np.ndarray | None = None):
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        if keys is not None:
            self.add(keys, counts, ids)

    def size(self) -> int:
        """Bytes that the table takes."""
        return sum(x.nbytes for x in (self.keys, self.slots, self.starts, self.counts, self.ids))

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Add words that the table lacks."""
        slots = np.arange(len(keys)) + len(self.counts)
        ends = np.cumsum(counts)
        self.starts = np.concatenate([self.starts, ends - counts + len(self.ids)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.slots = np.insert(self.slots, at, slots[order])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every word, -1 where the table lacks it."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.slots[at], -1)

    def extended(self, counts: np.ndarray, ids: np.ndarray) -> WordIds:
        """This table with more words in the slots after its own, found by slot only."""
        more = WordIds()
        more.starts = np.concatenate([self.starts, np.cumsum(counts) - counts + len(self.ids)])
        more.counts = np.concatenate([self.counts, counts])
        more.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        return more

    def spell(self, slots: np.ndarray) -> np.ndarray:
        """The ids of the words in these slots, one word after another."""
        return self.ids[ragged_ranges(self.starts[slots], self.counts[slots])]


class ByteBpe:
    """Encodes blocks of texts; keeps the ids of known words in about ``most_bytes`` until it is told to forget them."""

    def __init__(self, tokenizer_json: str, most_bytes: int = 24 << 20):
        spec = json.loads(tokenizer_json)
        cutter = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space"):
            raise ValueError("a byte-level tokenizer without normalizer and prefix blank is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = np.array([letter for _, letter in sorted(byte_letters().items())], np.uint32)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.splitter = WordSplitter(self.tokenizer)
        self.kind_of_ids = np.min_scalar_type(self.tokenizer.get_vocab_size())
        self.most_bytes = most_bytes
        self.known = WordIds()

    def forget(self) -> None:
        """Give back the memory of known words, at the end of a task at the latest: a worker lives longer."""
        self.known = WordIds()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of words that the splitter cut, and all their ids."""
        data = np.frombuffer("".join(words).encode(), np.uint8)
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = characters[np.cumsum([0, *map(len, words)])].tolist()
        text = self.letters[data].tobytes().decode("utf-32-le")
        merge = self.model.tokenize
        return self._flat([[t.id for t in merge(text[a:b])] for a, b in zip(ends, ends[1:])])

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of whole texts, which may spell out added tokens, and all their ids."""
        return self._flat([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    @staticmethod
    def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts, np.fromiter((i for ids in found for i in ids), np.uint32, int(counts.sum()))

    def holds_added_token(self, text: str) -> bool:
        """Whether a text spells out one of the tokenizer's added tokens."""
        return any(token in text for token in self.added)

    def encode_block(self, text: str, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one after another, and the number of ids of each text."""
        if self.holds_added_token(text):
            return self.encode_texts([text[a:b] for a, b in zip(bounds[:-1], bounds[1:])])[::-1]
        starts = self.splitter.word_starts(points, bounds)
        ids, counts = self.encode_words_once(text, points, np.append(starts, len(points)))
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def encode_words_once(self, text: str, points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words between ``ends``, and the number of ids of each; known words are looked up."""
        distinct, at, which = np.unique(
            word_hashes(points, ends[:-1]), return_index=True, return_inverse=True
        )
        if self.known.size() > self.most_bytes:
            self.forget()
        slots = self.known.find(distinct)
        new = np.flatnonzero(slots < 0)
        if len(new):
            self.known.add(distinct[new], *self.encode_words([text[ends[i] : ends[i + 1]] for i in at[new]]))
            slots = self.known.find(distinct)
        slots = slots[which]
        return self.known.spell(slots), self.known.counts[slots]


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> ByteBpe:
    """One encoder for each Python worker, kept between tasks."""
    return ByteBpe(tokenizer_json)

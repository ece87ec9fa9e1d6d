"""Token ids of whole documents, from a public tokenizer file.

The tokenizer works word by word, so each worker process encodes a word once and looks it
up afterwards. Results equal those of encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.words import slices, words_of

#: Workers outlive their tasks, and so do the words they know: about 30 bytes each.
KNOWN_WORDS = 1_000_000
_CHUNK = 20_000
_SLOT_BITS = 22


class _WordIds:
    """A tokenizer and the ids of the words seen so far, at most about ``KNOWN_WORDS`` of them."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Texts that spell out a special token are encoded whole.
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        # Word 0 stands for "unknown". A slot leads to one word; words whose slot is taken are kept sorted aside.
        self.slots = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self.keys = np.zeros(1, dtype=np.uint64)
        self.starts, self.sizes, self.ids = np.zeros(1, np.int32), np.zeros(1, np.int32), np.zeros(0, np.int32)
        self.spare_keys, self.spare = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[keys >> np.uint64(64 - _SLOT_BITS)]
        missed = np.flatnonzero(self.keys[at] != keys)
        if len(missed):
            at[missed] = 0
            if len(self.spare):
                wanted = keys[missed]
                place = np.minimum(np.searchsorted(self.spare_keys, wanted), len(self.spare) - 1)
                hit = self.spare_keys[place] == wanted
                at[missed[hit]] = self.spare[place[hit]]
        return at

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        starts, sizes, ids, total = [self.starts], [self.sizes], [self.ids], len(self.ids)
        for at in range(0, len(words), _CHUNK):
            chunk = words[at : at + _CHUNK]
            found = self.tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in chunk[:-1])])
            word = np.searchsorted(begins, [start for start, _ in found.offsets], side="right") - 1
            count = np.bincount(word, minlength=len(chunk))
            starts.append((total + np.cumsum(count) - count).astype(np.int32))
            sizes.append(count.astype(np.int32))
            ids.append(np.array(found.ids, dtype=np.int32))
            total += len(ids[-1])
        number = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        self.keys = np.concatenate([self.keys, keys])
        self.starts, self.sizes, self.ids = np.concatenate(starts), np.concatenate(sizes), np.concatenate(ids)
        slot = keys >> np.uint64(64 - _SLOT_BITS)
        free = self.slots[slot] == 0
        self.slots[slot[free]] = number[free]
        aside = self.slots[slot] != number
        self.spare_keys, self.spare = np.append(self.spare_keys, keys[aside]), np.append(self.spare, number[aside])
        order = np.argsort(self.spare_keys)
        self.spare_keys, self.spare = self.spare_keys[order], self.spare[order]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and the bounds of each text in them."""
        words = words_of(texts, lower=True, marks=True)
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        at = self.find(words.hashes)
        new = np.flatnonzero(at == 0)
        if len(new):
            keys, first = np.unique(words.hashes[new], return_index=True)
            first = new[first]
            data = words.data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
            self.learn(keys, [data[a:b].decode() for a, b in spans])
            at[new] = self.find(words.hashes[new])
        # The end id follows the last word of each text as a word of its own.
        starts = np.insert(self.starts[at].astype(np.int64), words.first[1:], len(self.ids))
        sizes = np.insert(self.sizes[at], words.first[1:], 1)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.append(self.ids, np.int32(end_id))
        flat = ids[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
        return flat, bounds[words.first + np.arange(len(words.first))]

    def encode_whole(self, text: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        ids = [*self.tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        return np.array(ids, dtype=np.int32), np.array([0, len(ids)])


_tokenizer = lru_cache(maxsize=1)(_WordIds)


def encoded(batch: pa.RecordBatch, path: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batch, the ids of their ``text`` in one array, and each row's bounds in it.

    Every text is closed by ``end_id``; a null text counts as empty.
    """
    tokenizer = _tokenizer(path)
    for part in slices(batch):
        texts = part.column("text")
        spelled = np.zeros(len(texts), dtype=bool)
        for token in tokenizer.special:
            spelled |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(spelled[1:] | spelled[:-1]) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            piece = part.slice(a, b - a)
            whole = spelled[a]
            yield piece, *(tokenizer.encode_whole(texts[a].as_py(), end_id) if whole else tokenizer.encode(texts.slice(a, b - a), end_id))

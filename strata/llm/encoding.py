"""Token ids of whole texts, encoding each distinct word once.

Both kinds of vocabulary used here (byte-level BPE and word-end BPE) split a
text before every white space that follows a visible character, and between a
letter and the sign after it. So the ids of a text are those of its words, white
space included, and signs, one after the other.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from strata.llm.columns import kept_in_stage, ranges, utf8

TEXT_BYTES = 8 << 20  # best encoded at once; more text has fewer distinct words for its size
WORDS_KEPT = 600_000  # distinct words whose ids a worker remembers, about 100 MB

# Words that can be encoded in one text and told apart by their length: white space in front
# and none at the end, and only letters whose lower case is as long.
_JOINABLE = re.compile("[\\t-\\r ][\\t-\\r -~\u00c0-\u00ff]*[!-~\u00c0-\u00ff]")
_SPACE = re.compile("[\\t-\\r ]+")


class WordEncoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.lengths = np.array([len((self.tokenizer.id_to_token(i) or "").removesuffix(suffix))
                                 for i in range(self.vocabulary)], np.int64)
        self.keeps_space = len(self.tokenizer.encode(" ", add_special_tokens=False)) > 0
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget_others(self, words: list[str]) -> None:
        """Remember only those of the given words that are known: common words are among
        those of any text, so they needn't be encoded again."""
        kept = [word for word in words if word in self.known]
        at = np.fromiter(map(self.known.__getitem__, kept), np.int64, len(kept))
        lengths = self.starts[at + 1] - self.starts[at]
        self.ids = self.ids[ranges(self.starts[at], lengths)]
        self.starts = np.append(0, np.cumsum(lengths))
        self.known = dict(zip(kept, range(len(kept))))

    def _learn(self, words: list[str]) -> None:
        joinable, single = [], []
        for word in words:
            (joinable if _JOINABLE.fullmatch(word) else single).append(word)
        for start in range(0, len(joinable), 2000):
            part = joinable[start:start + 2000]
            if not self._learn_joined(part):
                single += part
        for start in range(0, len(single), 2000):
            part = single[start:start + 2000]
            ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(
                part, add_special_tokens=False)]
            self._keep(part, np.array([i for word in ids for i in word], np.uint32),
                       np.array([len(word) for word in ids]))

    def _learn_joined(self, words: list[str]) -> bool:
        """Encode words as one text; a token stands for as many bytes as it has letters."""
        ids = np.array(self.tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        seen = words if self.keeps_space else [_SPACE.sub("", word) for word in words]
        ends = np.cumsum([len(word.encode()) for word in seen])
        reached = np.cumsum(self.lengths[ids])
        at = np.searchsorted(reached, ends)
        if at[-1] != len(ids) - 1 or (reached[at] != ends).any():
            return False
        self._keep(words, ids, np.diff(at, prepend=-1))
        return True

    def _keep(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.new_lengths.append(lengths)
        self.new_ids.append(ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the n + 1 offsets of the texts."""
        data, offsets = utf8(texts)
        words, first = self.split(data, offsets)
        distinct = words.dictionary_encode()
        spelled = distinct.dictionary.to_pylist()
        new = [word for word in spelled if word not in self.known]
        if len(self.known) + len(new) > WORDS_KEPT:
            self._forget_others(spelled)
        if new:
            self.new_ids, self.new_lengths = [self.ids], []
            self._learn(new)
            self.ids = np.concatenate(self.new_ids)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(
                np.concatenate(self.new_lengths)))
        at = np.fromiter(map(self.known.__getitem__, spelled), np.int64, len(spelled))
        at = at[distinct.indices.to_numpy()]
        lengths = self.starts[at + 1] - self.starts[at]
        before = np.concatenate([[0], np.cumsum(lengths)])[first]
        ends = before + np.arange(len(before))
        out = np.empty(ends[-1], np.uint32)
        is_end = np.zeros(len(out), bool)
        is_end[ends[1:] - 1] = True
        out[is_end] = end_id
        out[~is_end] = self.ids[ranges(self.starts[at], lengths)]
        return out, ends

    @staticmethod
    def split(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the n + 1 positions of each text's first word.

        A word starts at an ASCII white space after an ASCII letter, digit or
        sign, or after a two-byte letter, and at an ASCII sign after a Latin letter.
        Other places are left whole: their ids are right too, only less often shared.
        """
        space = (data == 32) | ((data >= 9) & (data <= 13))
        visible = (data > 32) & (data < 127)
        letter = (data | 32) - np.uint8(97) < 26
        sign = visible & ~letter & ((data < 48) | (data > 57))
        second = (data[1:] >= 128) & (data[:-1] >= 0xC3)
        visible[1:] |= second & (data[:-1] <= 0xDF)
        # U+00C0 to U+027F are letters but for the signs of multiplication and division.
        letter[1:] |= second & (data[:-1] <= 0xC9) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        start = np.zeros(len(data) + 1, bool)
        start[1:-1] = (space[1:] & visible[:-1]) | (sign[1:] & letter[:-1])
        start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        start[-1] = False
        starts = np.flatnonzero(start)
        bounds = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        return words, np.searchsorted(starts, offsets)


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once for all tasks that a worker runs in a stage."""
    return kept_in_stage(path, lambda: WordEncoder(path))

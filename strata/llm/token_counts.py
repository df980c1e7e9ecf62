"""Token counts of a unigram vocabulary, scored once per shared word prefix.

The tokens of a word are its segmentation into vocabulary pieces with the best
total score. Distinct words are inserted into a trie. A node holds the best
score and token count of the prefix that ends there, computed from the nodes
above it, so words that start alike share that work, and the node at a word's
end holds the word's count.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.columns import slices, utf8
from strata.llm.encoding import TEXT_BYTES, WordEncoder
from strata.llm.packing import documents_to_encode

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
NODES_KEPT = 500_000
LONG_WORD = 10_000  # characters from which a word is counted without keeping its prefixes
WORDS_KEPT = 600_000


class PrefixTrie:
    """Counts the tokens of words; ``scores`` maps pieces to log probabilities.

    A character without a piece counts as its UTF-8 bytes if the vocabulary has
    ``byte_pieces``, and else as one token.
    """

    def __init__(self, scores: dict[str, float], byte_pieces: bool = False):
        self.scores, self.byte_pieces = scores, byte_pieces
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def insert(self, word: str) -> int:
        """Token count of a word, kept at the word's last node."""
        if len(word) >= LONG_WORD:
            return self._count_long(word)
        if len(self.best) > NODES_KEPT:
            self.clear()
        node, path = 0, [0]
        for end, letter in enumerate(word, 1):
            child = self.children.get((node, letter))
            if child is None:
                child = self.children[node, letter] = len(self.best)
                score = self.best[node] + self.unknown
                tokens = self.tokens[node] + self._unknown_tokens(letter)
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(word[start:end])
                    if piece is not None and self.best[path[start]] + piece > score:
                        score = self.best[path[start]] + piece
                        tokens = self.tokens[path[start]] + 1
                self.best.append(score)
                self.tokens.append(tokens)
            node = child
            path.append(node)
        return self.tokens[node]

    def _unknown_tokens(self, letter: str) -> int:
        return len(letter.encode()) if self.byte_pieces else 1

    def _count_long(self, word: str) -> int:
        """As ``insert``, but only the prefixes that a piece can continue are held."""
        recent = deque([(0.0, 0)], maxlen=self.longest)  # score and tokens, newest last
        for end, letter in enumerate(word, 1):
            score, tokens = recent[-1]
            best = score + self.unknown, tokens + self._unknown_tokens(letter)
            for start, (score, tokens) in enumerate(recent, end - len(recent)):
                piece = self.scores.get(word[start:end])
                if piece is not None and score + piece > best[0]:
                    best = score + piece, tokens + 1
            recent.append(best)
        return recent[-1][1]


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with log probabilities by Zipf's law.

    The file orders pieces by frequency but has no probabilities; a piece at
    rank r gets the score -log(r). Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank) for rank, i in enumerate(plain, 1)}


def has_byte_pieces(path: str) -> bool:
    """Whether a sentencepiece file spells unknown characters as bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return any(model.is_byte(i) for i in range(model.get_piece_size()))


@lru_cache(maxsize=1)
def word_trie(path: str) -> tuple[PrefixTrie, dict[str, tuple[int, int]]]:
    """A worker's trie, and the number of words and tokens of each piece of text it has met."""
    return PrefixTrie(piece_scores(path), has_byte_pieces(path)), {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_words``, ``n_tokens``.

    Words are split at white space and start with the piece file's word mark.
    A null, empty or blank text has no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = word_trie(vocabulary)
        for batch in slices(batches, "text", TEXT_BYTES):
            chunks, first = WordEncoder.split(*utf8(batch["text"]))
            distinct = chunks.dictionary_encode()
            spelled = distinct.dictionary.to_pylist()
            if len(known) + len(spelled) > WORDS_KEPT:
                known.clear()
            for chunk in spelled:
                if chunk not in known:
                    found = chunk.split()
                    known[chunk] = len(found), sum(trie.insert(WORD_START + w) for w in found)
            each = np.array([known[chunk] for chunk in spelled], np.int64).reshape(-1, 2)
            total = np.zeros((len(chunks) + 1, 2), np.int64)
            np.cumsum(each[distinct.indices.to_numpy()], axis=0, out=total[1:])
            words, tokens = np.diff(total[first], axis=0).T
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(words),
                                   "n_tokens": pa.array(tokens)})

    return documents_to_encode(docs).mapInArrow(count, "doc_id long, n_words long, n_tokens long")

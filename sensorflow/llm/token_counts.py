"""Counting the tokens of documents under a unigram vocabulary.

The best segmentation of a word is found by dynamic programming over its
prefixes. Words share prefixes, so each partition keeps its distinct words in a
trie whose nodes hold the best score of their prefix and its number of tokens:
a shared prefix is scored once, and a known word costs one lookup.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
# Nodes and words kept by one task before its trie starts afresh.
TRIE_NODES = 2_000_000
# Longer words (runs of text without spaces) are scored on the spot and not kept.
KEPT_CHARACTERS = 64


def load_pieces(path: str) -> dict[str, float]:
    """Log probabilities of a piece vocabulary, by Zipf's law from the pieces' ranks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [
        i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    scale = math.log(sum(1 / (r + 2) for r in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(r + 2) - scale for r, i in enumerate(ranked)}


class PrefixTrie:
    """Best scores and token counts of all prefixes seen.

    A character that no piece covers counts as one token for each of its UTF-8
    bytes, at a score below every piece. Of equal scores the one with fewer
    tokens is taken.
    """

    def __init__(self, pieces: dict[str, float]):
        self.byte_score = min(pieces.values(), default=0.0) - 10.0
        # Every ending of a piece, with the piece's score if it is one itself.
        self.endings: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self.endings.update(pieces)
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}  # node and character, to the node below
        self.scores, self.tokens = array("d", [0.0]), array("i", [0])

    def count(self, word: str) -> int:
        """Tokens of the best segmentation of ``word``."""
        keep = len(word) <= KEPT_CHARACTERS
        node, scores, tokens = 0, [0.0], [0]
        for end, character in enumerate(word, 1):
            edge = node * 0x110000 + ord(character)
            node = self.children.get(edge, -1) if node >= 0 else -1
            if node >= 0:
                scores.append(self.scores[node])
                tokens.append(self.tokens[node])
                continue
            self._step(word, end, scores, tokens)
            if keep:
                self.children[edge] = node = len(self.scores)
                self.scores.append(scores[end])
                self.tokens.append(tokens[end])
        return tokens[-1]

    def _step(self, word: str, end: int, scores: list[float], tokens: list[int]) -> None:
        """Add the best score of the prefix of ``end`` characters, from those of shorter ones."""
        size = len(word[end - 1].encode("utf-8", "surrogatepass"))
        best, fewest = scores[end - 1] + size * self.byte_score, tokens[end - 1] + size
        get = self.endings.get
        for start in range(end - 1, -1, -1):
            gain = get(word[start:end], False)
            if gain is False:
                break
            if gain is not None:
                score = scores[start] + gain
                if score > best or score == best and tokens[start] + 1 < fewest:
                    best, fewest = score, tokens[start] + 1
        scores.append(best)
        tokens.append(fewest)


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Words and tokens of every document: doc_id, n_words, n_tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by white space, which is no token itself; each starts with the
    mark that the vocabulary uses for a word's start. A null or empty text has
    none. Repeated rows are counted each. An empty table gives an empty result.
    Nothing is shuffled: each task counts the documents it reads.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PrefixTrie(pieces), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"].to_pylist():
                parts = (text or "").split()
                total = 0
                for word in parts:
                    n = known.get(word)
                    if n is None:
                        n = trie.count(WORD_START + word)
                        if len(word) < KEPT_CHARACTERS:
                            known[word] = n
                    total += n
                words.append(len(parts))
                tokens.append(total)
                if len(trie.scores) + len(known) > TRIE_NODES:
                    trie.clear()
                    known.clear()
            yield pa.record_batch(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
            )

    wanted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint")

"""Token counts of documents under a unigram vocabulary.

Different words share most of their beginnings.  Each task keeps the words it meets in a trie; a node
holds the best score with which the vocabulary's pieces spell the text from the root to it, and the
number of pieces.  The score of a beginning is computed once, when the first word with it comes, and
the count at a word's last node answers for all its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# A trie, or a table of finished words, that outgrows this is started anew, so a task's memory does
# not depend on its input.
MAX_NODES = 400_000
MAX_WORDS = 1_000_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece vocabulary.

    Merge vocabularies hold ranks instead; a piece's probability is then taken to fall with its
    rank (Zipf's law).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in pieces}
    if all(float(s).is_integer() for s in scores.values()):
        total = math.log(sum(1 / (2 - s) for s in scores.values()))
        scores = {p: -math.log(2 - s) - total for p, s in scores.items()}
    return scores


class Trie(dict):
    """Pieces in the best spelling of each word asked for; the trie itself holds all their beginnings."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character outside the vocabulary becomes its UTF-8 bytes, which is worse than any piece.
        self.byte = min(scores.values(), default=0.0) - 10
        self._restart(0.0, 0)

    def _restart(self, score: float, pieces: int) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0, score]
        self.pieces = [0, pieces]

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        node, best, pieces = 0, [0.0], [0]
        for end, char in enumerate(word, 1):
            child = self.children.get((node, char))
            if child is None:
                if len(self.best) > MAX_NODES:
                    # The rest of this word hangs on a node that no other word reaches.
                    self._restart(best[-1], pieces[-1])
                    node = 1
                score, count = self._forward(word, end, best, pieces)
                child = self.children[node, char] = len(self.best)
                self.best.append(score)
                self.pieces.append(count)
            node = child
            best.append(self.best[node])
            pieces.append(self.pieces[node])
            if len(best) > 8 * self.longest:
                del best[: -self.longest], pieces[: -self.longest]
        self[word] = pieces[-1]
        return pieces[-1]

    def _forward(self, word: str, end: int, best: list[float], pieces: list[int]) -> tuple[float, int]:
        """Best score and count up to ``end``; the lists hold those of the places before it."""
        size = len(word[end - 1].encode("utf-8", "surrogatepass"))
        score, count = best[-1] + self.byte * size, pieces[-1] + size
        for back in range(1, min(len(best), self.longest) + 1):
            own = self.scores.get(word[end - back : end])
            if own is not None and best[-back] + own > score:
                score, count = best[-back] + own, pieces[-back] + 1
        return score, count


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text, any others).

    Words are runs without white space and start with the vocabulary's space mark.  Null and empty
    texts have 0 of both.
    """
    scores = unigram_scores(model_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(scores)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                own = (text.as_py() or "").split()
                words.append(len(own))
                # Words are joined with their marks at once, which is faster than one by one.
                tokens.append(sum(map(trie.__getitem__, (SPACE + f" {SPACE}".join(own)).split(" "))) if own else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(count, schema)

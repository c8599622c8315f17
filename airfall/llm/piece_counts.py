"""How many pieces a unigram tokenizer splits each text into, without making the pieces.

An Aho-Corasick automaton lists all vocabulary matches of a word.  Dynamic
programming carries, per position, the best score and its number of pieces.
Ties follow the tokenizer: a later candidate must be strictly better, so the
longest piece wins.  Words repeat, so the count of a word and the spaces before
it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_REMEMBERED = 1_000_000
#: A word with all spaces before it, as pieces can hold several; a line break begins a new part.
_PARTS = re.compile(r" *[^ \n]+| +|\n[^ \n]*")


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without control, byte and unknown pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_byte, model.is_unknown, model.is_unused)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


class PieceCounter(dict):
    """Maps a word, with the spaces before it, to its number of pieces; characters outside the vocabulary count one per UTF-8 byte."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY

    def __reduce__(self):
        return PieceCounter, (self._vocabulary,)

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        marked = word.replace(" ", SPACE)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(len(marked) + 1)]
        for last, match in self._automaton.iter(marked):  # longest first for each end
            matches[last + 1].append(match)
        best, pieces = [0.0], [0]
        for end in range(1, len(marked) + 1):
            top, count, single = None, 0, False
            for length, score in matches[end]:
                total = best[end - length] + score
                if top is None or total > top:
                    top, count = total, pieces[end - length] + 1
                single = length == 1
            if not single and (top is None or best[-1] + self._unknown > top):
                top, count = best[-1] + self._unknown, pieces[-1] + len(marked[end - 1].encode("utf-8", "surrogatepass"))
            best.append(top)
            pieces.append(count)
        self[word] = pieces[-1]
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of the whole text, which gets one more space in front."""
        return sum(map(self.__getitem__, _PARTS.findall(" " + text))) if text else 0


def _count(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value  # stays with the worker process, and so do the counts it remembers
        for batch in batches:
            counts = [counter.count(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_pieces"])

    return run


def count_pieces(documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_pieces) for every document under the vocabulary's unigram model.

    Null and empty texts have 0 pieces.  Ids are bigints; other columns are
    ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_count(documents.sparkSession.sparkContext.broadcast(PieceCounter(read_vocabulary(vocabulary_path)))), "id long, n_pieces long")

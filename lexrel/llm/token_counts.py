"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character. Going from
left to right, the best score of any split that ends there and its number of pieces are all
that is carried. Ties are decided as unigram tokenizers do: of equal scores, the piece that
begins first stays. A character that no piece covers costs more than any piece; it counts as its
UTF-8 bytes if the vocabulary has pieces for bytes, else a run of such characters is one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Counts of words that a task remembers before it starts anew.
REMEMBERED = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores (log probabilities); whether bytes have pieces of their own."""

    pieces: dict[str, float]
    bytes_fall_back: bool


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Pieces and scores of a SentencePiece file, by default the one in the folder that the
    environment variable TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
    return Vocabulary(pieces, any(model.is_byte(i) for i in ids))


@dataclass
class PieceCounter:
    """Counts pieces word by word where no piece goes on after a space, else text by text."""

    vocabulary: Vocabulary
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(self.vocabulary.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.vocabulary.pieces)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart and self.vocabulary.bytes_fall_back else "(?s).+")

    def count(self, text: str | None) -> int:
        """Pieces of a text; 0 for a null or empty one."""
        if not text:
            return 0
        total = 0
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            pieces = self.known.get(part)
            if pieces is None:
                pieces = self._best_split(part)
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if len(part) < 100:
                    self.known[part] = pieces
            total += pieces
        return total

    def _best_split(self, text: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ends[end].append(piece)
        scores, counts, open_unknown = [0.0], [0], [False]
        for end, found in enumerate(ends):
            best, pieces, unknown = None, 0, False
            for length, score in sorted(found, reverse=True):
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, pieces = total, counts[end + 1 - length] + 1
            if not any(length == 1 for length, _ in found):
                total = scores[end] + self.unknown
                if best is None or total > best:
                    own = len(text[end].encode("utf-8", "replace")) if self.vocabulary.bytes_fall_back else int(not open_unknown[end])
                    best, pieces, unknown = total, counts[end] + own, True
            scores.append(best)
            counts.append(pieces)
            open_unknown.append(unknown)
        return counts[-1]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens) for every document; null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = pa.array([counter.count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), counts], [id_col, "n_tokens"])

    rows = documents.select(F.col(id_col), F.col("text").cast("string"))
    return rows.mapInArrow(count, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens long")

"""Encoding to and decoding from the pieces of a SentencePiece model, in NumPy.

A text is cut into words at the marks that stand for spaces; no piece reaches
over such a cut.  All new words of a batch that have the same length advance
together: hashes of all their substrings of one length are looked up in the
sorted hashes of the pieces.

What follows depends on what the model was made for.  A unigram model wants
the segmentation with the greatest sum of scores: a Viterbi search takes the
best score of each end position over all words at once and stores a pointer
back to where its piece began.  A merge model wants the neighbours with the
best score joined first, again and again: each step takes that maximum in
all words at once.  A Viterbi search over merge scores would cut most texts
elsewhere than the model's own encoder does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.tokens import vocabulary_path
from txmetrics.sources.tables import table_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: A character without a piece scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered by a worker before it starts anew, and cells of a batch of words of one length.
REMEMBERED, CELLS = 250_000, 1 << 18
#: Characters of text that are cut into words at a time.
BATCH_CHARS = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Code points as well-spread 64-bit numbers."""
    x = codes.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(1)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0x94D049BB133111EB)


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


class PieceModel:
    """The pieces of a model file, ready for encoding and decoding."""

    def __init__(self, path: str, merges: bool = True):
        self.segmented = self._merged if merges else self._best_sum
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.has_bytes = self.library.is_byte(int(self.byte_ids[0]))
        pieces = {i: self.library.id_to_piece(i) for i in range(size) if not (special[i] or self.library.is_byte(i) or self.library.is_unused(i))}
        self.bytes = [pieces.get(i, "").replace(SPACE, " ").encode() for i in range(size)]
        if self.has_bytes:
            for byte, i in enumerate(self.byte_ids.tolist()):
                self.bytes[i] = bytes([byte])
        scores = {i: self.library.get_score(i) for i in pieces}
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        #: For each piece length the sorted hashes, and beside them ids, scores and code points.
        self.tables = {}
        for length in sorted({len(p) for p in pieces.values()}, reverse=True):
            ids = np.array([i for i, p in pieces.items() if len(p) == length])
            codes = _codes([pieces[i] for i in ids.tolist()])
            keys = self._hashes(codes, length)[:, 0]
            order = np.argsort(keys)
            self.tables[length] = keys[order], ids[order], np.array([scores[i] for i in ids.tolist()])[order], codes[order]
        #: The ids of each word as packed 32-bit integers.
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all substrings of a length, one row a word."""
        mixed, starts = _mixed(codes), codes.shape[1] - length + 1
        total = mixed[:, :starts].copy()
        for i in range(1, length):
            total = total * BASE + mixed[:, i : i + starts]
        return total

    def _found(self, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the pieces at each start, id -1 where there is none."""
        keys, ids, scores, pieces = self.tables[length]
        hashes = self._hashes(codes, length)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        word, start = np.nonzero(keys[at] == hashes)
        same = (codes[word[:, None], start[:, None] + np.arange(length)] == pieces[at[word, start]]).all(axis=1)
        word, start = word[same], start[same]
        found, score = np.full(hashes.shape, -1), np.full(hashes.shape, -np.inf)
        found[word, start], score[word, start] = ids[at[word, start]], scores[at[word, start]]
        return found, score

    def _best_sum(self, words: list[str]) -> list[bytes]:
        """Pieces with the greatest sum of scores, for words that all have the same length."""
        codes = _codes(words)
        n, size = codes.shape
        found = {length: self._found(codes, length) for length in self.tables if length <= size}
        if 1 not in found:
            found[1] = np.full(codes.shape, -1), np.full(codes.shape, -np.inf)
        ids, scores = found[1]
        found[1] = ids, np.where(ids < 0, self.unknown_score, scores)
        best, back = np.zeros((size + 1, n)), np.zeros((size + 1, n), np.int64)
        piece = np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            best[end] = -np.inf
            for length, (ids, scores) in found.items():  # the longest first, which wins a tie
                if length <= end:
                    score = best[end - length] + scores[:, end - length]
                    better = score > best[end]
                    best[end] = np.where(better, score, best[end])
                    back[end] = np.where(better, length, back[end])
                    piece[end] = np.where(better, ids[:, end - length], piece[end])
        results = []
        for column, word in enumerate(words):
            end, parts = size, []
            while end:
                i = int(piece[end, column])
                parts.append((i,) if i >= 0 else self._unknown(word[end - 1]))
                end -= int(back[end, column])
            results.append(np.fromiter(chain.from_iterable(reversed(parts)), np.int32).tobytes())
        return results

    def _merged(self, words: list[str]) -> list[bytes]:
        """Pieces by merging the best neighbours first, the leftmost of equals, for words that all have the same length."""
        codes = _codes(words)
        n, size = codes.shape
        longest = min(max(self.tables), size)
        piece, score = np.full((n, size, longest + 1), -1, np.int32), np.full((n, size, longest + 1), -np.inf, np.float32)
        for length in self.tables:
            if length <= size:
                piece[:, : size - length + 1, length], score[:, : size - length + 1, length] = self._found(codes, length)
        # Where the part that begins at a place ends, where the part before it begins, and what joining it to the next is worth.
        end, before = np.tile(np.arange(1, size + 2), (n, 1)), np.tile(np.arange(-1, size), (n, 1))
        worth = score[:, :, 2].copy() if longest > 1 else np.full((n, size), -np.inf)
        begins, rows = np.ones((n, size), bool), np.arange(n)

        def value(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
            length = end[rows, np.minimum(end[rows, start], size)] - start
            fits = (end[rows, start] < size) & (length <= longest)
            return np.where(fits, score[rows, start, np.minimum(length, longest)], -np.inf)

        while len(rows):
            best = worth[rows].argmax(axis=1)
            some = worth[rows, best] > -np.inf
            rows, best = rows[some], best[some]
            middle = end[rows, best]
            after = end[rows, middle]
            end[rows, best], before[rows, after] = after, best
            begins[rows, middle], worth[rows, middle] = False, -np.inf
            worth[rows, best] = value(rows, best)
            previous = before[rows, best]
            inner = previous >= 0
            worth[rows[inner], previous[inner]] = value(rows[inner], previous[inner])

        word, start = np.nonzero(begins)
        ids = piece[word, start, end[word, start] - start]
        stops = np.cumsum(begins.sum(axis=1)).tolist()
        results = [ids[a:b].tobytes() for a, b in zip([0, *stops], stops)]
        for row in np.unique(word[ids < 0]).tolist():
            own = slice(stops[row] - int(begins[row].sum()), stops[row])
            parts = [(i,) if i >= 0 else self._unknown(words[row][at]) for i, at in zip(ids[own].tolist(), start[own].tolist())]
            results[row] = np.fromiter(chain.from_iterable(parts), np.int32).tobytes()
        return results

    def _unknown(self, char: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[list(char.encode())].tolist()) if self.has_bytes else (self.library.unk_id(),)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        sizes = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
        results = []
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
            results += self._encode_some([texts[i] for i in group])
        return results

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        cut = [WORDS.findall(self.library.normalize(t)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new: dict[int, list[str]] = {}
        for word in set(chain.from_iterable(cut)) - self.known.keys():
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            step = max(1, CELLS // length)
            for at in range(0, len(words), step):
                self.known.update(zip(words[at : at + step], self.segmented(words[at : at + step])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


_MODELS: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """One model per Python worker and file."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encoded(text: Column, path: str) -> Column:
    """Piece ids of each text as an array of int; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(piece_model(path).encode([t or "" for t in texts]), dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of each array of piece ids; a null array gives a null."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        model = piece_model(path)
        return pd.Series([None if a is None else model.decode(a.tolist()) for a in arrays], dtype=object)

    return decode(ids)


def encoded_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_pieces`` and ``restored``, which tells whether the ids decode to the same text.

    Ids go to Spark as whole Arrow arrays.  A null text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = model.encode(texts)
            sizes = np.array([len(i) for i in ids], np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            restored = [model.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values), pa.array(sizes), pa.array(restored, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_pieces long, restored boolean")


def encoded_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding gives the text back."""
    return encoded_texts(spark.read.parquet(table_path(tables_dir, "documents")), vocabulary_path(MODEL))

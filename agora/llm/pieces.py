"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once.  At each position it reports
every piece that ends there, and each of them improves the best score of a segmentation up
to that position (Viterbi).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from math import inf, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from agora.llm.common import slices

SPACE = "▁"
# Stands for the character U+2581 itself; a lone surrogate can't occur in a text.
LITERAL = "\udc81"
UNKNOWN_PENALTY = 10.0
# Characters of segmented words that a worker remembers; each word counts as OVERHEAD more.
REMEMBERED, OVERHEAD = 8_000_000, 40
SLICE_BYTES = 2 << 20


class PieceModel:
    """A SentencePiece model file as tables for encoding and decoding.

    Unigram models hold log probabilities.  BPE models only rank their pieces by
    frequency; a piece's probability is then taken to fall with its rank (Zipf's law).
    """

    def __init__(self, content: bytes) -> None:
        model = proto.ModelProto.FromString(content)
        ranked = model.trainer_spec.model_type == proto.TrainerSpec.BPE
        kinds = proto.ModelProto.SentencePiece
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.pieces: dict[str, tuple[int, int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.text: list[bytes] = []
        self.unknown = 0
        for number, piece in enumerate(model.pieces):
            shown = piece.piece.replace(SPACE, " ").encode()
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[3:5], 16)] = number
                shown = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == kinds.UNKNOWN:
                self.unknown, shown = number, model.trainer_spec.unk_surface.encode()
            elif piece.type == kinds.CONTROL:
                shown = b""
            elif piece.type != kinds.UNUSED:
                score = -log(2 - piece.score) if ranked else piece.score
                self.pieces[piece.piece] = (number, len(piece.piece), score)
            self.text.append(shown)
        self.worst = min((s for _, _, s in self.pieces.values()), default=0.0) - UNKNOWN_PENALTY
        # Pieces hold spaces at their start only: words can then be segmented one by one.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        breaks = "" if any("\n" in p for p in self.pieces) else "\n"
        self.word = re.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = 0
        self.automaton = None

    def segment(self, word: str) -> tuple[int, ...]:
        """Piece numbers of the best segmentation; the earlier start wins a tie."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for piece, entry in self.pieces.items():
                self.automaton.add_word(piece, entry)
            self.automaton.make_automaton()
        best, back = [0.0] + [-inf] * len(word), [(-1, 1, 0.0)] * (len(word) + 1)
        if self.pieces.keys() >= set(word):
            for end, piece in self.automaton.iter(word):
                score = best[end + 1 - piece[1]] + piece[2]
                if score > best[end + 1]:
                    best[end + 1], back[end + 1] = score, piece
        else:
            self._with_unknown(word, best, back)
        found: list[int] = []
        at = len(word)
        while at:
            number, size, _ = back[at]
            found += [number] if number >= 0 else self.spelled(word[at - 1])[::-1]
            at -= size
        return tuple(found[::-1])

    def _with_unknown(self, word: str, best: list[float], back: list[tuple]) -> None:
        """The same for a word with characters that are no piece; each may stand alone at a penalty."""
        settled = 0  # positions up to this one have their final score
        for end, piece in chain(self.automaton.iter(word) if self.pieces else (), [(len(word), None)]):
            while settled < end:
                if best[settled] + self.worst > best[settled + 1] and word[settled] not in self.pieces:
                    best[settled + 1], back[settled + 1] = best[settled] + self.worst, (-1, 1, 0.0)
                settled += 1
            if piece and best[end + 1 - piece[1]] + piece[2] > best[end + 1]:
                best[end + 1], back[end + 1] = best[end + 1 - piece[1]] + piece[2], piece

    def spelled(self, character: str) -> list[int]:
        """Byte pieces of a character that no piece covers, or the unknown piece."""
        raw = (SPACE if character == LITERAL else character).encode()
        return [self.bytes[b] for b in raw] if len(self.bytes) == 256 else [self.unknown]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        words = self.word.findall(self.prefix + text.replace(SPACE, LITERAL).replace(" ", SPACE))
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.segment(word)
                self.remembered += len(word) + OVERHEAD
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32)

    def decode(self, numbers: list[int]) -> str:
        text = b"".join(map(self.text.__getitem__, numbers)).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_loaded: dict[str, PieceModel] = {}


def _model(name: str) -> PieceModel:
    """The model of this worker, read once from the file that Spark shipped to it."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as file:
            _loaded[name] = PieceModel(file.read())
    return _loaded[name]


def _shipped(spark: SparkSession, path: str) -> str:
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, model_path: str, text_col: str = "text") -> Column:
    """Column of the piece numbers (array<int>) of a text column of ``docs``.

    Null and empty texts have no pieces.  The text is taken as it is, without
    normalisation; with a model that has byte pieces, ``decode`` gives it back exactly.
    """
    def run(texts: pa.Array, model: PieceModel) -> pa.Array:
        found = [model.encode(t or "") for t in texts.to_pylist()]
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return _column(run, docs, model_path, "array<int>", text_col)


def decode(docs: DataFrame, model_path: str, tokens_col: str = "tokens") -> Column:
    """Column of the text that piece numbers stand for; null counts as no pieces."""
    def run(tokens: pa.Array, model: PieceModel) -> pa.Array:
        return pa.array([model.decode(t.values.to_numpy(zero_copy_only=False).tolist() if t.is_valid else [])
                         for t in tokens], pa.string())

    return _column(run, docs, model_path, "string", tokens_col)


def _column(run: Callable[[pa.Array, PieceModel], pa.Array], docs: DataFrame, model_path: str, kind: str,
            source: str) -> Column:
    """Column of what ``run`` makes of ``source``, a slice at a time, so that few values are Python objects at once."""
    name = _shipped(docs.sparkSession, model_path)

    def shipped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            model = _model(name)
            yield pa.concat_arrays([run(part, model) for part in slices(batch, SLICE_BYTES)] or [run(batch, model)])

    return F.arrow_udf(shipped, kind).asNondeterministic()(F.col(source))

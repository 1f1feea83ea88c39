"""Encode and decode texts with a SentencePiece BPE vocabulary.

Merging pairs step by step costs more the longer a text is.  Instead, the
encoder walks over each prefix of the text once and stores the last piece of
that prefix's encoding.  There is exactly one: the piece that ends there and
stays apart from the piece before it when the two are merged on their own.
An automaton finds the pieces that end at each position, pair tests pick the
right one, and the ids are read backwards from the end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from clickflow.llm.textblock import with_text_columns

SPACE = "▁"


class _Memo(dict):
    """Results of a function, worked out on demand; emptied when it holds ``most``."""

    def __init__(self, function, most: int, longest: int | None = None):
        super().__init__()
        self.function, self.most, self.longest = function, most, longest

    def __missing__(self, key):
        result = self.function(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = result
        return result


class PieceEncoder:
    """Encodes as the sentencepiece library does with the same BPE model.

    The model must leave texts as they are (identity normalisation, white
    space kept, one space put in front) and fall back to bytes for characters
    outside its vocabulary.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.end_id = lib.eos_id()
        ids = [i for i in range(lib.vocab_size())
               if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in ids}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        alphabet = {c for c in self.ids if len(c) == 1}
        if not alphabet.issuperset(chain.from_iterable(self.ids)):
            raise ValueError("a piece holds a character that is not a piece itself")
        self.automaton = ahocorasick.Automaton()
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        for piece, i in self.ids.items():
            merged, merges = self.merge(piece)
            if merged == [piece]:  # others never come out of an encoding
                self.automaton.add_word(piece, (i, len(piece)))
                self.merges[i] = merges
        self.automaton.make_automaton()
        self.apart = _Memo(lambda pair: self._stay_apart(*pair), 200_000)
        self.part = re.compile(self._part_pattern(alphabet - {SPACE}))
        self.parts = _Memo(self._encode_part, 100_000, longest=40)

    def _part_pattern(self, alphabet: set[str]) -> str:
        """Cuts a text where no piece can reach across.

        That is around characters outside the vocabulary, which are encoded as
        bytes, and, if the vocabulary allows, before a space that follows
        another character and between letters and other characters.
        """
        letters = {c for c in alphabet if c.isalpha()}
        kinds = [letters, alphabet - letters]
        if any((a in letters) != (b in letters) for piece in self.ids for a, b in zip(piece, piece[1:])
               if SPACE not in (a, b)):
            kinds = [alphabet]
        classes = ["".join(map(re.escape, sorted(kind))) for kind in kinds if kind]
        outside = f"[^{SPACE}{''.join(classes)}]"
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            return f"[{SPACE}{''.join(classes)}]+|{outside}"
        return "|".join([*(f"{SPACE}*[{c}]+" for c in classes), f"{SPACE}+", outside])

    def merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """The pieces of a short text by plain merging: best score first, leftmost on ties.

        Also every merge's score, with the first and the last piece before it;
        the final state ends the list.
        """
        pieces, merges = list(text), []
        while True:
            score, at = max(((self.scores.get(a + b, -np.inf), -i)
                             for i, (a, b) in enumerate(zip(pieces, pieces[1:]))), default=(-np.inf, 0))
            merges.append((score, pieces[0], pieces[-1]))
            if score == -np.inf:
                return pieces, merges
            pieces[-at:2 - at] = [pieces[-at] + pieces[1 - at]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces come out whole when their characters are merged side by side.

        Both go through their own merges, best score first, unless a merge
        across the border scores better at some point.
        """
        lefts, rights = iter(self.merges[left]), iter(self.merges[right])
        left_score, _, last = next(lefts)
        right_score, first, _ = next(rights)
        while True:
            across = self.scores.get(last + first)
            if across is not None and across > left_score and across >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            if left_score >= right_score:
                left_score, _, last = next(lefts)
            else:
                right_score, first, _ = next(rights)

    def _encode_part(self, part: str) -> bytes:
        if len(part) == 1 and part not in self.ids:
            return np.array([self.bytes[b] for b in part.encode()], np.int32).tobytes()
        apart = self.apart
        last: list[tuple[int, int] | None] = [None] * (len(part) + 1)  # the last piece of each prefix
        for end, piece in self.automaton.iter(part):
            end += 1
            if last[end] is None:
                before = last[end - piece[1]]
                if before is None or apart[before[0], piece[0]]:  # None: the piece begins the part
                    last[end] = piece
        ids, at = [], len(part)
        while at:
            piece, length = last[at]
            ids.append(piece)
            at -= length
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, without an end id; none for an empty text."""
        if not text:
            return b""
        return b"".join(map(self.parts.__getitem__, self.part.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once per Python process."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: bytes, add_end: bool = True, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole text, then the end id if asked for.

    A NULL text counts as empty.  An input column named ``token_ids`` is replaced.
    """

    def ids(texts: list[str | None]) -> list:
        pieces = encoder(model)
        end = array("i", [pieces.end_id] if add_end else []).tobytes()
        rows = [pieces.encode(t or "") + end for t in texts]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))]

    return with_text_columns(docs, "token_ids array<int>", ids, text, finish=lambda: encoder(model).parts.clear())


def decode_ids(tokens: DataFrame, model: bytes, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the text of the ids.

    NULL ids give an empty text.  An input column named ``decoded`` is replaced.
    """
    tokens = tokens.drop("decoded")
    schema = tokens.select("*").schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            rows = batch.column(ids)
            texts = [library.decode(row.values.to_numpy().tolist()) if row.is_valid and len(row) else "" for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return tokens.mapInArrow(run, schema)

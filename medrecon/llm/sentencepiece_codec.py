"""Token ids of whole texts with a SentencePiece vocabulary, and back.

A text is cut before every run of spaces; no piece of the vocabulary reaches over such a cut, so
each unit is encoded for itself, and a unit seen before in the task is only looked up.  All
substrings of a unit that are pieces form its lattice.  With a unigram model the best path by
summed scores is taken (Viterbi); with a byte-pair model the lattice's edges are merged in the
order of their scores, which is how such a vocabulary defines its tokens.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Units remembered by a task before it starts afresh.
REMEMBERED = 400_000
#: Characters from which on a unit's joins are kept in a queue.
SHORT = 64
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class Pieces:
    """A vocabulary: id and score of each piece, the ids of single bytes, and each id's bytes."""

    ids: dict[str, tuple[int, float]]
    of_byte: list[int]
    unknown: int
    texts: list[bytes]
    longest: int
    merges: bool


def load_pieces(path: str, merges: bool = True) -> Pieces:
    """Reads a ``.model`` file; ``merges`` says whether it is a byte-pair or a unigram model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids, of_byte, texts = {}, [model.unk_id()] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            of_byte[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            ids[piece] = (i, model.get_score(i))
            texts.append(piece.replace(SPACE, " ").encode())
    if any(SPACE in x.lstrip(SPACE) for x in ids):
        raise ValueError("the vocabulary has pieces with a space behind other characters")
    return Pieces(ids, of_byte, model.unk_id(), texts, max(map(len, ids), default=1), merges)


def _merged(unit: str, pieces: Pieces) -> list[str]:
    """Joins neighbours into the best-scoring piece, leftmost first, while there is one."""
    return (_merged_short if len(unit) < SHORT else _merged_long)(unit, pieces)


def _merged_short(unit: str, pieces: Pieces) -> list[str]:
    """Looks through all neighbours for each join, which is fastest while they are few."""
    find, none = pieces.ids.get, (0, -math.inf)
    parts = list(unit)
    scores = [find(a + b, none)[1] for a, b in zip(parts, parts[1:], strict=False)]
    while scores:
        best = max(scores)
        if best == -math.inf:
            break
        i = scores.index(best)
        both = parts[i] = parts[i] + parts.pop(i + 1)
        del scores[i]
        if i:
            scores[i - 1] = find(parts[i - 1] + both, none)[1]
        if i < len(scores):
            scores[i] = find(both + parts[i + 1], none)[1]
    return parts


def _merged_long(unit: str, pieces: Pieces) -> list[str]:
    """Keeps possible joins in a queue, so that the time grows little faster than the unit."""
    parts: list[str] = list(unit)
    after, before = list(range(1, len(unit) + 1)), list(range(-1, len(unit) - 1))
    queue: list[tuple[float, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts):
            both = parts[i] + parts[after[i]]
            if both in pieces.ids:
                heapq.heappush(queue, (-pieces.ids[both][1], i, both))

    for i in range(len(parts) - 1):
        offer(i)
    while queue:
        _, i, both = heapq.heappop(queue)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
            continue
        parts[i], parts[j], after[i] = both, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return [x for x in parts if x]


def _best_path(unit: str, pieces: Pieces) -> list[str]:
    """The path through the lattice with the highest sum; a character without a piece costs most."""
    worst = min((score for _, score in pieces.ids.values()), default=0.0) - 10
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(unit) + 1):
        edges = [(best[end - 1][0] + worst, end - 1)]
        for start in range(max(0, end - pieces.longest), end):
            found = pieces.ids.get(unit[start:end])
            if found:
                edges.append((best[start][0] + found[1], start))
        best.append(max(edges))
    out, end = [], len(unit)
    while end:
        start = best[end][1]
        out.append(unit[start:end])
        end = start
    return out[::-1]


def encode_unit(unit: str, pieces: Pieces) -> list[int]:
    out: list[int] = []
    for part in (_merged if pieces.merges else _best_path)(unit, pieces):
        if part in pieces.ids:
            out.append(pieces.ids[part][0])
        else:
            out += [pieces.of_byte[b] for b in part.encode()]
    return out


class _Remembered(dict):
    """Token ids of units, as bytes, worked out when first asked for."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = np.array(encode_unit(unit, self.pieces), np.int32).tobytes()
        if len(unit) < 64:
            self[unit] = found
        return found


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of a list of ids."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, n_tokens, tokens, exact`` for every row of ``docs`` (``doc_id``, ``text``).

    ``exact`` tells whether decoding the tokens gives the text back; only texts that hold the
    character that stands for a space don't.  Null and empty texts have no tokens.  The
    vocabulary goes to every task; its size doesn't depend on the texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Remembered(pieces).__getitem__

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                tokens, exact = [], []
                for value in piece.column("text"):
                    text = value.as_py() or ""
                    spaced = SPACE + text.replace(" ", SPACE) if text else ""
                    own = np.frombuffer(b"".join(map(codes, _UNIT.findall(spaced))), np.int32)
                    tokens.append(own)
                    exact.append(decode(own, pieces) == text)
                sizes = list(map(len, tokens))
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                values = pa.array(np.concatenate([np.zeros(0, np.int32), *tokens]))
                columns = [piece.column("doc_id"), pa.array(sizes, pa.int64())]
                columns += [pa.ListArray.from_arrays(offsets, values), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "tokens", "exact"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, tokens array<int>, exact boolean"
    )

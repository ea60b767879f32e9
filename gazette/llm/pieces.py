"""Encode texts to SentencePiece ids and back, as shortest paths in a transducer.

The model file is compiled to a weighted transducer: the normaliser marks
spaces, every piece is an arc over its characters, and characters without a
piece are arcs of byte pieces. Two arcs may follow each other only if merging
their joined characters by the model's ranks gives exactly these two pieces; any
other pair has infinite weight, which leaves one path of finite weight: the
encoding. A text is cut where no piece can cross, and repeated parts are looked up.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Latin letters, which are seldom joined to the punctuation after them.
LETTERS = "A-Za-z\u00c0-\u024f"
#: Remembered parts per worker process; the memory is emptied before a text when full.
REMEMBERED = 1_000_000


class Remembered(dict):
    """Packed ids of every part met so far, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = self.encode(part)
        return ids


class PieceTransducer:
    """A compiled model: ``encode`` and ``decode`` for one process."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        norm = spec.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE:
            raise ValueError("only byte-pair models can be compiled")
        self.text = [p.piece for p in spec.pieces]
        self.bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.hidden = {k for k, p in enumerate(spec.pieces) if p.type in (kinds.CONTROL, kinds.UNKNOWN)}
        self.unknown = next(k for k, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        normal = {p.piece: (k, p.score) for k, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        # Pieces that stand for text of their own, and those that need their neighbours or stand for none.
        self.plain = [t.replace(SPACE, " ") for t in self.text]
        self.careful = set(self.hidden)
        for byte, k in self.bytes.items():
            if byte < 128:
                self.plain[k] = chr(byte)
            else:
                self.careful.add(k)
        self.arcs = normal
        # A piece that merging never builds is on no path.
        self.joins = {p: joins for p in normal for parts, joins in [self._merge(p)] if len(parts) == 1}
        self.arcs = {p: normal[p] for p in self.joins}
        # All arcs at the start of every beginning of a piece, shortest first.
        self.ways: dict[str, tuple[str, ...]] = {"": ()}
        for start in sorted({p[:k] for p in self.arcs for k in range(1, len(p) + 1)}, key=len):
            self.ways[start] = self.ways[start[:-1]] + ((start,) if start in self.arcs else ())
        self.weights: dict[tuple[str, str], float] = {}
        # No path crosses from a character to a space, at a line end, or from a letter to punctuation.
        crossing = re.compile(f"[^{SPACE}]{SPACE}|\n|[{LETTERS}][^\\w{SPACE}]")
        other = f"[^{LETTERS}{SPACE}\n]"
        whole = any(crossing.search(p) for p in self.arcs)
        self.parts = re.compile(
            "(?s).+" if whole else f"\n|{SPACE}*{other}*(?:[{LETTERS}]++(?=\\w){other}+)*[{LETTERS}]*"
        )
        self.known = Remembered(lambda part: array("i", self.shortest_path(part)).tobytes())

    def _merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Join the neighbours of best rank until none are left to join.

        Returns what is left and every join: its rank, and the first and last
        part after it. A join of no rank ends the list.
        """
        parts, joins = list(text), []
        while True:
            ranked = [(-self.arcs[a + b][1], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.arcs]
            if not ranked:
                return parts, [*joins, (math.inf, "", "")]
            rank, k = min(ranked)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            joins.append((rank, parts[0], parts[-1]))

    def _weight(self, before: str, piece: str) -> float:
        """Weight of taking an arc right after another: nothing or infinite.

        The joins inside both pieces are replayed by rank, the left one first
        among equals. The weight is infinite if joining across the border comes first once.
        """
        left, right = iter(self.joins[before]), iter(self.joins[piece])
        (a, _, next_last), (b, next_first, _) = next(left), next(right)
        last, first = before[-1], piece[0]
        while True:
            across = self.arcs.get(last + first)
            if across and -across[1] < a and -across[1] <= b:
                return math.inf
            if a == b == math.inf:
                return 0.0
            if a <= b:
                last = next_last
                a, _, next_last = next(left)
            else:
                first = next_first
                b, next_first, _ = next(right)

    def _arcs_at(self, part: str, at: int) -> tuple[str, ...]:
        """Arcs that can begin at a place, shortest first."""
        ways: tuple[str, ...] = ()
        for end in range(at + 1, len(part) + 1):
            found = self.ways.get(part[at:end])
            if found is None:
                break
            ways = found
        return ways or ("",)  # no piece for this character: its bytes

    def shortest_path(self, part: str) -> tuple[int, ...]:
        """Ids on the lightest path over a part of the normalised text.

        Finite weights are all zero, so the first path to reach the end is the
        lightest. Long arcs are tried first; a place that proved a dead end
        after some arc is not entered after that arc again.
        """
        if part in self.arcs:
            return (self.arcs[part][0],)
        weights, dead = self.weights, set()
        path: list[tuple[int, str, tuple[str, ...], int]] = []
        at, before, ways = 0, "", self._arcs_at(part, 0)
        left = len(ways)
        while at < len(part):
            if not left:
                dead.add((at, before))
                at, before, ways, left = path.pop()
                continue
            left -= 1
            piece = ways[left]
            if before and piece:
                weight = weights.get((before, piece))
                if weight is None:
                    weight = weights[before, piece] = self._weight(before, piece)
                if weight:
                    continue
            end = at + (len(piece) or 1)
            if (end, piece) in dead:
                continue
            path.append((at, before, ways, left))
            at, before, ways = end, piece, self._arcs_at(part, end)
            left = len(ways)
        ids: list[int] = []
        for start, _, ways, left in path:
            if ways[left]:
                ids.append(self.arcs[ways[left]][0])
            else:
                ids += [self.bytes.get(b, self.unknown) for b in part[start].encode()]
        return tuple(ids)

    def pack(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        parts = self.parts.findall(self.prefix + text.replace(" ", SPACE))
        return b"".join(map(self.known.__getitem__, parts))

    def encode(self, text: str) -> list[int]:
        return array("i", self.pack(text)).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        if self.careful.isdisjoint(ids):
            return "".join([self.plain[k] for k in ids]).removeprefix(self.prefix and " ")
        out = bytearray()
        for k in ids:
            if k in self.byte_of:
                out.append(self.byte_of[k])
            elif k not in self.hidden:
                out += self.text[k].encode()
        text = out.decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(SPACE, " ")


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, kept for the later tasks of a worker process."""
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every text: (doc_id, pieces, restored).

    ``restored`` says whether decoding the ids gives the text back; it does
    unless the text holds the model's own space mark. NULL and empty texts have no
    ids. ``model_file`` is read once, where the job is planned.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                packed = [transducer.pack(t) for t in texts]
                same = [transducer.decode(array("i", p)) == t for p, t in zip(packed, texts, strict=True)]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                pieces = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pieces, pa.array(same)],
                    names=["doc_id", "pieces", "restored"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, pieces array<int>, restored boolean")

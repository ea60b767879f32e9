"""Find credentials in texts with an inverted index of letter triples.

From every rule's regular expression follows a Boolean query over trigrams that
any match must hold, such as ``akia`` giving *aki and kia*. Texts are indexed in
segments; the posting lists of a query's trigrams are intersected and joined,
and only the texts that remain are searched with the expression itself. A rule
without such trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from re import _constants as codes
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ANY_CASE = re.I | re.A
#: Each rule: its expression, flags, and the group and length that a match must reach.
RULES: dict[str, tuple[str, int, int, int]] = {
    "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", ANY_CASE, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", re.A, 0, 20),
    "hex": (r"[0-9a-f]{24,}", re.A, 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", re.A, 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", re.A, 0, 0),
    "code_host": (r"gh[opsu]_[A-Za-z0-9]{36,}", re.A, 0, 0),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]{10,}", re.A, 0, 0),
    "maps": (r"AIza[0-9A-Za-z_-]{35}", re.A, 0, 0),
    "url_login": (r"://[A-Za-z0-9._-]+:[^\s:@/]+@[A-Za-z0-9]", re.A, 0, 0),
}
#: More alternatives than this are not followed letter by letter.
MOST_STRINGS = 64
SEGMENT_BYTES = 4_000_000

#: A query is None (anything), a trigram, or ("and" | "or", parts).
Query = None | str | tuple[str, tuple]


def _all(parts: list[Query]) -> Query:
    kept = tuple(dict.fromkeys(p for p in parts if p is not None))
    return None if not kept else kept[0] if len(kept) == 1 else ("and", kept)


def _some(parts: list[Query]) -> Query:
    kept = tuple(dict.fromkeys(parts))
    return None if None in kept or not kept else kept[0] if len(kept) == 1 else ("or", kept)


def _of_strings(strings: set[str]) -> Query:
    """What a text must hold if it holds one of the strings."""
    return _some([_all([s[k : k + 3] for k in range(len(s) - 2)]) for s in sorted(strings)])


def _walk(steps) -> tuple[set[str] | None, Query]:
    """All strings that a pattern matches, if few, and its query."""
    found: list[Query] = []
    exact: set[str] = {""}
    whole = True
    for op, value in steps:
        strings: set[str] | None = None
        query: Query = None
        if op is codes.LITERAL:
            strings = {chr(value).lower()}
        elif op is codes.IN:
            if all(kind is codes.LITERAL for kind, _ in value):
                strings = {chr(c).lower() for _, c in value}
        elif op is codes.SUBPATTERN:
            strings, query = _walk(value[3])
        elif op is codes.BRANCH:
            ways = [_walk(way) for way in value[1]]
            if all(w[0] is not None for w in ways):
                strings = set().union(*(w[0] for w in ways))
            else:
                query = _some([w[1] for w in ways])
        elif op in (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT):
            least, most, inner = value
            inside, query = _walk(inner)
            if inside is not None and (least, most) in ((0, 1), (1, 1)):
                strings = inside | ({""} if least == 0 else set())
            elif least == 0:
                query = None
        elif op is codes.AT:
            strings = {""}
        if strings is not None and len(exact) * len(strings) <= MOST_STRINGS:
            exact = {a + b for a in exact for b in strings}
            continue
        found += [_of_strings(exact), query if strings is None else _of_strings(strings)]
        exact, whole = {""}, False
    query = _all([*found, _of_strings(exact)])
    return (exact if whole else None), query


def trigram_query(expression: str) -> Query:
    """Lower-case trigrams that every match of an expression must hold."""
    return _walk(parser.parse(expression))[1]


def trigrams_of(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams_of, query[1]))


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"), "big")


def postings(texts: list[str], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted trigram (a mask over all codes), the texts that hold it."""
    encoded = [t.encode("utf-8", "replace").lower() + b"\0\0" for t in texts]
    ends = np.cumsum([len(e) for e in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    triples = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    places = np.flatnonzero(wanted[triples])
    rows = np.searchsorted(ends, places, side="right")
    pairs = np.unique(triples[places].astype(np.int64) * len(texts) + rows)
    held = pairs // len(texts)
    cuts = np.flatnonzero(np.diff(held)) + 1
    return {int(h[0]): p % len(texts) for h, p in zip(np.split(held, cuts), np.split(pairs, cuts), strict=True) if len(h)}


def candidates(query: Query, index: dict[int, np.ndarray], every: np.ndarray) -> np.ndarray:
    """Texts whose postings satisfy the query."""
    if query is None:
        return every
    if isinstance(query, str):
        return index.get(_code(query), every[:0])
    found = [candidates(part, index, every) for part in query[1]]
    merge: Callable = np.intersect1d if query[0] == "and" else np.union1d
    out = found[0]
    for more in found[1:]:
        out = merge(out, more)
    return out


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a segment's texts, but for the last, stay within a size."""
    for batch in batches:
        sizes = np.cumsum([len(t) if t else 0 for t in batch.column(1).to_pylist()])
        cuts = np.flatnonzero(np.diff(sizes // SEGMENT_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def find_secrets(docs: DataFrame, rules: dict[str, tuple[str, int, int, int]] = RULES) -> DataFrame:
    """Spans (start, rank, kind, end) of every rule's matches: (doc_id, spans).

    Matches of one rule do not overlap. NULL and empty texts have no spans,
    every input row gives one row, and offsets are code points.
    """
    plans = [(kind, expression, flags, group, least) for kind, (expression, flags, group, least) in rules.items()]
    queries = {kind: trigram_query(plan[0]) for kind, plan in rules.items()}

    span = [("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]
    shape = pa.list_(pa.struct(span))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        for query in queries.values():
            wanted[[_code(t) for t in trigrams_of(query)]] = True
        compiled = [(kind, re.compile(expression, flags), group, least) for kind, expression, flags, group, least in plans]
        for part in _segments(batches):
            texts = [t or "" for t in part.column(1).to_pylist()]
            index, every = postings(texts, wanted), np.arange(len(texts))
            spans: list[list[dict]] = [[] for _ in texts]
            for rank, (kind, expression, group, least) in enumerate(compiled):
                for row in candidates(queries[kind], index, every):
                    spans[row] += [
                        {"start": m.start(), "rank": rank, "kind": kind, "end": m.end()}
                        for m in expression.finditer(texts[row])
                        if len(m[group]) >= least
                    ]
            for found in spans:
                found.sort(key=lambda s: (s["start"], s["rank"]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, shape)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
    )

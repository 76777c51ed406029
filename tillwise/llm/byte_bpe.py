"""Byte-level BPE tokens in linear time.

A piece of text is cut from left to right into the longest known tokens.  A token
may follow another only if merging the two alone leaves them as they are; if not,
a shorter one is tried, then the previous token is taken back.  Whether two tokens
are compatible is remembered, so long pieces cost as much per byte as short ones.
The result is exactly what merging pairs by rank gives.

The trie that finds tokens works on strings, so bytes are mapped to Latin-1.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How text splits into pieces that are encoded apart.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of which a worker remembers the tokens: the latest so many, up to twice as many, none of more characters.
REMEMBERED = 250_000
SHORT_PIECE = 64
#: Texts that are encoded before their tokens are handed on.
ROWS = 500
#: Above every rank.
NEVER = 1 << 60


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary, in ``folder`` or where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Memory(dict):
    """Values of ``find`` that are worked out once.

    When it is full, it drops what wasn't used since it was last full.
    """

    def __init__(self, find: Callable, size: int = REMEMBERED):
        super().__init__()
        self._find, self._size, self._older = find, size, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._find(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for a vocabulary of ``(token bytes, rank)`` lines."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in vocabulary.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(SPLIT)
        self._sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self._pieces, self._pairs = Memory(self._piece_ids), Memory(self._compatible)
        self._edges: tuple[dict, dict] = ({}, {})
        self._starts: dict[int, int | None] = {}

    @cached_property
    def _trie(self) -> ahocorasick.Automaton:
        """Finds the longest token that starts at a place, among those that merging can make."""
        trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or self._halves(token):
                trie.add_word(token.decode("latin-1"), rank)
        trie.make_automaton()
        return trie

    def _shorter(self, rank: int) -> int | None:
        """The longest token that this one starts with, apart from itself."""
        if rank not in self._starts:
            token = self.tokens[rank]
            starts = (self.ranks.get(token[:size]) for size in range(len(token) - 1, 0, -1))
            trie = self._trie
            self._starts[rank] = next((r for r in starts if r is not None and self.tokens[r].decode("latin-1") in trie), None)
        return self._starts[rank]

    def _halves(self, token: bytes) -> tuple[bytes, ...]:
        """The two tokens whose merge makes ``token``; none if merging its bytes by rank doesn't."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == NEVER:
                return ()
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _growth(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """How the part at one end of ``token`` grows, each with the rank of the merge that ends it."""
        known = self._edges[side].get(token)
        if known is None:
            known = [(token, NEVER)]
            if len(token) > 1:
                *before, (half, _) = self._growth(self._halves(token)[side], side)
                known = [*before, (half, self.ranks[token]), *known]
            self._edges[side][token] = known
        return known

    def _compatible(self, pair: int) -> bool:
        """Whether merging never joins two tokens, because the parts that meet always have an earlier merge to go.

        ``pair`` holds the first token's rank above the second one's 32 bits.
        """
        ends, starts = self._growth(self.tokens[pair >> 32], 1), self._growth(self.tokens[pair & 0xFFFFFFFF], 0)
        i = j = 0
        while True:
            (end, end_until), (start, start_until) = ends[i], starts[j]
            across = self.ranks.get(end + start, NEVER)
            if across != NEVER and end_until > across and start_until >= across:
                return False
            if end_until == start_until == NEVER:
                return True
            if end_until <= start_until:
                i += 1
            else:
                j += 1

    def encode_piece(self, data: bytes) -> list[int]:
        """Ranks of one piece's tokens."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, longest, sizes, pairs = data.decode("latin-1"), self._trie.iter_long, self._sizes, self._pairs
        ranks: list[int] = []
        closed = set()  # places from which no way leads on
        at, (_, rank) = 0, next(longest(text))
        while True:
            end = at + sizes[rank]
            if end not in closed and (not ranks or pairs[ranks[-1] << 32 | rank]):
                ranks.append(rank)
                if end == len(data):
                    return ranks
                at, (_, rank) = end, next(longest(text, end))
            elif (shorter := self._shorter(rank)) is not None:
                rank = shorter
            else:
                closed.add(at)
                rank = ranks.pop()
                at -= sizes[rank]

    def encode(self, text: str) -> np.ndarray:
        """Ranks of all tokens of ``text``, as little-endian unsigned 32-bit integers."""
        pieces = self._split.findall(text)
        find = self._pieces.__getitem__ if max(map(len, pieces), default=0) <= SHORT_PIECE else self._ids_of_any
        return np.frombuffer(b"".join(map(find, pieces)), "<u4")

    def _ids_of_any(self, piece: str) -> bytes:
        return self._pieces[piece] if len(piece) <= SHORT_PIECE else self._piece_ids(piece)

    def _piece_ids(self, piece: str) -> bytes:
        ranks = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ranks)}I", *ranks)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _encoded(shared, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value  # a worker keeps it between tasks, and the encoder with it
        if "encoder" not in kept:
            kept["encoder"] = ByteBpe(kept["vocabulary"])
        bpe = kept["encoder"]
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, max(whole.num_rows, 1), ROWS)):
            out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "token_ids": []}
            for text in batch["__text"].to_pylist():
                ids = bpe.encode(text or "")
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                out["token_ids"].append(ids.view("<i4") if keep_ids else None)
            types = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "token_ids": pa.list_(pa.int32())}
            rest = {c: batch[c] for c in batch.schema.names if c != "__text"}
            yield pa.RecordBatch.from_pydict(rest | {c: pa.array(v, types[c]) for c, v in out.items()})

    return run


def encode_documents(docs: DataFrame, vocabulary_file: str, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` and decode it again.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers), ``decoded_sha256`` (of the decoded bytes) and ``token_ids`` (null
    unless ``keep_ids``), replacing columns of these names; ``text`` is left out.
    Null texts count as empty and have no tokens.  The vocabulary, under 1 MB, is
    read once and sent to the executors.
    """
    with open(vocabulary_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string", "token_ids": "array<int>"}
    rest = docs.drop("text", *added)
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [f"{c} {t}" for c, t in added.items()]
    return docs.select(*rest.columns, docs["text"].alias("__text")).mapInArrow(_encoded(shared, keep_ids), ", ".join(schema))

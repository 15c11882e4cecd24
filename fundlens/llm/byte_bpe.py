"""Byte-level BPE as a finite-state transducer, and its streaming inverse.

BPE is usually run by merging the pair of lowest rank again and again. The
same ids come out in one pass from left to right: a row of tokens is the
encoding of its text exactly when each two neighbours are the encoding of
theirs. So the last token of every prefix follows from that of shorter ones,
and a token is final once all boundaries from which a later token can still
begin agree on it. That is at most one longest token later.

The transducer's states are the bytes not yet settled and the token before
them. States and moves are worked out when a text first needs them, and kept.

Decoding joins the bytes of a stream of ids and turns them into characters
with an incremental UTF-8 decoder, which holds back a character until its last
byte is there.

Defined results: a null or empty text has no ids and decodes to an empty text.
Each table row gives one row, also when ids repeat. An empty table gives none.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from fundlens.llm.tokens import tokenizer_file
from fundlens.llm.words import text_slices
from fundlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
# How texts are split before BPE, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space. A text is split alike when cut wherever it begins.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCHES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
HELD_STATES = 300_000
HELD_STRETCHES = 900_000
NO_TOKEN = -1


class State:
    """What is read but not settled. steps[k]: for the prefix of k bytes, where
    its last token begins and its id; open: where a longer token may begin."""

    __slots__ = ("before", "pending", "steps", "open", "moves", "rest")

    def __init__(self, before: int, pending: bytes, steps: list[tuple[int, int]], open_at: list[int]):
        self.before, self.pending, self.steps, self.open = before, pending, steps, open_at
        self.moves: dict[int, tuple[State, bytes]] = {}
        self.rest: bytes | None = None


class Transducer:
    """Encodes pieces of text by the ranks of their tokens, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.start = State(NO_TOKEN, b"", [(0, NO_TOKEN)], [0])
        self.states = {(NO_TOKEN, b""): self.start}

    def merged(self, piece: bytes) -> list[int]:
        """The ids of a short piece by merging, to settle which tokens can meet."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        never = len(self.ranks) << 1
        ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            k = ranks.index(least)
            parts[k : k + 2] = [self.tokens[least]]
            del ranks[k]
            if k:
                ranks[k - 1] = self.ranks.get(parts[k - 1] + parts[k], never)
            if k < len(ranks):
                ranks[k] = self.ranks.get(parts[k] + parts[k + 1], never)
        return [self.ranks[part] for part in parts]

    def can_follow(self, before: int, token: int) -> bool:
        """Whether the two are the encoding of their bytes; alone, for NO_TOKEN."""
        key = (before, token)
        if key not in self.pairs:
            row = [token] if before == NO_TOKEN else [before, token]
            self.pairs[key] = self.merged(b"".join(self.tokens[i] for i in row)) == row
        return self.pairs[key]

    def move(self, state: State, byte: int) -> tuple[State, bytes]:
        """The next state, and the ids that the byte settles."""
        pending = state.pending + bytes((byte,))
        steps, end, still_open = state.steps[:], len(pending), []
        for begin in state.open:
            ending = pending[begin:]
            if len(steps) == end and ending in self.ranks and self.can_follow(steps[begin][1], token := self.ranks[ending]):
                steps.append((begin, token))
            if ending in self.beginnings:
                still_open.append(begin)
        still_open.append(end)
        # The boundary that every open one leads back to is settled.
        settled = end
        for begin in still_open:
            while begin != settled:
                if begin > settled:
                    begin = steps[begin][0]
                else:
                    settled = steps[settled][0]
        ids, at = [], settled
        while at > 0:
            at, token = steps[at]
            ids.append(self.packed[token])
        # The token before matters only to one that begins right behind it.
        before = steps[settled][1] if settled == still_open[0] else NO_TOKEN
        key = (before, pending[settled:])
        if key not in self.states:
            kept = [(0, before), *[(begin - settled, token) for begin, token in steps[settled + 1 :]]]
            self.states[key] = State(*key, kept, [begin - settled for begin in still_open])
        state.moves[byte] = self.states[key], b"".join(reversed(ids))
        return state.moves[byte]

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece, as unsigned 32-bit little-endian numbers."""
        if len(self.states) > HELD_STATES:
            self.forget()
        state, found = self.start, []
        for byte in piece:
            state, ids = state.moves.get(byte) or self.move(state, byte)
            if ids:
                found.append(ids)
        if state.rest is None:
            ids, at = [], len(state.pending)
            while at > 0:
                at, token = state.steps[at]
                ids.append(self.packed[token])
            state.rest = b"".join(reversed(ids))
        found.append(state.rest)
        return b"".join(found)


class ByteTokenizer:
    """Encodes whole texts and decodes streams of ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. Stretches of white space and what follows it
        repeat, so their ids are kept."""
        stretches = [STRETCHES.findall(text or "") for text in texts]
        if len(self.known) > HELD_STRETCHES:
            self.known, self.pieces = {}, {}
        known, pieces, encode = self.known, self.pieces, self.transducer.encode
        for new in set(chain.from_iterable(stretches)).difference(known):
            split = self.split(new)
            for piece in split:
                if piece not in pieces:
                    pieces[piece] = encode(piece.encode())
            known[new] = b"".join([pieces[piece] for piece in split])
        return [b"".join(map(self.known.__getitem__, found)) for found in stretches]

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of a stream of ids, part by part."""
        token, characters = self.transducer.tokens.__getitem__, codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield characters.decode(b"".join(map(token, part.tolist())))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One per worker process and file."""
    return ByteTokenizer(path)


def encode_and_decode(documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", part: int = 8192) -> DataFrame:
    """One row per document: id, tokens (their number), ids (unsigned 32-bit,
    little-endian) and decoded, the text that the ids give back."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                encoded = tokenizer.encode(texts.to_pylist())
                numbers = [np.frombuffer(ids, "<u4") for ids in encoded]
                decoded = ["".join(tokenizer.decode(n[k : k + part] for k in range(0, len(n), part))) for n in numbers]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, len(texts)),
                        pa.array([len(n) for n in numbers], pa.int64()),
                        pa.array(encoded, pa.binary()),
                        pa.array(decoded, pa.string()),
                    ],
                    names=["id", "tokens", "ids", "decoded"],
                )

    fields = [StructField("tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", StringType())]
    return rows.mapInArrow(convert, StructType([rows.schema["id"], *fields]))


def round_trip_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the
    text they decode to."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file(RANKS)).select(
        F.col("id").alias("doc_id"),
        F.col("tokens").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

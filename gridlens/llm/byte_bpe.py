"""Byte-level BPE encoding and decoding with a sentencepiece model made from ranks.

A rank file lists each token's bytes with its merge rank.  The same merges
come out of a sentencepiece BPE model whose pieces are the tokens, written
with one character per byte and scored by negative rank: the pair with the
highest score merges first, the leftmost on a tie.  The model is serialised
straight from the ranks, with a normaliser that changes nothing.  Texts are
split by the vocabulary's pattern first, and each match is encoded alone.

Token ids travel as packed little-endian unsigned 32-bit integers, four bytes
a token, which is compact, exact and cheap to hash, count and store.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.words import texts

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A text may be cut before any blank that a non-blank follows: no match of the
#: split pattern spans such a place.  The cuts give short strings that recur.
RECURRING = r" ?[^ ]*(?: (?!\S)[^ ]*)*"

#: Encoded strings that a worker remembers before it keeps only those in recent use.
REMEMBERED = 100_000

#: Characters of text whose new strings are encoded in one call of the model.
TOGETHER = 250_000

#: Byte b of a token stands in the model as the character U+0100 + b.
CHAR_OF_BYTE = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, blank, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def in_rank_order(ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens by rank; the rank of a token is its place in the list."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("the ranks of a vocabulary must be 0, 1, 2 and so on")
    return tokens


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, body: bytes) -> bytes:
    """A length-delimited protocol-buffer field."""
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """Sentencepiece BPE model whose piece i is ``tokens[i]``, in rank order."""
    normal, unknown, bpe = 1, 2, 2

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    pieces = [piece(as_characters(token), -float(i), normal) for i, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    identity = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, identity)


def as_characters(token: bytes) -> str:
    """The characters that stand for a token's bytes in the model."""
    return "".join(map(CHAR_OF_BYTE.__getitem__, token))


class Encoder:
    """Turns texts into packed token ids inside a task; ranks must be 0 to n - 1."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens = in_rank_order(ranks)
        self.cut = re.compile(RECURRING).findall
        self.split = regex.compile(pattern).findall
        self.whole = {token: struct.pack("<I", i) for i, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Packed token ids of one text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed token ids of each text; strings that are new are encoded some texts at a time."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.cut(text))
            size += len(text)
            if size > TOGETHER:
                yield from self._encode_cut(waiting)
                waiting, size = [], 0
        yield from self._encode_cut(waiting)

    def _encode_cut(self, texts: list[list[str]]) -> Iterator[bytes]:
        used = set().union(*texts)
        if len(self.known) > REMEMBERED:
            self.known = {string: self.known[string] for string in used.intersection(self.known)}
        self._learn(used.difference(self.known))
        for strings in texts:
            yield b"".join(map(self.known.__getitem__, strings))

    def _learn(self, strings: set[str]) -> None:
        """Remember the ids of strings: a piece that is a token gets its id, any other is merged."""
        pieces = {string: [piece.encode("utf-8") for piece in self.split(string)] for string in strings}
        merged = list(set().union(*pieces.values()).difference(self.whole))
        found = self.model.encode(list(map(as_characters, merged)), num_threads=1)
        ids = {piece: struct.pack(f"<{len(own)}I", *own) for piece, own in zip(merged, found, strict=True)}
        for string, own in pieces.items():
            self.known[string] = b"".join([self.whole.get(piece) or ids[piece] for piece in own])


class Decoder:
    """Turns packed token ids back into bytes by the inverse mapping."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = in_rank_order(ranks)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_length = np.array([len(token) for token in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length

    def decode(self, packed: bytes) -> bytes:
        """Bytes whose packed token ids are ``packed``."""
        ids = np.frombuffer(packed, "<u4")
        length = self.token_length[ids]
        ends = np.cumsum(length)
        shift = np.repeat(self.token_start[ids] - (ends - length), length)
        return self.token_bytes[shift + np.arange(len(shift))].tobytes()


def _binary_function(spark: SparkSession, ranks: dict[bytes, int], codec: type, convert: Callable
                     ) -> Callable[[Column], Column]:
    """Column function to binary that runs ``convert(codec(ranks), array)`` on Arrow arrays.

    The ranks, a few MB, are broadcast.  The function is marked as
    non-deterministic so that Spark runs it once, however often its result is used.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def convert_all(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = codec(shared.value)
        for array in arrays:
            yield pa.array(convert(ready, array), pa.binary())

    return F.arrow_udf(convert_all, "binary").asNondeterministic()


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Column function from whole texts to packed token ids; a null text gives no tokens."""
    return _binary_function(spark, ranks, Encoder, lambda codec, column: list(codec.encode_all(texts(column))))


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Column function from packed token ids to the bytes they stand for; null gives none."""
    return _binary_function(
        spark, ranks, Decoder, lambda codec, column: [codec.decode(packed.as_py() or b"") for packed in column]
    )

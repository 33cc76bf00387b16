"""Encode documents with a byte-level BPE vocabulary, and decode them again."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import releasing, table, text_slices

#: Words are encoded apart from each other: letters, digits, contractions, other characters, white space.
SPLIT = r""" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Words, and pairs of tokens, that a worker remembers at most.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files of this kind.

    Bytes that print keep their Latin-1 character; the others take the
    characters from U+0100 on, in order.
    """
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printing)]
    return {chr(b): b for b in printing} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary(dict):
    """Token ids of words, as packed little-endian 32-bit integers, worked out when first asked for.

    A word's encoding is the one sequence of tokens in which every two
    neighbours are compatible: no merge across their border would have come
    before the merges that made them.  It is found from left to right, taking
    the longest token that fits and going back when none does.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        ids = content["model"]["vocab"]
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        spelled |= {i: token.encode() for token, i in self.special.items()}

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        self.length = {i: len(b) for i, b in spelled.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in spelled}
        self.compatible: dict[tuple[int, int], bool] = {}

        # Tokens that a word can contain: single bytes and results of merges.
        self.matcher = ahocorasick.Automaton()
        for i, token in spelled.items():
            if len(token) == 1 or i in self.parts:
                self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.longest = max(self.length.values())
        known = {spelled[i]: i for i in spelled if len(spelled[i]) == 1 or i in self.parts}
        self.shorter = {i: next((known[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in known), None)
                        for t, i in known.items()}

        count = max(spelled) + 1
        self.spelling = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(count)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(spelled.get(i, b"")) for i in range(count)])])

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        self.compatible[left, right] = fits = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
        return fits

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stand at one end of ``token`` while it is built, each with the merge that ends it."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.parts:
                return
            until = self.parts[token][2]
            token = self.parts[token][side]

    def __missing__(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1")
        matches, compatible, length = self.matcher.iter_long, self.compatible, self.length
        size, at, last, dead, tokens = len(spelled), 0, None, set(), []
        while at < size:
            # The longest one that begins here, as every byte is a token; no more than that is looked at.
            _, token = next(matches(spelled[at:at + self.longest]))
            while token is not None:
                if at + length[token] not in dead:
                    if last is None:
                        break
                    fits = compatible.get((last, token))
                    if self.fits(last, token) if fits is None else fits:
                        break
                token = self.shorter[token]
            if token is None:  # no encoding gets past this place with these tokens before it
                dead.add(at)
                at -= length[tokens.pop()]
            else:
                tokens.append(token)
                at += length[token]
            last = tokens[-1] if tokens else None
        self[word] = ids = b"".join(map(self.packed.__getitem__, tokens))
        return ids

    def forget(self) -> None:
        self.clear()
        self.compatible.clear()

    def encode(self, text: str) -> bytes:
        pieces = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        return b"".join(self.packed[self.special[piece]] if piece in self.special
                        else b"".join(map(self.__getitem__, SPLITTER.findall(piece))) for piece in pieces)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens one after another, read through the offset table."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = starts - np.cumsum(sizes) + sizes
        return self.spelling[np.repeat(shift, sizes) + np.arange(sizes.sum())]


SPLITTER = regex.compile(SPLIT)


@cache
def vocabulary(path: str | None) -> Vocabulary:
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _decoded(known: Vocabulary, ids: list[bytes | None]) -> pa.Array:
    return pa.array([known.decode(np.frombuffer(each or b"", "<u4").astype(np.int64)).tobytes().decode(errors="replace")
                     for each in ids], pa.string())


def encode_documents(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """The token ids of every whole text: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``decoded`` adds the text that they stand for as ``text``.  ``path`` names a byte-level BPE vocabulary file that every executor can
    open; by default it is ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names there.  A special token written out
    in a text is encoded as that token.  NULL and empty texts have no ids.
    """
    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                ids = [known.encode(text) if text else b"" for text in part.column("text").to_pylist()]
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                yield pa.record_batch(columns | {"text": _decoded(known, ids)} if decoded else columns)
                if max(len(known), len(known.compatible)) > REMEMBERED:
                    known.forget()
        known.forget()  # the worker may go on to other work; loading the vocabulary again would cost small tasks most of their time

    schema = docs.select("doc_id").schema.add("ids", "binary")
    return docs.select("doc_id", "text").mapInArrow(encode, schema.add("text", "string") if decoded else schema)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add the text that each row's ``ids`` stand for as column ``text``."""
    @releasing
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for start, end in text_slices(batch, "ids", 1 << 20):
                part = batch.slice(start, end - start)
                texts = _decoded(known, part.column("ids").to_pylist())
                yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, encoded.select("*").schema.add("text", "string"))


def tokenized_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode ``docs``: ``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""
    decoded = encode_documents(docs, path, decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return tokenized_documents(table(spark, folder, "documents"))

"""Byte-pair encoding by prefix-sharing trie traversal, and decoding.

The encoding of a prefix followed by its last token is the encoding of the longer
prefix, so a word's tokens follow from the last token of each of its prefixes.  The
distinct words of a batch form a trie; walking it depth first, in sorted order, finds
the last token of every shared prefix once.

A token can end a prefix when it matches the prefix's end and encoding it together with
the token before it gives back just these two.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.store import small_batches

# How byte-level vocabularies split text into words before merging.
WORD_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded words that a Python worker remembers before it forgets all but the latest.
REMEMBERED_WORDS = 500_000
# Characters of text whose words form one trie.
GROUP_CHARACTERS = 500_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def by_length(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts that are split into words at the same time."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class TrieTokenizer:
    """Encodes and decodes with a byte-level BPE vocabulary file.

    ``spec`` is the parsed JSON.  Special tokens found in a text keep their own ids.
    """

    def __init__(self, spec: dict) -> None:
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        as_bytes = {token: bytes(letters[c] for c in token) for token in vocab
                    if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {data: vocab[token] for token, data in as_bytes.items() if token not in self.special}
        self.longest = max(map(len, self.ids))
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes[a], as_bytes[b]): i for i, (a, b) in enumerate(merges)}
        self.texts = {i: data for data, i in self.ids.items()} | {
            i: content.encode() for content, i in self.special.items()}
        self.specials = (regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None)
        self.joints: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of a short piece by plain merging, lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether a token can directly follow another in an encoding."""
        pair = before, token
        if (known := self.joints.get(pair)) is None:
            if len(self.joints) > REMEMBERED_WORDS:
                self.joints.clear()
            known = self.joints[pair] = self.merged(before + token) == [before, token]
        return known

    def is_token(self, data: bytes) -> bool:
        """Whether a vocabulary entry is what its own bytes are encoded as."""
        pair = b"", data
        if (known := self.joints.get(pair)) is None:
            known = self.joints[pair] = data in self.ids and self.merged(data) == [data]
        return known

    def last_token(self, word: bytes, end: int, last: list[bytes]) -> bytes:
        """Last token of a word's prefix up to ``end``, given that of each shorter one."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end]
            if token in self.ids and (self.follows(last[start], token) if start else self.is_token(token)):
                return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by walking their trie depth first."""
        path, last = b"", [b""]
        for data, word in sorted((word.encode(), word) for word in words):
            shared = len(os.path.commonprefix((path, data)))
            del last[shared + 1:]
            for end in range(shared + 1, len(data) + 1):
                last.append(self.last_token(data, end, last))
            path, end, tokens = data, len(data), []
            while end:
                tokens.append(self.ids[last[end]])
                end -= len(last[end])
            self.words[word] = np.array(tokens[::-1], "<u4").tobytes()

    def split(self, text: str) -> Iterator[tuple[bool, list[str]]]:
        """Words of the text between special tokens, and these tokens."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            yield i % 2 == 1, [part] if i % 2 else WORD_SPLIT.findall(part)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for group in by_length(texts):
            pieces = [list(self.split(text)) for text in group]
            words = set().union(*(words for text in pieces for special, words in text if not special))
            if len(self.words) > REMEMBERED_WORDS:
                self.words = {word: self.words[word] for word in words if word in self.words}
            self.learn(words.difference(self.words))
            for text in pieces:
                yield b"".join(
                    np.array([self.special[words[0]]], "<u4").tobytes() if special
                    else b"".join(map(self.words.__getitem__, words)) for special, words in text)

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_loaded: dict[str, TrieTokenizer] = {}


def _tokenizer(spec: str) -> TrieTokenizer:
    name = hashlib.sha256(spec.encode()).hexdigest()
    if name not in _loaded:
        _loaded[name] = TrieTokenizer(json.loads(spec))
    return _loaded[name]


def _encoded(spec: Broadcast) -> Callable:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            ids = tokenizer.encode([text or "" for text in batch["text"]])
            yield pd.DataFrame({"key": batch["key"], "ids": list(ids)})

    return encode


def _decoded(spec: Broadcast) -> Callable:
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            yield batch.assign(text=[tokenizer.decode(ids) for ids in batch["ids"]])

    return decode


def _shared(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file, of a fixed size, on every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """Token ids of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file.  Returns ``key`` and ``ids``,
    little-endian unsigned 32-bit integers, for every input row; null and empty texts
    have no ids.  Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    encoded = rows.mapInPandas(_encoded(_shared(docs.sparkSession, tokenizer)), f"key {kind}, ids binary")
    return encoded.withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Add the decoded ``text`` to rows of ``key`` and ``ids``."""
    small_batches(encoded.sparkSession)
    rows = encoded.select(F.col(key).alias("key"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    decoded = rows.mapInPandas(_decoded(_shared(encoded.sparkSession, tokenizer)),
                               f"key {kind}, ids binary, text string")
    return decoded.withColumnRenamed("key", key)


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_bpe_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and checksums of every document, encoded and decoded again."""
    path = tokenizer or default_tokenizer(TOKENIZER_FILE)
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
    return decode_documents(encoded, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

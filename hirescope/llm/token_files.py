"""Writes and reads token ids in a compact, byte-aligned format.

Ids are replaced by their frequency rank in the corpus, so that common tokens need one
byte.  A block stores each rank in one to four bytes, and two bits for its length in
separate control bytes; a table gives the lengths of the four values of a control byte,
so numpy decodes whole blocks at once.

File layout, integers little-endian: documents in ascending key order, each as its key,
its number of ids and its number of data bytes (signed 64-bit each), the control bytes,
then the data bytes.  The lowest 64-bit number stands for a null key.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm.bpe import by_length, byte_letters, default_tokenizer
from hirescope.llm.files import attempt_file, new_folder, open_input, open_output
from hirescope.llm.store import BATCH_ROWS, saved, small_batches

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
NULL_KEY = -(1 << 63)
# Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
# Rules of a vocabulary whose words are encoded independently of each other: white space parts
# them, case is ignored, and letter runs, single digits and runs of other characters are never
# merged with each other.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# Words of characters that are the same in every normal form, and their pieces in lower case.
_SIMPLE = re.compile("[\x21-\x7e\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_PIECE = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")
_BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items()}
_LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    # Four bytes from every position; what belongs to the next value is masked out.
    words = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return words[starts] & _MASKS[lengths]


@lru_cache
def _tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache
def parts_words(spec: str) -> bool:
    """Whether a vocabulary file has the rules that ``split_words`` relies on."""
    rules = json.loads(spec)
    normal = (rules["normalizer"] or {}).get("normalizers", [])
    before = ((rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    return ([step["type"] for step in normal] == _NORMALIZERS
            and normal[1] == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            and before == {"type": "Split", "pattern": {"Regex": _PIECES}, "behavior": "Removed", "invert": True})


def split_words(text: str) -> list[bytes]:
    """Words of a text, which are encoded independently of each other.

    Special tokens keep their case, everything else may lose it.
    """
    data = text.encode()
    return (data if b"<|" in data else data.lower()).split()


class EncodedWords(dict):
    """Ids of words, found when a word is first asked for.

    The model merges pieces directly.  Words that hold special tokens, apostrophes or rare
    characters take the library's whole way instead.
    """

    def __init__(self, spec: str) -> None:
        self.tokenizer = _tokenizer(spec)
        self.merge = self.tokenizer.model.tokenize
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Then a word of plain letters is one piece, spelt as it is.
        self.letters_are_plain = not any(re.fullmatch("[A-Za-z]*", token) for token in self.special)

    def __missing__(self, word: bytes) -> bytes:
        if self.letters_are_plain and word.isalpha():
            ids = self[word] = array("I", [token.id for token in self.merge(word.lower().decode())]).tobytes()
            return ids
        text = word.decode()
        if "'" in text or any(token in text for token in self.special):
            pieces = []
        else:
            pieces = _PIECE.findall(text.lower()) if _SIMPLE.fullmatch(text) else []
        if len(pieces) > 1:
            ids = b"".join([self[piece.encode()] for piece in pieces])
        elif pieces:
            letters = pieces[0].encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = array("I", [token.id for token in self.merge(letters)]).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


_words: dict[str, EncodedWords] = {}


def _encoded(spec: Broadcast, end: int) -> Callable:
    """Encode texts word by word, each distinct word once, or whole if the vocabulary needs it."""
    last = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = parts_words(spec.value)
        for batch in batches:
            ids = []
            if apart:
                for text in batch["text"]:
                    words = _words.get(spec.value)
                    if words is None or len(words) > REMEMBERED_WORDS:
                        words = _words[spec.value] = EncodedWords(spec.value)
                    ids.append(b"".join(map(words.__getitem__, split_words(text or ""))) + last)
            else:
                for group in by_length([text or "" for text in batch["text"]]):
                    ids += [np.array(found.ids, "<u4").tobytes() + last for found in
                            _tokenizer(spec.value).encode_batch_fast(group, add_special_tokens=False)]
            yield pd.DataFrame({"key": batch["key"], "ids": ids})

    return encode


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each id occurs in a task's rows: at most one row for each id."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        more = np.bincount(np.frombuffer(b"".join(batch["ids"]), "<u4"), minlength=len(counts))
        more[:len(counts)] += counts
        counts = more
    tokens = np.flatnonzero(counts)
    yield pd.DataFrame({"token": tokens, "n": counts[tokens]})


def _packed(tokens: Broadcast, bounds: np.ndarray) -> Callable:
    """Replace ids by ranks and pack them as file records, for the file that holds their key.

    ``bounds`` are the last keys of all files but the last one.
    """
    def pack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = np.zeros(int(tokens.value.max(initial=0)) + 1, np.uint32)
        ranks[tokens.value] = np.arange(len(tokens.value))
        for batch in batches:
            records = []
            for key, ids in zip(batch["key"], batch["ids"]):
                values = np.frombuffer(ids, "<u4")
                control, data = pack(ranks[values])
                records.append(np.array([key, len(values), len(data)], "<i8").tobytes() + control + data)
            yield pd.DataFrame({"file": np.searchsorted(bounds, batch["key"]), "key": batch["key"], "record": records})

    return pack_rows


def _written(folder: str) -> Callable:
    """Append the records of a task to one file and report it."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, first, ids = attempt_file(folder, ".ids"), None, None, 0
        for batch in batches:
            for key, record in zip(batch["key"], batch["record"]):
                if out is None:
                    out, first = open_output(name), key
                out.write(record)
                ids += int(np.frombuffer(record, "<i8", 1, 8)[0])
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "first_key": [first], "ids": [ids]})

    return write


def write_token_files(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                      end: int = END_ID) -> tuple[DataFrame, np.ndarray]:
    """Encode every text and write the ids, ``end`` after each document.

    ``key`` is a whole number; ``tokenizer`` is the path of a vocabulary file.  Returns the files (``file``, ``first_key``, ``ids``) and the vocabulary's
    ids by frequency rank.  Null and empty texts hold the end id alone; repeated rows are
    written as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text"))
    encoded = saved(rows.mapInPandas(_encoded(spec, end), "key long, ids binary"), "token-ids", compression="zstd")
    # At most one row for each vocabulary entry.
    ranked = (encoded.select("ids").mapInPandas(_counted, "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").collect())
    tokens = np.array([row["token"] for row in ranked], np.int64)
    # Keys are parted by their own column: range partitioning would pack all records once more to sample them.
    n_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_files for i in range(1, n_files)]
    bounds = np.array((encoded.agg(F.percentile_approx("key", shares)).first()[0] if shares else None) or [], np.int64)
    records = encoded.mapInPandas(_packed(spark.sparkContext.broadcast(tokens), bounds),
                                  "file int, key long, record binary")
    files = (records.repartitionById(n_files, F.col("file")).sortWithinPartitions("key", "record")
             .mapInPandas(_written(new_folder(spark, "token-files")), "file string, first_key long, ids long"))
    return saved(files, "token-file-list"), tokens


def _read(tokens: Broadcast) -> Callable:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with open_input(name) as file:
                    rows = []
                    while head := file.read(24):
                        key, count, size = np.frombuffer(head, "<i8").tolist()
                        ids = tokens.value[unpack(file.read(-(-count // 4)), file.read(size), count)]
                        rows.append((None if key == NULL_KEY else key, start, ids.astype("<u4").tobytes()))
                        start += count
                        if len(rows) == BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=["key", "start", "ids"]).astype({"key": "Int64"})
                            rows = []
                    yield pd.DataFrame(rows, columns=["key", "start", "ids"]).astype({"key": "Int64"})

    return read


def read_token_files(files: DataFrame, tokens: np.ndarray, key: str = "doc_id") -> DataFrame:
    """Documents of the files: ``key``, ``start`` (ids of all documents before) and ``ids``."""
    spark = files.sparkSession
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    starts = saved(starts, "token-file-starts")
    # A number keeps the few rows apart, so that every file has a task of its own.
    return (starts.repartition(max(1, starts.count()))
            .mapInPandas(_read(spark.sparkContext.broadcast(tokens)), "key long, start long, ids binary")
            .withColumnRenamed("key", key))


def run_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's ids, as read back from the files."""
    files, tokens = write_token_files(spark.read.parquet(f"{root}/documents.parquet"),
                                      tokenizer or default_tokenizer(TOKENIZER_FILE))
    return read_token_files(files, tokens).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

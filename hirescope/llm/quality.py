"""Rejects documents that consist of lines repeated across their host's documents.

Lines are normalised (lower case, digits as 0, single spaces) and hashed.  A line
found in too large a share of a host's distinct documents is boilerplate and is
removed; a document that loses most of its words that way is depleted and is
rejected, as is one that is too short or that keeps repeating itself.

Copies of one document must not turn its lines into boilerplate, so documents with
the same normalised text count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirescope.llm.store import saved, small_batches
from hirescope.llm.words import windows, word_hashes

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# A line is boilerplate in a host when it is in more than this share of the host's
# distinct documents, and in at least this many.
LINE_SHARE = 0.05
LINE_DOCUMENTS = 10
# A document is depleted when less than this share of its words remains.
MIN_REMAINING = 0.3

_SYMBOLS = b"#*$%&|<>"
_UNCOUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGIT = re.compile(rb"[0-9]")

_MEASURED = ("row_key long, host string, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long, content long, lines array<long>, "
             "line_words array<int>")


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice."""
    if len(hashes) <= width:
        return 0
    _, kind, counts = np.unique(windows(hashes, width), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[kind] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a line, or a whole text, in its normalised form."""
    return xxhash.xxh3_64_intdigest(_DIGIT.sub(b"0", b" ".join(line.lower().split()))) - (1 << 63)


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, host, text in zip(batch["row_key"], batch["host"], batch["text"]):
            data = (text or "").encode()
            hashes = word_hashes(data)
            full = [line for line in data.split(b"\n") if line.strip()]
            rows.append((
                key, host, len(hashes), len(data.translate(None, _UNCOUNTED)),
                len(data) - len(data.translate(None, _SYMBOLS)), len(full) - len(set(full)),
                repeated_words(hashes), line_hash(data),
                [line_hash(line) for line in full],
                [len(line.split()) for line in full]))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _MEASURED.split(", ")])


def _row_key(text: str, host: str, key: str):
    return F.xxhash64(F.col(key), F.col(host), F.col(text), F.length(text))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    key: str = "doc_id", line_share: float = LINE_SHARE,
                    line_documents: int = LINE_DOCUMENTS,
                    min_remaining: float = MIN_REMAINING) -> DataFrame:
    """Word figures and a verdict for every document.

    Returns one row per input row: ``key``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``removed_words``,
    ``removed_lines`` (hashes of the boilerplate lines found), ``base_failed``,
    ``kept`` and ``row_key``.  A null or blank text has no words and is rejected;
    documents without a host form one host; rows repeated in full share a verdict.
    Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    narrow = docs.select(F.col(key).alias("key"), F.col(host).alias("host"),
                         F.col(text).alias("text"), _row_key(text, host, key).alias("row_key"))
    measured = saved(narrow.select("row_key", "host", "text")
                     .mapInPandas(_measure, _MEASURED)
                     .withColumn("host", F.coalesce("host", F.lit("")))
                     .dropDuplicates(["row_key"]), "document-figures")

    lines = measured.select("row_key", "host", "content",
                            F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = lines.select("row_key", "host", "content", F.col("line.lines").alias("line"),
                         F.col("line.line_words").alias("words"))
    hosts = measured.groupBy(F.col("host").alias("of_host")).agg(
        F.countDistinct("content").alias("host_documents"))
    common = (lines.groupBy("host", "line").agg(F.countDistinct("content").alias("documents"))
              .where(F.col("documents") >= line_documents)
              .join(hosts, F.col("host") == F.col("of_host"))
              .where(F.col("documents") > line_share * F.col("host_documents"))
              .select(F.col("host").alias("of_host"), F.col("line").alias("of_line")))
    common = saved(common, "boilerplate-lines")
    removed = (lines.join(common, (F.col("host") == F.col("of_host"))
                          & (F.col("line") == F.col("of_line")))
               .groupBy(F.col("row_key").alias("of_row"))
               .agg(F.sum("words").alias("removed_words"),
                    F.collect_set("line").alias("removed_lines")))

    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    judged = (measured.drop("lines", "line_words", "content", "host")
              .join(removed, F.col("row_key") == F.col("of_row"), "left").drop("of_row")
              .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
              .withColumn("base_failed", base_failed)
              .withColumn("kept", ~F.col("base_failed") & (
                  F.col("n_words") - F.col("removed_words") >= min_remaining * F.col("n_words"))))
    return (narrow.select(F.col("key").alias(key), F.col("row_key").alias("of_row"))
            .join(judged, F.col("row_key") == F.col("of_row")).drop("of_row"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str | None, gone: np.ndarray | None) -> str | None:
        if gone is None:
            return text
        gone = set(map(int, gone))
        return b"\n".join(line for line in text.encode().split(b"\n")
                          if not line.strip() or line_hash(line) not in gone).decode()

    return pd.Series([cut(*pair) for pair in zip(texts, removed)], dtype=object)


def clean_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    key: str = "doc_id", **limits: float) -> DataFrame:
    """The documents that pass, without their boilerplate lines and with all their columns."""
    verdicts = (judge_documents(docs, text, host, key, **limits).where("kept")
                .select("row_key", "removed_lines").dropDuplicates(["row_key"]))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _row_key(text, host, key).alias("row_key"))
    return (rows.join(verdicts, "row_key")
            .withColumn("row", F.col("row").withField(
                text, _without_lines(F.col("row").getField(text), "removed_lines")))
            .select("row.*"))


def run_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word figures and keep-or-reject verdict of every document of a corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_words")

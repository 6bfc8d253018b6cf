"""Helpers shared by the text operators: reading tables, storing steps, words and text keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.storage import new_warehouse, store_and_reload

# A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the session's shared folder and read it back.

    The copy survives lost executors and cuts the lineage; values that depend
    on partition numbers are fixed by it.  Nothing reads the shuffle files of a
    stored step again, so they are freed at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return store_and_reload(df, f"{new_warehouse(df.sparkSession, purpose)}/step")
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow stored table for broadcast when its counted rows allow it; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds`` (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def text_key(docs: DataFrame) -> Column:
    """A hash of the text that, with ``doc_id``, tells rows apart; exact repeats of a row share it."""
    return F.xxhash64(docs["text"])


def in_pieces(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``size`` bytes, so that working memory depends on the longest text, not the batch.

    There is always at least one run; a longer text is a run of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield texts.slice(a, b - a)


def rows_in_pieces(batch: pa.RecordBatch, size: int = 1 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about ``size`` bytes of ``column``."""
    start = 0
    for texts in in_pieces(batch[column], size):
        yield batch.slice(start, len(texts))
        start += len(texts)


def hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Words:
    """The words of a batch of texts, lower-cased by default, as codes into the batch's distinct words.

    ``codes`` lists all words in order, ``starts[i]:starts[i + 1]`` are those
    of text ``i``, and ``hashes`` gives the 64-bit hash of each distinct word.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat = split.flatten()
        real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(real)]).astype(np.int64)[edges]
        coded = flat.filter(pa.array(real)).dictionary_encode()
        self.codes = coded.indices.to_numpy()
        self.distinct = coded.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        return hashes(self.distinct.to_pylist())

    def __len__(self) -> int:
        return len(self.starts) - 1


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))

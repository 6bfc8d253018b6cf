"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their frequency rank, so common tokens need one byte.  A
document is stored as its data bytes plus separate control bytes, each holding
the byte lengths of four ids; decoding looks the lengths up in a 256-row table
and scatters the data bytes with numpy.  The files are Parquet, written in
ascending ``doc_id`` order, with the rank table beside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import documents, rows_in_pieces
from orderlake.sources.storage import new_warehouse

END_ID = 0
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Byte lengths of the four ids that a control byte describes, two bits each.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3) + 1


def _places(n: np.ndarray) -> np.ndarray:
    """Where the lengths of all documents' ids stand, as each document starts a control byte of its own."""
    padded = -(-n // 4) * 4
    return np.arange(n.sum()) + np.repeat(np.cumsum(padded) - padded - np.cumsum(n) + n, n)


def _cut(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = values.tobytes()
    return [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def encode_all(ranks: np.ndarray, n: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of each document; ``ranks`` holds their unsigned 32-bit integers, ``n`` for each one."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    longer = [np.flatnonzero(ranks >> bits) for bits in (8, 16, 24)]
    length = np.ones(len(ranks), np.uint8)
    for which in longer:
        length[which] += 1
    ends = np.append(0, np.cumsum(length, dtype=np.int64))
    data = np.empty(ends[-1], np.uint8)
    data[ends[:-1]] = ranks.astype(np.uint8)
    for byte, which in enumerate(longer, 1):
        data[ends[which] + byte] = (ranks[which] >> (8 * byte)).astype(np.uint8)
    codes = np.zeros((-(-n // 4)).sum() * 4, np.uint8)
    codes[_places(n)] = length - 1
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return _cut(control, np.cumsum(-(-n // 4))), _cut(data, ends[np.cumsum(n)])


def decode_all(control: list[bytes], data: list[bytes], n: np.ndarray) -> np.ndarray:
    """The integers behind the documents' control and data bytes, one document after the other."""
    length = _LENGTHS[np.frombuffer(b"".join(control), np.uint8)].reshape(-1)[_places(n)]
    data = np.frombuffer(b"".join(data), np.uint8)
    start = np.cumsum(length, dtype=np.int64) - length
    out = data[start].astype("<u4")
    for byte in (1, 2, 3):
        which = np.flatnonzero(length > byte)
        out[which] |= data[start[which] + byte].astype("<u4") << (8 * byte)
    return out


def encode(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of one document."""
    control, data = encode_all(ranks, np.array([len(ranks)]))
    return control[0], data[0]


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers of one document."""
    return decode_all([control], [data], np.array([n]))


class PieceEncoder:
    """Encodes texts with a byte-level BPE file, each distinct space-separated piece once.

    The file's split pattern never joins a word to what stands before the space
    in front of it, so a text's ids are those of its pieces in order.  Only
    inside longer runs of white space could a piece end wrongly; such texts are
    encoded whole.
    """

    def __init__(self, tokenizer_file: str, remember: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.remember, self.known = Tokenizer.from_file(tokenizer_file), remember, {}
        # A space becomes the first letter of the token that starts a piece.
        mark = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(mark)]] = True

    def _ids(self, texts: list[str], at_once: int = 50) -> list[np.ndarray]:
        """Ids of each text; few texts at once, as the tokenizer's own results take far more memory than the ids."""
        return [np.array(e.ids, "<u4") for i in range(0, len(texts), at_once)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + at_once], add_special_tokens=False)]

    def _spaced(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that start with their only space: many are encoded as one text and cut at the spaces."""
        if not pieces:
            return []
        ids = np.concatenate(self._ids(["".join(pieces[i:i + 200]) for i in range(0, len(pieces), 200)]))
        cuts = (4 * np.append(np.flatnonzero(self.starts[ids]), len(ids))).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def _pieces(self, pieces: list[str], times: np.ndarray) -> list[bytes]:
        """Ids of distinct pieces; those that occur again are remembered for later batches."""
        found = [self.known.get(p) for p in pieces]
        new = [i for i, ids in enumerate(found) if ids is None]
        plain = [i for i in new if pieces[i][:1] == " " and not pieces[i][1:2].isspace() and len(pieces[i]) > 1]
        for i, ids in zip(plain, self._spaced([pieces[i] for i in plain])):
            found[i] = ids
        rest = [i for i in new if found[i] is None]
        for i, ids in zip(rest, self._ids([pieces[i] for i in rest])):
            found[i] = ids.tobytes()
        if len(self.known) > self.remember:
            self.known = {}
        self.known.update((pieces[i], found[i]) for i in new if times[i] > 1)
        return found

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, f"{_SPACE} ({_SPACE}|$)").to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        coded = split.flatten().dictionary_encode()
        # Every piece but a text's first one has its space in front.
        keys = 2 * coded.indices.to_numpy().astype(np.int64) + 1
        keys[np.concatenate([[0], ends[:-1]])] -= 1
        times = np.bincount(keys)
        used = np.flatnonzero(times)
        place = np.zeros(len(times), np.int64)
        place[used] = np.arange(len(used))
        names = coded.dictionary.take(pa.array(used // 2)).to_pylist()
        ids = self._pieces([" " + s if k % 2 else s for s, k in zip(names, used.tolist())], times[used])
        size = np.array([len(b) // 4 for b in ids], np.int64)
        start = np.cumsum(size) - size
        at = place[keys]
        size_at = size[at]
        stop = np.cumsum(size_at)
        flat = np.frombuffer(b"".join(ids), "<u4")[
            np.repeat(start[at] - stop + size_at, size_at) + np.arange(stop[-1])]
        out = np.split(flat, stop[ends - 1][:-1])
        odd = np.flatnonzero(whole)
        for i, b in zip(odd, self._ids(texts.take(pa.array(odd)).to_pylist()) if len(odd) else []):
            out[i] = b
        return out


@cache
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find the pieces it remembers."""
    return PieceEncoder(tokenizer_file)


def _tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for part in rows_in_pieces(batch, 1 << 22):
                ids = [np.append(x, end_id).astype("<u4") for x in encoder(part["text"])]
                # Most vocabularies fit in 16 bits; the width is told apart by n.
                raw = [(x.astype("<u2") if x.max() < 1 << 16 else x).tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array(raw, pa.binary())],
                    ["doc_id", "n", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, ids binary")


def _raw(batch: pa.RecordBatch) -> np.ndarray:
    """The ids of all documents of ``batch``, one after the other."""
    rows = zip(batch["ids"].to_pylist(), batch["n"].to_pylist())
    return np.concatenate([np.zeros(0, "<u2"), *(np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4") for ids, n in rows)])


def _ranked_ids(tokens: DataFrame) -> np.ndarray:
    """All ids by falling frequency; at most one row per vocabulary entry reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in rows_in_pieces(batch, column="ids"):
                got = np.bincount(_raw(part))
                if len(got) > len(total):
                    total = np.pad(total, (0, len(got) - len(total)))
                total[:len(got)] += got
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "times"])

    counts = tokens.select("ids", "n").mapInArrow(run, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
    return np.array([r["id"] for r in sorted(counts.collect(), key=lambda r: (-r["times"], r["id"]))], "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write token files under ``path``.

    NULL and empty texts hold the end id alone.  Rows with a NULL ``doc_id``
    come first; rows with equal ids are ordered by their token bytes.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    _tokenized(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(f"{path}/raw")
    tokens = spark.read.parquet(f"{path}/raw")
    by_rank = _ranked_ids(tokens)
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank[by_rank] = np.arange(len(by_rank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for rows in (rows for batch in batches for rows in rows_in_pieces(batch, column="ids")):
            control, data = encode_all(rank[_raw(rows)], rows["n"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part, np.int32)), pa.array(np.arange(seen, seen + len(rows))), rows["doc_id"],
                 rows["n"], pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                ["part", "place", "doc_id", "n_tokens", "control", "data"])
            seen += len(rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, f"part int, place long, doc_id {kind}, n_tokens long, control binary, data binary")
     .write.option("compression", "none").parquet(f"{path}/tokens"))
    spark.createDataFrame([(by_rank.tobytes(),)], "ids binary").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str, name: str, kind: str,
                     value: Callable[[np.ndarray], object]) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``value(ids)``.

    ``value`` turns a document's ids into the column ``name`` of Spark type
    ``kind``; ``np.ndarray.tolist`` with ``array<long>`` gives the ids themselves.
    """
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    files = spark.read.parquet(f"{path}/tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in rows_in_pieces(batch, column="data")):
            n = rows["n_tokens"].to_numpy()
            ids = by_rank[decode_all(rows["control"].to_pylist(), rows["data"].to_pylist(), n)]
            values = [value(ids[b - k:b]) for b, k in zip(np.cumsum(n).tolist(), n.tolist())]
            typed = pa.array(values, pa.list_(pa.int64()) if kind.startswith("array") else pa.int64() if kind == "long" else None)
            yield pa.RecordBatch.from_arrays(
                [rows["part"], rows["place"], rows["doc_id"], rows["n_tokens"], typed],
                ["part", "place", "doc_id", "n_tokens", name])

    id_kind = files.schema["doc_id"].dataType.simpleString()
    rows = files.mapInArrow(run, f"part int, place long, doc_id {id_kind}, n_tokens long, {name} {kind}")
    # One total per file part gives the parts' offsets; the running sum stays inside a part.
    totals = sorted(files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = np.cumsum([0, *(r["n"] for r in totals)]).tolist()
    offsets = spark.createDataFrame([(r["part"], b) for r, b in zip(totals, before)], "part int, offset long")
    running = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("until", F.sum("n_tokens").over(running)).join(offsets, "part")
            .select("doc_id", (F.col("offset") + F.col("until") - F.col("n_tokens")).alias("start"), "n_tokens", name))


def token_file_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder, read them back and report each document's ids by crc32."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_warehouse(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file)
    return read_token_files(docs.sparkSession, path, "ids_crc32", "long",
                            lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the ``documents`` table: position, length and checksum per document."""
    return token_file_digests(documents(spark, tables_dir))

"""Word pairs, triples and longer phrases that occur together more than their parts suggest.

Texts are cut into chunks where their content says so: a chunk starts at each
word whose hash is a trigger, and reaches over the next start as far as a
phrase may.  So repeated passages give equal chunks wherever they stand.
Phrases are counted inside each distinct chunk once, weighted by how often the
chunk occurs; a phrase belongs to the chunk in which its first word is not yet
part of the next one.

Phrases are counted by length.  All parts of a frequent phrase are frequent, so
a bitmap of frequent phrases, of fixed size, leaves few longer ones to count.
The bitmap may let rare phrases through, which their exact counts then remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import Words, documents, hashes, in_pieces, mix64, stored

BREAKS = r"[.,;:!?\n-\r]+"  # between two of these no phrase continues
TRIGGER = 8                 # one of so many distinct words starts a chunk
LONGEST = 4                 # words in a phrase
BITS = 1 << 24              # size of the bitmap of frequent phrases
_PAGE = 1 << 15             # bits that Spark keeps in one row of a bitmap


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1``, ... with ``sizes[i]`` numbers for each i."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)


def parse(texts: pa.Array, overlap: int = LONGEST - 1) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunks of all texts: the text each one is from, its words joined by spaces, and how many of them it owns.

    Its other words, at most ``overlap``, are owned by the next chunks.
    """
    words = Words(pc.replace_substring_regex(pc.fill_null(texts, ""), BREAKS, " . "))
    stop = words.distinct.index(".").as_py()
    trigger = mix64(words.hashes) % np.uint64(TRIGGER) == 0
    real = words.codes != stop
    piece = np.cumsum(~real) + np.repeat(np.arange(len(words)), np.diff(words.starts))
    owner = np.repeat(np.arange(len(words)), np.diff(words.starts))[real]
    codes, piece = words.codes[real], piece[real]
    new = np.diff(piece, prepend=-1) != 0
    first = np.flatnonzero(new | trigger[codes]) if len(codes) else np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(new)[1:], len(codes))  # of the pieces
    owned = np.diff(first, append=len(codes))
    sizes = np.minimum(first + owned + overlap, ends[np.cumsum(new)[first] - 1]) - first
    text = pc.binary_join(_lists(words.distinct.take(pa.array(codes[_ranges(first, sizes)])), sizes), " ")
    return owner[first], text, owned


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of ``docs`` (``lang``, ``text``): ``lang``, ``chunk``, ``owned`` and ``times``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_pieces(batch["text"]):
                owner, chunks, owned = parse(texts)
                yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(owner + done)), chunks, pa.array(owned, pa.int32())],
                                                 ["lang", "chunk", "owned"])
                done += len(texts)

    return (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
            .mapInArrow(run, "lang string, chunk string, owned int")
            .groupBy("lang", "chunk", "owned").agg(F.count(F.lit(1)).alias("times")))


def number_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the distinct rows of ``columns`` of numbers, and a row where each one stands.

    Columns are packed into one integer while they fit, so that most phrases are sorted once.
    """
    packed, room = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        width = int(column.max(initial=0)) + 1
        if room * width >= 1 << 63:
            packed = np.unique(packed, return_inverse=True)[1]
            room = int(packed.max(initial=0)) + 1
        packed = packed * width + column
        room *= width
    _, row, number = np.unique(packed, return_index=True, return_inverse=True)
    return number, row


def _merged(batches: Iterator[pa.RecordBatch], rows: int = 150_000) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows, so that phrases repeat within them and are summed before they are passed on."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _phrase_bits(word_hashes: np.ndarray, lang_hash: np.ndarray) -> np.ndarray:
    """The place in the bitmap of phrases, whose words' hashes are the columns."""
    h = lang_hash
    for column in word_hashes.T:
        h = mix64(h * np.uint64(0x9E3779B97F4A7C15) + column)
    return (h & np.uint64(BITS - 1)).astype(np.int64)


def count_phrases(chunks: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """``lang``, ``phrase``, ``bit`` and ``times`` of phrases with ``length`` words.

    Only phrases both of whose parts of ``length`` - 1 words are in the bitmap ``frequent`` are counted.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches):
            words = Words(batch["chunk"], lower=False)
            langs = batch["lang"].dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)
            lang_hash = mix64(hashes(langs.dictionary.to_pylist()))
            sizes = np.diff(words.starts)
            first = _ranges(words.starts[:-1], np.minimum(batch["owned"].to_numpy(), np.maximum(sizes - length + 1, 0)))
            row = np.repeat(np.arange(len(words)), np.minimum(batch["owned"].to_numpy(), np.maximum(sizes - length + 1, 0)))
            if shared.value is not None:
                word_hash = words.hashes[words.codes]
                for shift in (0, 1):
                    part = np.stack([word_hash[first + shift + k] for k in range(length - 1)], axis=1)
                    bit = _phrase_bits(part, lang_hash[lang[row]])
                    held = (shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                    first, row = first[held], row[held]
            number, example = number_rows([lang[row], *(words.codes[first + k] for k in range(length))])
            times = np.zeros(len(example), np.int64)
            np.add.at(times, number, batch["times"].to_numpy()[row])
            at = first[example]
            texts = [words.distinct.take(pa.array(words.codes[at + k])) for k in range(length)]
            bits = _phrase_bits(np.stack([words.hashes[words.codes[at + k]] for k in range(length)], axis=1),
                                lang_hash[lang[row[example]]])
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[row[example]])), pc.binary_join_element_wise(*texts, " "),
                 pa.array(bits), pa.array(times)], ["lang", "phrase", "bit", "times"])

    return (chunks.mapInArrow(run, "lang string, phrase string, bit long, times long")
            .groupBy("lang", "phrase", "bit").agg(F.sum("times").alias("times")))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of ``phrases`` as bytes; at most ``BITS`` / 8 bytes reach the driver."""
    place = F.col("bit") + 1  # Spark numbers bits from 1
    pages = (phrases.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(BITS // 8, np.uint8)
    for page, bits in pages:
        start = (page - 1) * _PAGE // 8
        out[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase once per way to cut it in two: ``k`` words in ``left``, the others in ``right``."""
    words = F.split("phrase", " ")
    return phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"))


def _parts(words: Column, length: int) -> Column:
    """All runs of ``length`` words in a longer phrase."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) > length, F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(length)), " "))) \
        .otherwise(F.array().cast("array<string>"))


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2_000, covered_percent: int = 80) -> DataFrame:
    """The best phrases of two to four words in each language of ``docs`` (``lang``, ``text``).

    A phrase seen ``a`` times, cut into parts seen ``l`` and ``r`` times, scores
    2,000,000 a / (l + r), rounded down; its lowest-scoring cut counts, the
    first of equals.  Phrases seen fewer than ``least`` times are left out, and
    those that stand in a longer phrase ``covered_percent`` of the time.
    Returns the ``top`` phrases of each language by score, count and text:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.

    Words are lower-cased (A-Z), and no phrase goes beyond punctuation or a line.
    A NULL language is ``und``, NULL texts are empty, repeated rows count each
    time, and other columns are ignored.  Without texts there are no rows.
    """
    chunks = stored(chunk_dictionary(docs), "phrase-chunks")
    words = stored(count_phrases(chunks, 1, None), "phrase-words")
    total = words.groupBy("lang").agg(F.sum("times").alias("n"))
    levels = [words.filter(F.col("times") >= least)]
    for length in range(2, LONGEST + 1):
        counted = count_phrases(chunks, length, _bitmap(levels[-1]))
        levels.append(stored(counted.filter(F.col("times") >= least), "phrase-counts"))
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)
    known = phrases.unionByName(levels[0]).select("lang", F.col("phrase").alias("part"), F.col("times").alias("seen"))
    phrases = phrases.select("lang", "phrase", F.col("times").alias("a"))

    left = known.select(F.col("lang").alias("_lang"), F.col("part").alias("left"), F.col("seen").alias("l"))
    right = known.select(F.col("lang").alias("_lang"), F.col("part").alias("right"), F.col("seen").alias("r"))
    cuts = (_cuts(phrases).withColumnRenamed("lang", "_lang").join(left, ["_lang", "left"]).join(right, ["_lang", "right"])
            .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")))
    scored = cuts.groupBy(F.col("_lang").alias("lang"), "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The parts of two words or more that a longer phrase holds.
    parts = F.concat(*[_parts(F.split("phrase", " "), length) for length in range(2, LONGEST)])
    held = (phrases.select(F.col("lang").alias("_lang"), "a", F.explode(parts).alias("_phrase"))
            .groupBy("_lang", "_phrase").agg(F.max("a").alias("longer")))
    same = (scored["lang"] == held["_lang"]) & (scored["phrase"] == held["_phrase"])
    alone = scored.join(held, same, "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top))
    return best.join(F.broadcast(total) if total.count() < 100_000 else total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return mine_collocations(documents(spark, tables_dir))

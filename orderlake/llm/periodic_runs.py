"""Stretches of text that repeat themselves four times or more, found on compressed texts.

The words of a text are compressed by Re-Pair: neighbouring symbols that recur
become one new symbol, most frequent pairs first.  A repeated
stretch lies whole inside some symbol, across the boundary between its two
halves.  So each symbol is searched once, around its boundary, however often it
occurs; what is found holds at all places of the symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import Words, in_pieces

LEAST_LENGTH = 6   # words in a run
LEAST_REPEATS = 4  # times its period
AT_ONCE = 1 << 21  # periods tried together


class Symbols(NamedTuple):
    """The pairs of a grammar, each by the words of its first place, and the first word of all their places."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    place_of: np.ndarray
    place: np.ndarray


def _recurring(at: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places ``at`` whose ``pair`` recurs; those to replace in this round, and the number of their pair's kind.

    A pair goes where it is more frequent than the pairs that overlap it, so
    the most frequent one goes everywhere and no two replacements touch.
    """
    kind, times = np.unique(pair, return_inverse=True, return_counts=True)[1:]
    often = times[kind] > 1
    at, kind = at[often], kind[often]
    # In "a a a a" a pair overlaps itself: every second place is replaced.
    apart = np.diff(at, prepend=-2) > 1
    first = np.flatnonzero(apart | (np.diff(kind, prepend=-1) != 0))
    width = np.diff(first, append=len(at))
    rank, apart = times[kind[first]] * len(times) + kind[first], np.append(apart[first], True)
    before, after = np.append(0, rank[:-1]), np.append(rank[1:], 0)
    chosen = (apart[:-1] | (rank > before)) & (apart[1:] | (rank > after))
    take = np.repeat(chosen, width) & ((np.arange(len(at)) - np.repeat(first, width)) % 2 == 0)
    return at, at[take], np.unique(kind[take], return_inverse=True)[1]


def compress(words: np.ndarray, owner: np.ndarray) -> Symbols:
    """Re-Pair in each of the texts that ``owner`` tells apart, until no pair recurs; then neighbours join up to one symbol."""
    symbol = np.unique(owner * (int(words.max(initial=0)) + 1) + words, return_inverse=True)[1]
    start = np.arange(len(words) + 1)
    parts, places, known, used = [], [], 0, int(symbol.max(initial=0)) + 1
    changed, recurs = np.ones(len(symbol), bool), True  # only pairs with a new symbol, or seen twice before, can recur
    while len(symbol) > 1:
        inside = owner[1:] == owner[:-1]
        if recurs:
            live = np.flatnonzero(inside & changed[:-1])
            live, at, number = _recurring(live, symbol[live] * used + symbol[live + 1])
            recurs = len(at) > 0
            changed[:] = False
            changed[live] = changed[at] = changed[np.maximum(at - 1, 0)] = True
        if not recurs:
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            offset = np.arange(len(owner)) - np.repeat(first, np.diff(first, append=len(owner)))
            at = np.flatnonzero(inside & (offset[:-1] % 2 == 0))
            number = np.arange(len(at))
            if not len(at):
                break
        example = at[np.unique(number, return_index=True)[1]]
        parts.append((start[example], start[example + 1], start[example + 2]))
        places.append((number + known, start[at]))
        symbol[at] = number + used
        known, used = known + len(example), used + len(example)
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, owner, changed, start = symbol[keep], owner[keep], changed[keep], start[np.append(keep, True)]
    if not parts:
        return Symbols(*[np.zeros(0, np.int64)] * 5)
    return Symbols(*map(np.concatenate, zip(*parts)), *map(np.concatenate, zip(*places)))


def _likely_periods(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (symbol, period, anchor) that may have a run across the boundary, in this order.

    A long enough run repeats the word at an anchor, which is the boundary or
    one period before it, and all words of one period to the anchor's left or right.
    """
    periods = (end - start) // LEAST_REPEATS
    of = np.repeat(np.arange(len(start)), periods)
    period = np.arange(len(of)) - np.repeat(np.cumsum(periods) - periods, periods) + 1

    def repeats(of: np.ndarray, period: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = (at >= start[of]) & (at + period < end[of])
        return inside & (words[np.where(inside, at, 0)] == words[np.where(inside, at + period, 0)])

    found = []
    for back in (1, 0):
        anchor = middle[of] - back * period
        hit = np.flatnonzero(repeats(of, period, anchor))
        o, p, a = of[hit], period[hit], anchor[hit]
        left, right = (np.logical_and.reduce([repeats(o, p, a + side * step) for step in (np.minimum(p, 1), p // 2, p)])
                       for side in (-1, 1))
        found.append(np.stack([o, p, a], axis=1)[left | right])
    rows = np.concatenate(found)
    return rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]


def _boundary_runs(words: np.ndarray, start: int, middle: int, end: int, likely: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs (start, end, period) across one symbol's boundary, from its likely (period, anchor) rows."""
    while len(likely):
        period, anchor = (int(x) for x in likely[0])
        likely = likely[1:]
        differs = np.flatnonzero(words[start:end - period] != words[start + period:end]) + start
        after = int(np.searchsorted(differs, anchor))
        first = int(differs[after - 1]) + 1 if after else start
        last = (int(differs[after]) if after < len(differs) else end - period) + period
        if first < middle < last and last - first >= max(LEAST_LENGTH, LEAST_REPEATS * period):
            yield first, last, period
            # A multiple of the period gives the same stretch again.
            again = (likely[:, 0] % period == 0) & (likely[:, 1] >= first) & (likely[:, 1] + likely[:, 0] <= last)
            likely = likely[~again]


def maximal_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All runs in the texts that ``owner`` tells apart, as rows (first word, end, period) by first word and period.

    A run is a stretch whose words equal those one period on, with its smallest
    period, at least ``LEAST_LENGTH`` words and ``LEAST_REPEATS`` periods long,
    that no neighbouring word extends.
    """
    symbols = compress(words, owner)
    wide = np.flatnonzero(symbols.end - symbols.start >= LEAST_LENGTH)
    start, middle, end = (x[wide] for x in symbols[:3])
    share = np.cumsum((end - start) // LEAST_REPEATS) // AT_ONCE
    runs = []
    for lot in np.split(np.arange(len(wide)), np.flatnonzero(np.diff(share)) + 1):
        likely = _likely_periods(words, start[lot], middle[lot], end[lot])
        cuts = np.flatnonzero(np.diff(likely[:, 0], prepend=-1))
        for rows in np.split(likely, cuts[1:]) if len(cuts) else []:
            i = lot[rows[0, 0]]
            runs += [(wide[i], a - start[i], b - start[i], p)
                     for a, b, p in _boundary_runs(words, start[i], middle[i], end[i], rows[:, 1:])]
    if not runs:
        return np.zeros((0, 3), np.int64)
    of, first, last, period = np.array(runs, np.int64).T
    # From a symbol's first place to all of its places.
    order = np.argsort(symbols.place_of, kind="stable")
    low, high = (np.searchsorted(symbols.place_of[order], of, side) for side in ("left", "right"))
    each = np.repeat(np.arange(len(of)), high - low)
    within = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    base = symbols.place[order][low[each] + within]
    first, last, period = first[each] + base, last[each] + base, period[each]
    # Parts of a run that a larger symbol holds whole are merged into it.
    order = np.lexsort((-last, first, period))
    first, last, period = first[order], last[order], period[order]
    reach = np.maximum.accumulate(last + period * (len(words) + 1))
    whole = np.append(True, (last + period * (len(words) + 1))[1:] > reach[:-1])
    rows = np.stack([first, last, period], axis=1)[whole]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Per text its runs, and its words without the repeats, joined by single spaces."""
    words = Words(texts, lower=False)
    codes, sizes = words.codes, np.diff(words.starts)
    owner = np.repeat(np.arange(len(words)), sizes)
    runs = maximal_runs(codes, owner)
    of = owner[runs[:, 0]]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0

    def per_text(values: pa.Array, owners: np.ndarray) -> pa.Array:
        ends = np.append(0, np.cumsum(np.bincount(owners, minlength=len(words))))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)

    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - words.starts[of]), pa.array(runs[:, 1] - runs[:, 0]),
                                       pa.array(runs[:, 2])], ["start", "length", "period"])
    rest = words.distinct.take(pa.array(codes[kept]))
    return per_text(rows, of), pc.binary_join(per_text(rest, owner[kept]), " ")


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every row of ``docs`` (``doc_id``, ``text``), and its text without their repeats.

    Returns ``doc_id``, ``runs`` (array of ``start``, ``length`` and ``period``
    in words, by start and period) and ``collapsed``: all words joined by single
    spaces, without those that a run holds after its first period.  Words are
    told apart by case.  NULL and empty texts have no runs and an empty
    ``collapsed``.  Repeated rows are returned each time; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_pieces(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(texts)), *_runs_and_rest(texts)],
                                                 ["doc_id", "runs", "collapsed"])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how many runs it has, the most repeated one, and checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length over period) describe the run with the highest exact length over
    period, the first of equals; they are NULL without a run.  ``runs_sha256``
    covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the
    text without repeats.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(
        run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (find_periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

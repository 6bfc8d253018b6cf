"""Repeats within texts against a search of all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from orderlake.llm.periodic_runs import find_periodic_runs, maximal_runs, run_digests
from tests.llm.corpus import frame, odd_texts, prose


def _direct(words) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period)."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            end = j + period
            shorter = any(a <= i and end <= a + n and period % p == 0 for a, n, p in found)
            if j > i and end - i >= max(6, 4 * period) and not shorter:
                found.append((i, end - i, period))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(draw) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 50))]
    third = len(words) // 3
    return words[:third] + words[:draw.randint(1, 8)] * draw.randint(1, 9) + words[third:]


def test_runs_match_a_search_of_all_periods():
    draw = random.Random(4)
    for _ in range(300):
        texts = [_repetitive(draw) for _ in range(draw.randint(1, 4))]
        expected, before = [], 0
        for words in texts:
            expected += [(start + before, start + before + length, period) for start, length, period in _direct(words)]
            before += len(words)
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in texts])
        found = maximal_runs(np.array(sum(texts, []), np.int32), owner)
        assert list(map(tuple, found.tolist())) == expected


def test_every_row_gets_its_runs_and_its_text_without_repeats(spark):
    draw = random.Random(6)
    rows = odd_texts() + [(100 + i, " \n".join(f"w{w}" for w in _repetitive(draw))) for i in range(60)]
    rows += [(900, "ha " * 30_000), (901, (prose(1, 700) + "\t") * 9), (902, "Ha ha " * 3), (902, "Ha ha " * 3)]
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = _direct(words) if len(words) < 20_000 else [(0, len(words), 1)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in again)))
    docs = frame(spark, rows)
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)

    digests = []
    for doc_id, runs, rest in expected:
        top = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        digests.append((doc_id, len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
                        *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, rest))))
    assert sorted(map(tuple, run_digests(docs).collect()), key=repr) == sorted(digests, key=repr)
    assert run_digests(docs.limit(0)).count() == 0

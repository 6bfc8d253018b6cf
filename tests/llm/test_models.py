"""Classifiers and the language model: held-out quality on small made-up corpora, and odd rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np

from orderlake.llm import class_model
from orderlake.llm.class_model import exchange, score_texts
from orderlake.llm.quality_rules import score_quality
from orderlake.llm.toxicity import score_toxicity
from tests.llm.corpus import ascii_lower, frame, odd_texts, prose


def _accuracy(scored, truth):
    rows = [r for r in scored.collect() if r.held_out and r.doc_id in truth]
    assert all(0 <= r.score <= 1 for r in rows)
    return sum(r.predicted == truth[r.doc_id] for r in rows) / len(rows)


def test_toxicity_generalises_to_held_out_documents(spark):
    rows = [(1000 + i, prose(i, 30) + (" you vilezog" if i % 3 == 0 else " ok")) for i in range(400)]
    truth = {i: int(text.endswith("vilezog")) for i, text in rows}
    labels = spark.createDataFrame([*truth.items(), (None, 1), (7, None)], "doc_id long, toxic int")
    scored = score_toxicity(frame(spark, rows + odd_texts()), labels)
    assert _accuracy(scored, truth) > 0.95
    assert scored.count() == len(rows) + len(odd_texts())
    assert {r.score for r in score_toxicity(frame(spark, odd_texts()), labels.limit(0)).collect()} == {0.5}


def test_quality_rules_generalise_to_held_out_documents(spark):
    rows = [(1000 + i, prose(i, 40) if i % 4 else " ".join(w + "$$$" for w in prose(i, 40).split())) for i in range(200)]
    truth = {i: int("$" not in text) for i, text in rows}
    labels = spark.createDataFrame([*truth.items(), (None, 1)], "doc_id long, quality int")
    scored = score_quality(frame(spark, rows + odd_texts()), labels)
    assert _accuracy(scored, truth) > 0.95
    assert scored.count() == len(rows) + len(odd_texts())


def test_exchange_separates_alternating_words():
    # Words 0-3 are always followed by words 4-7 and the other way round.
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10
    classes = exchange(pairs, 2)
    assert len(set(classes[:4])) == len(set(classes[4:])) == 1 and classes[0] != classes[4]


def test_language_model_columns_match_a_direct_count(spark):
    rows = odd_texts() + [(50 + i, prose(i, 80)) for i in range(60)]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in rows]
    tokens = [[*ascii_lower(t or "").split(), "\n"] for _, t in rows]
    counts = Counter(w for h, ws in zip(held, tokens) if not h for w in ws)
    total, space = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    expected = Counter((i, h, len(ws), sum(w in counts for w in ws), total,
                        round(sum(math.log10(counts[w] + 0.1) - space for w in ws), 4))
                       for (i, _), h, ws in zip(rows, held, tokens))
    got = score_texts(frame(spark, rows)).collect()
    assert Counter((*r[:5], round(r.base_score, 4)) for r in got) == expected
    assert all(r.score < 0 for r in got)
    assert score_texts(frame(spark, [])).count() == 0


def test_every_repeated_word_takes_part_in_the_language_model(spark, monkeypatch):
    # Made-up text: 7,000 nouns and 7,000 verbs take turns, and most of them are seen only a few times.
    draw = random.Random(1)
    rows = [(i, " ".join(f"{kind}{int(7000 * draw.random() ** 3)}" for _ in range(100) for kind in ("noun", "verb")))
            for i in range(1000)]
    scored = score_texts(frame(spark, rows)).collect()
    held = [r for r in scored if r.held_out]
    # Knowing which kind comes next is worth a factor of two, log10(2) = 0.3, for each word.
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.25
    # A vocabulary too large to travel with the tasks gives the same scores, also where only words seen once are left out.
    learnt = {r.doc_id for r in scored if not r.held_out}
    for known in (2_000, len({w for i, text in rows if i in learnt for w in text.split()}) - 1):
        monkeypatch.setattr(class_model, "KNOWN", known)
        joined = {r.doc_id: r for r in score_texts(frame(spark, rows)).collect()}
        for r in scored:
            assert joined[r.doc_id][:5] == r[:5]
            assert math.isclose(joined[r.doc_id].score, r.score, rel_tol=1e-9)
            assert math.isclose(joined[r.doc_id].base_score, r.base_score, rel_tol=1e-9)


def test_rare_words_are_joined_without_moving_the_texts(spark, monkeypatch):
    rows = [(i, prose(i, 60)) for i in range(60)]
    monkeypatch.setattr(class_model, "KNOWN", 20)
    joined = []

    def with_rare(coded, found, join=class_model._with_rare):
        out = join(coded, found)
        if found is not None:
            joined.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(class_model, "_with_rare", with_rare)
    assert score_texts(frame(spark, rows)).count() == len(rows)
    # Only what was found of the rare words is dealt out by row; the texts already are.
    assert joined and all(plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning(row") <= 1 for plan in joined)

"""Exact and near duplicates, repeated lines and benchmark passages against brute force (all texts are made up)."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import decontaminate
from orderlake.llm.block_naming import exact_duplicates
from orderlake.llm.common import rows_in_pieces, stored
from orderlake.llm.components import connected_components
from orderlake.llm.decontaminate import drop_leaking_documents, find_leaks
from orderlake.llm.jaccard_join import jaccard_groups, keep_one_per_group
from orderlake.llm.line_windows import drop_repeated_lines
from tests.llm.corpus import ascii_lower, frame, odd_texts, prose


def test_exact_duplicates_match_a_dictionary(spark):
    rows = odd_texts()
    groups = {}
    for i, text in rows:
        groups.setdefault(ascii_lower(text or ""), []).append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for n, i in enumerate(sorted(ids, key=lambda i: (i != keep, i is None, i))):
            expected[(i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest())] += 1
    # Small blocks make several naming passes.
    assert Counter(map(tuple, exact_duplicates(frame(spark, rows), block_chars=512).collect())) == expected
    assert exact_duplicates(frame(spark, [])).count() == 0


def _shingles(text, length):
    words = ascii_lower(text or "").split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def _brute_groups(rows, percent, length):
    sets = [_shingles(t, length) for _, t in rows]
    of = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and of[i] != of[j]:
                old, new = of[i], of[j]
                of = [new if x == old else x for x in of]
    low = {}
    for (i, _), g in zip(rows, of):
        if i is not None:
            low[g] = min(i, low.get(g, i))
    return Counter((i, len(s), low.get(g)) for (i, _), s, g in zip(rows, sets, of))


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = odd_texts()
    # Chains of edits: neighbours are similar, the ends are not; and a crowd around one text.
    for base in range(3):
        words = prose(50 + base, 120).split()
        for step in range(12):
            words[(step * 9) % 120] = f"edit{base}x{step}"
            rows.append((100 + 20 * base + step, " ".join(words)))
    crowd = prose(99, 80).split()
    rows += [(300 + k, " ".join([*crowd[:k], f"new{k}", *crowd[k + 1:]])) for k in range(40)]
    got = jaccard_groups(frame(spark, rows)).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == _brute_groups(rows, 85, 4)
    assert jaccard_groups(frame(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50) + " more"), (2, prose(1, 50) + " more"), (3, prose(2, 50)), (3, prose(2, 50)),
            (4, None), (5, ""), (6, "")]
    docs = frame(spark, rows).withColumn("stays", F.lit(1)).withColumn("_id", F.lit(1))  # names that the operator uses itself
    kept = keep_one_per_group(docs, percent=80, length=5)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == \
        {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_later_occurrences_of_three_lines_go(spark):
    shared = ["one line", "another line", "a third line"]
    rows = [(1, "\n".join(["start", *shared, "end"])), (2, "\n".join([*shared, "", "own text"])), (3, "\n".join(shared[:2])),
            (4, None), (5, ""), (2, "\n".join([*shared, "", "own text"])), (6, "a\na\na\na")]
    got = Counter((r.doc_id, r.text, r.removed_lines) for r in drop_repeated_lines(frame(spark, rows)).collect())
    assert got == Counter({(1, rows[0][1], 0): 1, (2, "\nown text", 3): 2, (3, rows[2][1], 0): 1, (4, None, 0): 1,
                           (5, "", 0): 1, (6, "a", 3): 1})


def test_long_passages_of_one_or_two_lines_go(spark):
    line, half, other, short = prose(1, 51), prose(2, 30), prose(3, 30), prose(4, 50)
    rows = [(1, line), (2, line), (3, f"{half}\n\n{other}\nend"), (4, f"own\n{half}\n{other}"), (5, half), (6, short), (7, short)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: (line, 0), 2: ("", 1), 3: (rows[2][1], 0), 4: ("own", 2), 5: (half, 0), 6: (short, 0), 7: (short, 0)}


def test_benchmark_passages_are_found_and_clean_texts_stay(spark):
    items = spark.createDataFrame([(k, prose(500 + k, 30), "x") for k in range(5)] + [(9, "too short", "x"), (10, None, "x")],
                                  "item_id long, text string, doc_id string")
    near = prose(501, 30).split()
    near[-1] = "changed"
    rows = [(1, prose(1, 200) + " " + prose(500, 30).upper() + " " + prose(2, 90)), (2, prose(3, 9) + " " + " ".join(near)),
            (3, prose(4, 300)), (4, None), (5, "too short"), (6, " ".join(prose(502, 30).split()[:12]) + " " + prose(5, 40))]
    rows[0] = (1, rows[0][1].replace("RÉ", "ré"))
    docs = frame(spark, rows)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 0), (2, 1)}
    assert sorted(r.doc_id for r in drop_leaking_documents(docs, items).collect()) == [3, 4, 5, 6]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_near_copies_of_items_that_share_text_are_found(spark):
    words = prose(600, 60).split()
    partly = " ".join(words[:55] + prose(601, 5).split())
    texts = [" ".join(words)] * 3 + [" ".join(words).replace(" ", "  "), partly]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    words[30] = "changed"
    docs = frame(spark, [(1, prose(7, 40) + " " + " ".join(words) + " " + prose(8, 40)), (2, prose(9, 200))])
    got = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in find_leaks(docs, items).collect()}
    assert {k: got.get(k) for k in [(1, i) for i in range(4)]} == {(1, i): round(51 / 61, 3) for i in range(4)}
    assert {doc for doc, _ in got} == {1}


def test_every_text_of_an_item_is_searched(spark):
    items = spark.createDataFrame([(1, prose(700, 30)), (1, prose(701, 30)), (2, prose(702, 30))], "item_id long, text string")
    docs = frame(spark, [(k, prose(k, 20) + " " + prose(700 + k, 30)) for k in range(3)])
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(0, 1), (1, 1), (2, 2)]


def test_an_opening_that_all_items_and_documents_share_brings_up_no_pairs(spark, monkeypatch):
    opening = prose(900, 12)
    items = spark.createDataFrame([(k, f"{opening} {prose(1000 + k, 40)}") for k in range(60)], "item_id long, text string")
    rows = [(k, f"{opening} {prose(2000 + k, 60)}") for k in range(60)] + [(99, f"x {opening} {prose(1007, 40)} {prose(3, 30)}")]
    sizes = {}

    def counted(df, purpose):
        out = stored(df, purpose)
        sizes[purpose] = out.count()
        return out

    monkeypatch.setattr(decontaminate, "stored", counted)
    assert [(r.doc_id, r.item_id, r.first_word) for r in find_leaks(frame(spark, rows), items).collect()] == [(99, 7, 1)]
    assert sizes["leak-pairs"] < 5  # not 61 times 60


def test_leaks_match_a_comparison_of_all_windows(spark):
    draw = random.Random(8)

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    items = [prose(1100 + k, 25).lower().split() for k in range(6)]
    rows = []
    for k in range(60):
        words = list(items[k % 6])
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = "changed"
        rows.append((k, " ".join([*prose(k, 15).lower().split(), *words, *prose(k + 70, 15).lower().split()])))
    expected = set()
    for doc_id, text in rows:
        words = text.split()
        for item_id, item in enumerate(items):
            windows = (shingles(words[i:i + len(item)]) for i in range(len(words) - len(item) + 1))
            if any(len(w & shingles(item)) >= 0.8 * len(w | shingles(item)) for w in windows):
                expected.add((doc_id, item_id))
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, rows), table).collect()} == expected
    assert 5 < len(expected) < 60 and find_leaks(frame(spark, []), table).count() == 0


def test_batches_are_cut_by_the_length_of_their_texts():
    texts = ["long " * 200, None, "", "short", "long " * 200, "long " * 200, "end"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(7)), "text": texts})
    parts = list(rows_in_pieces(batch, 1000))
    assert [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(7))
    assert all(sum(len(t or "") for t in part["text"].to_pylist()) < 2000 for part in parts)
    assert [part.num_rows for part in rows_in_pieces(batch.slice(0, 0), 1000)] == [0]

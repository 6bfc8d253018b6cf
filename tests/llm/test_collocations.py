"""Phrase mining against a direct count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from orderlake.llm.collocations import mine_collocations, number_rows, parse
from tests.llm.corpus import ascii_lower, odd_texts, prose


def _direct(rows, least, top):
    seen, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", ascii_lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                seen[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in seen.items():
        found = {p: a for p, a in f.items() if " " in p and a >= least}
        longer = Counter()
        for phrase, a in found.items():
            words = phrase.split(" ")
            for part in (" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)):
                longer[part] = max(longer[part], a)
        rows = []
        for phrase, a in found.items():
            if 100 * longer[phrase] >= 80 * a:
                continue
            words = phrase.split(" ")
            parts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            rows.append((-score, -a, phrase.encode(), phrase, a, l, r))
        out += [(lang, i + 1, p, a, l, r, total[lang], -s) for i, (s, _, _, p, a, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def _corpus():
    draw, words = random.Random(3), prose(1, 40).split()
    made = [(draw.choice(["", " ", ", ", "\n", "! "]).join(" ".join(draw.choices(words, range(40, 0, -1), k=draw.randint(1, 12)))
                                                          for _ in range(9)), draw.choice(["en", "de", None, "und"])) for _ in range(300)]
    passage = prose(7, 30)  # one passage in many texts
    return made + [(passage + " " + prose(i, 3), "en") for i in range(50)] + [(t, "fr") for _, t in odd_texts()] * 3


def test_phrases_match_a_direct_count(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, times int")
    for least, top in ((5, 2000), (12, 7)):
        assert sorted(map(tuple, mine_collocations(docs, least, top).collect())) == _direct(rows, least, top)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_equal_passages_give_equal_chunks_and_every_word_has_one_owner():
    passage, texts = prose(5, 200), [prose(8, 7), prose(9, 90)]
    owner, chunks, owned = parse(pa.array([f"{t} {passage} {t}" for t in texts]))
    first, second = (Counter(c.as_py() for c, o in zip(chunks, owner) if o == i) for i in (0, 1))
    assert len(first & second) > 10
    for i, text in enumerate(texts):
        words = [w for c, o, n in zip(chunks, owner, owned) if o == i for w in c.as_py().split()[:n]]
        assert words == ascii_lower(f"{text} {passage} {text}").split()


def test_rows_are_numbered_once_while_their_columns_fit(monkeypatch):
    draw, calls, unique = np.random.default_rng(1), [], np.unique
    monkeypatch.setattr(np, "unique", lambda *args, **kind: calls.append(1) or unique(*args, **kind))
    for top, sorts in ((1 << 10, 1), (1 << 20, 2), (1 << 31, 3)):
        columns = [draw.choice([0, 1, top - 1], 500) for _ in range(4)]
        calls.clear()
        number, row = number_rows(columns)
        assert len(calls) == sorts
        rows = list(zip(*(c.tolist() for c in columns)))
        assert [rows[row[i]] for i in number] == rows and len(row) == len(set(rows))
    assert [len(x) for x in number_rows([np.zeros(0, np.int64)] * 2)] == [0, 0]

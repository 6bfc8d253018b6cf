"""Licence names against a direct search, and notices with added, missing and changed words."""

from __future__ import annotations

import random
import re

from orderlake.llm.license_scan import find_wordings, scan_licenses
from orderlake.llm.license_texts import NAMES, NOTICES
from tests.llm.corpus import ascii_lower, frame, odd_texts, prose


def _direct(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    places = [(i, label) for label, name in NAMES for i in range(len(words))
              if words[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_names_match_a_direct_search(spark):
    draw = random.Random(2)
    parts = "gnu general public license apache License, mit cc-by CC by by/cc é the GNU_General 1".split()
    rows = odd_texts() + [(100 + i, " ".join(draw.choices(parts, k=draw.randint(1, 60)))) for i in range(150)]
    rows += [(300, "cc by " * 5000), (301, None), (302, "MIT License"), (302, "MIT License"), (303, "license mit")]
    found = [tuple(r)[:6] for r in scan_licenses(frame(spark, rows)).collect()]
    assert sorted(found, key=repr) == sorted(((i, *_direct(t)) for i, t in rows), key=repr)
    assert scan_licenses(frame(spark, rows).limit(0)).count() == 0


def test_notices_are_found_with_small_changes_and_only_then(spark):
    notice = NOTICES[1 + [label for label, _ in NOTICES[1:]].index("bsd")][1].split()
    longer = notice[:9] + ["really"] + notice[9:]
    shorter = notice[:9] + notice[10:]
    cases = {1: notice, 2: longer, 3: shorter, 4: notice[:12], 5: notice[::-1], 6: notice[12:] + notice[:12]}
    rows = [(i, f"{prose(i, 30)} {' '.join(words).title()} {prose(i + 50, 9)}") for i, words in cases.items()]
    rows += [(7, "Licensed under CC BY-NC 4.0."), (8, "licensed under the GNU General Public License, version 3."), (9, prose(9, 40))]
    labels = {r.doc_id: (r.base_labels, r.labels, r.score) for r in scan_licenses(frame(spark, rows)).collect()}
    assert {i for i, (_, found, _) in labels.items() if found == "bsd"} == {1, 2, 3}
    assert labels[7] == ("cc-by", "cc-by,cc-by-nc-4.0", 1.0) and labels[8] == ("gpl", "gpl,gpl-3.0", 1.0)
    assert labels[9] == ("", "", 0.0)
    places = {r.doc_id: r.first_word for r in find_wordings(frame(spark, rows)).filter("not is_name").collect()}
    assert places[1] == places[2] == places[3] == 30

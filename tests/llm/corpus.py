"""Small made-up corpora with the rows that text operators must survive."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, size string, row string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ré", "Tun", "es"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULLs, empty and blank texts, repeated rows and ids, a long text, and copies that differ in case only."""
    a, long = prose(1, 40), prose(2, 9000)
    return [(1, a), (2, a.upper().replace("RÉ", "Ré")), (3, a), (3, a), (4, None), (5, ""), (6, " \t\n "), (None, prose(3, 30)),
            (None, prose(4, 30)), (7, long), (8, long + " end"), (9, "one"), (10, "ONE"), (11, "two words"),
            (12, prose(5, 60)), (12, prose(6, 60)), (13, "É"), (14, "é")]


def frame(spark, rows):
    """Rows (id, text[, source]) with extra columns whose names clash with those that operators add."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), "x", "y", "z") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)

"""Small made-up documents, odd rows included, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, seed: int = 1):
    """Near copies, exact copies, shared passages, blank, missing, very long and repeated rows, and a clashing column."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 7))) for _ in range(4000)]
    passage = " ".join(rnd.choices(words, k=30))
    rows = []
    for i in range(60):
        rows.append((i, " ".join(rnd.choices(words, k=rnd.randint(1, 150))) + ("\n" + passage if i % 3 == 0 else ""), "a"))
    for i in range(60, 140):
        copy = rows[i % 7][1].split(" ")
        for _ in range(rnd.randint(0, 6)):
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
        rows.append((i, " ".join(copy), "b"))
    rows += [(140, None, None), (141, "", "a"), (142, " \n\t ", "a"), (143, " ".join(rnd.choices(words, k=30_000)), "a"),
             (144, "one two", "b"), (145, "One  two", "b"), (None, rows[0][1], "a"), rows[5], rows[5], (146, rows[0][1].upper(), None)]
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)


def split(text: str | None) -> list[str]:
    return WORD.findall(text or "")

"""Small document tables for the corpus tests; all texts are made up for them."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string"
WORDS = "alpha bravo carbon delta echo fjord gamma hotel ivory jungle karma lemon mango nectar olive paper quartz river".split()


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".", "\n"]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, repeated rows, copies, ties and letters outside ASCII."""
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(20)]
    rows += [(100 + i, prose(3), "en", "s0") for i in range(12)]
    rows += [(5, prose(5), "en", "s2"), (None, prose(7), "en", None), (None, None, None, None), (40, None, "de", "s1"), (41, "", None, "s1"),
             (42, " \t\n\x0b\x0c\r ", "de", "s1"), (43, "Ünï İstanbul ΣΑΣ 漢字 🙂\nünï İSTANBUL", "xx", ""), (44, "word " * 30_000, "en", "s1"),
             (45, "\n".join(["Same line"] * 30 + ["other"]), "en", "s1"), (46, "12 !! ?? 34", "en", "s1"), (-3, prose(3) + " end", "en", "s0")]
    return rows

"""Small document tables with odd rows, and plain-Python readings of the shared definitions."""

from __future__ import annotations

import random
import re

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, rank string, n int, code string, tokens string"


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().translate(bytes(c + 32 if 65 <= c < 91 else c for c in range(256))))


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, langs=None, sources=None, ids=None):
    """A documents table whose further columns clash with names that operators use inside."""
    rows = [(ids[i] if ids else i, t, langs[i] if langs else None, sources[i] if sources else f"s{i % 3}", i, "x", i, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, tiny, repeated, near-repeated and very long texts made up for the tests."""
    base, passage = sentence(rng, 120), sentence(rng, 80)
    near = base.split(" ")
    near[60] = "changed"
    return [None, "", " \n\t", "one", "one", "Two words", base, base, " ".join(near), base.upper(),
            sentence(rng, 40) + " " + passage + " " + sentence(rng, 50), passage + " " + sentence(rng, 30),
            "ab " * 900, sentence(rng, 30_000), "\n".join([sentence(rng, 9)] * 12), "é" * 450, None]

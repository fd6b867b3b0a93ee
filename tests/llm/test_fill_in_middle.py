"""Fill-in-the-middle: cuts equal a plain reading, and every text can be rebuilt."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from llm.fill_in_middle import fill_in_middle, restored_text
from text_rows import documents, odd_texts

PATTERNS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"\A[ \t-\r]+(?:[^ \t-\r]+[ \t-\r]*)?|[^ \t-\r]+[ \t-\r]*", "characters": r"(?s)."}


def _expected(doc_id, text, unit, percent):
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(PATTERNS[unit], text)
    n = len(units)
    first, second = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or draw[2] % 100 >= percent or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    if draw[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", PATTERNS)
@pytest.mark.parametrize("percent", [100, 40])
def test_equals_a_plain_reading(spark, unit, percent):
    odd = ["\n", "\n\n\n", "a\n", "a\nb", "\na", " a b ", "é\nü\n\n€uro 😀\n", "x<M>y\nz", "<P", ">\n<S\n>", "a\r\nb\x0bc\n" * 40]
    texts = odd_texts(random.Random(5)) + odd * 4
    ids = [None, 7, 7, *range(20, 17 + len(texts))]
    made = fill_in_middle(documents(spark, texts, ids=ids), 7, unit, percent)
    rows = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    key = lambda row: (row[0] is not None, row[0] or 0, str(row))
    want = [(i, *_expected(i, t or "", unit, percent), t or "") for i, t in zip(ids, texts)]
    assert sorted((tuple(r) for r in rows), key=key) == sorted(want, key=key)


def test_markers_that_could_be_misread_are_refused(spark):
    with pytest.raises(ValueError):
        fill_in_middle(documents(spark, ["x"]), 7, markers=("aba", "<S>", "<M>"))
    with pytest.raises(ValueError):
        fill_in_middle(documents(spark, ["x"]), 7, unit="pages")


def test_no_documents(spark):
    assert fill_in_middle(documents(spark, ["x"]).limit(0), 7).count() == 0

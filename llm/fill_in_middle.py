"""Fill-in-the-middle examples: a text is cut twice and its middle moved to the end.

Cuts fall between units (lines, words or characters). A wavelet matrix over the classes of a
text's bytes answers how many bytes of a class precede any place. Sums of such ranks count
the units begun or ended so far, and bisection on them finds the place of a given unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import read
from llm.textarrays import BLANK, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes. Those but CONTINUATION begin a character.
INNER, CONTINUATION, WORD_START, BREAK = range(4)
#: Classes whose bytes mark a unit, and whether a unit ends after its mark or begins at it.
UNITS = {
    "lines": ((BREAK,), True),
    "words": ((WORD_START,), False),
    "characters": ((INNER, WORD_START, BREAK), False),
}


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that lie end to end in ``data``."""
    classes = np.where((data & 0xC0) == 0x80, CONTINUATION, INNER).astype(np.uint8)
    after_blank = np.ones(len(data) + 1, bool)
    after_blank[1:] = BLANK[data]
    after_blank[offsets] = True
    classes[after_blank[:-1] & ~BLANK[data]] = WORD_START
    classes[data == 10] = BREAK
    return classes


class WaveletMatrix:
    """Ranks of byte classes at any place, from one bit vector per bit of the class.

    Each level holds one bit of every class, ordered so that those with a 0 on the level
    before come first. Bits are packed, with a running count every 64.
    """

    LEVELS = 2

    def __init__(self, classes: np.ndarray):
        self.size, self.levels = len(classes), []
        for level in reversed(range(self.LEVELS)):
            bits = (classes >> level) & 1
            packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view("<u8")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, ones, len(bits) - int(ones[-1])))
            classes = np.concatenate([classes[bits == 0], classes[bits == 1]])

    def rank(self, wanted: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` bytes have the class ``wanted``."""
        first, last = np.zeros_like(places), places
        for (packed, ones, zeros), level in zip(self.levels, reversed(range(self.LEVELS))):
            bounds = []
            for at in (first, last):
                below = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                n_ones = ones[at >> 6] + np.bitwise_count(below)
                bounds.append(zeros + n_ones if (wanted >> level) & 1 else at - n_ones)
            first, last = bounds
        return last - first

    def ranks(self, wanted: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(c, places) for c in wanted)

    def find(self, wanted: tuple[int, ...], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least place between ``low`` and ``high`` before which ``counts`` bytes of the classes lie."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.ranks(wanted, middle) >= counts
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low


def cut_places(matrix: WaveletMatrix, data: np.ndarray, offsets: np.ndarray, unit: str,
               draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(units of each text, place of its first cut, place of its second cut).

    The cuts follow the smaller and the larger of ``draws`` modulo the number of units plus one.
    """
    marks, ends_unit = UNITS[unit]
    start, end = offsets[:-1], offsets[1:]
    before, total = matrix.ranks(marks, start), matrix.ranks(marks, end)
    n = total - before
    if ends_unit:
        # bytes after the last mark are a unit of their own
        n = n + ((end > start) & (matrix.ranks(marks, np.maximum(end - 1, start)) == total))
    else:
        n = np.maximum(n, end > start)
    picked = [draw % (n + 1) for draw in draws]
    places = []
    for units in (np.minimum(*picked), np.maximum(*picked)):
        # a unit that begins at its mark ends just before the next unit's mark
        place = matrix.find(marks, before + units + (0 if ends_unit else 1), start, end)
        if not ends_unit:
            place = np.where(matrix.ranks(marks, place) > before + units, place - 1, place)
        places.append(np.where(units == 0, start, np.where(units == n, end, place)))
    return n, *places


def fill_in_middle(rows: DataFrame, seed: int, unit: str = "lines", percent: int = 100, suffix_first_percent: int = 50,
                   markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every text of ``rows(doc_id, text)``.

    ``n`` counts the text's units: ``lines`` (a break belongs to its line), ``words`` (blanks
    belong to the word before them) or ``characters``. ``percent`` of the texts are cut, in the
    form ``psm`` (prefix, suffix, middle) or, for ``suffix_first_percent`` of them, ``spm``
    (suffix, prefix, middle). The others stay ``plain``, and so do empty texts and those that
    hold a marker. All draws hang on ``seed`` and doc_id alone, so reruns agree. A null text
    counts as empty, and a null id draws like an empty one.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {tuple(UNITS)}")
    if any(a[-k:] == b[:k] for a in markers for b in markers for k in range(1, len(b) + (a != b))):
        raise ValueError("no marker may begin with the end of another or of itself")
    prefix, suffix, middle = (m.encode() for m in markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def cut(batches):
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                part = batch.slice(chunk.first, chunk.last - chunk.first)
                draw = [part.column(f"draw{i}").to_numpy() for i in range(4)]
                matrix = WaveletMatrix(byte_classes(chunk.data, chunk.offsets))
                n, first, second = cut_places(matrix, chunk.data, chunk.offsets, unit, (draw[0], draw[1]))
                letters = UNITS["characters"][0]
                at = [matrix.ranks(letters, x) for x in (chunk.offsets[:-1], first, second)]
                data, forms, outputs = chunk.data.tobytes(), [], []
                for i, (start, a, b, end) in enumerate(zip(chunk.offsets[:-1].tolist(), first.tolist(), second.tolist(), chunk.offsets[1:].tolist())):
                    text = data[start:end]
                    if not text or draw[2][i] % 100 >= percent or prefix in text or suffix in text or middle in text:
                        forms.append("plain")
                        outputs.append(text)
                    elif draw[3][i] % 100 < suffix_first_percent:
                        forms.append("spm")
                        outputs.append(b"".join((suffix, data[b:end], prefix, data[start:a], middle, data[a:b])))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join((prefix, data[start:a], suffix, data[b:end], middle, data[a:b])))
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(forms), pa.array(at[1] - at[0], mask=plain),
                    pa.array(at[2] - at[1], mask=plain), pa.array(outputs, pa.binary()).view(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    prefix, suffix, middle = (F.lit(m) for m in markers)

    def between(before: Column, after: Column) -> Column:
        return F.split_part(F.split_part(output, before, F.lit(2)), after, F.lit(1))

    end = F.split_part(output, middle, F.lit(2))
    return F.when(form == "psm", F.concat(between(prefix, suffix), end, between(suffix, middle))) \
        .when(form == "spm", F.concat(between(prefix, middle), end, between(suffix, prefix))).otherwise(output)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Cuts all ``documents`` at lines, rebuilds each text from the result, and returns both digests."""
    made = fill_in_middle(read(spark, root, "documents", "doc_id", "text"), seed=7)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

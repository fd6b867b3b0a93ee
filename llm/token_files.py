"""Token ids of whole texts in compact binary files that allow reading any range.

A file holds ids in blocks of 1,024, packed by patched frame of reference: the block's
least id is subtracted, and what is left is packed at the width that fits most of the
block. The few ids that need more bits stand in an exception list after it. The end of the
file says where each block starts and which document has how many ids, so a reader fetches
only the blocks it needs.

Texts are range-partitioned by document id; each task encodes its range and writes one file.
A task names its file itself and only the table of written files makes it count, so a lost or
repeated task leaves at most a file that nobody reads.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwork.session import scratch_path
from clickwork.sources.sinks import materialize
from llm.tables import read
from llm.textarrays import BLANK, LOWER, Chunk, RollingHash, text_chunks

VOCABULARY = "word_bpe_49k.json"
#: Appended to each document.
END_ID = 1

BLOCK = 1024
#: The packed width fits this share of a block's ids; the others are exceptions.
FITTING = 0.97
_BLOCK_INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n_tokens", "<u8")])
_TAIL = struct.Struct("<QQQ8s")
_MAGIC = b"TOKIDS01"
#: Ids that a writer holds before it packs them, and a reader unpacks at once.
_BATCH = 1 << 20


def _pack(ids: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Index entries (without starts) and bytes of full blocks, one per row of ``ids``."""
    index = np.zeros(len(ids), _BLOCK_INDEX)
    index["least"] = ids.min(axis=1)
    rest = ids - index["least"][:, None]
    fits = np.partition(rest, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    index["width"] = np.frexp(fits.astype(np.float64))[1]
    over = rest >> index["width"][:, None].astype(np.uint64) > 0
    index["exceptions"] = over.sum(axis=1)
    bodies = [b""] * len(ids)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        bits = np.unpackbits(rest[rows].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")
        for row, body in zip(rows, packed):
            place = np.flatnonzero(over[row])
            bodies[row] = body.tobytes() + place.astype("<u2").tobytes() + rest[row][place].astype("<u4").tobytes()
    return index, bodies


def _unpack(data: memoryview, index: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks whose bytes are ``data``, one row per block."""
    out = np.zeros((len(index), BLOCK), np.uint32)
    at = (index["start"] - index["start"][0]).astype(np.int64)
    for width in np.unique(index["width"]):
        rows, size = np.flatnonzero(index["width"] == width), BLOCK // 8 * int(width)
        packed = np.stack([np.frombuffer(data, np.uint8, size, at[row]) for row in rows])
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        out[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row in np.flatnonzero(index["exceptions"]):
        n, after = int(index["exceptions"][row]), at[row] + BLOCK // 8 * int(index["width"][row])
        out[row, np.frombuffer(data, "<u2", n, after)] = np.frombuffer(data, "<u4", n, after + 2 * n)
    return out + index["least"][:, None]


class TokenWriter:
    """Writes documents' ids to one file, in the order given."""

    def __init__(self, stream):
        self.stream, self.at, self.held, self.n_held = stream, 0, [], 0
        self.index, self.documents = [], []

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Adds documents (id, whether it has one, number of ids) whose ids follow each other in ``ids``."""
        self.documents.append(documents)
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= _BATCH:
            self._write_blocks(last=False)

    def _write_blocks(self, last: bool) -> None:
        ids = np.concatenate([*self.held, np.zeros(0, np.uint32)])
        full = len(ids) // BLOCK * BLOCK
        if last and full < len(ids):
            full = len(ids) + -len(ids) % BLOCK
            ids = np.pad(ids, (0, full - len(ids)), "edge")
        self.held, self.n_held = [ids[full:]], len(ids) - full
        if full:
            index, bodies = _pack(ids[:full].reshape(-1, BLOCK))
            sizes = np.cumsum([0, *map(len, bodies)], dtype=np.uint64)
            index["start"] = sizes[:-1] + np.uint64(self.at)
            self.at += int(sizes[-1])
            self.index.append(index)
            self.stream.write(b"".join(bodies))

    def close(self) -> tuple[int, int]:
        """Ends the file; returns its numbers of documents and ids."""
        self._write_blocks(last=True)
        index = np.concatenate([*self.index, np.zeros(0, _BLOCK_INDEX)])
        documents = np.concatenate([*self.documents, np.zeros(0, _DOCUMENT)])
        self.stream.write(index.tobytes() + documents.tobytes())
        self.stream.write(_TAIL.pack(self.at, len(index), len(documents), _MAGIC))
        return len(documents), int(documents["n_tokens"].sum())


class TokenFile:
    """Reads a file of token ids; ``source`` is an open file that can seek."""

    def __init__(self, source):
        self.source = source
        source.seek(source.size() - _TAIL.size)
        self.blocks_end, n_blocks, n_documents, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        source.seek(self.blocks_end)
        self.index = np.frombuffer(source.read(n_blocks * _BLOCK_INDEX.itemsize), _BLOCK_INDEX)
        self.documents = np.frombuffer(source.read(n_documents * _DOCUMENT.itemsize), _DOCUMENT)
        self.starts = np.concatenate([[0], np.cumsum(self.documents["n_tokens"], dtype=np.int64)])

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive) of the file; reads only the blocks that hold them."""
        if first >= last:
            return np.zeros(0, np.uint32)
        low, high = first // BLOCK, -(-last // BLOCK)
        start = int(self.index["start"][low])
        end = int(self.index["start"][high]) if high < len(self.index) else self.blocks_end
        self.source.seek(start)
        found = _unpack(memoryview(self.source.read(end - start)), self.index[low:high]).reshape(-1)
        return found[first - low * BLOCK:last - low * BLOCK]


# A break between two of these never lies inside a token, nor does one at white space.
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[[b for b in range(128) if chr(b).isalnum()]] = True
_MARK = b"\x01"


class WordEncoder:
    """Encodes texts piece by piece, each different piece once per task.

    For tokenizers that lower-case texts, drop white space and part letters from
    punctuation: there the ids of a text are those of its pieces, one after the other.
    Texts with one of the vocabulary's special tokens are encoded whole.
    """

    #: Pieces kept from one call to the next.
    KEPT = 1_000_000

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()] + [_MARK]
        self.mark = self.whole(_MARK)
        if len(self.mark) != 1:
            raise ValueError("the vocabulary has no single token for the byte 0x01")
        self.codes, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def whole(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids) of a chunk."""
        data, n = LOWER[chunk.data], len(chunk.offsets) - 1
        inside = np.concatenate([[False], ~BLANK[data], [False]])
        cut = np.zeros(len(data) + 1, bool)
        cut[chunk.offsets] = True
        mark, plain = _PUNCTUATION[data], _PLAIN[data]
        cut[1:-1] |= mark[1:] & plain[:-1] | plain[1:] & mark[:-1]
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        code = RollingHash(data).ranges(start, end)
        bounds = np.searchsorted(start, chunk.offsets)

        raw = chunk.data.tobytes()
        found = [s for s in self.special if s in raw]
        apart = [i for i in range(n) if any(s in raw[chunk.offsets[i]:chunk.offsets[i + 1]] for s in found)] if found else []
        use = np.ones(len(code), bool)
        for i in apart:
            use[bounds[i]:bounds[i + 1]] = False
        self._learn(data, start[use], end[use], code[use])

        place = np.searchsorted(self.codes, code)
        place[~use] = 0
        sizes = np.where(use, np.diff(self.starts)[place], 0) if len(code) else np.zeros(0, np.int64)
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[:-1][place] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        totals = np.diff(np.concatenate([[0], ends])[bounds])
        if apart:
            parts = np.split(ids, np.cumsum(totals)[:-1])
            for i in apart:
                parts[i] = self.whole(raw[chunk.offsets[i]:chunk.offsets[i + 1]])
                totals[i] = len(parts[i])
            ids = np.concatenate(parts)
        return totals, ids

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> None:
        if len(self.codes) > self.KEPT:
            self.codes, self.starts, self.ids = self.codes[:0], self.starts[:1], self.ids[:0]
        codes, first = np.unique(code, return_index=True)
        new = ~np.isin(codes, self.codes, assume_unique=True)
        codes, first = codes[new], first[new]
        if not len(codes):
            return
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
        joined = [(b" " + _MARK + b" ").join(pieces[i:i + 1000]).decode("utf-8", "replace") + " \x01" for i in range(0, len(pieces), 1000)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.mark[0])
        sizes = np.diff(np.concatenate([[-1], marks])) - 1
        ids = np.delete(ids, marks)

        every = np.concatenate([self.codes, codes])
        order = np.argsort(every)
        starts = np.concatenate([self.starts[:-1], len(self.ids) + np.cumsum(sizes) - sizes])[order]
        sizes = np.concatenate([np.diff(self.starts), sizes])[order]
        ends = np.cumsum(sizes)
        self.ids = np.concatenate([self.ids, ids])[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        self.codes, self.starts = every[order], np.concatenate([[0], ends])


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(vocabulary))


def _located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6:7] != "/" else path)


def write_token_files(rows: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encodes ``rows(doc_id, text)`` into files in ``folder``, in ascending order of doc_id.

    ``vocabulary`` is the content of a tokenizer file that ``WordEncoder`` can use. Each text
    gets ``end_id`` at its end; a null text counts as empty. Null ids come first, and rows with
    one id follow the hash of their text. Returns the table of written files: (path, documents,
    tokens, start), start being the number of ids in all files before it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        files, where = _located(folder)
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                files.create_dir(where)
                name = f"{uuid.uuid4().hex}.ids"
                stream = files.open_output_stream(f"{where}/{name}")
                writer = TokenWriter(stream)
            ids = batch.column("doc_id")
            for chunk in text_chunks(batch.column("text"), 4 << 20):
                sizes, tokens = encoder.encode(chunk)
                ends = np.cumsum(sizes)
                documents = np.zeros(len(sizes), _DOCUMENT)
                part = ids.slice(chunk.first, chunk.last - chunk.first)
                documents["doc_id"] = part.fill_null(0).to_numpy()
                documents["has_id"] = part.is_valid().to_numpy(zero_copy_only=False)
                documents["n_tokens"] = sizes + 1
                writer.add(documents, np.insert(tokens, ends, np.uint32(end_id)))
        if writer is not None:
            n_documents, n_tokens = writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"],
                "documents": [n_documents], "tokens": [n_tokens]})

    order = ["doc_id", "_hash", "_place"]
    texts = rows.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash"),
                        F.monotonically_increasing_id().alias("_place"))
    written = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text") \
        .mapInArrow(write, "part long, path string, documents long, tokens long")
    # one row per file, so that one task can add them up
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(written, "token_files").select(
        "path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the ``files`` that ``write_token_files`` lists.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. Each file is read by one task.
    """
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, where = _located(path)
                with system.open_input_file(where) as source:
                    file, first = TokenFile(source), 0
                    while first < len(file.documents):
                        last = int(np.searchsorted(file.starts, file.starts[first] + _BATCH, "right")) - 1
                        last = max(last, first + 1)
                        part, starts = file.documents[first:last], file.starts[first:last + 1]
                        data = file.ids(starts[0], starts[-1]).astype("<u4")
                        offsets = (starts - starts[0]) * 4
                        yield pa.RecordBatch.from_arrays([
                            pa.array(part["doc_id"], mask=part["has_id"] == 0), pa.array(starts[:-1] + base),
                            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                            .cast(pa.binary())], ["doc_id", "start", "ids"])
                        first = last

    n_files = max(1, files.count())
    return files.select("path", "start").repartitionByRange(n_files, "start") \
        .mapInArrow(documents, "doc_id long, start long, ids binary")


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Writes the ids of all ``documents`` to files and reads them back, with a checksum of each.

    ``vocabulary`` is the path of a tokenizer file; by default one in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        content = file.read()
    files = write_token_files(read(spark, root, "documents", "doc_id", "text"), content, scratch_path(spark, "token_ids"))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

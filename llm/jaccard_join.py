"""Near-duplicate documents: an exact Jaccard join of word shingles by a token-group matrix.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
at least 0.75; chains of links form components.

1. Documents with equal shingle sets are one set. Of each set only the tokens that come
   first in a fixed order are looked up: as many as a partner may miss, plus one. Two
   linked sets share at least one of these. Tokens that a large share of all documents
   hold come last in the order, the most common at the end, so a common passage brings
   nobody together. The first token that two sets share also bounds their overlap: all
   others come later in both.
2. Similar sets are partitioned into groups around hubs, sets with which they share most
   looked-up tokens; every membership is verified on the full sets.
3. The token-group matrix holds, for each group, the union of its members' looked-up
   tokens. A set is compared with another group only if it hits that union, and sizes and
   places there allow the similarity; only such groups are opened. Sets of one group are
   connected already and are never compared pair by pair.
4. In an opened group, sets are looked up by what sets them apart from the group's centre. A
   set that does not link to the centre can link only to members that differ from it in the
   same tokens, and near copies at the edge of a large group mostly differ each in its own way.

Each set also has a parity sketch of two to four bits for each token. Two sketches differ in
no more bits than the sets do in tokens, so a pair whose sketches differ too much cannot
link; full sets are fetched for the other pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.components import connected_components
from llm.tables import TEXT_KEY, distinct_texts, read, with_text_key
from llm.textarrays import mix, shingles_of, text_chunks, words_of

SHINGLE_WORDS = 5
#: Two sets link if 100 * intersection >= PERCENT * union.
PERCENT = 75
#: A token is common if at least one document in so many holds it. There are at most
#: COMMON_SHARE * (mean set size) such tokens, whatever the number of documents.
COMMON_SHARE = 5000
DOCUMENTS_PER_TASK = 20_000
#: Tokens that a task gathers before it reports the repeated ones: 32 MB, whatever the length of the texts.
HELD_TOKENS = 1 << 22
#: Hubs drawn for each token; more join more of a loose group before its sets are compared.
HUBS = 6
#: Hubs are drawn among sets of like size; sizes of one step differ by a factor of up to exp(1 / SIZE_STEPS).
SIZE_STEPS = 7


def _sets(batch_text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bounds, tokens) per chunk: the sorted shingle set of each text."""
    for chunk in text_chunks(batch_text):
        text, code = shingles_of(words_of(chunk), SHINGLE_WORDS)
        order = np.lexsort((code, text))
        text, code = text[order], code[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
        text, code = text[new], code[new]
        yield chunk.first, chunk.last, np.searchsorted(text, np.arange(chunk.last - chunk.first + 1)), code


def _repeated(tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(token, n) of the tokens that occur more than once. Sorts ``tokens`` in place."""
    tokens.sort()
    again = np.zeros(len(tokens) + 1, bool)  # whether a token equals the one before it
    again[1:-1] = tokens[1:] == tokens[:-1]
    first, last = np.flatnonzero(~again[:-1] & again[1:]), np.flatnonzero(again[:-1] & ~again[1:])
    for at in range(0, len(first), 1 << 18):
        part = slice(at, at + (1 << 18))
        yield pa.RecordBatch.from_arrays([pa.array(tokens[first[part]].view(np.int64)), pa.array(last[part] - first[part] + 1)], ["token", "n"])


def _count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, n) of the tokens that two or more texts hold, for each HELD_TOKENS gathered."""
    held, n = np.empty(HELD_TOKENS, np.uint64), 0
    for batch in batches:
        for *_, code in _sets(batch.column(0)):
            if n + len(code) > HELD_TOKENS:
                yield from _repeated(held[:n])
                n = 0
            if len(code) <= HELD_TOKENS:  # else one very long text, which holds each of its tokens once
                held[n:n + len(code)] = code
                n += len(code)
    yield from _repeated(held[:n])


def common_tokens(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the tokens that many documents hold, and how many hold each.

    Each task reads some DOCUMENTS_PER_TASK documents and reports the tokens that two or more
    of them hold; Spark adds the reports up. The tokens only set the order of look-ups, so a
    token near the limit may fall on either side without changing any result.
    """
    total = documents.count()
    least = max(10, total // COMMON_SHARE)
    rows = documents.select("text").coalesce(-(-total // DOCUMENTS_PER_TASK) or 1).mapInArrow(_count_repeated, "token long, n long").groupBy("token") \
        .agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy(np.int64)[order]


def _sketches(code: np.ndarray, text: np.ndarray, n: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its tokens falls in each of 2 to 4 times as many slots."""
    slots = 1 << np.ceil(np.log2(np.maximum(2 * n, 64))).astype(np.int64)
    ends = np.cumsum(slots)
    at = (ends - slots)[text] + (code & (slots[text] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(ends[-1])) & 1).astype(bool)).tobytes()
    return [packed[(end - size) // 8:end // 8] for end, size in zip(ends.tolist(), slots.tolist())]


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the tokens that only one of two sets has, from their sketches."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):  # the longer one, folded, is the sketch with half as many slots
        if len(x) > len(y):
            x = x[:len(x) // 2] ^ x[len(x) // 2:]
        else:
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id, text key, n_shingles, set_id and the looked-up tokens of every document."""
    common = documents.sparkSession.sparkContext.broadcast(common_tokens(documents))

    def sign(batches):
        late, holders = common.value
        for batch in batches:
            size, ids, tokens, counts, sketches = [], [], [], [], []
            for first, last, bounds, code in _sets(batch.column("text")):
                n = np.diff(bounds)
                sums = np.concatenate([[0], np.cumsum(mix(code))]).astype(np.uint64)
                text = np.repeat(np.arange(last - first), n)
                at = np.minimum(np.searchsorted(late, code), max(len(late) - 1, 0))
                held_by = np.where(late[at] == code, holders[at], 0) if len(late) else np.zeros(len(code), np.int64)
                order = np.lexsort((held_by, text))  # stable: by hash among equals
                place = np.arange(len(code)) - bounds[text]
                looked_up = n - (n * PERCENT + 99) // 100 + 1
                size.append(n)
                ids.append(mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)))
                tokens.append(code[order][place < looked_up[text]])
                counts.append(np.where(n > 0, looked_up, 0))
                sketches += _sketches(code, text, n)
            if not size:
                continue
            ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), batch.column("text_bytes"),
                 pa.array(np.concatenate(size)), pa.array(np.concatenate(ids).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens).view(np.int64))), pa.array(sketches, pa.binary())],
                ["doc_id", *TEXT_KEY, "n_shingles", "set_id", "tokens", "sketch"])

    return with_text_key(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        sign, "doc_id long, text_hash long, text_bytes long, n_shingles long, set_id long, tokens array<long>, sketch binary")


def _checked(pairs: DataFrame, sets: DataFrame, links) -> DataFrame:
    """The pairs (a, b) of set ids for which ``links(bytes of a, bytes of b, size of a, size of b)`` holds."""
    def check(batches):
        for batch in batches:
            contents = ((x.as_buffer() for x in batch.column(k)) for k in ("of_a", "of_b"))  # read in place
            keep = pa.array([links(*x) for x in zip(*contents, *(batch.column(k).to_pylist() for k in ("size_a", "size_b")))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("content").alias(f"of_{k}"), F.col("size").alias(f"size_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b", "size_a", "size_b").mapInArrow(check, "a long, b long")


def _may_link(a: bytes, b: bytes, n: int, m: int) -> bool:
    # 100 * both >= PERCENT * union, with union = both + difference and n + m = 2 * both + difference
    return (100 + PERCENT) * _least_difference(a, b) <= (100 - PERCENT) * (n + m)


def _do_link(a: bytes, b: bytes, n: int, m: int) -> bool:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    short, long = (x, y) if n < m else (y, x)
    at = np.minimum(np.searchsorted(long, short), len(long) - 1)
    both = int(np.count_nonzero(long[at] == short))
    return 100 * both >= PERCENT * (n + m - both)


def _verified(documents: DataFrame, held: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: first by sketch, then on the full sets of what is left."""
    likely = materialize(_checked(pairs, held.withColumnRenamed("sketch", "content"), _may_link), "likely_pairs")
    wanted = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
    full = materialize(_full_sets(documents, wanted.join(held.select("set_id", "size", "text.*"), "set_id")), "full_sets")
    return materialize(_checked(likely, full, _do_link), "verified_pairs")


def _full_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, size, content): the sorted tokens of each wanted set, from one text that has it."""
    def members(batches):
        for batch in batches:
            out = [code[lo:hi].tobytes() for *_, bounds, code in _sets(batch.column("text"))
                   for lo, hi in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("size"), pa.array(out, pa.binary())], ["set_id", "size", "content"])

    return distinct_texts(documents).join(wanted, TEXT_KEY).select("set_id", "size", "text") \
        .mapInArrow(members, "set_id long, size long, content binary")


def linked_sets(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) for every shingle set that links to another one."""
    single = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size"),
        F.min(F.struct(*TEXT_KEY)).alias("text"))
    held = materialize(single, "shingle_sets")
    rows = held.select("set_id", "size", F.posexplode("tokens").alias("place", "token")) \
        .select("set_id", "size", "token", (F.col("size") - F.col("place")).alias("left"))
    # most tokens are in one set only: they go before anything wider than a count is gathered
    repeated = rows.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    rows = materialize(rows.join(repeated, "token"), "shared_tokens")

    # groups form around hubs
    links = _verified(documents, held, _hub_pairs(rows.withColumn("root", F.col("set_id")), 0))
    links = links.union(_verified(documents, held, _hub_pairs(_grouped(rows, links), HUBS)))

    # where the matrix allows a link to another group, its centre is tried first; groups that
    # are still apart then are opened
    rows = _grouped(rows, links)
    asking = materialize(_qualifying(rows), "qualifying_groups")
    centres = materialize(_centres(links), "centres")
    centred = asking.select("a", "root").distinct().join(centres, "root", "left").select("a", F.coalesce("centre", "root").alias("b"))
    links = links.union(_verified(documents, held, centred))
    return connected_components(links.union(_opened(documents, held, _apart(asking, connected_components(links)), rows, centres)))


def _centres(links: DataFrame) -> DataFrame:
    """(root, centre): the member of each group with most links, which is the likeliest to link to one more set."""
    degrees = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count("*").alias("links"))
    return degrees.join(connected_components(links), "node").groupBy("root").agg(F.max(F.struct("links", "node")).node.alias("centre"))


def _apart(asking: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``asking`` whose set ``a`` is not in one group with ``root`` yet."""
    of_a = groups.select(F.col("node").alias("a"), F.col("root").alias("_of_a"))
    of_root = groups.select(F.col("node").alias("root"), F.col("root").alias("_of_root"))
    return asking.join(of_a, "a", "left").join(of_root, "root", "left") \
        .where(F.coalesce("_of_a", "a") != F.coalesce("_of_root", "root")).drop("_of_a", "_of_root")


def _hub_pairs(rows: DataFrame, seed: int) -> DataFrame:
    """(a, b): each set with the hubs of other groups that it shares most tokens with.

    HUBS are drawn for each token and size. Tokens so late that sets of one size could not
    link by them are left out.
    """
    alike = rows.where(F.col("left") * (100 + PERCENT) >= F.col("size") * 2 * PERCENT) \
        .select("token", "set_id", "root", F.floor(F.log("size") * SIZE_STEPS).alias("step"))
    hubs = alike.groupBy("token", "step").agg(F.array(*(
        F.min(F.struct(F.xxhash64("set_id", F.lit(seed + k)).alias("h"), F.col("set_id").alias("b"), F.col("root").alias("group")))
        for k in range(HUBS))).alias("hubs"))
    drawn = alike.join(hubs, ["token", "step"]).select("set_id", "root", F.posexplode("hubs").alias("draw", "hub")) \
        .where("hub.group != root").select("set_id", "draw", "hub.b")
    best = drawn.groupBy("set_id", "draw", "b").count().groupBy("set_id", "draw").agg(F.max(F.struct("count", "b")).b.alias("b"))
    return best.select(F.col("set_id").alias("a"), "b").distinct()


def _sizes_fit(least: str, most: str) -> Column:
    return (F.col("size") * PERCENT <= F.col(most) * 100) & (F.col(least) * PERCENT <= F.col("size") * 100)


def _may_fit(least: str, most: str, left: str) -> Column:
    """Whether a set may link to one of ``least`` to ``most`` tokens, ``left`` of them from the shared one on.

    Of a linked pair's shared tokens the first passes, as the overlap lies in what is left of either set.
    """
    size, overlap = F.col("size"), F.least("left", left)
    return _sizes_fit(least, most) & (overlap * (100 + PERCENT) >= (size + F.col(least)) * PERCENT)


def _opened(documents: DataFrame, held: DataFrame, asking: DataFrame, rows: DataFrame, centres: DataFrame) -> DataFrame:
    """The links (a, b) between sets and members of the larger groups they ask.

    None of the asking sets links to the group's centre. A group of one set has been tried as
    its own centre.
    """
    asking = asking.where("group_size > 1")
    members = rows.join(asking.select("token", "root").distinct(), ["token", "root"], "left_semi").select("root", "set_id", F.lit(False).alias("asks"))
    compared = asking.select("root", F.col("a").alias("set_id"), F.lit(True).alias("asks")).union(members).distinct()
    compared = materialize(compared.join(centres, "root"), "asked_groups")
    wanted = compared.select("set_id").union(compared.select("centre")).distinct()
    full = materialize(_full_sets(documents, wanted.join(held.select("set_id", "size", "text.*"), "set_id")), "full_sets")
    apart = materialize(_differences(compared, full), "differences")
    return materialize(_checked(_differing_alike(apart), full, _do_link), "verified_pairs")


def _differences(compared: DataFrame, full: DataFrame) -> DataFrame:
    """Each compared set with the tokens that only it or only its group's centre has."""
    def differ(batches):
        for batch in batches:
            sides = zip(batch.column("content"), batch.column("of_centre"))
            tokens = [np.setxor1d(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), assume_unique=True).view(np.int64) for pair in sides]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("root", "set_id", "asks", "size", "centre_size")), pa.array(tokens, pa.list_(pa.int64()))],
                ["root", "set_id", "asks", "size", "centre_size", "tokens"])

    centre = full.select(F.col("set_id").alias("centre"), F.col("size").alias("centre_size"), F.col("content").alias("of_centre"))
    return compared.join(centre, "centre").join(full, "set_id").select("root", "set_id", "asks", "size", "centre_size", "content", "of_centre") \
        .mapInArrow(differ, "root long, set_id long, asks boolean, size long, centre_size long, tokens array<long>")


def _differing_alike(apart: DataFrame) -> DataFrame:
    """(a, b): asking sets and members that share enough of their differences from the centre to link.

    Two sets differ in their differences from the centre, less twice those they share. Sets of
    n and m tokens link if (100 + PERCENT) * difference <= (100 - PERCENT) * (n + m), so with
    ``excess`` = (100 + PERCENT) * differences - (100 - PERCENT) * size, they need
    2 * (100 + PERCENT) * shared >= the sum of both excesses. That of an asking set is above
    (100 - PERCENT) * (size of the centre), as it does not link there; that of a member is
    never below the negative of this. Rare differences come first in the order, so the first
    one that two sets share bounds how many they share by what is left of either.
    """
    excess = F.size("tokens") * (100 + PERCENT) - F.col("size") * (100 - PERCENT)
    tokens = apart.select("root", "set_id", "asks", excess.alias("excess"), (F.col("centre_size") * (100 - PERCENT)).alias("slack"), F.explode("tokens").alias("token"))
    both = tokens.groupBy("root", "token").agg(F.count("*").alias("n"), F.bool_or("asks").alias("asked"), F.bool_and("asks").alias("only_asked")) \
        .where("asked and not only_asked").select("root", "token", "n")
    from_last = Window.partitionBy("root", "set_id").orderBy(F.desc("n"), F.desc("token"))  # at most the tokens of two sets
    reach = F.row_number().over(from_last) * (2 * (100 + PERCENT))
    tokens = materialize(tokens.join(both, ["root", "token"]).withColumn("reach", reach).where(
        F.when(F.col("asks"), F.col("reach") >= F.col("excess") - F.col("slack")).otherwise(F.col("reach") > F.col("excess") + F.col("slack"))), "shared_differences")
    side = lambda asks, k: tokens.where(F.col("asks") == asks).select("root", "token", F.col("set_id").alias(k), F.col("excess").alias(f"excess_{k}"), F.col("reach").alias(f"reach_{k}"))
    return side(True, "a").join(side(False, "b"), ["root", "token"]) \
        .where(F.least("reach_a", "reach_b") >= F.col("excess_a") + F.col("excess_b")).select("a", "b").distinct()


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The looked-up tokens with each set's group and its size, where more than one group holds the token."""
    groups = connected_components(links)
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    rows = rows.join(groups.join(sizes, "root").withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumns({"root": F.coalesce("root", "set_id"), "group_size": F.coalesce("group_size", F.lit(1))})
    spread = rows.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return materialize(rows.join(spread.select("token"), "token"), "group_tokens")


def _qualifying(rows: DataFrame) -> DataFrame:
    """(token, a, size, left, root, group_size): sets and the larger groups that may hold a partner for them.

    The matrix has a row for each token and group. The looked-up tokens of a set that a group's
    union holds bound the overlap with any member, and too few of them rule the group out.
    """
    matrix = rows.groupBy("token", "root", "group_size").agg(F.min("size").alias("least"), F.max("size").alias("most"), F.max("left").alias("most_left"))
    asking = rows.select("token", F.col("set_id").alias("a"), "size", "left", F.struct("group_size", "root").alias("own"))
    hits = asking.join(matrix, "token").where((F.col("own") < F.struct("group_size", "root")) & _sizes_fit("least", "most"))
    of_group = Window.partitionBy("a", "root")  # at most the looked-up tokens of one set
    hits = hits.withColumns({"_shared": F.count("*").over(of_group), "_least": F.min("least").over(of_group), "_most": F.max("most").over(of_group)})
    return hits.where(_shares_enough("_shared", "_least", "_most") & _may_fit("least", "most", "most_left")) \
        .select("token", "a", "size", "left", "root", "group_size")


def _shares_enough(shared: str, least: str, most: str) -> Column:
    """Whether a set with ``shared`` looked-up tokens in common may link to one of ``least`` to ``most`` tokens.

    Of two sets, that whose looked-up tokens end first has fewer than PERCENT of its tokens
    after them, so the overlap is at most ``shared`` and PERCENT of the larger set. The overlap that a
    link needs exceeds that share most for sets of one size, so either end of the range needs least.
    """
    size = F.col("size")
    needed = [100 * PERCENT * (size + F.col(m)) - PERCENT * (100 + PERCENT) * F.greatest("size", m) for m in (least, most)]
    return F.col(shared) * (100 * (100 + PERCENT)) >= F.least(*needed)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document's number of shingles and its component.

    Returns doc_id, text_hash, text_bytes, n_shingles, root and component_id. ``root`` is the
    component's own key, one of its shingle sets. component_id is the smallest doc_id a
    document reaches through links, itself included; ids may be null or shared by components. A text of fewer than five words is one
    shingle; a null text or one without words has none and links with nothing. Rows with a
    null doc_id take part, and get a null component only if no linked document has an id.
    Only ``doc_id`` and ``text`` are read.
    """
    sets = materialize(shingle_sets(documents), "signatures")
    roots = linked_sets(documents, sets)
    sets = sets.drop("tokens", "sketch").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    least = sets.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return sets.join(least, "root", "left").select(
        "doc_id", *TEXT_KEY, "n_shingles", "root",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read(spark, root, "documents", "doc_id", "text")).drop(*TEXT_KEY, "root")

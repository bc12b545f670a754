"""Near-duplicate documents by HyperMinHash signatures, confirmed on full sets.

A document is the set of its distinct runs of five words. Two documents are linked when their sets have a
Jaccard similarity of at least 0.75; linked documents, directly or through others, form a group.

1. One pass gives every document a signature of 300 registers. A register keeps the smallest hash of its
   share of the set in compressed form: the number of leading zeros and ten mantissa bits. Registers that
   stay empty, as in short documents, are filled from further hash rounds over the same set.
2. Documents with equal sets form a class, and only one of each class goes on.
3. Bands of six registers are bucket keys. Documents at the similarity limit share a band with a
   probability of 1 - (1 - 0.75 ** 6) ** 50, more than 99.99 %.
4. In each bucket every document is paired with the bucket's most connected one. Pairs whose registers
   estimate enough similarity, after taking off chance matches, are compared on their full sets.
5. Buckets that still hold several groups are searched again for links between groups, through all pairs. In buckets of
   more than ``small_bucket`` documents this is done block by block, on registers and then on full sets, and only
   links that join two groups become rows.

So a group with a third of all documents costs one comparison for each, and no link is dropped for the size of a
bucket. What still grows with the square of its size is a bucket of documents that are not linked, such as different
texts around one passage: there every pair of registers is compared, in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoledger.llm.rows import small, without
from photoledger.llm.text import BY_SPACE, mix, pieces, words
from photoledger.operators.graph import components_of_pairs
from photoledger.operators.skew import attach_groups
from photoledger.session import work_root

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 50, 6
MANTISSA_BITS = 10
REGISTERS = BANDS * BAND_ROWS
#: Two registers of unrelated documents agree by chance: on the leading zeros in one case of three.
CHANCE = 1 / 3 / 2**MANTISSA_BITS
#: Four standard deviations of the estimate at the similarity limit.
MARGIN = 0.1
BLOCK = 512  # documents on each side of a block of comparisons
BLOCK_SHINGLES = 2_000_000  # and the size of all their sets: 16 MB

_WORD_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_FACTORS = mix(np.arange(11, 11 + REGISTERS, dtype=np.uint64)).reshape(BANDS, BAND_ROWS) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    A text of fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    for _, _, data, offsets in pieces(texts):
        found = words(data, offsets, BY_SPACE)
        hashes, n = found.hashes, len(found.hashes) - SHINGLE_WORDS + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for i, factor in enumerate(_WORD_FACTORS if n > 0 else ()):
            runs += hashes[i : i + n] * factor
        runs = mix(runs)
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            else:
                part = hashes[a:b]
                yield mix((part * _WORD_FACTORS[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else part


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set, as 16-bit numbers."""
    least = np.full(REGISTERS, 2**63, np.uint64)
    turn = 0
    while turn == 0 or (least == 2**63).any():
        turns = np.arange(turn, turn + max(1, min(64, 3 * REGISTERS // len(shingles))), dtype=np.uint64)[:, None]
        hashes = mix(shingles + mix(turns + np.uint64(1)))
        place = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        np.minimum.at(least, place.ravel().astype(np.intp), ((turns << np.uint64(32)) | (hashes & np.uint64(2**32 - 1))).ravel())
        turn += len(turns)
    mantissa, exponent = np.frexp((least & np.uint64(2**32 - 1)).astype(np.float64) + 1)
    return ((33 - exponent) << MANTISSA_BITS | ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)).astype(np.int16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            keys.append(np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles))]).tobytes() if len(shingles) else None)
            signatures.append(registers(shingles) if len(shingles) else None)
        filled = np.array([s for s in signatures if s is not None], np.int16).reshape(-1, REGISTERS)
        grouped = filled.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
        bands = mix((grouped * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
        ends = np.cumsum([0, *(s is not None for s in signatures)])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends * REGISTERS, pa.int32()), pa.array(filled.ravel())),
                pa.ListArray.from_arrays(pa.array(ends * BANDS, pa.int32()), pa.array(bands.ravel())),
            ],
            names=["doc_id", "n_shingles", "set_key", "registers", "bands"],
        )


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_key, registers, bands)`` of every row of ``docs``.

    ``set_key`` (128 bits) is the same for equal sets, and NULL for an empty set.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_key binary, registers array<short>, bands array<long>"
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, _, _ in pieces(batch["text"]):
            part = batch.slice(first, end - first)
            found = list(shingle_sets(part["text"]))
            ends = np.cumsum([0, *map(len, found)])
            values = pa.array(np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc_id", "shingles"])


def _linked(pairs: DataFrame, signed: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full sets are similar enough. Only documents named in ``pairs`` are moved."""
    named = lambda found: small(found.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint())
    signed = signed.select("doc_id", "registers").join(named(pairs), "doc_id", "left_semi").checkpoint()
    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("registers").alias(f"r{name}"))
    equal = F.size(F.filter(F.zip_with("ra", "rb", lambda x, y: x == y), lambda same: same))
    estimate = (equal / REGISTERS - CHANCE) / (1 - CHANCE)
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(estimate >= similarity - MARGIN).select("a", "b").checkpoint()
    texts = docs.select("doc_id", "text").join(named(pairs), "doc_id", "left_semi")
    sets = texts.mapInArrow(_sets, "doc_id long, shingles array<long>").checkpoint()
    # A central document is compared with many others: its set is copied to one part for every 200.
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / 200).cast("int").alias("parts"))
    split = parts.where("parts > 1")
    split = small(split)
    part = F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    dealt = pairs.join(split, "b", "left").select("a", "b", part)
    central = sets.withColumnsRenamed({"doc_id": "b", "shingles": "sb"}).join(parts, "b")
    central = central.select("b", "sb", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = dealt.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "sa"}), "a").join(central, ["b", "part"])
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(shared * 100 >= similarity * 100 * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (``doc_id``, ``band``, ...) in buckets of two documents or more, with the bucket's size ``n``."""
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    return attach_groups(members, sizes, "band", "n", spread="doc_id").where("n > 1")


def _around_centres(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each document and the most connected one of each of its buckets.

    ``shared`` has ``(doc_id, band, n)``. A document's connections are counted over all its buckets.
    """
    degrees = shared.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    ranked = shared.select("doc_id", "band").join(degrees, "doc_id")
    centres = ranked.groupBy("band").agg(F.max(F.struct("degree", "doc_id")).alias("c"), F.count(F.lit(1)).alias("n"))
    centres = centres.select("band", F.col("c.doc_id").alias("b"), "n").checkpoint()
    stars = attach_groups(shared.select("band", "doc_id"), centres, "band", "n", spread="doc_id")
    return stars.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _in_several_groups(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``component``, ``band``, ...) in buckets that hold more than one group, with ``n``."""
    buckets = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    buckets = buckets.where("lo < hi").select("band", "n").checkpoint()
    return attach_groups(rows, buckets, "band", "n", spread="doc_id").where("n > 1")


def _links_in_blocks(rows: DataFrame, signed: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between groups within the buckets of ``rows`` (``doc_id``, ``component``, ``band``).

    A bucket's documents are dealt to parts, and every two parts meet in a block with their registers and full sets. Parts
    of its largest group need not meet each other, so one large group and a few others take a number of rows in line with
    the bucket's size. A block returns only links that join two groups not yet joined there: fewer than its documents.
    """
    named = small(rows.select("doc_id").distinct().checkpoint())
    signed = signed.select("doc_id", "n_shingles", "registers").join(named, "doc_id", "left_semi").checkpoint()
    sized = rows.join(signed.select("doc_id", "n_shingles"), "doc_id")
    groups = sized.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("held"))
    buckets = groups.groupBy("band").agg(F.max(F.struct("n", "component", "held")).alias("main"), F.sum("n").alias("n"), F.sum("held").alias("held"))
    parts = lambda n, held: F.ceil(n / BLOCK + held / BLOCK_SHINGLES).cast("int")
    outer = parts(F.col("n") - F.col("main.n"), F.col("held") - F.col("main.held"))
    buckets = buckets.select("band", "n", F.col("main.component").alias("main"), parts(F.col("main.n"), F.col("main.held")).alias("inner"), outer.alias("outer"))
    inside, turn = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    own = F.when(inside, F.col("outer") + F.pmod(turn, "inner")).otherwise(F.pmod(turn, "outer")).cast("int")
    others = F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    dealt = attach_groups(rows, buckets.checkpoint(), "band", "n", spread="doc_id").select("doc_id", "component", "band", own.alias("own"), others.alias("others"))
    sets = docs.select("doc_id", "text").join(named, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>")
    full = signed.select("doc_id", "registers").join(sets.dropDuplicates(["doc_id"]), "doc_id")
    dealt = dealt.join(full, "doc_id").withColumn("other", F.explode("others"))
    blocks = dealt.select("doc_id", "component", "registers", "shingles", "own", "band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(block: pa.Table) -> pa.Table:
        ids, own = block["doc_id"].to_numpy(), block["own"].to_numpy()
        left, right = np.flatnonzero(own == block["x"][0].as_py()), np.flatnonzero(own == block["y"][0].as_py())
        equal = np.zeros((len(left), len(right)), np.int16)
        for register in pc.list_flatten(block["registers"]).to_numpy().reshape(-1, REGISTERS).T:
            equal += register[left][:, None] == register[right]
        near = (equal / REGISTERS - CHANCE) / (1 - CHANCE) >= similarity - MARGIN
        group = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
        known, codes = np.unique(pc.list_flatten(block["shingles"]).to_numpy(), return_inverse=True)
        sizes = pc.list_value_length(block["shingles"]).to_numpy()
        sets, own_set = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(known), bool)
        links = []
        for document, row in zip(left, near, strict=True):
            others = right[row]
            others = others[group[others] != group[document]]
            if not len(others):
                continue
            own_set[sets[document]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(own_set[np.concatenate([sets[i] for i in others])], starts, dtype=np.int64)
            own_set[sets[document]] = False
            for other in others[shared * 100 >= similarity * 100 * (sizes[document] + sizes[others] - shared)]:
                if group[other] != group[document]:
                    links.append((ids[document], ids[other]))
                    group[group == group[other]] = group[document]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return blocks.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long")


def _pairs_between_groups(rows: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` between groups within the small buckets of ``rows`` (``doc_id``, ``component``, ``band``)."""
    lists = rows.groupBy("band").agg(F.collect_list(F.struct("doc_id", "component")).alias("all"))
    later = F.filter("all", lambda y: (F.col("x.doc_id") < y["doc_id"]) & (F.col("x.component") != y["component"]))
    pairs = lists.select(F.explode("all").alias("x"), "all").select("x", F.explode(later).alias("y"))
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def _links_between_groups(shared: DataFrame, tried: DataFrame, groups: DataFrame, signed: DataFrame, docs: DataFrame, similarity: float, small_bucket: int) -> DataFrame:
    """Links ``(a, b)`` that join the ``groups`` (``node``, ``component``) of documents sharing a bucket; none is missed.

    ``shared`` has ``(doc_id, band)``; the pairs ``(a, b)`` of ``tried`` have been compared before.
    """
    named = shared.select("doc_id", "band").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    found = _in_several_groups(named.withColumn("component", F.coalesce("component", "doc_id"))).checkpoint()
    few, large = found.where(F.col("n") <= small_bucket), found.where(F.col("n") > small_bucket).drop("n")
    before = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = _linked(_pairs_between_groups(few).join(before, ["a", "b"], "left_anti").checkpoint(), signed, docs, similarity)
    return links if large.isEmpty() else links.unionByName(_links_in_blocks(large, signed, docs, similarity))


def near_copies(docs: DataFrame, similarity: float = 0.75, small_bucket: int = 32) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of its group) and ``kept`` (whether it is that document).

    Empty and NULL texts have no shingles and are linked with nothing. Rows that repeat a ``doc_id`` are
    listed as often as they occur.
    """
    work_root(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    classes = signed.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    named = attach_groups(signed.select("doc_id", "n_shingles", "set_key"), classes, "set_key", "copies", spread="doc_id")
    named = named.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")).checkpoint()
    firsts = small(classes.select(F.col("first").alias("doc_id")))
    single = signed.join(firsts, "doc_id", "left_semi").select("doc_id", "n_shingles", "registers", "bands")
    shared = _shared_buckets(single.select("doc_id", F.explode("bands").alias("band"))).checkpoint()
    tried = _around_centres(shared).checkpoint()
    links = _linked(tried, single, docs, similarity).checkpoint()
    groups = components_of_pairs(links).checkpoint()
    found = _links_between_groups(shared, tried, groups, single, docs, similarity, small_bucket).checkpoint()
    if not found.isEmpty():
        groups = components_of_pairs(groups.toDF("a", "b").unionByName(found))
    sizes = groups.select(F.col("node").alias("first"), "component").join(named.groupBy("first").agg(F.count(F.lit(1)).alias("n")), "first")
    result = attach_groups(named, sizes, "first", "n", spread="doc_id")
    component = F.coalesce("component", "first")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest ``doc_id``."""
    return without(docs, near_copies(docs).where(~F.col("kept")))

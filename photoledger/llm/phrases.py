"""Phrases whose words belong together, by exact counts of all word sequences of each language.

Texts are cut into pieces at punctuation and line ends, pieces into words. A word's id is a 64-bit hash of it and
its language; ids are checked to be unique, and the count starts again with other hashes if not. A phrase is
packed as the ids of its words and permuted so that it can be turned back. The permuted number splits into a
quotient, which says where the phrase's counter stands, and a remainder, which is stored whole beside the other
ids, so no two phrases ever share a counter. Every task fills such filters; those of one shard (the quotient's
first bits) are merged by one task. Shards are as many as the words need, so each stays small.

Most phrases are rare, and their counters would be the bulk of what is moved. So phrases are counted roughly
first, by the quotient alone, which takes about three bytes each: where all phrases with one quotient together
are rare, none of them is frequent. The quotients that remain are marked in a bitmap of bounded size, and only
phrases marked there get a whole counter. Where the bitmap fills up, more of them do and the results are the same.

NULL and empty texts have no words; a NULL language counts as ``und``. Repeated rows count each time. An empty table
gives no rows. Columns other than ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

import functools
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from photoledger.llm.text import byte_table, mix, pieces, prepare_workers, words
from photoledger.operators.skew import attach_groups

LONGEST = 4
SHARD_BYTES = 1 << 24  # text for each shard: at most about as many counters as that has words
HELD = 2_000_000  # counters that a task keeps before it passes them on
LARGEST_BITMAP = 1 << 28  # bits

_PIECE_ENDS = b".,;:!?\n\v\f\r"
_APART, _VALUES = byte_table(_PIECE_ENDS + b" \t")
_ENDS_PIECE = np.isin(np.arange(256), list(_PIECE_ENDS))

_U = np.uint64


def _unmix(x: np.ndarray) -> np.ndarray:
    """The number that ``mix`` turned into ``x``."""
    x = x ^ (x >> _U(31)) ^ (x >> _U(62))
    x = x * _U(pow(0x94D049BB133111EB, -1, 2**64))
    x = x ^ (x >> _U(27)) ^ (x >> _U(54))
    x = x * _U(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return x ^ (x >> _U(30)) ^ (x >> _U(60))


def _of_others(others: np.ndarray) -> np.ndarray:
    places = np.arange(1, others.shape[1] + 1, dtype=_U) * _U(0x9E3779B97F4A7C15)
    return mix(others + places).sum(1, dtype=_U)


def permute(ids: np.ndarray) -> np.ndarray:
    """One well-mixed number for each row of word ids; with the ids after the first it gives the first back."""
    return mix(ids[:, 0] + _of_others(ids[:, 1:]))


def restore(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The word ids that ``permute`` made ``keys`` of."""
    return np.column_stack([_unmix(keys) - _of_others(others), others])


def add_up(keys: np.ndarray, others: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counters sorted by key, with those of equal phrases added."""
    if not len(keys):
        return keys, others, counts
    order = np.argsort(keys)
    same_key = keys[order][1:] == keys[order][:-1]
    differ = (others[order][1:] != others[order][:-1]).any(1)
    if (same_key & differ).any():  # two phrases with one key: sort by all that is stored
        order = np.lexsort((*others.T, keys))
        same_key = keys[order][1:] == keys[order][:-1]
        differ = (others[order][1:] != others[order][:-1]).any(1)
    first = np.flatnonzero(np.concatenate([[True], ~same_key | differ]))
    return keys[order][first], others[order][first], np.add.reduceat(counts[order], first)


def pack(keys: np.ndarray, others: np.ndarray, counts: np.ndarray, shard_bits: int, width: int = 64) -> list[bytes]:
    """A filter of sorted counters of one shard: entries by quotient, remainders, other ids, counters of one byte,
    and the whole values of those that need more. Keys have ``width`` bits, from the top."""
    bits = min(max(8, len(keys).bit_length()), width - shard_bits)
    left = width - shard_bits - bits
    quotients = (keys << _U(shard_bits)) >> _U(64 - bits)
    remainders = ((keys >> _U(64 - width)) & _U((1 << left) - 1)).view(np.uint8).reshape(-1, 8)[:, : -(-left // 8)]
    occupied = np.bincount(quotients.astype(np.int64), minlength=1 << bits)
    widest = np.uint8 if occupied.max(initial=0) < 256 else np.uint32
    arrays = (occupied.astype(widest), remainders, others, np.minimum(counts, 255).astype(np.uint8), counts[counts >= 255])
    return [bytes([bits, np.dtype(widest).itemsize]), *(np.ascontiguousarray(a).tobytes() for a in arrays)]


def unpack(packed: list[bytes], shard: int, shard_bits: int, others: int, width: int = 64):
    """The counters of ``pack``, with ``others`` ids beside each key."""
    bits, item = packed[0]
    left = width - shard_bits - bits
    counts = np.frombuffer(packed[4], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed[5], np.int64)
    remainders = np.zeros((len(counts), 8), np.uint8)
    remainders[:, : -(-left // 8)] = np.frombuffer(packed[2], np.uint8).reshape(len(counts), -(-left // 8))
    occupied = np.frombuffer(packed[1], np.uint8 if item == 1 else np.uint32)
    quotients = np.repeat(np.arange(1 << bits, dtype=_U), occupied)
    keys = _U(shard << (64 - shard_bits)) | quotients << _U(64 - shard_bits - bits) | remainders.view(_U)[:, 0] << _U(64 - width)
    return keys, np.frombuffer(packed[3], _U).reshape(len(counts), others), counts


# ---------------------------------------------------------------- passes over the texts


def _word_ids(batch: pa.RecordBatch, seed: int):
    """``(first text, bytes, words, id of each word, whether the next word follows in the same piece)``."""
    values = mix(_VALUES + _U(seed))
    languages = batch.column("lang_hash").to_numpy().view(_U)
    for at, to, data, offsets in pieces(batch.column("text")):
        found = words(data, offsets, (_APART, values))
        text = np.repeat(np.arange(at, to), np.diff(found.first))
        ids = mix(found.hashes + languages[text])
        breaks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
        follows = np.zeros(len(ids), bool)
        follows[:-1] = (breaks[found.starts[1:]] == breaks[found.ends[:-1]]) & (text[1:] == text[:-1])
        yield data, found, text, ids, follows


class Sizes(NamedTuple):
    """How finely phrases are counted."""

    shard_bits: int
    rough_bits: int  # of the keys that rough counts keep


#: What a pass gives: filters of one shard, words by id (``size`` 0), and the number of words of each language (-1).
_PASS = "size int, shard long, filter array<binary>, lang string, word binary, n long"
_PASS_ARROW = pa.schema(
    [("size", pa.int32()), ("shard", pa.int64()), ("filter", pa.list_(pa.binary())),
     ("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]
)


def _marked(bitmap: np.ndarray, keys: np.ndarray, sizes: Sizes) -> np.ndarray:
    slots = ((keys >> _U(64 - sizes.rough_bits)) & _U(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _filters(held: dict, sizes: Sizes, exact: bool) -> pa.RecordBatch:
    """One row for each shard that the held counters fall into."""
    rows = []
    for size, (keys, others, counts) in held.items():
        shards = (keys >> _U(64 - sizes.shard_bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)).tolist()
        for a, b in zip(edges[:-1], edges[1:]):
            packed = pack(keys[a:b], others[a:b], counts[a:b], sizes.shard_bits, 64 if exact else sizes.rough_bits)
            rows.append({"size": size, "shard": int(shards[a]), "filter": packed})
    return pa.RecordBatch.from_pylist(rows, schema=_PASS_ARROW)


def _phrases(ids: np.ndarray, follows: np.ndarray, marks: np.ndarray | None, sizes: Sizes):
    """The word ids of all phrases of 1, 2, ... words, without those that the ``marks`` show to be rare."""
    at = np.arange(len(ids))
    for size in range(1, LONGEST + 1):
        found = np.column_stack([ids[at + i] for i in range(size)])
        if marks is not None:
            frequent = _marked(marks, permute(found), sizes)
            at, found = at[frequent], found[frequent]
        yield found
        at = at[follows[at + size - 1]]  # a longer phrase is rare if its beginning is


def _count_phrases(batches, seed: int, marks, sizes: Sizes):
    """Filters of all phrases: rough ones, or with ``marks`` exact ones and the texts of their words."""
    exact = marks is not None
    bitmap = marks.value if exact else None
    known, totals = np.zeros(0, _U), Counter()
    rough = ~_U((1 << (64 - sizes.rough_bits)) - 1)
    waiting, kept = {size: [] for size in range(1, LONGEST + 1)}, 0

    def merged() -> dict:
        return {size: add_up(*(np.concatenate(column) for column in zip(*parts))) for size, parts in waiting.items() if parts}

    for batch in batches:
        for data, found, text, ids, follows in _word_ids(batch, seed):
            for size, phrases in enumerate(_phrases(ids, follows, bitmap, sizes), 1):
                keys, others = permute(phrases), phrases[:, 1:]
                if not exact:
                    keys, others = keys & rough, others[:, :0]
                waiting[size].append(add_up(keys, others, np.ones(len(keys), np.int64)))
                if exact and size == 2:  # words outside frequent pairs are never written out
                    new = np.setdiff1d(phrases, known)
                    known = np.union1d(known, new)
                    yield _spelled(batch, data, found, text, ids, new)
            if exact:
                for i, n in zip(*(a.tolist() for a in np.unique(text, return_counts=True))):
                    totals[batch.column("lang")[i].as_py()] += n
        if sum(len(part[0]) for parts in waiting.values() for part in parts) > kept + HELD:
            held = merged()
            waiting = {size: [held[size]] if size in held else [] for size in waiting}
            kept = sum(len(part[0]) for part in held.values())
            if kept > HELD:
                yield _filters(held, sizes, exact)
                waiting, kept = {size: [] for size in waiting}, 0
    yield _filters(merged(), sizes, exact)
    yield pa.RecordBatch.from_pylist([{"size": -1, "lang": lang, "n": n} for lang, n in totals.items()], schema=_PASS_ARROW)


def _spelled(batch: pa.RecordBatch, data, found, text, ids, new) -> pa.RecordBatch:
    """The texts of the words with ``new`` ids."""
    different, first = np.unique(ids, return_index=True)
    first = first[np.isin(different, new, assume_unique=True)]
    spans = zip(found.starts[first].tolist(), found.ends[first].tolist(), text[first].tolist(), ids[first].view(np.int64).tolist())
    languages = batch.column("lang")
    rows = [{"size": 0, "shard": i, "lang": languages[t].as_py(), "word": data[s:e].tobytes().lower()} for s, e, t, i in spans]
    return pa.RecordBatch.from_pylist(rows, schema=_PASS_ARROW)


#: What becomes of the rows of a pass: frequent counters (rough ones have no ids), different words, and totals.
_MERGED = "size int, key long, ids array<long>, a long, lang string, word binary"
_MERGED_ARROW = pa.schema(
    [("size", pa.int32()), ("key", pa.int64()), ("ids", pa.list_(pa.int64())), ("a", pa.int64()), ("lang", pa.string()), ("word", pa.binary())]
)


def _merge(table: pa.Table, least: int, sizes: Sizes, exact: bool) -> pa.Table:
    """The rows of one size and shard, put together."""
    size, part = table.column("size")[0].as_py(), table.column("part")[0].as_py()
    if size <= 0:
        same = table.group_by(["shard", "lang", "word"]).aggregate([("n", "sum")])
        n = len(same)
        columns = [pa.array(np.full(n, size, np.int32)), same["shard"], pa.nulls(n, pa.list_(pa.int64())), same["n_sum"], same["lang"], same["word"]]
        return pa.table(columns, schema=_MERGED_ARROW)
    form = (size - 1, 64) if exact else (0, sizes.rough_bits)
    parts = [unpack(packed, part, sizes.shard_bits, *form) for packed in table.column("filter").to_pylist()]
    keys, others, counts = add_up(*(np.concatenate(column) for column in zip(*parts)))
    kept = counts >= least
    keys, others = keys[kept], others[kept]
    n = len(keys)
    ids = restore(keys, others).view(np.int64) if exact else np.zeros((n, 0), np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * ids.shape[1], pa.int32()), pa.array(ids.ravel()))
    columns = [pa.array(np.full(n, size, np.int32)), pa.array(keys.view(np.int64)), lists, pa.array(counts[kept])]
    return pa.table([*columns, pa.nulls(n, pa.string()), pa.nulls(n, pa.binary())], schema=_MERGED_ARROW)


# ---------------------------------------------------------------- frequent phrases


def _mark(counters: DataFrame, sizes: Sizes):
    """A bitmap in which the rough key of every counter is marked, sent to all workers."""
    size = 1 << 20
    while size < min(16 * counters.count(), LARGEST_BITMAP):
        size *= 2
    slot = F.shiftrightunsigned("key", 64 - sizes.rough_bits).bitwiseAND(F.lit(size - 1).cast("long")) + 1
    parts = counters.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bitmap = np.zeros((size >> 15, 4096), np.uint8)
    for part, bits in parts.collect():  # at most LARGEST_BITMAP bits
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return counters.sparkSession.sparkContext.broadcast(bitmap.ravel())


def frequent_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(id, lang, word, a)`` of the words in frequent phrases and ``(size, ids, a)`` of the phrases, single words included, that occur at
    least ``least`` times in their language, and ``(lang, n)``, all words of each language."""
    prepare_workers(documents.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    length = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # At most four words for each rough key, far fewer than make a phrase frequent
    sizes = Sizes(max(3, (length // SHARD_BYTES).bit_length()), max(16, (length // 8).bit_length()))

    def count(seed: int, marks=None) -> DataFrame:
        found = texts.mapInArrow(functools.partial(_count_phrases, seed=seed, marks=marks, sizes=sizes), _PASS)
        of_word = F.shiftrightunsigned("shard", 64 - sizes.shard_bits)
        of_language = F.pmod(F.xxhash64("lang"), F.lit(1 << sizes.shard_bits))
        part = F.when(F.col("size") > 0, F.col("shard")).when(F.col("size") == 0, of_word).otherwise(of_language)
        merge = functools.partial(_merge, least=least, sizes=sizes, exact=marks is not None)
        return found.withColumn("part", part).groupBy("size", "part").applyInArrow(lambda t: merge(t), _MERGED).checkpoint()

    for seed in range(8):
        found = count(seed, _mark(count(seed).where("size > 0"), sizes))
        phrases = found.where("size > 0")
        one = F.struct("lang", "word")
        spelled = found.where("size = 0").groupBy(F.col("key").alias("id")).agg(F.min(one).alias("_w"), F.max(one).alias("_other"))
        single = phrases.where("size = 1").select(F.col("ids")[0].alias("id"), "a")
        vocabulary = single.join(spelled, "id").checkpoint()
        if vocabulary.where(F.col("_w") != F.col("_other")).isEmpty():
            break
    else:
        raise ValueError("different words share an id under every hash")
    totals = found.where("size = -1").select("lang", F.col("a").alias("n"))
    vocabulary = vocabulary.select("id", "_w.lang", F.col("_w.word").cast("string").alias("word"), "a")
    return vocabulary, phrases.select("size", "ids", "a"), totals


# ---------------------------------------------------------------- collocations


def _parts(phrases: DataFrame, sizes) -> DataFrame:
    """``(part, a)``: every run of fewer words in each phrase, with the phrase's count."""
    runs = [
        phrases.where(F.col("size") == size).select(F.slice("ids", start, length).alias("part"), "a")
        for size in sizes for length in range(2, size) for start in range(1, size - length + 2)
    ]
    return functools.reduce(DataFrame.unionByName, runs)


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)`` of each language's best ``top`` phrases of 2 to ``LONGEST`` words.

    A phrase that occurs ``a`` times (at least ``least``) scores ``2,000,000 a / (l + r)``, rounded down, where ``l``
    and ``r`` count its two parts at the cut that scores lowest. Phrases are left out that stand inside a longer
    frequent one in at least 80 of 100 places.
    """
    vocabulary, phrases, totals = frequent_phrases(documents, least)
    longer = phrases.where("size > 1")
    inside = _parts(longer, range(3, LONGEST + 1)).groupBy("part").agg(F.max("a").alias("_longer"))
    alone = longer.join(inside, longer["ids"] == inside["part"], "left").where("_longer is null or 5 * _longer < 4 * a")

    cuts = alone.select("ids", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("_left", F.slice("ids", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("_right", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))
    for side, name in (("_left", "l"), ("_right", "r")):
        # a part that occurs x times is part of fewer than x frequent phrases
        counts = phrases.select(F.col("ids").alias(side), F.col("a").alias(name))
        cuts = attach_groups(cuts, counts, side, name, spread="ids")
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)").cast("long")
    worst = cuts.withColumn("score", score).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_c"))

    scored = worst.select("ids", F.col("ids")[0].alias("id"), "a", "_c.l", "_c.r", "_c.score")
    scored = attach_groups(scored, vocabulary.select("id", "lang", F.col("a").alias("_uses")), "id", "_uses", spread="ids")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top).checkpoint()

    spelled = near.select("ids", F.posexplode("ids").alias("_at", "id")).join(vocabulary.select("id", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_words"))
    named = near.join(spelled, "ids").withColumn("phrase", F.array_join("_words.word", " ")).join(totals, "lang")
    rank = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return named.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Near-duplicate groups by Order MinHash, verified by banded alignment.

Each hash function picks a text's ``MINIMA`` smallest 5-word shingles and keeps them in text order, so
two texts collide only if they share those shingles in the same order. Every band of collisions is
first searched as a star: each text is compared with the first and the last text of its bucket. That joins
most copies into groups. Texts of one bucket that are still in different groups are then all compared with
each other, in blocks of bounded size. Verified links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqicast.llm.components import connected_components
from aqicast.llm.group_join import join_groups
from aqicast.llm.words import blocks, mix, split_words, text_bytes, window_hashes
from aqicast.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
MINIMA = 3
# Texts of a bucket that are compared at once, and the bytes of their hashed words (about, as they are dealt by hash).
BLOCK_TEXTS = 100
BLOCK_BYTES = 4 << 20
_WIDE_TEXT = 1 << 17
_RANDOM = np.random.default_rng(11).integers(1, 1 << 63, BANDS, dtype=np.uint64) | np.uint64(1)


def _shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the word shingles in text order; a shorter text is one shingle."""
    return window_hashes(words, min(size, len(words)))


def _label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Tell repeated shingles apart by how often they occurred before."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return shingles
    places = np.arange(len(ranked))
    labels = np.empty(len(ranked), np.uint64)
    labels[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return np.where(labels > 0, mix(shingles + labels), shingles)


def order_minhash(words: np.ndarray) -> np.ndarray:
    """One key per band for the hashed words of a text (at least one word)."""
    shingles = _label_occurrences(_shingles(words))
    minima = min(MINIMA, len(shingles))
    rows = [slice(0, BANDS)] if len(shingles) <= _WIDE_TEXT else [slice(b, b + 1) for b in range(BANDS)]
    keys = []
    for part in rows:
        ranked = shingles[None, :] * _RANDOM[part, None]
        picked = np.sort(np.argpartition(ranked, minima - 1, axis=1)[:, :minima], axis=1)
        key = np.zeros(len(picked), np.uint64)
        for column in shingles[picked].T:
            key = mix(key * np.uint64(3) + column)
        keys.append(key)
    return np.concatenate(keys)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_bytes(batch.column(2))
        for part in blocks(texts):
            words = split_words(texts[part])
            hashes = words.hashes()
            keys = [
                order_minhash(hashes[a:b]).view(np.int64).tolist() if b > a else []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part], batch.column(1)[part], pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "keys"],
            )


def _common_run(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common start of two sequences."""
    size, low, step = min(len(a), len(b)), 0, 64
    while low < size:
        differ = a[low : min(low + step, size)] != b[low : min(low + step, size)]
        at = int(differ.argmax())
        if differ[at]:
            return low + at
        low += step
        step *= 4
    return size


def _shared_count(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two multisets."""
    return len(np.intersect1d(_label_occurrences(a), _label_occurrences(b), assume_unique=True))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the words of both sequences that an optimal alignment matches (0 if under ``least``).

    The alignment grows by one inserted or deleted word at a time, over a band of diagonals that widens
    with it, and stops where ``least`` is out of reach. An alignment can't match more words than the
    sequences have in common, so most chance pairs end at a count.
    """
    total = len(a) + len(b)
    if np.array_equal(a, b):
        return 1.0
    most_edits = int((1 - least) * total + 1e-9)
    if total - 2 * _shared_count(a, b) > most_edits:
        return 0.0
    reach = np.array([_common_run(a, b)])
    for edits in range(1, most_edits + 1):
        # Onto each diagonal: skip a word of b, or a word of a.
        reach = np.maximum(np.append(reach, -total), np.concatenate([[-total], reach + 1]))
        diagonals = np.arange(-edits, edits + 1, 2)
        other = reach - diagonals
        reach[(reach > len(a)) | (other > len(b)) | (other < 0)] = -total
        inside = np.flatnonzero((reach >= 0) & (reach < len(a)) & (other < len(b)))
        for i in inside[a[reach[inside]] == b[other[inside]]].tolist():
            reach[i] += _common_run(a[reach[i] :], b[other[i] :])
        end = len(a) - len(b)
        if abs(end) <= edits and (end + edits) % 2 == 0 and reach[(end + edits) // 2] == len(a):
            return 1 - edits / total
    return 0.0


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_bytes(batch.column(1))
        for part in blocks(texts):
            words = split_words(texts[part])
            packed, first = words.hashes().astype(np.uint32).tobytes(), (4 * words.first).tolist()
            rows = [packed[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(rows, pa.binary())], names=["doc_id", "words"])


def _verify(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                aligned_similarity(*(np.frombuffer(words.as_py(), np.uint32).astype(np.uint64) for words in pair), least)
                for pair in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=["a", "b", "similarity"]
            )

    return run


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Members (band, key, ...) with the facts about their bucket; members of other buckets drop out.

    Both sides are shuffled for the join, as ``buckets`` was aggregated by other columns than the joined one. So adaptive
    execution can split a bucket that holds a large share of all texts.
    """
    bucket = F.struct("band", "key")
    return members.withColumn("bucket", bucket).join(buckets.withColumn("bucket", bucket).drop("band", "key"), "bucket").drop("bucket")


def _star_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of each text (doc_id, keys) with the first and the last text of its buckets."""
    members = texts.select("doc_id", F.posexplode("keys").alias("band", "key"))
    ends = members.groupBy("band", "key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return (
        _join_buckets(members, ends.where("low < high"))
        .select("doc_id", F.explode(F.array("low", "high")).alias("end"))
        .where("doc_id != end")
        .select(F.greatest("doc_id", "end").alias("a"), F.least("doc_id", "end").alias("b"))
        .distinct()
    )


def _links(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """Verified links (a, b, similarity) among pairs of texts."""
    left, right = (words.select(F.col("doc_id").alias(k), F.col("words").alias(f"words_{k}")) for k in "ab")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", "words_a", "words_b")
        .mapInArrow(_verify(least), "a long, b long, similarity double")
        .where("similarity > 0")
    )


def _compare_groups(
    ids: list[int], roots: np.ndarray, keys: np.ndarray, words: list[np.ndarray], blocks_of: np.ndarray, band: int, least: float
) -> list[tuple[int, int, float]]:
    """Links (a, b, similarity) that join different groups among the texts of one or two blocks of a bucket.

    Two blocks are compared with each other, one block with itself. Pairs that share several bands are left to
    the first, and pairs that found links have joined are skipped. An alignment can't match more words than both
    texts have in common; these are counted for a text and all others at once.
    """
    roots, links = roots.copy(), []
    sizes = np.array([len(w) for w in words])
    first = np.concatenate([[0], np.cumsum(sizes)])
    vocabulary, places = np.unique(np.concatenate([_label_occurrences(w) for w in words]), return_inverse=True)
    one_block = blocks_of.min() == blocks_of.max()
    for x in range(len(ids)) if one_block else np.flatnonzero(blocks_of == blocks_of.min()).tolist():
        own = np.zeros(len(vocabulary), np.uint8)
        own[places[first[x] : first[x + 1]]] = 1
        total = sizes + sizes[x]
        edits = total - 2 * np.add.reduceat(own[places], first[:-1], dtype=np.int64)
        near = (edits <= (1 - least) * total + 1e-9) & (roots != roots[x]) & ((keys == keys[x]).argmax(axis=1) == band)
        near &= np.arange(len(ids)) > x if one_block else blocks_of != blocks_of[x]
        others = np.flatnonzero(near)
        for y in others[np.argsort(edits[others], kind="stable")].tolist():
            if roots[x] != roots[y] and (score := aligned_similarity(words[x], words[y], least)):
                links.append((max(ids[x], ids[y]), min(ids[x], ids[y]), score))
                roots[roots == roots[y]] = roots[x]
    return links


def _compare_blocks(least: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        links = _compare_groups(
            table["doc_id"].to_pylist(),
            table["root"].to_numpy(),
            np.array(table["keys"].to_pylist(), np.int64),
            [np.frombuffer(words.as_py(), np.uint32).astype(np.uint64) for words in table["words"]],
            table["block"].to_numpy(),
            key[0].as_py(),
            least,
        )
        columns = zip(*links, strict=True) if links else ((), (), ())
        kinds = {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns, strict=True)})

    return run


def _links_between_groups(texts: DataFrame, least: float) -> DataFrame:
    """Links between texts that share a bucket but not a group: (doc_id, root, keys, words) to (a, b, similarity).

    A bucket's largest group and its other texts are dealt into blocks. Every block of the others meets all blocks;
    those of the largest group don't meet each other.
    """
    slim = texts.select("doc_id", "root", F.octet_length("words").alias("size"), "keys").checkpoint()
    members = slim.select("doc_id", "root", "size", F.posexplode("keys").alias("band", "key"))
    groups = members.groupBy("band", "key", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    buckets = (
        groups.groupBy("band", "key")
        .agg(F.max(F.struct("n", "root", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
        .where(F.col("n") > F.col("main.n"))
    )

    def count(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES)).cast("int")

    buckets = buckets.select(
        "band",
        "key",
        F.col("main.root").alias("main"),
        count(F.col("main.n"), F.col("main.size")).alias("main_blocks"),
        count(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("other_blocks"),
    )
    in_main, others, all_blocks = F.col("root") == F.col("main"), F.col("other_blocks"), F.col("other_blocks") + F.col("main_blocks")
    spread = F.xxhash64("doc_id")
    dealt = (
        _join_buckets(members, buckets)
        .withColumn("block", F.when(in_main, others + F.pmod(spread, "main_blocks")).otherwise(F.pmod(spread, others)).cast("int"))
        .select("doc_id", "band", "key", "block", F.explode(F.sequence(F.lit(0), F.when(in_main, others).otherwise(all_blocks) - 1)).alias("met"))
        .select("doc_id", "band", "key", "block", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"))
    )
    return (
        dealt.join(texts, "doc_id")
        .groupBy("band", "key", "low", "high")
        .applyInArrow(_compare_blocks(least), "a long, b long, similarity double")
    )


def near_duplicate_links(documents: DataFrame, least: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Classes of equal texts (doc_id, class_id) and verified links (a, b, similarity) between class ids.

    Both are checkpointed. Texts without a word belong to no class.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = (
        texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), "text")
        .mapInArrow(_sketch, "doc_id long, digest string, keys array<bigint>")
        .where(F.size("keys") > 0)
        .checkpoint()
    )
    first = sketches.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    classes = join_groups(sketches.select("doc_id", "digest"), first, ["digest"], sketches.count()).select("doc_id", "class_id")
    distinct = sketches.join(first, F.col("doc_id") == F.col("class_id"), "left_semi").select("doc_id", "keys").checkpoint()
    pairs = _star_pairs(distinct).checkpoint()
    searched = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    words = texts.join(searched, "doc_id").mapInArrow(_hashed_words, "doc_id long, words binary").checkpoint()
    links = _links(pairs, words, least).checkpoint()
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "doc_id")
    grouped = words.join(distinct, "doc_id").join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    return classes, links.unionByName(_links_between_groups(grouped, least)).checkpoint()


def near_duplicate_groups(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Per document its group: doc_id, group_id (the group's smallest doc_id), kept (is it that one).

    Texts are near duplicates if an alignment matches at least ``least`` of their words; groups are closed
    under that relation. The search finds pairs by their 5-word shingles: nearly all that share half of them. Takes doc_id (unique) and text. Null, empty and blank texts stay alone.
    """
    classes, links = near_duplicate_links(documents, least)
    roots = connected_components(links.select("a", "b"))
    grouped = classes.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("root", "class_id").alias("found_id")
    )
    return (
        documents.select(F.col("doc_id").cast("long"))
        .join(grouped, "doc_id", "left")
        .select("doc_id", F.coalesce("found_id", "doc_id").alias("group_id"))
        .withColumn("kept", F.col("doc_id") == F.col("group_id"))
    )


def drop_near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents that stand for their group, with all their columns."""
    dropped = near_duplicate_groups(documents, least).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped_id"))
    return documents.join(dropped, documents["doc_id"] == F.col("_dropped_id"), "left_anti")

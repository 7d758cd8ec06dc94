"""Near-duplicate documents by SimHash and a self-join over binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from slateflow.llm.components import connected_components
from slateflow.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints that one task joins with each other, on average.
BUCKET_ROWS = 20_000
#: Node pairs that are expanded at once.
FRONTIER = 1 << 19

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest, n = xxhash.xxh64_intdigest, len(words) - span
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:n].tolist(), ends[span:].tolist(), strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of ``text`` as a signed long."""
    @arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; ``parent`` names each member's set."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def trie_components(keys: np.ndarray, agree: int, max_distance: int) -> np.ndarray:
    """Sets of the sorted distinct 64-bit ``keys`` that links join.

    Keys link if their first ``agree`` bits are equal and at most
    ``max_distance`` later bits differ. A trie node is a range of the sorted
    keys. Pairs of nodes go down together, one bit at a time; a pair is dropped
    when its prefixes differ in too many bits, or when both nodes already lie
    in one set. Budgets of 1, 2, ... bits come one after the other, so that a
    dense group is joined by its closest pairs and not by all of its pairs.
    """
    parent = np.arange(len(keys))
    for budget in range(1, max_distance + 1):
        run = np.concatenate(([0], np.cumsum(parent[1:] != parent[:-1]))) if len(keys) else parent
        root = np.array([[0], [len(keys)], [0], [len(keys)], [0]])
        stack = [(0, root)]
        while stack:
            depth, pairs = stack.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            a, a_end, b, b_end, differ = pairs
            same = a == b
            wanted = (a < a_end) & (b < b_end) & (differ <= budget) & ~(same & (a_end - a == 1))
            pairs = pairs[:, wanted]
            a, a_end, b, b_end, differ = pairs
            joined = ((run[a] == run[a_end - 1]) & (run[b] == run[b_end - 1])
                      & (parent[a] == parent[b]))
            single = (a_end - a == 1) & (b_end - b == 1) & ~joined
            x, y = a[single], b[single]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
            merge(parent, x[near], y[near])
            a, a_end, b, b_end, differ = pairs = pairs[:, ~single & ~joined]
            if not pairs.shape[1]:
                continue
            bit = np.uint64(1 << (63 - depth))
            above = np.uint64((1 << 64) - (1 << (63 - depth)))
            a_mid = np.searchsorted(keys, (keys[a] & above) | bit)
            b_mid = np.searchsorted(keys, (keys[b] & above) | bit)
            same = a == b
            children = [np.array([a, a_mid, b, b_mid, differ]),
                        np.array([a_mid, a_end, b_mid, b_end, differ])]
            if depth >= agree:
                children += [np.array([a, a_mid, b_mid, b_end, differ + 1]),
                             np.array([a_mid, a_end, b, b_mid, differ + 1])[:, ~same]]
            stack.append((depth + 1, np.concatenate(children, axis=1)))
    return parent


def choose_blocks(n_keys: int, max_distance: int) -> int:
    """How many blocks of bits should agree, for the least copies plus compared pairs.

    With ``max_distance + j`` blocks, keys in reach agree in at least ``j``.
    """
    def cost(j: int) -> float:
        bits = 64 * j // (max_distance + j)
        return comb(max_distance + j, j) * (n_keys + n_keys ** 2 / 2 ** bits / 8)

    return min(range(1, 5), key=cost)


def bit_orders(agree_blocks: int, max_distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each choice of agreeing blocks: their bits, and all (shift, width) in new order."""
    n = max_distance + agree_blocks
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(edges[i], edges[i + 1] - edges[i]) for i in range(n)]
    return [(sum(blocks[i][1] for i in chosen),
             [blocks[i] for i in chosen] + [blocks[i] for i in range(n) if i not in chosen])
            for chosen in combinations(range(n), agree_blocks)]


def reordered(key: Column, order: list[tuple[int, int]]) -> Column:
    """``key`` with its blocks of bits in a new order, the first one on top."""
    out, left = F.lit(0).cast("bigint"), 64
    for shift, width in order:
        left -= width
        part = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(part, left))
    return out


def fingerprint_links(keys: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join all ``keys(key, node)`` within ``max_distance`` bits.

    Each key is copied once for each choice of bit blocks that may agree, with
    those blocks in front. Copies meet in the bucket of their first bits, where
    tries find the sets; a set of n keys returns n - 1 links.
    """
    n = keys.count()
    orders = bit_orders(choose_blocks(n, max_distance), max_distance)
    top = min(min(agree for agree, _ in orders), max(1, (n // BUCKET_ROWS).bit_length()))
    copies = keys.select("node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("order"), F.lit(agree).alias("agree"),
                 reordered(F.col("key"), order).alias("key"))
        for i, (agree, order) in enumerate(orders)])).alias("c")).select("node", "c.*")

    def join_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["key"].to_numpy().view(np.uint64)
        by_key = np.argsort(values)
        nodes = rows["node"].to_numpy()[by_key]
        sets = trie_components(values[by_key], int(rows["agree"].iloc[0]), max_distance)
        linked = sets != np.arange(len(sets))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[sets[linked]]})

    bucket = F.shiftrightunsigned("key", 64 - top).alias("bucket")
    return copies.groupBy("order", bucket).applyInPandas(join_bucket, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id that links reach. Equal
    fingerprints are merged before any comparison, so copies cost nothing more.

    Null and white-space texts have fingerprint 0 and link like any other. Rows
    with a null id follow their fingerprint's component, which is null if no row
    with an id belongs to it. Repeated rows return one row each. An empty table
    gives an empty result; other columns are ignored.
    """
    marked = stored(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                fingerprints(F.col(text_col), shingle_words).alias("key")), "simhash")
    keys = stored(marked.groupBy("key").agg(F.min("doc_id").alias("node")), "simhash-keys")
    roots = connected_components(fingerprint_links(keys.where("node IS NOT NULL"), max_distance))
    classes = keys.join(roots, "node", "left").select(
        "key", F.coalesce("root", "node").alias("component_id"))
    return marked.join(classes, "key").select(
        "doc_id", F.lower(F.lpad(F.hex("key"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that lead their component.

    Rows with a null id always stay; rows that share an id stay or go together.
    """
    gone = near_duplicates(docs, id_col, **options).where("doc_id != component_id")
    gone = gone.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs[id_col] == gone["gone_id"], "left_anti")

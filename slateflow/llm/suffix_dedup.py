"""Remove every passage that has occurred before, byte by byte.

A byte goes if some string of ``LENGTH`` bytes covers it and also starts
earlier. Strings meet at anchors: of all ``CORE``-byte pieces in a string, the
one with the smallest hash. Equal strings have equal anchors, so only the
surroundings of anchors that occur twice are compared at all:

1. Each block of documents asks which of its anchors occur elsewhere.
2. For those, it asks whether the anchor's whole surroundings occurred before.
   If so, all strings around it go. Copies end here, one row per block.
3. Surroundings that are new, but not the only ones of their anchor, may share
   some strings with others. Blocks send their Burrows-Wheeler transform, which
   the anchor's shard merges to find the strings that they have in common.

An anchor with very many surroundings is not gathered; its strings are looked up
one by one in step 2.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateflow.llm.bwt import merge_transforms, suffix_places, transform
from slateflow.llm.files import create, map_arrays, replace_arrays, write_arrays
from slateflow.llm.shards import joined, ranges_of
from slateflow.llm.storage import stored
from slateflow.llm.token_planes import slices
from slateflow.session import new_state_dir

LENGTH, CORE = 100, 64
#: Bytes before and after an anchor that strings with it can reach.
REACH = LENGTH - CORE
BLOCK_BYTES = 8 << 20
#: Text whose anchors one shard counts, and strings that one shard merges.
SHARD_BYTES, SHARD_STRINGS = 16 << 20, 1 << 13
#: Tasks that share the shards of a step. Questions are short and take long, so
#: their size must not decide how many go into one task.
SHARD_TASKS = 10_000
#: Bytes that are hashed at a time, to stay in the processor's cache.
STRETCH = 1 << 16
#: An anchor in more places than this is looked up string by string.
COMMON_PLACES = 4096
# Bytes that UTF-8 never uses: in place of byte 0, which ends strings in a transform,
# beyond a document's ends, and in place of an anchor.
NUL, OUTSIDE, ANCHOR = 0xFD, 0xFE, 0xFF

_random = np.random.default_rng(20)
BYTE_HASH = _random.integers(1, 1 << 63, 256).astype(np.uint64)
FACTORS = _random.integers(1, 1 << 63, 32).astype(np.uint64) | np.uint64(1)
ALL = (1 << REACH + 1) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * FACTORS[-1]
    return x ^ (x >> np.uint64(29))


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``CORE`` bytes (a power of two) from every place on."""
    hashes, length = BYTE_HASH[data], 1
    while length < CORE:
        hashes = hashes[:-length] * FACTORS[length.bit_length()] + hashes[length:]
        length *= 2
    return np.maximum(mixed(hashes), 1)


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    length = 1
    while 2 * length <= width:
        values = pick(values[:-length], values[length:])
        length *= 2
    return pick(values[:len(values) - (width - length)], values[width - length:])


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors; ``ends`` are the documents' ends in ``data``."""
    whole = np.zeros(len(data) + 1, np.int8)  # changes where strings begin or cease to fit into a document
    starts = np.concatenate(([0], ends[:-1]))
    fits = ends - starts >= LENGTH
    np.add.at(whole, starts[fits], 1)
    np.add.at(whole, ends[fits] - LENGTH + 1, -1)
    whole = np.cumsum(whole, dtype=np.int8) == 0
    parts = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for first in range(0, len(data) - CORE + 1, STRETCH):
        last = min(first + STRETCH, len(data) - CORE + 1)
        low, high = max(0, first - REACH), min(last + REACH, len(data) - CORE + 1)
        hashes = piece_hashes(data[low:high + CORE - 1])
        if len(hashes) <= REACH:
            break
        least = sliding(hashes, REACH + 1, np.minimum)
        least[whole[low:low + len(least)]] = 0
        edge = np.zeros(REACH, np.uint64)
        chosen = sliding(np.concatenate((edge, least, edge)), REACH + 1, np.maximum)
        places = np.flatnonzero(chosen[first - low:last - low] == hashes[first - low:last - low])
        parts.append((first + places, hashes[first - low + places]))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def surroundings(data: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``REACH`` bytes on both sides of each anchor, with ``ANCHOR`` between them."""
    doc = np.searchsorted(ends, places, "right")
    start, end = np.concatenate(([0], ends))[doc], ends[doc]
    around = np.concatenate((np.arange(-REACH, 0), [0], np.arange(CORE, CORE + REACH)))
    at = places[:, None] + around
    out = data[np.clip(at, 0, len(data) - 1)]
    out[out == 0] = NUL
    out[(at < start[:, None]) | (at >= end[:, None])] = OUTSIDE
    out[:, REACH] = ANCHOR
    return out


def row_hashes(rows: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Hash of each row of bytes, together with its anchor."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, :rows.shape[1]] = rows
    total = seed.copy()
    for k, column in enumerate(words.view(np.uint64).T):
        total = mixed(total * FACTORS[k] + column)
    return total


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Store ``docs(doc_id, text)`` in blocks; returns ``(path, n_bytes)``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, compress = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for rows in slices(batch.sort_by("doc_id"), "text", BLOCK_BYTES):
                texts = [(t or "").encode("utf-8", "surrogatepass") for t in rows["text"].to_pylist()]
                ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
                data = b"".join(texts)
                path, out = create(folder, f"block-{part:06d}", ".text")
                ids, none = rows["doc_id"], rows["doc_id"].is_null()
                write_arrays(out, {
                    "doc_id": pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(), "ends": ends,
                    "no_id": none.to_numpy(zero_copy_only=False), "text": np.frombuffer(compress(data), np.uint8)})
                yield pa.RecordBatch.from_pydict({"path": [path], "n_bytes": [len(data)]})

    return stored(docs.mapInArrow(write, "path string, n_bytes bigint"), "passage-blocks")


def read_block(path: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    block = map_arrays(path)
    text = zstandard.ZstdDecompressor().decompress(block["text"].tobytes())
    return block, np.frombuffer(text, np.uint8)


def by_shard(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """The shards of sorted ``keys``, and which of them each one gets."""
    edges = np.searchsorted(ranges_of(keys, n_shards), np.arange(n_shards + 1))
    yield from ((s, slice(a, b)) for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b)


def ask(blocks: DataFrame, questions, columns: list[str]) -> DataFrame:
    """Questions of all blocks; ``questions(block)`` yields a shard and the columns' bytes."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in batch.to_pylist()):
            for shard, *values in questions(block):
                yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [block["path"]]} | {
                    name: [v.tobytes()] for name, v in zip(columns, values, strict=True)})

    fields = "".join(f", {name} binary" for name in columns)
    return blocks.mapInArrow(send, f"shard bigint, path string{fields}")


def answer(asked: DataFrame, solve, n_shards: int, job: str) -> DataFrame:
    """One row per block with the answers to all its questions, in their order.

    ``solve`` gets all questions to a shard and returns one array of answers and
    the number of questions in each row. ``n_open`` counts the answers 2.
    """
    def reply(rows: pd.DataFrame) -> pd.DataFrame:
        answers, sizes = solve(rows)
        edges = np.concatenate(([0], np.cumsum(sizes)))
        parts = [answers[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame({"path": rows["path"], "shard": rows["shard"], "answers": [p.tobytes() for p in parts],
                             "n_open": [int((p == 2).sum()) for p in parts]})

    replies = asked.repartition(min(n_shards, SHARD_TASKS), "shard").groupBy("shard").applyInPandas(
        reply, "path string, shard bigint, answers binary, n_open bigint")
    in_order = F.array_sort(F.collect_list(F.struct("shard", "answers")))
    return stored(replies.groupBy("path").agg(
        F.transform(in_order, lambda x: x["answers"]).alias("answers"), F.sum("n_open").alias("n_open")), job)


def count_places(rows: pd.DataFrame) -> tuple[np.ndarray, list[int]]:
    """In how many places each anchor occurs: 1, 2 for more, 3 for very many."""
    anchors, edges = joined(rows["anchor"], "<u4")
    distinct, place = np.unique(anchors, return_inverse=True)
    n = np.bincount(place, joined(rows["places"], "<u4")[0], len(distinct))
    return (1 + (n > 1) + (n > COMMON_PLACES)).astype(np.uint8)[place], np.diff(edges).tolist()


def first_of_kind(rows: pd.DataFrame) -> tuple[np.ndarray, list[int]]:
    """Whether surroundings are new: 0 no, 1 yes and the only ones of their anchor, 2 yes."""
    (anchor, edges), kind = joined(rows["anchor"], "<u8"), joined(rows["kind"], "<u8")[0]
    doc, at = joined(rows["doc_id"], "<i8")[0], joined(rows["at"], "<i8")[0]
    order = np.lexsort((at, doc, kind, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (kind[order][1:] != kind[order][:-1])
    _, of_anchor = np.unique(anchor[order], return_inverse=True)
    kinds = np.bincount(of_anchor, new)
    out = np.empty(len(order), np.uint8)
    out[order] = new * (1 + (kinds[of_anchor] > 1))
    return out, np.diff(edges).tolist()


def shared_strings(rows: pd.DataFrame) -> tuple[np.ndarray, list[int]]:
    """For new surroundings: which of their strings occur earlier, as bits by start."""
    (anchor, edges), doc = joined(rows["anchor"], "<u8"), joined(rows["doc_id"], "<i8")[0]
    at, counts = joined(rows["at"], "<i8")[0], np.diff(edges).tolist()
    width = 2 * REACH + 1
    parts = [np.frombuffer(p, np.uint8) for p in rows["transform"]]
    classes, _ = merge_transforms(parts, counts, REACH + 1)
    first = np.cumsum([0, *map(len, parts)])
    suffixes = np.concatenate([start + suffix_places(part, n, width) for start, part, n in zip(first, parts, counts, strict=False)])
    rank = np.empty(len(at), np.int64)
    rank[np.lexsort((at, doc))] = np.arange(len(at))
    _, group = np.unique(anchor, return_inverse=True)
    earlier = np.zeros(len(at), np.uint64)
    for k in range(REACH + 1):
        _, same = np.unique(classes[suffixes[:, k]].astype(np.int64) * len(at) + group, return_inverse=True)
        least = np.full(len(at), len(at))
        np.minimum.at(least, same, rank)
        earlier |= (least[same] < rank).astype(np.uint64) << np.uint64(k)
    return earlier, counts


def spread(blocks: DataFrame) -> DataFrame:
    """Each block in a task of its own."""
    return blocks.repartition(max(1, blocks.count()))


def ask_for_anchors(block: dict, n_shards: int) -> Iterator[tuple]:
    stored_block, data = read_block(block["path"])
    anchors, counts = np.unique(find_anchors(data, stored_block["ends"])[1], return_counts=True)
    for shard, part in by_shard(anchors, n_shards):
        yield shard, anchors[part].astype("<u4"), counts[part].astype("<u4")


def ask_for_surroundings(block: dict, n_shards: int) -> Iterator[tuple]:
    """Ask about the surroundings of repeated anchors, and note down where they are.

    An entry stands for all strings that start up to ``REACH`` bytes before
    ``place``, or only for the first of them (``single``). Entries of equal kind
    share a question, and only the first entry (``lead``) can be new.
    """
    stored_block, data = read_block(block["path"])
    ends = stored_block["ends"]
    places, anchors = find_anchors(data, ends)
    distinct, index = np.unique(anchors, return_inverse=True)
    answers = np.frombuffer(b"".join(block["answers"]), np.uint8)[index]
    places, anchors, common = places[answers > 1], anchors[answers > 1], answers[answers > 1] == 3
    strings = surroundings(data, ends, places)
    kinds = row_hashes(strings, anchors)
    key, single = anchors, np.zeros(len(places), bool)
    if common.any():  # one entry for each string, which is its own key
        starts = np.arange(REACH + 1)
        own = [row_hashes(np.ascontiguousarray(strings[common, k:k + REACH + 1]), anchors[common]) for k in starts]
        rest = ~common
        key = np.concatenate((key[rest], *own))
        kinds = np.concatenate((kinds[rest], *own))
        single = np.arange(len(key)) >= rest.sum()
        places = np.concatenate((places[rest], *(places[common] + k for k in starts)))
    order = np.lexsort((places, kinds, key))
    key, kinds, places, single = key[order], kinds[order], places[order], single[order]
    lead = np.ones(len(key), bool)
    lead[1:] = (key[1:] != key[:-1]) | (kinds[1:] != kinds[:-1])
    replace_arrays(block["path"] + ".repeats", {
        "place": places.astype(np.int32), "single": single, "lead": lead,
        "question": (np.cumsum(lead) - 1).astype(np.int32), "key": key[lead]})
    doc = np.searchsorted(ends, places[lead], "right")
    at = places[lead] - np.concatenate(([0], ends))[doc]
    for shard, part in by_shard(key[lead], n_shards):
        yield shard, key[lead][part], kinds[lead][part], stored_block["doc_id"][doc[part]], at[part]


def ask_for_strings(block: dict, n_shards: int) -> Iterator[tuple]:
    """Send the transforms of surroundings that are new but not the only ones."""
    stored_block, data = read_block(block["path"])
    entries, ends = map_arrays(block["path"] + ".repeats"), stored_block["ends"]
    wanted = np.frombuffer(b"".join(block["answers"]), np.uint8) == 2
    places, keys = entries["place"][entries["lead"]][wanted].astype(np.int64), entries["key"][wanted]
    doc = np.searchsorted(ends, places, "right")
    at = places - np.concatenate(([0], ends))[doc]
    for shard, part in by_shard(keys, n_shards):
        yield (shard, keys[part], stored_block["doc_id"][doc[part]], at[part],
               transform(surroundings(data, ends, places[part])))


def removed_bytes(size: int, ends: np.ndarray, places: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Bytes covered by the strings whose bits are set, if they fit into their document."""
    change = np.zeros(size + 1, np.int64)
    doc = np.searchsorted(ends, places, "right")
    first, last = np.concatenate(([0], ends))[doc], ends[doc] - LENGTH
    whole = strings == ALL
    low, high = np.maximum(places - REACH, first)[whole], np.minimum(places, last)[whole]
    np.add.at(change, low[low <= high], 1)
    np.add.at(change, (high + LENGTH)[low <= high], -1)
    for k in range(REACH + 1):
        start = places - REACH + k
        start = start[~whole & (strings >> k & 1 == 1) & (start >= first) & (start <= last)]
        np.add.at(change, start, 1)
        np.add.at(change, start + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def remove_from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (b for batch in batches for b in batch.to_pylist()):
        stored_block, data = read_block(block["path"])
        ends, removed = stored_block["ends"], np.zeros(len(data), bool)
        if block["known"] is not None:
            entries = map_arrays(block["path"] + ".repeats")
            known = np.frombuffer(b"".join(block["known"]), np.uint8)
            earlier = np.where(known == 0, ALL, 0)
            earlier[known == 2] = np.frombuffer(b"".join(block["shared"] or []), "<i8")
            strings = np.where(entries["lead"], earlier[entries["question"]], ALL)
            strings &= np.where(entries["single"], 1, ALL)
            removed = removed_bytes(len(data), ends, entries["place"].astype(np.int64), strings)
        rows = []
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            gone = removed[start:end]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).reshape(-1, 2).tolist()
            kept = data[start:end][~gone] if edges else data[start:end]
            rows.append((end - start, int(gone.sum()), len(edges), hashlib.sha256(kept.tobytes()).hexdigest(),
                         [{"start": a, "end": b} for a, b in edges]))
        sizes = [list(c) for c in zip(*rows, strict=True)]
        spans = pa.array(sizes.pop(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(stored_block["doc_id"], mask=stored_block["no_id"]), *map(pa.array, sizes), spans],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its size, what is removed as repeated, and a digest of the rest.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed
    runs), ``kept_sha256`` and ``spans`` (the runs, in bytes). Earlier means in a
    document with a smaller id, or further to the front of the same one. Strings
    are judged on the input, not on what is left.

    Null texts are empty. Texts shorter than a string stay whole. Rows with a null
    id come last; of rows that repeat an id, any one may count as the earlier. An
    empty table gives an empty result; other columns are ignored. Pieces are
    compared by 64-bit hashes.
    """
    folder = new_state_dir(docs.sparkSession, "passages")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = write_blocks(rows, folder)
    n_blocks, n_bytes = (x or 0 for x in blocks.agg(F.count("*"), F.sum("n_bytes")).first())
    blocks = blocks.select("path").repartition(max(1, n_blocks))
    n_shards = 1 + n_bytes // SHARD_BYTES

    seen = answer(ask(blocks, lambda b: ask_for_anchors(b, n_shards), ["anchor", "places"]), count_places, n_shards, "anchors")
    known = answer(ask(spread(seen), lambda b: ask_for_surroundings(b, n_shards), ["anchor", "kind", "doc_id", "at"]),
                   first_of_kind, n_shards, "surroundings")
    n_merges = 1 + (known.agg(F.sum("n_open")).first()[0] or 0) // SHARD_STRINGS
    shared = answer(ask(spread(known), lambda b: ask_for_strings(b, n_merges), ["anchor", "doc_id", "at", "transform"]),
                    shared_strings, n_merges, "strings")
    answered = (blocks.join(known.select("path", F.col("answers").alias("known")), "path", "left")
                .join(shared.select("path", F.col("answers").alias("shared")), "path", "left"))
    return spread(answered).mapInArrow(
        remove_from_blocks, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
                            "spans array<struct<start:bigint,end:bigint>>")

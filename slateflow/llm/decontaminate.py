"""Find passages of benchmark items inside documents.

Both sides are reduced to lower-case words. Every run of ``WINDOW`` item words
(or the whole item, if it is shorter) becomes a pattern of one Aho-Corasick
automaton, which reads each document once, a word at a step. Hits are mapped
back to character offsets of the original text.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from slateflow.llm.files import create, open_for_reading
from slateflow.llm.storage import stored
from slateflow.session import new_state_dir

WINDOW = 13
#: Benchmark words that one automaton may hold; more are searched for in further passes.
BLOCK_WORDS = 1 << 18

# ASCII letters are lower-cased; digits and all bytes of non-ASCII characters
# belong to words; every other byte separates words.
FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
             else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

RESULT = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
          "hits:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>>")
RESULT_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


@lru_cache(maxsize=1)  # kept from task to task
def load_automaton(path: str):
    """The automaton of one block of items, and the character that stands for each of its words.

    Its values are (number of words, ids of items with this window).
    """
    import ahocorasick

    with open_for_reading(path) as source:
        items = json.loads(source.read())
    letters: dict[bytes, str] = {}
    owners: dict[str, set[str]] = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for word in tokens:
            if word not in letters:
                n = len(letters) + 1
                letters[word] = chr(n if n < 0xD800 else n + 0x800)  # no surrogates
        whole = "".join(letters[word] for word in tokens)
        for i in range(max(1, len(tokens) - WINDOW + 1)):
            owners[whole[i:i + WINDOW]].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (len(window), sorted(ids)))
    automaton.make_automaton()
    return automaton, letters


def runs(flags: np.ndarray) -> np.ndarray:
    """(first, last) of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges.reshape(-1, 2) - [0, 1]


def find_hits(text: str | None, earlier: dict | None, automaton, letters: dict[bytes, str]) -> dict:
    """Words of ``text`` inside an occurrence of any window, with those that were found ``earlier``."""
    tokens = words(text)
    found = earlier or {"n_words": len(tokens), "n_hit": 0, "items": [], "hits": [], "spans": []}
    searchable = tokens and len(automaton)  # an automaton without windows cannot search
    occurrences = list(automaton.iter("".join(map(letters.get, tokens, repeat("\0"))))) if searchable else []
    if not occurrences:
        return found
    change = np.zeros(len(tokens) + 1, np.int64)
    after = np.array([end + 1 for end, _ in occurrences] + [h["last"] + 1 for h in found["hits"]])
    first = np.append(after[:len(occurrences)] - [n for _, (n, _) in occurrences], [h["first"] for h in found["hits"]])
    np.add.at(change, first.astype(np.int64), 1)
    np.add.at(change, after, -1)
    hits = runs(np.cumsum(change[:-1]) > 0)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    in_word = runs(np.frombuffer(raw.tobytes().translate(FOLD), np.uint8) != 32)
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return {"n_words": len(tokens), "n_hit": int((hits[:, 1] - hits[:, 0] + 1).sum()),
            "items": sorted({i for _, (_, ids) in occurrences for i in ids} | set(found["items"])),
            "hits": [{"first": a, "last": b} for a, b in hits.tolist()],
            "spans": [{"start": int(chars[in_word[a, 0]]), "end": int(chars[in_word[b, 1] + 1])} for a, b in hits.tolist()]}


def add_hits(text: Column, earlier: Column, path: str) -> Column:
    """Struct column with the hits of one block of benchmark items in ``text``, and the earlier ones."""
    @arrow_udf(RESULT)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton, letters = load_automaton(path)
        for texts, found in batches:
            yield pa.array([find_hits(t.as_py(), f.as_py(), automaton, letters)
                            for t, f in zip(texts, found, strict=True)], RESULT_ARROW)

    return scan(text, earlier)


def write_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> list[str]:
    """Files in the shared folder with the benchmark's items, each of at most ``block_words`` words.

    Longer items are cut into parts that share all but one word of a window.
    """
    folder, paths = new_state_dir(benchmark.sparkSession, "benchmark"), []
    block, size = [], 0

    def write() -> None:
        path, out = create(folder, f"block-{len(paths):04d}", ".json")
        with out:
            out.write(json.dumps(block).encode())
        paths.append(path)

    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col))
    for item_id, text in rows.toLocalIterator():
        tokens = words(text)
        for start in range(0, max(len(tokens) - WINDOW + 1, min(len(tokens), 1)), block_words - WINDOW + 1):
            part = tokens[start:start + block_words]
            if size + len(part) > block_words:
                write()
                block, size = [], 0
            block.append((item_id, b" ".join(part).decode("utf-8", "surrogatepass")))
            size += len(part)
    if block or not paths:
        write()
    return paths


def with_hits(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
              block_words: int) -> DataFrame:
    """``doc`` (a struct of all columns) and its hits ``found``; one pass for every block."""
    blocks = write_blocks(benchmark, item_col, item_text_col, block_words)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.lit(None).cast(RESULT).alias("found"))
    for path in blocks[:-1]:
        rows = stored(rows.withColumn("found", add_hits(F.col("doc")[text_col], F.col("found"), path)), "benchmark-hits")
    return rows.withColumn("found", add_hits(F.col("doc")[text_col], F.col("found"), blocks[-1]))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Five percent or more of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for every row of ``docs`` with its benchmark hits and their original offsets.

    The documents are not shuffled. A benchmark of up to ``block_words`` words
    takes one pass. Each further block takes another, which adds its hits to
    the rows, so the result does not depend on the number of blocks.

    Null and empty texts have no words and no hits. A null item id counts as
    the empty string, and repeated items count once. An empty benchmark hits
    nothing. Other columns of either table are ignored.
    """
    needed = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    found = with_hits(needed, benchmark, "text", item_col, item_text_col, block_words)
    return found.select("doc.doc_id", "found.*").withColumn("contaminated", contaminated(F.col("n_hit"), F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are not contaminated."""
    found = with_hits(docs, benchmark, text_col, item_col, item_text_col, block_words)
    return found.where(~contaminated(F.col("found.n_hit"), F.col("found.n_words"))).select("doc.*")


def items_digest(items: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)

"""Score texts with a trigram model kept in compact, memory-mapped tries.

The corpus is cut into blocks of documents whose tokens are stored once. From
then on only distinct words, pairs and triples travel: a block asks the shards that
count them, and each shard answers with one small number per question. So no
task holds the whole model, and text is never shuffled.

Words are numbered by how common they are, so that most numbers are small. A
context is a word or a pair of words. Triples travel below their pair, which
spares naming their context. A shard's trie has a level of contexts and a level of
successors. Both are Elias-Fano sequences, joined by monotone pointers, and every
successor has a smoothed probability in one byte. A shard deletes its trie once it
has answered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateflow.llm.elias_fano import EliasFano
from slateflow.llm.files import create, map_arrays, remove, write_arrays
from slateflow.llm.shards import joined, packed, ranges_of, unpacked
from slateflow.llm.storage import stored
from slateflow.llm.token_planes import from_planes, slices, to_planes
from slateflow.session import new_state_dir

#: Text in one block of documents, and questions that one shard answers.
BLOCK_BYTES = 8 << 20
SHARD_ENTRIES = 1 << 20
#: Added to every unigram count, for words that training has not seen.
ADDED = 0.1
#: Taken off every count of a pair or triple and given to the model with one word less.
DISCOUNT = 0.75
#: A context with more than this share of all tokens is spread over all shards.
HOT_SHARE = 1e-4
#: Steps of log10 probability in one byte; 0 stands for an unknown successor.
BYTE_STEP = 1 / 24

#: Contexts are known by these bits of their hash.
UNUSED_BITS = np.uint64(16)
CONTEXT_BITS = np.uint64(2 ** 64 - 2 ** 16)

#: What a block sends to a shard, and what it gets back.
ASKED = ["contexts", "sizes", "words", "train", "children", "child_words", "child_train"]
ANSWERED = ["code", "backoff", "child_code", "child_backoff"]

END = 0  # the hash of the token that ends a text and precedes the next


def hash_words(words: pa.Array) -> np.ndarray:
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    texts = words.cast(pa.binary()).to_pylist()
    return np.maximum(np.fromiter(map(digest, texts), np.uint64, len(texts)), 1)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token counts per text, sorted hashes of all distinct tokens, and tokens as their positions."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
    flat = pc.list_flatten(words)
    full = pc.greater(pc.binary_length(flat), 0)
    of_text = np.repeat(np.arange(len(lengths)), lengths)[full.to_numpy(zero_copy_only=False)]
    counts = np.bincount(of_text, minlength=len(lengths))
    coded = pc.dictionary_encode(flat.filter(full))
    hashes, place = np.unique(np.append(hash_words(coded.dictionary), np.uint64(END)), return_inverse=True)
    tokens = np.insert(place[:-1][coded.indices.to_numpy()], np.cumsum(counts), place[-1])
    return counts + 1, hashes, tokens.astype(np.uint32)


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Store ``docs(doc_id, text, held_out)`` as token blocks.

    Returns ``(path, n_words, n_train)``: distinct tokens, and training tokens.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, part = zstandard.ZstdCompressor(level=1).compress, TaskContext.get().partitionId()
        for batch in batches:
            for rows in slices(batch, "text", BLOCK_BYTES):
                lengths, words, tokens = tokens_of(rows["text"])
                held = rows["held_out"].to_numpy(zero_copy_only=False).astype(np.uint8)
                train = np.bincount(tokens[np.repeat(held == 0, lengths)], minlength=len(words))
                planes = [np.frombuffer(compress(p), np.uint8) for p in to_planes(tokens, 4)]
                path, out = create(folder, f"block-{part:06d}", ".tokens")
                ids = rows["doc_id"]
                write_arrays(out, {
                    "doc_id": pc.fill_null(ids, 0).to_numpy(), "no_id": ids.is_null().to_numpy(zero_copy_only=False),
                    "held_out": held, "lengths": lengths, "words": words, "train": train.astype(np.uint32),
                    **{f"plane{k}": p for k, p in enumerate(planes)}})
                yield pa.RecordBatch.from_pydict(
                    {"path": [path], "n_words": [len(words)], "n_train": [int(train.sum())]})

    return stored(docs.mapInArrow(write, "path string, n_words bigint, n_train bigint"), "lm-blocks")


def read_tokens(block: dict[str, np.ndarray]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return from_planes([decompress(block[f"plane{k}"].tobytes()) for k in range(4)], int(block["lengths"].sum()))


def ask_for_words(blocks: DataFrame, n_shards: int) -> DataFrame:
    """For every block and shard, the shard's words with their counts in the block."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            block = map_arrays(path)
            edges = np.searchsorted(ranges_of(block["words"], n_shards), np.arange(n_shards + 1))
            parts = [(s, a, b) for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b]
            yield pa.RecordBatch.from_pydict({
                "shard": [s for s, _, _ in parts], "path": [path] * len(parts),
                "words": [block["words"][a:b].tobytes() for _, a, b in parts],
                "train": [packed(block["train"][a:b]) for _, a, b in parts]})

    return blocks.select("path").mapInArrow(ask, "shard bigint, path string, words binary, train binary")


def count_words(asked: DataFrame, hot_from: float, n_shards: int) -> DataFrame:
    """Answer every block with its words' numbers and training counts.

    The commonest words of all shards have the smallest numbers, from 1 on. A
    shard's first row also has how many words it knows, and its hot ones.
    """
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        words, edges = joined(rows["words"], "<u8")
        distinct, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, unpacked(rows["train"], "<u4")[0], len(distinct)).astype(np.int64)
        number = np.empty(len(distinct), np.uint64)
        number[np.argsort(-total, kind="stable")] = np.arange(len(distinct)) * n_shards + int(rows["shard"].iloc[0]) + 1
        answers = [(packed(number[place[a:b]]), packed(total[place[a:b]])) for a, b in zip(edges, edges[1:], strict=False)]
        hot = [{"word": int(distinct[i].view(np.int64)), "number": int(number[i]), "n": int(total[i])}
               for i in np.flatnonzero(total > hot_from)]
        rest = [None] * (len(rows) - 1)
        return pd.DataFrame({
            "shard": rows["shard"], "path": rows["path"], "numbers": [n for n, _ in answers],
            "counts": [c for _, c in answers], "known": [int((total > 0).sum()), *rest], "hot": [hot, *rest]})

    return stored(asked.groupBy("shard").applyInPandas(
        count, "shard bigint, path string, numbers binary, counts binary, known bigint, "
               "hot array<struct<word:bigint,number:bigint,n:bigint>>"), "lm-words")


def extended(context: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Well-mixed hashes of contexts with one more word; the empty context is 0."""
    mixed = context * np.uint64(0x9E3779B97F4A7C15) + number
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) & CONTEXT_BITS


def words_before(block: dict[str, np.ndarray], tokens: np.ndarray) -> tuple[np.ndarray, int]:
    """The token before each token, and which token ends a text."""
    end = int(np.searchsorted(block["words"], np.uint64(END)))
    return np.concatenate(([end], tokens[:-1])).astype(np.int64), end


def hot_contexts(blocks: DataFrame, counted: DataFrame, hot_from: float) -> dict[int, int]:
    """Training counts of hot words, and of hot pairs, both of whose words are hot."""
    found = counted.select(F.explode("hot").alias("h")).select("h.*").toPandas()
    found = found.assign(word=found["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    words = found["word"].to_numpy(np.uint64)
    context = extended(np.zeros(len(words), np.uint64), found["number"].to_numpy(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            block = map_arrays(path)
            tokens = read_tokens(block)
            before, end = words_before(block, tokens)
            place = np.where(np.isin(block["words"], words), np.searchsorted(words, block["words"]), -1)
            place_before, place[end] = place[before], -1  # nothing follows the end of a text
            here = place[tokens]
            used = (place_before >= 0) & (here >= 0) & np.repeat(block["held_out"] == 0, block["lengths"])
            pairs, n = np.unique(place_before[used] * len(words) + here[used], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    pairs = blocks.select("path").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.where(F.col("n") > hot_from).toPandas()
    first, second = np.divmod(pairs["pair"].to_numpy(np.int64), max(1, len(words)))
    of_pairs = extended(context[first], found["number"].to_numpy(np.uint64)[second])
    return dict(zip(context.tolist() + of_pairs.tolist(), found["n"].tolist() + pairs["n"].tolist(), strict=True))


class Successors:
    """Distinct pairs and triples of a block, in the order in which shards get them.

    Every token follows the word before it, and all but the first of a text also
    follow the pair of words before them. Entries name their context. Triples are
    ``children`` of their pair's entry, unless the pair is hot: such triples are
    entries themselves, which spreads them over the shards.
    """

    def __init__(self, block: dict[str, np.ndarray], numbers: np.ndarray, hot: np.ndarray, n_shards: int):
        tokens, n_words = read_tokens(block), len(block["words"])
        before, end = words_before(block, tokens)
        pairs, self.pair = np.unique(before * n_words + tokens, return_inverse=True)
        self.later = np.flatnonzero(before != end)
        triples, self.triple = np.unique(
            self.pair[self.later - 1] * n_words + tokens[self.later], return_inverse=True)
        first, second = np.divmod(pairs, n_words)
        parent, third = np.divmod(triples, n_words)
        of_word = extended(np.zeros(n_words, np.uint64), numbers)
        of_pair = extended(of_word[first], numbers[second])
        spread = np.isin(of_pair, hot)[parent]
        self.entry_triples, children = np.flatnonzero(spread), np.flatnonzero(~spread)
        context = np.concatenate((of_word[first], of_pair[parent[spread]]))
        word = np.concatenate((numbers[second], numbers[third[spread]]))
        self.is_hot = np.concatenate((np.isin(of_word, hot)[first], np.ones(len(self.entry_triples), bool)))
        shard = ranges_of(np.where(self.is_hot, extended(context, word), context), n_shards)
        self.order = np.lexsort((context, shard))
        place = np.empty(len(self.order), np.int64)
        place[self.order] = np.arange(len(self.order))
        self.child_order = children[np.argsort(place[parent[children]], kind="stable")]
        self.context, self.word, self.is_hot = context[self.order], word[self.order], self.is_hot[self.order]
        self.child_word = numbers[third[self.child_order]]
        self.children = np.bincount(place[parent[children]], minlength=len(self.order)).astype(np.uint32)
        self.edges = np.searchsorted(shard[self.order], np.arange(n_shards + 1))
        self.child_edges = np.concatenate(([0], np.cumsum(self.children, dtype=np.int64)))[self.edges]
        self.tokens = tokens

    def train_counts(self, block: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Counts in training texts, of the entries and of their children."""
        training = np.repeat(block["held_out"] == 0, block["lengths"])
        pairs = np.bincount(self.pair[training], minlength=len(self.order) - len(self.entry_triples))
        triples = np.bincount(self.triple[training[self.later]], minlength=len(self.entry_triples) + len(self.child_order))
        entries = np.concatenate((pairs, triples[self.entry_triples]))[self.order]
        return entries.astype(np.uint32), triples[self.child_order].astype(np.uint32)

    def probabilities(self, entries: np.ndarray, children: np.ndarray, of_token: np.ndarray) -> np.ndarray:
        """Each token's probability, from its probability alone and the shards' answers.

        Answers have two rows: the part seen after the context, and the back-off weight.
        """
        in_order = np.empty_like(entries)
        in_order[:, self.order] = entries
        seen, weight = in_order[:, self.pair]
        found = seen + weight * of_token
        triples = np.empty((2, len(self.entry_triples) + len(self.child_order)))
        triples[:, self.entry_triples] = in_order[:, len(self.order) - len(self.entry_triples):]
        triples[:, self.child_order] = children
        seen, weight = triples[:, self.triple]
        found[self.later] = seen + weight * found[self.later]
        return found


def runs_of(contexts: np.ndarray) -> np.ndarray:
    """Where each run of equal contexts begins."""
    return np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1]))) if len(contexts) else np.empty(0, np.int64)


def ask_for_successors(counted: DataFrame, hot: np.ndarray, n_shards: int) -> DataFrame:
    """For every block and shard: contexts, entries per context, and children per entry."""
    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        block = map_arrays(rows["path"].iloc[0])
        entries = Successors(block, unpacked(rows["numbers"], "<u8")[0], hot, n_shards)
        train, child_train = entries.train_counts(block)
        asked = []
        for shard, (a, b) in enumerate(zip(entries.edges, entries.edges[1:], strict=False)):
            if a < b:
                first, inside = runs_of(entries.context[a:b]), slice(*entries.child_edges[shard:shard + 2])
                asked.append((
                    shard, rows["path"].iloc[0], packed(np.diff(entries.context[a:b][first], prepend=np.uint64(0))),
                    packed(np.diff(first, append=b - a).astype(np.uint32)), packed(entries.word[a:b]), packed(train[a:b]),
                    packed(entries.children[a:b]), packed(entries.child_word[inside]), packed(child_train[inside])))
        return pd.DataFrame(asked, columns=["shard", "path", *ASKED])

    return counted.select("path", "shard", "numbers").groupBy("path").applyInPandas(
        ask, "shard bigint, path string, " + ", ".join(f"{name} binary" for name in ASKED))


def build_trie(contexts: np.ndarray, first: np.ndarray, words: np.ndarray, probability: np.ndarray,
               backoff: np.ndarray, word_bits: int) -> dict[str, np.ndarray]:
    """Levels of a trie: ``first[i]`` is where the successors of ``contexts[i]`` begin.

    Successors are word numbers, sorted within their context. Adding 2**word_bits
    for each earlier context makes the whole level increase.
    """
    of_context = np.repeat(np.arange(len(contexts)), np.diff(first)).astype(np.uint64)
    code = 1 + np.clip(np.round(-np.log10(probability) / BYTE_STEP), 0, 254)
    return {"word_bits": np.array([word_bits], np.uint64), **EliasFano.encode(contexts >> UNUSED_BITS, "context_"), **EliasFano.encode(first, "pointer_"),
            **EliasFano.encode(of_context << np.uint64(word_bits) | words, "word_"),
            "probability": code.astype(np.uint8), "backoff": np.log10(backoff).astype(np.float16)}


def search_trie(trie: dict[str, np.ndarray], contexts: np.ndarray, sizes: np.ndarray,
                words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability bytes of the successors, 0 if unknown, and log10 of the contexts' back-off weights."""
    level = EliasFano(trie, "context_")
    if not level.n:
        return np.zeros(len(words), np.uint8), np.zeros(len(contexts), np.float16)
    contexts = contexts >> UNUSED_BITS
    at = level.find(contexts)
    known = at < level.n
    known[known] = level[at[known]] == contexts[known]
    backoff = np.where(known, trie["backoff"][np.minimum(at, level.n - 1)], np.float16(0))
    asked = np.flatnonzero(np.repeat(known, sizes))
    context = np.repeat(at, sizes)[asked]
    target = context.astype(np.uint64) << trie["word_bits"] | words[asked]
    successors, pointers = EliasFano(trie, "word_"), EliasFano(trie, "pointer_")
    place = successors.find(target)
    inside = place < pointers[at[known] + 1].astype(np.int64).repeat(sizes[known])
    inside[inside] = successors[place[inside]] == target[inside]
    code = np.zeros(len(words), np.uint8)
    code[asked[inside]] = trie["probability"][place[inside]]
    return code, backoff


def answer_successors(asked: DataFrame, hot: dict[int, int], folder: str) -> DataFrame:
    """Build each shard's trie, store it, and answer every block from it.

    Hot contexts have successors in many shards; ``kept`` returns the part of
    their probability that this shard's successors take.
    """
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        gaps, named_edges = unpacked(rows["contexts"], "<u8")
        named = np.concatenate([np.cumsum(gaps[a:b], dtype=np.uint64)
                                for a, b in zip(named_edges, named_edges[1:], strict=False)])
        sizes, children = (unpacked(rows[c], "<u4")[0].astype(np.int64) for c in ("sizes", "children"))
        (entry_words, edges), (child_words, child_edges) = (unpacked(rows[c], "<u8") for c in ("words", "child_words"))
        parents = children > 0
        contexts = np.concatenate((named, extended(np.repeat(named, sizes)[parents], entry_words[parents])))
        sizes, words = np.concatenate((sizes, children[parents])), np.concatenate((entry_words, child_words))
        train = np.concatenate([unpacked(rows[c], "<u4")[0] for c in ("train", "child_train")])
        distinct, place = np.unique(contexts, return_inverse=True)
        word_bits = int(words.max()).bit_length()
        keys, pair = np.unique(np.repeat(place, sizes).astype(np.uint64) << np.uint64(word_bits) | words, return_inverse=True)
        seen = np.bincount(pair, train, len(keys))
        of_key = (keys >> np.uint64(word_bits)).astype(np.int64)
        total = np.bincount(of_key, seen, len(distinct))
        is_hot = np.isin(distinct, np.fromiter(hot, np.uint64, len(hot)))
        total[is_hot] = [hot[c] for c in distinct[is_hot].tolist()]
        kept = seen > 0  # the others occur in held-out texts only
        probability = (seen[kept] - DISCOUNT) / total[of_key[kept]]
        taken = np.bincount(of_key[kept], probability, len(distinct))
        used = np.flatnonzero(np.bincount(of_key[kept], minlength=len(distinct)))
        first = np.searchsorted(of_key[kept], np.append(used, len(distinct)))
        path, out = create(folder, f"shard-{int(rows['shard'].iloc[0]):06d}", ".trie")
        write_arrays(out, build_trie(distinct[used], first, keys[kept] & np.uint64(2 ** word_bits - 1),
                                     probability, 1 - taken[used], word_bits))
        code, backoff = search_trie(map_arrays(path), contexts, sizes, words)
        remove(path)
        parent_edges = len(named) + np.concatenate(([0], np.cumsum(parents)))[edges]
        parts = ((code, edges), (backoff, named_edges), (code, len(entry_words) + child_edges), (backoff, parent_edges))
        rest = [None] * (len(rows) - 1)
        return pd.DataFrame({
            "shard": rows["shard"], "path": rows["path"],
            **{name: [packed(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
               for name, (values, ends) in zip(ANSWERED, parts, strict=True)},
            "kept": [[{"word": int(w), "part": p} for w, p in zip(distinct[is_hot].view(np.int64), taken[is_hot], strict=True)], *rest]})

    return stored(asked.groupBy("shard").applyInPandas(
        answer, "shard bigint, path string, " + ", ".join(f"{name} binary" for name in ANSWERED)
                + ", kept array<struct<word:bigint,part:double>>"), "lm-successors")


def score_blocks(counted: DataFrame, answered: DataFrame, hot_backoff: dict[int, float], n_shards: int,
                 n_train: int, n_known: int) -> DataFrame:
    """Put the answers for each block together and add up its documents' scores."""
    hot = np.fromiter(hot_backoff, np.uint64, len(hot_backoff))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        block = map_arrays(rows["path"].iloc[0])
        numbers, counts = (unpacked(rows[c].dropna(), kind)[0] for c, kind in (("numbers", "<u8"), ("counts", "<i8")))
        entries = Successors(block, numbers, hot, n_shards)
        code, backoff, child_code, child_backoff = (
            unpacked(rows[c].dropna(), kind)[0] for c, kind in zip(ANSWERED, ("u1", "<f2", "u1", "<f2"), strict=True))
        base = (counts + ADDED) / (n_train + ADDED * (n_known + 1))
        first = np.concatenate([a + runs_of(entries.context[a:b])
                                for a, b in zip(entries.edges, entries.edges[1:], strict=False)])
        weight = np.repeat(10 ** backoff.astype(np.float64), np.diff(first, append=len(code)))
        weight[entries.is_hot] = [hot_backoff[c] for c in entries.context[entries.is_hot].tolist()]
        child_weight = np.repeat(10 ** child_backoff.astype(np.float64), entries.children[entries.children > 0])
        seen, child_seen = (np.where(c > 0, 10 ** (-BYTE_STEP * (c.astype(float) - 1)), 0) for c in (code, child_code))
        start = np.cumsum(block["lengths"]) - block["lengths"]
        of_token = base[entries.tokens]
        add = lambda values: np.add.reduceat(values, start)
        return pd.DataFrame({
            "doc_id": pd.array(block["doc_id"], "Int64").copy(), "held_out": block["held_out"] == 1,
            "n_tokens": block["lengths"], "n_known": add((counts > 0)[entries.tokens].astype(np.int64)),
            "train_tokens": n_train, "base_score": add(np.log10(of_token)),
            "score": add(np.log10(entries.probabilities(
                np.stack((seen, weight)), np.stack((child_seen, child_weight)), of_token))),
        }).assign(doc_id=lambda d: d["doc_id"].mask(block["no_id"]))

    answers = counted.select("path", "shard", "numbers", "counts").unionByName(
        answered.drop("kept"), allowMissingColumns=True)
    return answers.groupBy("path").applyInPandas(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
               "train_tokens bigint, base_score double, score double")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """Log10 probability of every text under a trigram model of the training texts.

    Texts whose CRC-32 of the id is a multiple of ``folds`` are held out of
    training. Tokens are lower-case words between ASCII white space and the end
    of each text. ``base_score`` is the same under the unigram model alone.

    A null or empty text has only its end. Rows with a null id are trained on and
    scored. Repeated rows count once each. Words are compared by 64-bit hashes
    and contexts by 48 bits. With no training texts all tokens are
    equally unknown. An empty table gives an empty result; other columns are ignored.
    """
    folder = new_state_dir(docs.sparkSession, "lm")
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
    blocks = write_blocks(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                                      held.alias("held_out")), folder)
    n_blocks, n_words, n_train = (x or 0 for x in blocks.agg(F.count("*"), F.sum("n_words"), F.sum("n_train")).first())
    spread = blocks.repartition(max(1, n_blocks))
    n_shards = 1 + n_words // SHARD_ENTRIES
    counted = count_words(ask_for_words(spread, n_shards), HOT_SHARE * n_train, n_shards)
    n_known = counted.agg(F.sum("known")).first()[0] or 0
    hot = hot_contexts(spread, counted, HOT_SHARE * n_train)
    n_shards = 1 + 9 * n_words // SHARD_ENTRIES
    asked = ask_for_successors(counted, np.fromiter(hot, np.uint64, len(hot)), n_shards)
    answered = answer_successors(asked, hot, folder)
    kept = answered.select(F.explode("kept").alias("k")).groupBy("k.word").agg(F.sum("k.part").alias("part")).collect()
    backoff = dict.fromkeys(hot, 1.0) | {r.word % 2 ** 64: 1 - r.part for r in kept}
    return score_blocks(counted, answered, backoff, n_shards, n_train, n_known)

"""Token ids as files of compressed byte or bit planes.

A file holds the ids of its documents one after the other, cut into blocks of
``BLOCK_IDS``. In a block the k-th byte (or bit) of all ids is stored together
and compressed with zstandard, so the mostly empty high planes shrink to almost
nothing. Layout, all integers little-endian:

    planes of block 0, planes of block 1, ...
    chunk index   per block: file offset, number of ids, size of each plane
    documents     per document: id, first token, number of tokens
    footer        sizes of both tables, planes per id, magic
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slateflow.llm.files import create, open_for_reading, read_range
from slateflow.llm.storage import stored
from slateflow.session import new_state_dir

BLOCK_IDS = 1 << 18
END_ID = 2
FOOTER = struct.Struct("<QQI4s")
MAGIC = b"TPL1"
#: Words whose ids a task remembers before it drops those not seen since, and text it splits at a time.
CACHED_WORDS = 200_000
SLICE_BYTES = 4 << 20
DOCUMENT = np.dtype([("doc_id", "<i8"), ("start", "<u8"), ("n_tokens", "<u8")])


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """``ids`` (32-bit) as 4 byte planes or 32 bit planes, lowest first."""
    as_bytes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if planes == 4:
        return [as_bytes[:, k].tobytes() for k in range(4)]
    return [np.packbits((as_bytes[:, k // 8] >> (k % 8)) & 1).tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    as_bytes = np.zeros((n, 4), np.uint8)
    if len(planes) == 4:
        for k, plane in enumerate(planes):
            as_bytes[:, k] = np.frombuffer(plane, np.uint8)
    else:
        for k, plane in enumerate(planes):
            as_bytes[:, k // 8] |= np.unpackbits(np.frombuffer(plane, np.uint8), count=n) << (k % 8)
    return as_bytes.view("<u4").ravel()


class PlaneWriter:
    """Appends documents' ids to a binary stream."""

    def __init__(self, out, planes: int = 4, block_ids: int = BLOCK_IDS):
        self.out, self.planes, self.block_ids = out, planes, block_ids
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.offset = 0
        self.index: list[int] = []
        self.documents: list[np.ndarray] = []
        self.compress = zstandard.ZstdCompressor(level=3).compress

    def append(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Add documents; ``ids`` holds ``lengths[i]`` ids for each of them."""
        table = np.empty(len(doc_ids), DOCUMENT)
        table["doc_id"], table["n_tokens"] = doc_ids, lengths
        table["start"] = self.n_ids + np.cumsum(lengths) - lengths
        self.documents.append(table)
        self.waiting.append(ids)
        self.n_ids += len(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.block_ids:
            self._flush(self.n_waiting // self.block_ids * self.block_ids)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for i in range(0, n, self.block_ids):
            block = ids[i:min(n, i + self.block_ids)]
            planes = [self.compress(p) for p in to_planes(block, self.planes)]
            self.index += [self.offset, len(block), *map(len, planes)]
            for plane in planes:
                self.out.write(plane)
                self.offset += len(plane)
        self.waiting, self.n_waiting = [ids[n:].copy()], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        index = self.compress(np.array(self.index, "<u8").tobytes())
        documents = self.compress(np.concatenate(self.documents or [np.empty(0, DOCUMENT)]).tobytes())
        self.out.write(index + documents + FOOTER.pack(len(index), len(documents), self.planes, MAGIC))
        self.out.close()


class PlaneReader:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        n_index, n_documents, self.planes, magic = FOOTER.unpack(
            read_range(source, size - FOOTER.size, FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token plane file")
        self.decompress = zstandard.ZstdDecompressor().decompress
        at = size - FOOTER.size - n_documents - n_index
        index = self.decompress(read_range(source, at, n_index))
        self.index = np.frombuffer(index, "<u8").reshape(-1, 2 + self.planes).astype(np.int64)
        self.documents = np.frombuffer(
            self.decompress(read_range(source, at + n_index, n_documents)), DOCUMENT)
        self.first = np.concatenate(([0], np.cumsum(self.index[:, 1])))

    def block(self, i: int) -> np.ndarray:
        offset, n, *sizes = self.index[i].tolist()
        data, planes = read_range(self.source, offset, sum(sizes)), []
        for size in sizes:
            planes.append(self.decompress(data[:size]))
            data = data[size:]
        return from_planes(planes, n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, reading only their blocks."""
        if stop <= start:
            return np.empty(0, np.uint32)
        a, b = (int(np.searchsorted(self.first, x, "right")) - 1 for x in (start, stop - 1))
        found = np.concatenate([self.block(i) for i in range(a, b + 1)])
        return found[start - self.first[a]:stop - self.first[a]]

    def each_document(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, start, ids)`` in file order, decoding every block once."""
        held, at, next_block = np.empty(0, np.uint32), 0, 0
        for doc_id, start, n in self.documents.tolist():
            parts = [held[start - at:]]
            have = len(parts[0])
            while have < n:
                parts.append(self.block(next_block))
                have += len(parts[-1])
                next_block += 1
            held, at = np.concatenate(parts) if len(parts) > 1 else parts[0], start
            yield doc_id, start, held[:n]


class WordEncoder:
    """Encodes texts with a lower-case tokenizer that drops white space between words.

    Such a tokenizer never joins characters across a space, nor a letter with a
    full stop or comma. So the ids of a text are those of its pieces between these
    places, and each distinct piece is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def pieces(self, texts: pa.Array) -> pa.Array:
        """Lists of pieces, some of them empty."""
        if not any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self.special):
            texts = pc.ascii_lower(texts)  # which would turn other text into special tokens
        texts = pc.replace_substring_regex(texts, r"([A-Za-z0-9])([.,])", r"\1 \2")
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``(lengths, ids)`` of all texts, each with ``end_id`` at its end."""
        pieces = self.pieces(pc.fill_null(texts, ""))
        n_pieces = pc.list_value_length(pieces).to_numpy().astype(np.int64)
        coded = pc.dictionary_encode(pc.list_flatten(pieces))
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:  # words that come again move on from older to known
            self.older, self.known = self.known, {}
        self.known.update((w, self.older[w]) for w in distinct if w in self.older)
        new = [w for w in distinct if w not in self.known]
        for word, made in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False),
                              strict=True):
            self.known[word] = np.array(made.ids, np.uint32).tobytes()
        values = [self.known[w] for w in distinct]
        size = np.fromiter(map(len, values), np.int64, len(values)) // 4
        pool = np.frombuffer(b"".join(values), np.uint32)
        first = np.cumsum(size) - size
        piece = coded.indices.to_numpy()
        of_piece = size[piece]
        ends = np.cumsum(of_piece)
        ids = pool[np.repeat(first[piece] - (ends - of_piece), of_piece) + np.arange(ends[-1] if len(ends) else 0)]
        doc_end = np.concatenate(([0], ends))[np.cumsum(n_pieces)]
        return np.diff(doc_end, prepend=0) + 1, np.insert(ids, doc_end, end_id).astype(np.uint32)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    return WordEncoder(tokenizer_file)


def slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``most`` bytes of ``column`` (or one row) each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, planes: int = 4,
                      order_col: str | None = None) -> DataFrame:
    """Encode all texts and write their ids, in ascending order of ``order_col``, to files in ``folder``.

    Returns the list of files: ``(part, path, n_ids, start)``, where ``start``
    counts the ids in all earlier files. Texts are dealt by ranges of ``order_col``,
    by default the document's id, so files are written in parallel and none is
    sorted as a whole.

    Null and empty texts get the end id alone. Rows with a null id are stored
    under the smallest long. In the order of ids they come first, and rows that
    repeat an id stay next to each other. Other columns are ignored; an empty table may write empty files.
    """
    doc_id = F.col(id_col).cast("bigint")
    ordered = docs.select(doc_id.alias("doc_id"), F.col(text_col).alias("text"),
                          (F.col(order_col) if order_col else doc_id).alias("order"))
    ordered = ordered.repartitionByRange("order").sortWithinPartitions("order").select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path, out = create(folder, f"part-{part:06d}", ".ids")
        writer, encoder = PlaneWriter(out, planes), word_encoder(tokenizer_file)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                ids = pc.fill_null(rows["doc_id"], np.iinfo(np.int64).min).to_numpy()
                writer.append(ids, *encoder.encode(rows["text"], end_id))
        writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [writer.n_ids]})

    files = stored(ordered.mapInArrow(write, "part bigint, path string, n_ids bigint"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_for_reading(file["path"]) as source:
                    rows = [(doc_id, file["start"] + start, len(ids), zlib.crc32(ids.tobytes()))
                            for doc_id, start, ids in PlaneReader(source).each_document()]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, schema)


def tokenize(docs: DataFrame, tokenizer_file: str, **options) -> DataFrame:
    """Write token files to a new folder and return what they hold per document."""
    folder = new_state_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_file, folder, **options))

import os
import zlib
from io import BytesIO

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from slateflow.llm.token_planes import PlaneReader, PlaneWriter, WordEncoder, from_planes, to_planes, tokenize

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("planes", [4, 32])
def test_planes_and_files_round_trip(planes):
    random = np.random.default_rng(1)
    for n in (0, 1, 7, 1000):
        ids = random.integers(0, 2 ** 32, n).astype(np.uint32)
        assert np.array_equal(from_planes(to_planes(ids, planes), n), ids)
    lengths = np.array([0, 5, 900, 1, 0, 300])
    ids = random.integers(0, 50_000, lengths.sum()).astype(np.uint32)
    out = BytesIO()
    out.close, data = lambda: None, out
    writer = PlaneWriter(out, planes, block_ids=256)
    writer.append(np.arange(3), lengths[:3], ids[:905])
    writer.append(np.arange(3, 6), lengths[3:], ids[905:])
    writer.close()
    source = pa.BufferReader(data.getvalue())
    reader = PlaneReader(source)
    starts = np.cumsum(lengths) - lengths
    for i, (doc_id, start, found) in enumerate(reader.each_document()):
        assert (doc_id, start) == (i, starts[i]) and np.array_equal(found, ids[start:start + lengths[i]])
        assert np.array_equal(reader.ids(start, start + lengths[i]), found)


def test_word_pieces_encode_like_whole_texts():
    texts = ["It's one.two, 3.14,,. don't!., (x). A.B,C", "café. é, ́.  x y\x1fz",
             "ends<|endoftext|>here, <|ENDOFTEXT|>.", "<|endoftext|>", " \n\n ", "", "İI. Σσς, Σ.",
             "$$$,word&&&.x", "a" * 400 + "."]
    whole = Tokenizer.from_file(TOKENIZER)
    encoder = WordEncoder(TOKENIZER)
    for group in (texts, *[[t] for t in texts]):
        lengths, ids = encoder.encode(pa.array(group), 2)
        expected = [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in group]
        assert lengths.tolist() == [len(e) for e in expected]
        assert ids.tolist() == sum(expected, [])


def test_documents_match_the_tokenizer(documents, odd_docs):
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs = docs.unionAll(odd_docs.selectExpr("doc_id + 1000000", "text")).repartition(5)
    whole, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text in sorted(docs.collect()):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenize(docs, TOKENIZER).collect())) == expected


def test_null_ids_and_empty_table(rows):
    df = rows("doc_id bigint, text string", {"text": "b"}, {"doc_id": 1}, {"doc_id": 1, "text": "a"})
    found = sorted(map(tuple, tokenize(df, TOKENIZER).select("doc_id", "n_tokens").collect()))
    assert found == [(-2 ** 63, 2), (1, 1), (1, 2)]
    assert tokenize(df.limit(0), TOKENIZER).count() == 0

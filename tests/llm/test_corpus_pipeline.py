from collections import Counter

from corpus_pipeline import balance_sources, write_tokens


def test_token_files_keep_the_order_of_the_mix(spark, rows):
    docs = rows("doc_id bigint, text string, source string",
                *[{"doc_id": i, "text": f"text {i}", "source": "small" if i % 10 == 0 else "large"} for i in range(400)])
    mixed = balance_sources(spark, docs, "")
    written = [r.doc_id for r in write_tokens(spark, mixed, "").orderBy("start").collect()]
    repeated = sum(n > 1 for n in Counter(written).values())
    side_by_side = sum(a == b for a, b in zip(written, written[1:], strict=False))
    assert repeated > 20 and side_by_side < repeated / 4
    assert written == [r.doc_id for r in mixed.orderBy("order").collect()]

import numpy as np

from docfacts.llm.repeats import find_phrases, without_repeats

# A notice made up for the test: 150 bytes, less than a string that counts as repeated.
NOTICE = (b"All rights reserved. No part of this notice may be changed, copied or left out without the written consent of "
          b"its authors, who may be reached by post. ")[:150]


def numbered(n: int) -> str:
    return ((b"%08d " % n) * 5 + b"Notes" + NOTICE).decode()


def test_different_surroundings_of_a_shared_line_stay(spark):
    # The first two, and the last two, are pairs that 32 bits of a hash can take for equal.
    docs = spark.createDataFrame([(n, numbered(n)) for n in (146399, 228468, 90271, 235533)], "doc_id long, text string")
    assert [row.removed for row in without_repeats(docs).collect()] == [[]] * 4


def test_equal_documents_go_whole(spark):
    docs = spark.createDataFrame([(1, numbered(7)), (2, numbered(7)), (3, numbered(8))], "doc_id long, text string")
    assert {row.doc_id: len(row.kept) for row in without_repeats(docs).collect()} == {1: 0, 2: 0, 3: 200}


def test_phrases_with_exchanged_letters_differ():
    rng = np.random.default_rng(0)
    texts = [rng.integers(97, 123, 304, dtype=np.uint8).tobytes() for _ in range(1000)]
    found = 0
    for text in texts:
        _, trigger, variant, _, n = find_phrases([text])
        if len(n) == 1:
            other = bytearray(text)
            other[60], other[238] = text[238], text[60]
            _, trigger_2, variant_2, _, _ = find_phrases([bytes(other)])
            assert trigger_2 == trigger and variant_2 != variant
            found += 1
    assert found

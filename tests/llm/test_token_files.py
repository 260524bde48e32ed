"""Token files: code properties, exact round trips and offsets."""

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import token_files as files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def huffman_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40), st.integers(0, 400))
def test_codes_are_optimal_and_round_trip(counts, draws):
    counts = np.array(counts + [3, 1])
    lengths = files.code_lengths(counts)
    assert (counts * lengths).sum() == huffman_cost(counts)
    ids = np.random.default_rng(draws).choice(np.flatnonzero(counts), draws)
    data, offsets = files.pack_ids(ids, files.canonical_codes(lengths), lengths)
    assert files.unpack_ids(data, offsets, len(ids), files.decoding_table(lengths)).tolist() == ids.tolist()


def test_length_limit_holds_on_steep_counts():
    counts = np.array([int(1.7 ** i) + 1 for i in range(60)])
    lengths = files.code_lengths(counts, 12)
    assert lengths.max() == 12 and (2.0 ** -lengths).sum() == 1


def test_words_encoded_once_equal_whole_texts():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["It's  done.\tIt's done now", "", None, "<|endoftext|> a<|startoftext|>b", "é ́x  É 12 345 don't WE'LL",
             "x" * 3000, "<|ENDOFTEXT|> <|endoftext|>", "The THE the", " \n ", "日本語 テキスト 😀😀", "a\x00b \x1f c\x85d"]
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    # The second pass finds the words in the store, the third starts with a full one.
    known = files.WordIds(tokenizer)
    for limit in (100, 100, 3):
        known.limit = limit
        assert [x.tolist() for x in files.encode_texts(pa.array(texts), known)] == expected


@pytest.mark.parametrize("rows", [0, 1, 700])
def test_files_give_every_document_back(spark, scratch_dir, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [(i * 7 % 701, None if i % 50 == 3 else f"Text number {i} says {'again ' * (i % 40)}") for i in range(rows)]
    docs = spark.createDataFrame([(*r, 5) for r in texts], "doc_id long, text string, n_tokens int").repartition(5)
    files.write_token_files(docs, TOKENIZER, f"{scratch_dir}/tokens")
    start, expected = 0, []
    for doc_id, text in sorted(texts, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert sorted(tuple(r) for r in files.read_token_files(spark, f"{scratch_dir}/tokens").collect()) == expected

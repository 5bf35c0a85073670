"""Encoding, decoding and token files against the tokenizers library."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm import token_files, tokenize
from pricelake.llm.packed_ids import PackedFile, pack_file


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd_docs, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    docs = odd_docs.withColumnRenamed("source", "row")
    encoded = tokenize.encode(docs, tokenizer_json)
    assert encoded.columns == ["doc_id", "lang", "row", "token_ids"]
    decoded = tokenize.decode(encoded.withColumn("ids", encoded.token_ids), tokenizer_json).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(decoded) == odd_docs.count()
    for row in decoded:
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.text == library.decode(want, skip_special_tokens=False)


def test_words_come_back_to_every_block_that_holds_them(spark, tokenizer_json):
    texts = [f"common words and rare{i} again rare{i} common words" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_str(tokenizer_json)
    for size in (1, 200):
        for row in tokenize.encode(docs, tokenizer_json, block_bytes=size).collect():
            assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(texts[row.doc_id]).ids


def test_empty_table(spark, odd_docs, tokenizer_json, tmp_dir):
    assert tokenize.encode(odd_docs.limit(0), tokenizer_json).count() == 0


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_packed_file_round_trip(size):
    ids = np.random.default_rng(size).geometric(0.001, size).astype(np.uint32)
    ids[::97] = 2**32 - 1
    file = PackedFile(pack_file(np.array([7]), np.array([size]), ids))
    assert (file.read() == ids).all()
    assert (file.read(size // 3, size // 2) == ids[size // 3 : size // 2]).all()


def test_token_files_hold_all_documents_in_order(spark, odd_docs, tokenizer_json, tmp_dir):
    library = Tokenizer.from_str(tokenizer_json)
    token_files.write_token_files(odd_docs, f"{tmp_dir}/out", tokenizer_json, most_ids=500)
    found = sorted(token_files.read_token_files(spark, f"{tmp_dir}/out").collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in found]
    assert keys[0] is None and keys[1:] == sorted(keys[1:]) and len(keys) == odd_docs.count()
    texts, start = {r.doc_id: r.text or "" for r in odd_docs.collect()}, 0
    for row in found:
        want = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want and row.start == start
        start += len(want)


def test_token_files_of_an_empty_table(spark, tmp_dir, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_dir}/ids", tokenizer_json)
    found = token_files.read_token_files(spark, f"{tmp_dir}/ids")
    assert (found.columns, found.count()) == (["doc_id", "start", "token_ids"], 0)

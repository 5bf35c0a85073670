import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


# Made-up texts: empty, without words, with control characters, repeated, and with many scripts.
ODD_TEXTS = [
    None, "", " \n\t", "word", "It's they'll  we've  'S x'd", "a\r\n b　c", "日本語 текст ñandú 🎉🎉 \x00",
    "<|endoftext|> in a text", "1²٣ % $$ ''t", "word", "x" * 3000, "one two three four five " * 60,
]


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "one two three four five " * 60, "en", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

"""The secret scan against plain searches.  All keys and passwords are made up for the tests."""

import base64
import random
import re

from pricelake.llm.secret_scan import find_secrets

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)"""
)


def known_forms(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, stop) for start, _, kind, stop in sorted(spans)]


def found(docs):
    return {row.doc_id: [tuple(s) for s in row.secrets] for row in find_secrets(docs).collect()}


def test_known_forms_equal_a_plain_search(spark):
    drawn = random.Random(3)
    pieces = ["password", "PassWd", "ſecret", "secret", "toKen", "api_key", "apikey", " ", "  ", "=", ":", '"', "'", "abc", "x1y2z3", "\n",
              "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "0011223344", "é", "🎉", ".", "-", "deadbeef"]
    texts = ["".join(drawn.choices(pieces, k=drawn.randrange(40))) for _ in range(1500)]
    texts += [None, "", "secret=" + "a" * 1_000_000, "0f" * 600_000]
    spans = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for i, text in enumerate(texts):
        assert [s for s in spans[i] if s[0] != "random"] == known_forms(text or ""), text


def test_finds_random_strings_and_leaves_names_alone(spark):
    drawn = random.Random(5)
    keys = [base64.b64encode(drawn.randbytes(30)).decode() for _ in range(40)]
    names = ["getUserNameByIdentifier", "src/main/java/com/example/Application", "Donaudampfschifffahrtsgesellschaft", "4929123412341234",
             "snake_case_identifier_number_two", "550e8400-e29b-41d4-a716-446655440000", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "=" * 40, "z1" * 20]
    rows = [(i, f"the value {key} is used") for i, key in enumerate(keys)] + [(100 + i, f"see {name} there") for i, name in enumerate(names * 5)]
    spans = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(spans[i] == [("random", 10, 50)] for i in range(len(keys))) >= 38
    assert not any(spans[i] for i in spans if i >= 100)


def test_odd_tables(spark):
    rows = [(None, None, {"a": 1}, 2), (1, "token = abcdef", None, 3), (1, "token = abcdef", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row map<string,int>, level int")
    result = find_secrets(docs)
    assert result.columns == ["doc_id", "row", "level", "secrets"]
    assert sorted(len(row.secrets) for row in result.collect()) == [0, 1, 1]
    assert find_secrets(docs.limit(0)).collect() == []

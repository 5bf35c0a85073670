"""Conversation repair against a search through all sequences of edits.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import re

from pricelake.llm.conversation_repair import repair, report

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        printed = (text or "").strip(" \t\n\x0b\f\r")
        if not printed:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if printed[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """The first of the cheapest edit sequences, by searching in the order of cost and letters."""
    wrong = faults(turns)
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, initials, result = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, result
        for role in ("user", "assistant"):
            if len(initials) < len(turns) + 2:
                heapq.heappush(queue, (cost + 5, audit + "I", at, initials + role[0], (*result, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, initials, result))
            if wrong[at] in ("", "truncated"):
                more = 5 * (wrong[at] == "truncated")
                if role:
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, initials + role[0], (*result, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, initials + new[0], (*result, f"{new}:{text}")))


def expected(turns):
    cost, audit, result = cheapest(turns)
    wrong = faults(turns)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = itertools.pairwise((role or " ")[0] for _, role, _ in turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(wrong.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(result).encode()).hexdigest(),
    )


def test_equals_search_through_all_edits(spark):
    roles, texts = ("system", "user", "assistant", "tool", None), ("Yes.", "cut off", " \n", "No! ")
    conversations, number = {}, 0
    for n in range(4):
        for chosen in itertools.product(roles, repeat=n):
            number += 1
            conversations[number] = [(2 * i, role, f"{i} {texts[(number + i * i) % 4]}" if (number + i) % 4 != 2 else " ") for i, role in enumerate(chosen)]
    long = [(t, ("user", "assistant", "assistant", "user", "system")[t * t % 5], texts[t % 3] + str(t % 4) * (t % 2)) for t in range(7)]
    conversations[-1] = sorted(long, key=lambda turn: turn[0])
    conversations[-2] = [(None, "user", "a."), (None, "user", "b."), (3, "assistant", "c."), (3, "assistant", "c.")]
    rows = [(conv, *turn, "more") for conv, turns in conversations.items() for turn in turns]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, conv string").repartition(7)
    found = {row[0]: tuple(row)[1:] for row in report(repair(given)).collect()}
    assert found == {conv: expected(turns) for conv, turns in conversations.items() if turns}


def test_long_conversation_spans_many_batches(spark):
    text = "if(id between 1000 and 1009, ' ', concat('turn ', id, '.')) text"
    given = spark.range(2500).selectExpr("0 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", text)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        (row,) = report(repair(given)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (row.gaps, row.blank, row.cost, row.audit) == (0, 10, 20, "K" * 1000 + "D" * 10 + "K" * 1490)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert report(repair(spark.createDataFrame([], schema))).count() == 0
    rows = [(None, None, None, None), (None, 1, "user", "x" * 2_000_000 + "."), (None, 2**31 - 1, "assistant", "b.")]
    (row,) = report(repair(spark.createDataFrame(rows, schema))).collect()
    assert (row.conv_id, row.gaps, row.blank, row.audit, row.cost) == (None, 2**31 - 3, 1, "DKK", 2)

"""Repairs against all possible edits.  All conversations are made up for the tests."""

import random
import re

from votelens.llm.conversation_repair import Row, cheapest_edits, repair_conversations


def all_edits(rows, inserts=3):
    """Every way to edit a short conversation: cost, letters and initials of the roles that remain."""
    def more(at, cost, letters, roles, inserts):
        if at == len(rows):
            yield cost, letters, roles
        if inserts:
            for role in "ua":
                yield from more(at, cost + 5, letters + "I", roles + role, inserts - 1)
        if at < len(rows):
            row = rows[at]
            yield from more(at + 1, cost + 2, letters + "D", roles, inserts)
            if not row.faulty:
                paid = cost + 5 * row.truncated
                yield from more(at + 1, paid, letters + "K", roles + row.initial, inserts)
                for role in "ua":
                    yield from more(at + 1, paid + 1, letters + "R", roles + role, inserts)
    return more(0, 0, "", "", inserts)


def test_equals_all_possible_edits():
    rng = random.Random(3)
    for _ in range(400):
        rows = [Row(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.random() < 0.15, rng.random() < 0.15)
                for _ in range(rng.randrange(5))]
        expected = min((c, letters) for c, letters, roles in all_edits(rows, 2)
                       if len(roles) == sum(map(letters.count, "IKR")) and re.fullmatch("(s?(ua)+)?", roles))
        assert cheapest_edits(rows) == expected, rows


def test_long_conversations():
    assert cheapest_edits([Row("u"), Row("a")] * 20_000) == (0, "KK" * 20_000)
    rng = random.Random(4)
    cost, audit = cheapest_edits([Row(rng.choice("ua"), rng.random() < 0.1, rng.random() < 0.1) for _ in range(20_001)])
    assert len(audit) - audit.count("I") == 20_001 and cost > 5000


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 1, "user", "Hello?", 1), (1, 3, "assistant", "Hi!", 1),
        (2, None, "user", "What is", 1), (2, 5, "assistant", "A word. \n", 1), (2, 9, "user", "\t ", 1),
        (3, 2, None, None, 1), (None, 1, "user", "Why?", 1), (None, 2, "bot", "So.", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gaps int").repartition(4)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    told = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert told == {1: (1, 0, 1, 0, 1, 2, "KKDK"), 2: (3, 1, 0, 1, 0, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "KR")}
    assert [tuple(t) for t in got[None].repaired] == [("user", "Why?"), ("assistant", "So.")]
    assert [t.text for t in got[1].repaired] == ["Be kind.", "Hello?", "Hi!"] and got[3].repaired == []
    assert repair_conversations(turns.limit(0)).collect() == []

"""Repair of conversations against a plain search over all edits, on made-up turns."""

import hashlib
import random
import re
from functools import cache

import pytest

from marquee.llm import conversation_repair
from marquee.llm.conversation_repair import conversation_digests, edit_turns, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain_repair(rows):
    """Faults, cost, audit and repaired lines of one conversation's (turn, role, text) rows."""
    order = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, seen = [], set()
    for _, role, text in order:
        body = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, roles, inserts):
        """(cost, edits, lines) from turn ``i`` on, after turns with these last two initials."""
        if inserts > 3:
            return (10**9, "", ())
        found = [(0, "", ())] if i == len(order) and roles in ("", "ua") else []
        allowed = {"": "su", "s": "u", "u": "a", "ua": "u"}[roles]
        after = lambda x: "ua" if x == "a" else x
        for role in ("user", "assistant"):
            if role[0] in allowed:
                cost, edits, lines = best(i, after(role[0]), inserts + 1)
                found.append((cost + 5, "I" + edits, (f"{role}:", *lines)))
        if i < len(order):
            _, role, text = order[i]
            cost, edits, lines = best(i + 1, roles, 0)
            found.append((cost + 2, "D" + edits, lines))
            if faults[i] in ("", "truncated"):
                for new, price, edit in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                    if new[:1] and new[0] in allowed:
                        cost, edits, lines = best(i + 1, after(new[0]), 0)
                        found.append((cost + price + 5 * (faults[i] == "truncated"), edit + edits, (f"{new}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in order if t is not None}
    initials = [role[:1] for _, role, _ in order]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "blank": faults.count("blank"),
            "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit}, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def compare(spark, rows):
    df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    report, repaired = repair_conversations(df)
    digests = {r["conversation"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    found = {r["conversation"]: r.asDict() for r in report.collect()}
    assert set(found) == {row[0] for row in rows}
    for conversation, row in found.items():
        want, digest = plain_repair([r[1:] for r in rows if r[0] == conversation])
        assert {k: row[k] for k in want} == want, conversation
        assert digests.get(conversation, hashlib.sha256(b"").hexdigest()) == digest, conversation


def made_up_turns(conversations, longest, seed):
    """Turns with gaps, nulls, repetitions and every kind of text; all of it invented for the test."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "A. b", "é?\n", "ends. \t"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    for c in range(conversations):
        for _ in range(draw.randint(1, longest)):
            yield c, draw.choice([None, *range(longest)]), draw.choice(roles), draw.choice(texts)


def test_repairs_equal_a_plain_search(spark):
    compare(spark, list(made_up_turns(60, 9, 1)))


def test_conversations_over_many_blocks(spark, monkeypatch):
    """Two turns to a block, and one conversation with most turns."""
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 1)
    rows = list(made_up_turns(12, 9, 2)) + [(99, *row[1:]) for row in made_up_turns(25, 9, 3)]
    compare(spark, rows)


def test_edits_do_not_depend_on_checkpoints():
    draw = random.Random(4)
    for _ in range(300):
        letters = "".join(draw.choice("suaxSUAX0123uauaua") for _ in range(draw.randint(1, 40)))
        cut = draw.randint(0, len(letters))
        after = (0, 10, 5, 0)
        for letter in reversed(letters[cut:]):
            after = conversation_repair._costs_before(letter, after)
        first, cost, state = edit_turns(letters[:cut], 0, after)
        second, more, end = edit_turns(letters[cut:], state)
        assert edit_turns(letters) == (" ".join(filter(None, (first, second))), cost + more, end)


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0


@pytest.mark.parametrize(("roles", "audit"), [("ua", "KK"), ("sua", "KKK"), ("au", "RR"), ("uu", "KR"), ("uau", "KKD"), ("s", "D")])
def test_known_repairs(roles, audit):
    steps = edit_turns(roles)[0]
    assert re.sub("[ua]", "I", steps).replace("U", "R").replace("A", "R").replace(" ", "") == audit

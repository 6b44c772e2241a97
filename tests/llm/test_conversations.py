"""Repair of speakers and shared beginnings, against exhaustive search on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.llm import role_repair
from tillroll.llm.jobs import repaired_conversations
from tillroll.llm.prefix_trie import shared_beginnings

MESSAGES = "conv_id long, turn long, role string, text string, place int, fault string"
ROLES = ["system", "user", "assistant", "tool", None]


def _table(spark, conversations):
    rows = [(c, turn, role, text, 1, "x") for c, messages in conversations.items() for turn, role, text in messages]
    return spark.createDataFrame(rows, MESSAGES), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def _in_order(messages):
    given = [(turn, role or "", text or "") for turn, role, text in messages]
    return [m[1:] for m in sorted(given, key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))]


def _cheapest(messages):
    """Every edit of every message in order of (cost, letters): the first finished one is the answer."""
    faults, seen = [], set()
    for role, text in messages:
        said = text.strip(" \t\n\v\f\r")
        faults.append("gone" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, initials, left = heapq.heappop(waiting)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(left)
        ways = [(3, "I", 0, new, "") for new in ("user", "assistant")]
        if at < len(messages):
            role, text = messages[at]
            ways.append((4, "D", 1, None, None))
            if faults[at] != "gone":
                more = 3 if faults[at] else 0
                ways += [(more, "K", 1, role, text), *((3 + more, "R", 1, new, text) for new in ("user", "assistant"))]
        for price, letter, step, role, text in ways:
            now = initials if role is None else initials + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", now):
                said = left if role is None else (*left, f"{role}:{text}")
                heapq.heappush(waiting, (cost + price, audit + letter, at + step, now, said))


def _random_conversations():
    rng = random.Random(5)
    texts = ["Hello.", "Go on!", "cut of", "", " \t", "Why?", None]
    found = {c: [(rng.choice([None, *range(8)]), rng.choice(ROLES), rng.choice(texts)) for _ in range(c % 8)] for c in range(90)}
    found[100] = [(i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Part {i}.") for i in range(30)]
    return found


def _check_repairs(spark, conversations):
    got = {r.conv_id: r for r in repaired_conversations(*_table(spark, conversations)).collect()}
    assert got.keys() == conversations.keys()
    for conv_id, messages in conversations.items():
        cost, audit, lines = _cheapest(_in_order(messages))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        r = got[conv_id]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest), conv_id


def test_repairs_are_the_cheapest_of_all(spark):
    _check_repairs(spark, _random_conversations())


def test_reading_in_stretches_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(role_repair, "STRETCH", 3)
    _check_repairs(spark, _random_conversations())


def test_faults_and_repair_of_a_hand_worked_conversation(spark):
    messages = [(0, "user", "Hi."), (0, "user", "Hi."), (2, "user", "And?"), (5, "assistant", "Well")]
    r = repaired_conversations(*_table(spark, {7: messages})).first()
    # The repeated question goes (4), an answer is put before the next one (3), the last one is cut short (3).
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (3, 0, 1, 1, 2)
    assert (r.cost, r.audit) == (10, "KDIKK")


def _expected_nodes(conversations):
    said = {c: _in_order(messages) for c, messages in conversations.items()}
    members, children = defaultdict(list), defaultdict(int)
    for c, messages in said.items():
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
    for path, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(said[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield min(found), len(path), parent, len(found), children[path], leaves[path], saved[path], digest


def test_shared_beginnings_equal_all_prefixes(spark):
    conversations = _random_conversations()
    long = [(i, "user", f"{i} é") for i in range(40)]  # several blocks of columns
    conversations |= {200: long, 201: long, 202: long[:30], 203: long[:35] + [(50, "user", "x")], 204: long[:12], -5: long[:24]}
    nodes = shared_beginnings(*_table(spark, conversations)).collect()
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted(tuple(r[c] for c in columns) for r in nodes) == sorted(_expected_nodes(conversations), key=lambda r: r[:2])


def test_no_conversations(spark):
    messages, ids = _table(spark, {})
    assert shared_beginnings(messages, ids).count() == 0
    assert repaired_conversations(messages, ids).count() == 0


def test_messages_without_conversation_take_no_part(spark):
    messages, ids = _table(spark, {1: [(0, "user", "Hi."), (1, "assistant", "Hi.")]})
    lost = messages.limit(1).withColumn("conv_id", F.lit(None).cast("long"))
    assert repaired_conversations(messages.union(lost), ids).first().audit == "KK"
    assert shared_beginnings(messages.union(lost), ids).count() == 3

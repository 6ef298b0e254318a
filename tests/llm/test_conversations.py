"""Conversation prefixes and repairs against plain enumerations over small made-up chats."""

import hashlib
import itertools
import random
import re

from ticketlens.llm.conversation_repair import cheapest_edits, repaired_conversations
from ticketlens.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, parent string, depth int"


def _made_up_turns(seed, chats, lengths, texts):
    """Made-up rows with extra columns; few different texts, so that many beginnings are shared."""
    draw = random.Random(seed)
    return [(c, t, draw.choice(["user", "assistant"]), draw.choice(texts), "x", 1)
            for c in range(chats) for t in range(draw.choice(lengths))]


def _expected_nodes(rows, ids):
    chats = {i: [] for i in ids}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        chats.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in chats.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    nodes = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(prefix))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        nodes.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                   sum(len(p) == len(prefix) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def test_prefix_trie_equals_enumeration(spark):
    rows = _made_up_turns(3, 60, [1, 1, 2, 3, 5], ["a", "é", None])
    rows += [(c, t, "user", "same long chat", None, None) for c in range(100, 130) for t in range(3)]
    ids = [500, 501, 3]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected_nodes(rows, ids)


def test_prefix_trie_of_one_chat_and_of_none(spark):
    one = [(7, None, None, None, None, None), (7, 1, "user", "Hi.", None, None), (None, 1, "user", "Lost.", None, None)]
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(one, SCHEMA)).collect()} == _expected_nodes(one[:2], [])
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()


def _cheapest_by_enumeration(shape, longest):
    """Try every list of edits up to ``longest`` inserted turns."""
    best = None
    for size in range(len(shape), len(shape) + longest + 1):
        for letters in itertools.product("DIKR", repeat=size):
            if size - letters.count("I") != len(shape):
                continue
            row, roles, cost = 0, "", 0
            for letter in letters:
                due = "a" if roles.endswith("u") else "u"
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[letter]
                mark = shape[row] if letter != "I" else ""
                if letter in "KR":
                    cost += 3 * mark.isupper() + 1000 * (mark == "x")
                roles += {"D": "", "K": mark.lower()}.get(letter, due)
                row += letter != "I"
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, letters), (cost, letters))
    return best[0], "".join(best[1])


def test_cheapest_edits_equal_enumeration():
    for size in range(5):
        draw = random.Random(size)
        shapes = {"".join(draw.choice("suaoSUAOx") for _ in range(size)) for _ in range(30)}
        for shape in shapes:
            assert cheapest_edits(shape) == _cheapest_by_enumeration(shape, 3 if size < 4 else 2), shape


def test_long_conversations_are_repaired():
    cost, audit = cheapest_edits("ua" * 5000 + "u")
    assert (cost, audit) == (3, "K" * 10001 + "I")


def test_repaired_turns_and_faults(spark):
    # Made-up chats: a blank turn, a repeated one, a cut-off one, a missing number, an unknown and a missing role.
    rows = [(1, 0, "system", "Be kind.", None, None), (1, 1, "user", "Hello?", None, None), (1, 2, "assistant", " \n", None, None),
            (1, 2, "user", "Hello?", None, None), (1, 5, "assistant", "It is so", None, None),
            (2, None, None, None, None, None), (3, 0, "tool", "Done.", None, None), (3, 1, "tool", "So.", None, None), (None, 0, "user", "Lost.", None, None)]
    found = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 0)
    assert (one.cost, one.audit) == (11, "KKDDK")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "It is so")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].turns) == (0, 1, "D", [])
    assert (found[3].cost, found[3].audit, found[3].illegal) == (6, "RR", 1)
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()

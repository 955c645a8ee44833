"""Prefix trees, repaired conversations and linked embeddings against plain readings of small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from cadenza.llm import conversation_repair, embedding_links, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, h long, node string"  # two clash with operators' own names


def _rows(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)


def _made_up_turns(seed: int) -> list[tuple]:
    """Conversations of 1 to 20 turns that often start alike; made up for the test."""
    rng = random.Random(seed)
    rows = []
    for c in range(40):
        for t in range(rng.choice([1, 2, 3, 8, 9, 20])):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", None]) if rng.random() < 0.3 else ("user", "assistant")[t % 2]
            text = rng.choice(["Hi.", "Hi.", "So", "", None, " \n", "é" * 30 + "!"]) if rng.random() < 0.3 else f"Turn {t}."
            rows.append((c, t if rng.random() < 0.95 else None, role, text))
    return rows + rows[:3] + [(None, 0, "user", "Turn 0.")]


def _ordered(rows):
    found = defaultdict(list)
    for c, turn, role, text in rows:
        found[c].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: sorted(v) for c, v in found.items()}


def _tree(conversations):
    """Every node by looking at every prefix of every conversation."""
    last = 1 << 63
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(last if c is None else c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = own + sum(saved[k] for k in children[node])
        ends = sorted(c for c in members[node] if len(conversations[None if c == last else c]) == len(node))
        digest = hashlib.sha256(",".join(str(min(c, last - 1)) for c in ends).encode()).hexdigest()
        first, parent = min(members[node]), min(members[node[:-1]]) if node else last
        ids = [None if c == last else c for c in (first, parent)]
        out.add((ids[0], len(node), ids[1], len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return out


def test_prefix_tree_equals_looking_at_every_prefix(spark):
    rows = _made_up_turns(1)
    listed = spark.createDataFrame([(3,), (77,), (78,)], "conv_id long")
    expected = _tree({c: [t[1:] for t in v] for c, v in _ordered(rows).items()} | {77: [], 78: []})
    got = [tuple(r) for r in prefix_tree.prefix_tree(_rows(spark, rows), listed).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert prefix_tree.prefix_tree(_rows(spark, [])).count() == 0


def _cheapest(codes: list[tuple[str, str]]) -> tuple[int, str]:
    """Try every way to keep, rename, delete and insert, for a few turns."""
    best = None
    for inserted in product(range(4), repeat=len(codes) + 1):
        if sum(inserted) > 3:
            continue
        for edits in product("DKR", repeat=len(codes)):
            cost, roles, audit = 2 * sum(inserted), "", ""
            for n, edit, (role, fault) in zip(inserted, edits, codes):
                roles, audit = roles + "?" * n, audit + "I" * n + edit
                cost += {"D": 3, "K": 0, "R": 2}[edit] + (fault == "truncated" and edit != "D")
                if edit != "D":
                    cost += 100 * (fault in ("blank", "duplicate"))
                    roles += role if edit == "K" else "?"
            roles, audit = roles + "?" * inserted[-1], audit + "I" * inserted[-1]
            fits = any(
                len(p) == len(roles) and all(r == q or (r == "?" and q != "s") for r, q in zip(roles, p))
                for p in ("ua" * (len(roles) // 2), "s" + "ua" * (len(roles) // 2))
                if p != "s"
            )
            if fits and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("seed", range(12))
def test_cheapest_edits_equal_trying_all(seed):
    rng = random.Random(seed)
    faults = {"sound": 0, "blank": 1, "truncated": 2, "duplicate": 3}
    codes = [(rng.choice("suuaa-"), rng.choice([*faults, "sound", "sound"])) for _ in range(rng.randrange(5))]
    letters = conversation_repair.cheapest_edits(bytes("-sua".index(r) * 4 + faults[f] for r, f in codes))
    assert letters == _cheapest(codes)[1]


def test_repair_counts_faults_and_applies_the_edits(spark):
    rows = [  # made up for the test
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"),
        (2, None, "assistant", None), (3, 5, "tool", "Done. \n"), (None, 2, "user", "Hi!"),
    ]
    turns = _rows(spark, rows)
    plans = conversation_repair.repair_plans(turns)
    found = {r.conv_id: r for r in conversation_repair.repaired_digests(turns, plans).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert tuple(found[3])[1:8] == (0, 0, 0, 0, 0, 3, "D")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 2, "KI")
    texts = {1: "system:Be brief.\nuser:Why?\nassistant:Because", 2: "", 3: "", None: "user:Hi!\nassistant:"}
    assert {c: r.repaired_sha256 for c, r in found.items()} == {c: hashlib.sha256(t.encode()).hexdigest() for c, t in texts.items()}
    mended = conversation_repair.repaired_turns(turns, plans).where("conv_id IS NULL").orderBy("turn").collect()
    assert [tuple(r) for r in mended] == [(None, 0, "user", "Hi!"), (None, 1, "assistant", "")]
    assert conversation_repair.repair_plans(_rows(spark, [])).count() == 0


def test_repaired_conversations_are_sound(spark):
    turns = _rows(spark, _made_up_turns(2))
    repaired = conversation_repair.repaired_turns(turns, conversation_repair.repair_plans(turns))
    roles = defaultdict(str)
    for r in repaired.orderBy("conv_id", "turn").collect():
        roles[r.conv_id] += r.role[0]
    assert roles and all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def _linked(rows, threshold):
    """Links and smallest reachable ids, by comparing all pairs."""
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: set() for i in range(len(rows))}
    for i in usable:
        for j in usable:
            (_, a, x), (_, b, y) = rows[i], rows[j]
            if i != j and x == y and len(a) == len(b) and np.dot(a, b) >= threshold * np.linalg.norm(a) * np.linalg.norm(b):
                near[i].add(j)
    out = []
    for i, (own, _, _) in enumerate(rows):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(near[k] for k in new)) - reached
            reached |= new
        least = min((rows[k][0] for k in reached if rows[k][0] is not None), default=None)
        out.append((own, len(near[i]), least, own == least))
    return out


@pytest.mark.parametrize("block", [embedding_links.BLOCK, 16])
def test_linked_embeddings_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)  # 16 splits the cells of large groups
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    group = np.repeat([0, 1, 2], [150, 60, 10]), rng.integers(3, 40, 150)
    vectors = centres[np.concatenate(group)] + 0.12 * rng.standard_normal((370, 32))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += rows[:20] + [(900 + i, [2 * x for x in r[1]], r[2]) for i, r in enumerate(rows[:5])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf"), *[1.0] * 31], [None, *[1.0] * 31], [1.0, 2.0], [1.0, 2.1]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 0), (2000, rows[0][1], None), (None, [0.0], 1)]
    given = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, embedding array<double>, label int, node int, space string")
    got = [tuple(r) for r in embedding_links.link_embeddings(given, 0.93).collect()]
    expected = _linked(rows, 0.93)
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert embedding_links.link_embeddings(given.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(6)
    one, other = rng.standard_normal((2, 1500, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9301 * one + np.sqrt(1 - 0.9301**2) * other
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([one, near]))]
    found = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links > 0").count() >= 0.995 * len(rows)

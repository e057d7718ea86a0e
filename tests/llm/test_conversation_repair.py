"""Repairs of conversations against all possible edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from aerolake.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string, repeated string"
SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    """First fault of each turn ``(turn, role, text)``."""
    seen, out = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else
                   "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def all_repairs(turns):
    """Every audit with its cost and repaired turns. Between two turns, two inserts are as good as more."""
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    per_turn = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        late = 5 * (fault == "truncated")
        per_turn.append([("D", 2, None)] + ([] if fault in ("blank", "duplicate") else [
            ("K", late, (role, text)), ("R", 1 + late, ("user", text)), ("R", 1 + late, ("assistant", text))]))
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        for edits in itertools.product(*per_turn):
            audit, cost, kept = "", 0, []
            for gap, edit in itertools.zip_longest(gaps, edits):
                audit += "I" * len(gap)
                cost += 5 * len(gap)
                kept += [({"u": "user", "a": "assistant"}[g], "") for g in gap]
                if edit:
                    audit, cost = audit + edit[0], cost + edit[1]
                    kept += [edit[2]] if edit[2] else []
            if SOUND.fullmatch("".join(r[:1] or "?" for r, _ in kept)):
                yield cost, audit, kept


def expected(turns):
    cost, audit, kept = min(all_repairs(turns), key=lambda x: x[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    found, initials = faults(turns), [r[:1] for _, r, _ in turns]
    return ((max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0),
            found.count("blank"), found.count("duplicate"), found.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()), kept


def in_order(turns):
    return sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))


def test_small_conversations_get_the_first_of_the_cheapest_repairs(spark):
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", "é", "x.", None, "Long. " * 2000]
    talks = {i: [(rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(roles), rng.choice(texts))
                 for _ in range(rng.randrange(1, 4))] for i in range(120)}
    rows = [(i, *turn, "x", "y") for i, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in cr.audit_conversations(table).collect()}
    kept = {}
    for r in sorted(cr.repaired_turns(table).collect()):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, turns in talks.items():
        want, repaired = expected(in_order(turns))
        assert got[i] == want, turns
        assert kept.get(i, []) == repaired


def cheapest_from_the_end(turns):
    """Cost and audit by the least cost of all that follows: a plain way that compares no audits."""
    steps = {"": "su", "s": "u", "u": "a", "a": "u"}
    found, ahead = faults(turns), [{"": 0, "a": 0, "u": 5, "s": 10}]
    for (_, role, _), fault in zip(reversed(turns), reversed(found)):
        costs = {}
        for end in steps:
            ways = [2 + ahead[-1][end]]
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                ways += [late + ahead[-1][n] for n in steps[end] if n == role[:1]]
                ways += [late + 1 + ahead[-1][n] for n in steps[end] if n != "s"]
            costs[end] = min(ways)
        for _ in range(2):
            for end in steps:
                costs[end] = min([costs[end]] + [5 + costs[n] for n in steps[end] if n != "s"])
        ahead.append(costs)
    ahead.reverse()
    end, at, audit = "", 0, ""
    while at < len(turns) or ahead[at][end]:
        left = ahead[at][end]
        new = "a" if end == "u" else "u"
        options = []
        if at < len(turns):
            late = 5 * (found[at] == "truncated")
            role = turns[at][1][:1]
            options.append(("D", 2, end, 1))
            if found[at] not in ("blank", "duplicate"):
                if role in steps[end]:
                    options.append(("K", late, role, 1))
                options.append(("R", 1 + late, new, 1))
        options.append(("I", 5, new, 0))
        letter, _, end, step = min(o for o in options if o[1] + ahead[at + o[3]][o[2]] == left)
        audit, at = audit + letter, at + step
    return ahead[0][""], audit


@pytest.mark.parametrize("base", [cr._BASE, 1])  # a base of 1 makes many different audits share a hash
def test_long_conversations_and_equal_hashes(base, monkeypatch):
    monkeypatch.setattr(cr, "_BASE", base)
    rng = random.Random(3)
    for trial in range(60):
        odds = rng.choice([(8, 1, 1, 1), (1, 1, 6, 1), (2, 2, 2, 2), (1, 9, 1, 1)])
        turns = []
        for i in range(rng.choice([5, 40, 900])):
            kind = rng.choices(["sound", "cut", "other", "blank"], odds)[0]
            role = ("user", "assistant")[i % 2] if kind == "sound" else rng.choice(["user", "assistant", "system", "x"])
            turns.append((i, role, {"cut": f"t{i}", "blank": " "}.get(kind, f"t{rng.randrange(2000)}.")))
        repeated = [f == "duplicate" for f in faults(turns)]
        counts = {}
        audit = "".join(e[0] for e in cr._edits(((*t, r) for t, r in zip(turns, repeated)), counts))
        assert (counts["cost"], audit) == cheapest_from_the_end(turns)


def test_settled_turns_are_not_kept():
    repair = cr.Repair()
    for i in range(20_000):
        list(repair.add(("user", "assistant")[i % 2], f"t{i}.", False))
        repair.delete()
    assert len(repair.turns) <= 2 * cr._SETTLE


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.audit_conversations(none).collect() == [] == cr.repaired_turns(none).collect()
    row, = cr.audit_conversations(spark.createDataFrame([(None, None, None, None, "", "")], SCHEMA)).collect()
    assert (row.conv_id, row.blank, row.audit) == (None, 1, "D")

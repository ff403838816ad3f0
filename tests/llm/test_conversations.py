import hashlib
import random
import re
from itertools import product

from rillet.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")


def best_edits(turns):
    """Least cost and ASCII-least audit of turns (initial, fault), by trying all edits."""
    best = {("", ""): 0}  # (audit, role initials) -> cost
    inserts = ["".join(x) for n in range(4) for x in product("ua", repeat=n)]
    sound_start = re.compile(r"(s?(ua)*u?)?")

    def extended(found, options):
        out = {}
        for (audit, roles), cost in found.items():
            for letters, added, more in options:
                key = audit + letters, roles + added
                if sound_start.fullmatch(key[1]) and cost + more < out.get(key, 1 << 30):
                    out[key] = cost + more
        return out

    gaps = [("I" * len(x), x, 2 * len(x)) for x in inserts]
    for initial, fault in turns:
        options = [("D", "", 3)]
        if fault not in ("blank", "duplicate"):
            more = int(fault == "truncated")
            options += [("K", initial, more), ("R", "u", 2 + more), ("R", "a", 2 + more)]
        best = extended(extended(best, gaps), options)
        least = min(best.values())
        best = {key: cost for key, cost in best.items() if cost <= least + 8}
    best = {key: cost for key, cost in extended(best, gaps).items() if SOUND.fullmatch(key[1])}
    return min((cost, audit) for (audit, _), cost in best.items())


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    for _ in range(400):
        turns = [(rng.choice("suuaa x"), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(rng.randint(0, 6))]
        audit, state, total = "", C.START, 0
        for (_, fault), (edits, state) in zip(turns, C.walk(turns, C.END, C.START)):
            audit, total = audit + edits, total + C.cost(edits, fault)
        end = C._edit(None, C.END, state)[0]
        assert (total + C.cost(end, ""), audit + end) == best_edits(turns), turns


def plain(rows):
    """The report of one conversation's rows (turn, role, text), worked out row by row."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    digest = lambda r, x: hashlib.sha256(f"{len(r)}:{r}{x}".encode()).digest()
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1][:1], digest(*row[1:])))
    seen, turns = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        turns.append((role[:1] or " ", "blank" if not shown else "duplicate" if (role, text) in seen else
                      "truncated" if shown[-1] not in ".!?" else ""))
        seen.add((role, text))
    cost, audit = best_edits(turns)
    repaired, left = [], iter(rows)
    for edit in audit:
        if edit == "I":
            repaired.append(None)
            continue
        _, role, text = next(left)
        if edit != "D":
            repaired.append((role if edit == "K" else None, text))
    lines, state = [], "a"
    for made in repaired:
        role, text = made or (None, "")
        role = role or {"a": "user", "s": "user", "u": "assistant"}[state]
        state = role[0]
        lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    kinds = [fault for _, fault in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[kinds.count(k) for k in ("blank", "duplicate", "truncated")],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    """Made-up turns with nulls, odd roles, copies, repeated numbers and blank texts."""
    rng = random.Random(4)
    texts = ["Hello there.", "What is it?", "It is", "", " \n", None, "Fine!  ", "one. two", "Yes."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, "User", ""])
            row = (conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), role, rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def test_report_equals_a_plain_one(spark):
    rows = made_up_conversations()
    turns = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 0, "user", "Hi.", "x")],
                                  "conv_id long, turn int, role string, text string, digest string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in C.report(turns).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv in found:
        assert found[conv] == plain([r[1:] for r in rows if r[0] == conv]), conv
    assert C.report(turns.limit(0)).collect() == []


def test_a_long_conversation_is_shared_by_partitions(spark):
    rng = random.Random(8)
    long = [("big", i, rng.choice(["user", "user", "assistant", "system"]), rng.choice([f"No {i}.", f"No {i}", "Same.", " "]))
            for i in range(3000)]
    rows = [("a", 0, "user", "Hi."), ("a", 1, "assistant", "Hi."), *long, ("c", 0, "user", "Well?")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    edits = C.edits(turns)
    assert edits.where("conv_id = 'big'").selectExpr("place >> 40 part").distinct().count() > 4
    # One task walks through the same turns without parts.
    ordered = edits.where("conv_id = 'big'").orderBy("place").collect()
    whole = [t for r in ordered for t in [(r.initial, r.fault)] * r.copies]
    steps = list(C.walk(whole, C.END, C.START))
    audit = "".join(edit for edit, _ in steps) + C._edit(None, C.END, steps[-1][1])[0]
    found = {r.conv_id: r for r in C.report(turns).collect()}
    assert found["big"].audit == audit and found["big"].cost == C.backward(whole, C.END)[C.START]
    assert (found["a"].audit, found["c"].audit, found["c"].cost) == ("KK", "KI", 2)

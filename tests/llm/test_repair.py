"""Conversation repair against a search through all possible edits, on short made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from playmetrics.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Least (cost, audit, repaired lines) of all edits with up to two insertions in each gap."""
    found = faults(rows)
    choices = ["D" if f in ("blank", "duplicate") else "DKR" for f in found]
    best = None
    for edits in itertools.product(*choices):
        for added in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "I" * added[0] + "".join(e + "I" * n for e, n in zip(edits, added[1:], strict=True))
            cost, row, pattern = 2 * audit.count("I"), 0, ""
            for edit in audit:
                pattern += {"I": ".", "R": "[ua]", "D": ""}.get(edit) if edit != "K" else ""
                if edit != "I":
                    cost += {"K": 0, "R": 2, "D": 3}[edit] + (edit != "D" and found[row] == "truncated")
                    pattern += re.escape(rows[row][0][:1] or " ") if edit == "K" else ""
                    row += 1
            if best and (cost, audit) >= best[:2]:
                continue
            n = len(audit) - audit.count("D")
            for roles in {"", "ua" * (n // 2), "s" + "ua" * (n // 2)}:
                if len(roles) != n or roles == "s" or not re.fullmatch(pattern.replace(".", "[ua]"), roles):
                    continue
                lines, row, at = [], 0, 0
                for edit in audit:
                    if edit != "D":
                        role, text = (ROLES[roles[at]], "") if edit == "I" else rows[row]
                        lines.append(f"{role if edit == 'K' else ROLES[roles[at]]}:{text}")
                        at += 1
                    row += edit != "I"
                best = (cost, audit, "\n".join(lines))
    return best


def conversations(n: int, longest: int):
    """Made-up conversations with roles and texts of all kinds."""
    rng = random.Random(5)
    return [[(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
              rng.choice(["Yes.", "No!\n", "so what", " \t", "", "Go on? ", "a "]))
             for _ in range(rng.randint(1, longest))] for _ in range(n)]


def test_cheapest_edits():
    for rows in conversations(150, 4) + [[("user", "Hi.")] * 3, [("system", "Hi.")]]:
        one = repair.Repair()
        edits = [e for row, fault in zip(rows, faults(rows), strict=True) for e in one.add(*row, fault)]
        edits += one.finish()
        audit = "".join(letter * times for letter, times, *_ in edits)
        text = "\n".join(f"{role}:{text}" for *_, role, text in edits if text is not None)
        assert (sum(e[2] for e in edits), audit, text) == cheapest(rows), rows


def test_open_part_stays_small():
    one, nodes = repair.Repair(), []
    for i in range(20_000):
        # Long runs that must go, between turns that may stay.
        row = ("user", "same", "duplicate") if i % 1000 else (("user", "assistant")[i // 1000 % 2], f"{i}.", None)
        list(one.add(*row))
        seen, todo = 0, [one.root]
        while todo:
            seen += 1
            todo += todo.pop().after
        nodes.append(seen)
    assert max(nodes) < 50


def test_report(spark):
    rows = [(None if c == 1 else c, None if t == 0 and c % 3 == 0 else t + (t > 2), role, text, "x")
            for c, turns in enumerate(conversations(40, 4)) for t, (role, text) in enumerate(turns)]
    rows += [(2, 0, None, None, "x"), (2, 0, None, "Odd.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    ids = turns.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long"))
    found = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    assert set(found) == {r[0] for r in rows} | {99}
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[99]) == (99, 0, 0, 0, 0, 0, 0, "", nothing)
    for conv_id in set(found) - {99}:
        mine = sorted((t is not None, t or 0, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conv_id)
        numbers, lines = [m[1] for m in mine if m[0]], [m[2:] for m in mine]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        kinds = faults(lines)
        breaks = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(lines))
        cost, audit, text = cheapest(lines)
        assert tuple(found[conv_id])[1:] == (
            gaps, kinds.count("blank"), kinds.count("duplicate"), kinds.count("truncated"), breaks, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())
    assert repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0

import hashlib
import random
import re
from functools import cache

from varloom.llm import conversation_repair
from varloom.llm.conversation_repair import cheapest_edits, conversation_repairs, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, place string, at int"


def plain_repair(rows):
    """Cost, audit and repaired lines by trying every edit; rows are (role, text, fault)."""
    @cache
    def best(i, said):
        options = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", said) else []
        # Only the last role and whether anything was said matter, so said stays short.
        new = {"": "u", "s": "u", "u": "a", "a": "u"}[said[-1:]]
        then = lambda role: "sua"[:{"s": 1, "u": 2, "a": 3}[role]] if said[:1] == "s" or role == "s" else "ua"[:{"u": 1, "a": 2}[role]]
        name = {"u": "user", "a": "assistant"}[new]
        steps = []
        if i < len(rows):
            role, text, fault = rows[i]
            stays = fault == "truncated"
            steps.append((3, "D", i + 1, said, ()))
            if fault not in ("blank", "duplicate"):
                steps.append((2 + stays, "R", i + 1, then(new), (f"{name}:{text}",)))
                if role[:1] == new or role[:1] == "s" and not said:
                    steps.append((stays, "K", i + 1, then(role[0]), (f"{role}:{text}",)))
        return options, steps, ("I", then(new), (f"{name}:",))

    # Edits cost 0 only when they use up a turn, so at most three turns in a row are ever put in.
    @cache
    def solve(i, said, inserted):
        options, steps, insert = best(i, said)
        options = list(options)
        for cost, letter, j, after, line in steps:
            rest = solve(j, after, 0)
            options.append((cost + rest[0], letter + rest[1], line + rest[2]))
        if inserted < 3:
            rest = solve(i, insert[1], inserted + 1)
            options.append((2 + rest[0], "I" + rest[1], insert[2] + rest[2]))
        return min(options, default=(10 ** 9, "", ()))
    return solve(0, "", 0)


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns} - {None}
    cost, audit, lines = plain_repair(tuple(rows))
    faults = [fault for _, _, fault in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations(count):
    """Made-up turns with every kind of fault."""
    random.seed(count)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Long text, éß.  \n", "trailing. x"]
    return {conv: [(random.choice([None, *range(8)]), random.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
                    random.choice(texts)) for _ in range(random.choice([1, 2, 3, 5, 8]))] for conv in range(count)}


def test_reports_match_every_possible_repair(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 3)
    talks = made_up_conversations(250)
    table = spark.createDataFrame([(conv, *turn, "x", 1) for conv, turns in talks.items() for turn in turns], SCHEMA)
    conversations = spark.createDataFrame([(conv,) for conv in [*talks, 999, 999]], "conv_id bigint")
    found = conversation_repairs(table.repartition(5), conversations).collect()
    assert len(found) == len(talks) + 1
    for row in found:
        assert tuple(row)[1:] == plain_report(talks.get(row.conv_id, [])), talks.get(row.conv_id)


def test_repaired_turns_follow_the_grammar(spark):
    talks = made_up_conversations(60)
    table = spark.createDataFrame([(conv, *turn, "x", 1) for conv, turns in talks.items() for turn in turns], SCHEMA)
    repaired = {}
    for row in sorted(repaired_turns(table).collect()):
        assert row.place == len(repaired.setdefault(row.conv_id, []))
        repaired[row.conv_id].append(row)
    for rows in repaired.values():
        assert re.fullmatch("s?(ua)+", "".join(row.role[0] for row in rows))
        assert all((row.edit == "I") == (row.text == "") for row in rows)


def test_endings_are_worked_out_once(monkeypatch):
    made = []
    node_before = conversation_repair.node_before
    monkeypatch.setattr(conversation_repair, "node_before", lambda letter, node: made.append(letter) or node_before(letter, node))
    signatures = sorted(["suaua", "uaua", "ua", "xua", "", "uaU"], key=lambda s: s[::-1])
    solved = dict((s, (cost, audit)) for part in cheapest_edits([[(s,)] for s in signatures]) for s, cost, audit in part)
    assert len(made) == len({s[i:] for s in signatures for i in range(len(s))})
    assert solved[""] == (0, "") and solved["xua"] == (3, "DKK") and solved["suaua"] == (0, "KKKKK")


def test_long_and_missing_conversations(spark):
    turns = [(7, i, ["user", "assistant"][i % 2], f"Turn {i}.", "", 0) for i in range(20_000)]
    row, = conversation_repairs(spark.createDataFrame(turns, SCHEMA)).collect()
    assert (row.cost, row.audit, row.duplicate, row.illegal, row.gaps) == (0, "K" * 20_000, 0, 0, 0)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{t[2]}:{t[3]}" for t in turns).encode()).hexdigest()
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(none).count() == 0 and repaired_turns(none).count() == 0

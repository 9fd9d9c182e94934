"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of turn.

A good conversation is empty, or an optional system turn and then user and
assistant turns by turns. Each conversation is written as a signature, one
letter for the role and the fault of each turn. What a repair costs from some
turn on depends only on the letters that follow, so all conversations share
one automaton whose nodes are the different endings of signatures. For every
node and every state of the grammar, the cheapest way to the end is worked out
once, from the end on. Signatures are sorted by their endings, so each task
holds one path of the automaton at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.llm.texts import saved, text_rows
from varloom.plans.sizing import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# A turn that was cut off costs this much more if it stays.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}

# States of the grammar by the last role: which role may follow, and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
# The role that an inserted or changed turn gets, by state.
NEW_ROLE = ("u", "u", "a", "u")

# Signature letters: a role's initial, in upper case if the turn is cut off. Other roles, and turns that must go:
OTHER_ROLE, OTHER_TRUNCATED, MUST_GO = "-", "_", "x"
# Turns gathered into one piece of a signature; pieces are joined per conversation.
PIECE = 4096

Node = tuple[list[int], list[str]]


def _with_inserts(costs: list[float], edits: list[str]) -> Node:
    """A node's costs and first edits per state, once turns may also be inserted before it."""
    for _ in FOLLOWS:
        for state, role in enumerate(NEW_ROLE):
            option = COST[INSERT] + costs[FOLLOWS[state][role]], INSERT
            costs[state], edits[state] = min((costs[state], edits[state]), option)
    return costs, edits


def last_node() -> Node:
    return _with_inserts([0 if state in COMPLETE else float("inf") for state in range(4)], ["", "", "", ""])


def node_before(letter: str, following: Node) -> Node:
    """The node whose first letter is ``letter`` and whose rest is ``following``.

    Edits of equal cost start with different letters, so the least first
    letter gives the least list of edits.
    """
    after, costs, edits = following[0], [], []
    stays = TRUNCATED_COST if letter.isupper() or letter == OTHER_TRUNCATED else 0
    for state, role in enumerate(NEW_ROLE):
        options = [(COST[DELETE] + after[state], DELETE)]
        if letter != MUST_GO:
            options.append((COST[REROLE] + stays + after[FOLLOWS[state][role]], REROLE))
            if letter.lower() in FOLLOWS[state]:
                options.append((COST[KEEP] + stays + after[FOLLOWS[state][letter.lower()]], KEEP))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    return _with_inserts(costs, edits)


def cheapest_edits(parts: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    """``(signature, cost, audit)`` of signatures that come in the order of their reversed letters."""
    path, before = [last_node()], ""
    for rows in parts:
        solved = []
        for (signature,) in rows:
            ending = signature[::-1]
            shared = next((i for i, (x, y) in enumerate(zip(ending, before)) if x != y), min(len(ending), len(before)))
            del path[shared + 1:]
            for letter in ending[shared:]:
                path.append(node_before(letter, path[-1]))
            before = ending
            solved.append((signature, path[-1][0][START], "".join(edit for edit, _ in _walk(signature, path))))
        yield solved


def _walk(signature: str, path: list[Node]) -> Iterator[tuple[str, int]]:
    state, left = START, len(signature)
    while edit := path[left][1][state]:
        if edit == KEEP:
            state = FOLLOWS[state][signature[-left].lower()]
        elif edit != DELETE:
            state = FOLLOWS[state][NEW_ROLE[state]]
        left -= edit != INSERT
        yield edit, state


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns stored in order: ``at`` grows over each conversation. A large one is spread over several tasks."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    return saved(
        turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                     role.alias("role"), text.alias("text"))
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("*", F.monotonically_increasing_id().alias("at"), (bare == "").alias("blank"),
                (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("truncated"),
                F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))).alias("content")), "turns")


def _signed(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its signature and what is wrong with it."""
    turns = ordered.withColumn("initial", F.substring("role", 1, 1)).drop("role", "text")
    repeats = (turns.where("not blank").groupBy("conv_id", "content").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    duplicate = ~F.col("blank") & F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    known = F.col("initial").isin("s", "u", "a")
    initial = F.when(known, F.col("initial")).otherwise(OTHER_ROLE)
    letter = (F.when(F.col("blank") | F.col("duplicate"), MUST_GO)
              .when(F.col("truncated"), F.when(known, F.upper("initial")).otherwise(OTHER_TRUNCATED)).otherwise(initial))

    def count(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    def joined(items: str, field: str) -> Column:
        return F.array_join(F.transform(items, lambda item: item[field]), "")

    pieces = (turns.join(repeats, ["conv_id", "content"], "left").withColumn("duplicate", duplicate)
              .groupBy("conv_id", F.expr(f"at div {PIECE}").alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("at", letter.alias("letter"), initial.alias("initial")))).alias("items"),
                   count("blank").alias("blank"), count("duplicate").alias("duplicate"),
                   count("truncated and not blank and not duplicate").alias("truncated"))
              .withColumns({"signature": joined("items", "letter"), "initials": joined("items", "initial")}))
    whole = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("piece", "signature", "initials"))).alias("items"),
        *(F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))
    gaps = (ordered.select("conv_id", "turn").distinct().groupBy("conv_id")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    # An empty match before every pair of neighbours that may not follow each other.
    illegal = F.regexp_count(joined("items", "initials"), F.lit("(?=..)(?!su|ua|au)")).cast("bigint")
    return saved(whole.join(gaps, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"),
        joined("items", "signature").alias("signature")), "signatures")


def _solved(signed: DataFrame) -> DataFrame:
    """``signed`` with the cost and the audit of the cheapest repair."""
    reverse = F.reverse("signature")
    distinct = signed.select("signature").distinct().repartitionByRange(reverse).sortWithinPartitions(reverse)
    solved = saved(text_rows(distinct, cheapest_edits, "signature string, cost bigint, audit string"), "audits")
    return signed.join(broadcast_if_small(solved), "signature").drop("signature")


def _apply(parts: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    """Repaired turns of conversations that come one after another, each as its audit and then its turns in order."""
    conversation = None
    for rows in parts:
        repaired = []
        for conv_id, at, turn, role, text, audit in rows:
            if at < 0:
                conversation, edits, done, place, state = conv_id, audit, 0, 0, START
            else:
                edit = edits[done]
                done += 1
                if edit != DELETE:
                    new = NEW_ROLE[state] if edit == REROLE else role[0]
                    state = FOLLOWS[state][new]
                    repaired.append((conversation, place, turn, ROLES[new] if edit == REROLE else role, text, edit))
                    place += 1
            # Turns inserted before the next one, or at the end.
            while done < len(edits) and edits[done] == INSERT:
                new = NEW_ROLE[state]
                state = FOLLOWS[state][new]
                repaired.append((conversation, place, None, ROLES[new], "", INSERT))
                place, done = place + 1, done + 1
        yield repaired


def _repaired(ordered: DataFrame, solved: DataFrame) -> DataFrame:
    nothing = F.lit(None)
    audits = solved.select("conv_id", F.lit(-1).cast("bigint").alias("at"), nothing.cast("bigint").alias("turn"),
                           nothing.cast("string").alias("role"), nothing.cast("string").alias("text"), "audit")
    rows = (ordered.select("conv_id", "at", "turn", "role", "text", nothing.cast("string").alias("audit")).unionByName(audits)
            .repartition("conv_id").sortWithinPartitions("conv_id", "at"))
    return text_rows(rows, _apply, "conv_id bigint, place bigint, turn bigint, role string, text string, edit string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair: ``(conv_id, place, turn, role, text, edit)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    in the order of their number (nulls first), then role, then text. A null
    role or text is empty. ``place`` counts from 0; ``edit`` is K for a turn
    that was kept, R for one given another role and I for an empty one put in,
    which has no turn number. Conversations that lose all turns have no rows.
    """
    ordered = _ordered(turns)
    return _repaired(ordered, _solved(_signed(ordered)))


def _digests(parts: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    conversation, digest = None, None
    for rows in parts:
        done = []
        for conv_id, role, text in rows:
            if conv_id != conversation:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield done
    if digest:
        yield [(conversation, digest.hexdigest())]


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and a digest of the repaired text.

    A turn is ``blank``, else a ``duplicate`` of an earlier one with its role
    and text, else ``truncated`` if it does not end in a full stop,
    exclamation mark or question mark. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other. ``audit``
    lists the edits of the repair by their initials (D, I, K, R), the least in
    alphabetical order of those with the least ``cost``. ``repaired_sha256`` is
    the digest of the repaired turns as lines of ``role:text``. Conversations
    of the table ``conversations`` that have no turns get a row without faults.
    The digest reads a conversation's turns one after another in one task, and
    holds one batch of them at a time; all else divides large conversations.
    """
    ordered = _ordered(turns)
    solved = saved(_solved(_signed(ordered)), "repairs")
    digests = text_rows(_repaired(ordered, solved).select("conv_id", "role", "text"), _digests,
                        "conv_id bigint, repaired_sha256 string")
    report = solved.join(digests, "conv_id", "left")
    if conversations is not None:
        report = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().join(report, "conv_id", "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select("conv_id", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in numbers),
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

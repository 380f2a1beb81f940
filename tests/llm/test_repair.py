"""Conversation repair against a search over all cheap edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from cardwatch.llm.repair import Search, Steps, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, fault string, block string"


def brute(turns: list[tuple[str, str]]) -> dict:
    """Cheapest edits by trying them in the order of cost, then letters."""
    faults = []
    for i, (role, text) in enumerate(turns):
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in turns[:i] else "truncated" if end not in ".!?" else "")
    queue = [(0, "", 0, ())]
    while True:
        cost, letters, i, said = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in said)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            whole = "\n".join(f"{role}:{text}" for role, text in said)
            return {"cost": cost, "audit": letters, "repaired_sha256": hashlib.sha256(whole.encode()).hexdigest()} | {
                fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, said))
            if faults[i] in ("", "truncated"):
                more = cost + (faults[i] != "")
                heapq.heappush(queue, (more, letters + "K", i + 1, (*said, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (more + 2, letters + "R", i + 1, (*said, (role, turns[i][1]))))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, letters + "I", i, (*said, (role, ""))))


@pytest.mark.parametrize("block", [4096, 3])
def test_repair_equals_brute_force(spark, block):
    rng = random.Random(9)
    chats = {c: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice(["Yes.", "No!", "And", " \n", "", "Why? ", "Ü.\x0b", "x\xa0", f"{c}{i}."])) for i in range(c % 8)] for c in range(150)}
    rows = [(c, t, role, text, "", "") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r.asDict() for r in summarise_repairs(repair_conversations(
        spark.createDataFrame(rows, SCHEMA), block)).collect()}
    assert set(found) == {c for c, turns in chats.items() if turns}
    for c, turns in chats.items():
        if turns:
            illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
            assert found[c] == {"conv_id": c, "gaps": 0, "illegal": illegal} | brute(turns), turns


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hi.", "", ""), (1, 7, "user", "Hi.", "", ""), (1, 3, None, None, "", ""), (1, 3, "assistant", "Yes.", "", ""),
            (1, 3, "assistant", "Yes.", "", ""), (2, None, None, None, "", ""), (None, 5, "user", "A.", "", ""), (None, 6, "assistant", "B.", "", "")]
    chats = spark.createDataFrame(rows, SCHEMA)
    for block in (4096, 2):
        found = {r.conv_id: r for r in summarise_repairs(repair_conversations(chats, block)).collect()}
        assert (found[1].audit, found[1].gaps, found[1].blank, found[1].duplicate) == ("KDKDD", 3, 1, 2)
        assert (found[2].audit, found[2].gaps, found[None].audit) == ("D", 0, "KK")
    assert summarise_repairs(repair_conversations(chats.limit(0))).count() == 0


def test_settled_turns_leave_the_search():
    search, rng, most, letters = Search(0, Steps()), random.Random(3), 0, ""
    for i in range(20_000):
        for _, edit in search.add((i,), rng.choice("uuuaaas"), rng.choice(["", "", "truncated", "blank"])):
            letters += edit
        most = max(most, len(search._open))
    settled, last = search.end(None)
    letters += "".join(edit for _, edit in settled) + last
    assert most < 200 and len(letters) - letters.count("I") == 20_000

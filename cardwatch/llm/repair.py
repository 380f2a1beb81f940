"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A repaired conversation may start with a system turn; then user and assistant take turns, and the
assistant speaks last. The cheapest edits that lead there are found by a Viterbi search over the
speaker of the last turn. It keeps one path per speaker, as a tree of backpointers that counts how
many paths rest on each node. Where all paths share a node, the edits up to it are settled and
leave the tree, so a task holds only the turns that are still open.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
#: A path that costs more than this above the cheapest can't win: the cheapest could take over all its
#: later edits by deleting a system turn and inserting one turn.
DETOUR = 5
#: Turns of a conversation that one task reads as a unit; longer conversations are cut there.
BLOCK = 4096
#: Who has spoken last: nobody, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: Edits that end a conversation properly, by who has spoken last, and what they cost.
ENDINGS = {START: ("", 0), SYSTEM: ("II", 4), USER: ("I", 2), ASSISTANT: ("", 0)}
#: Rows and characters of a batch that a task passes on.
BATCH_ROWS, BATCH_CHARS = 5000, 1 << 22

Paths = tuple[tuple[int, int], ...]


def follows(state: int) -> int:
    """Who must speak after ``state``, but for a system turn at the start."""
    return ASSISTANT if state == USER else USER


def speaker(role: str, state: int) -> int | None:
    """The state after a kept turn of this role; None if it can't stand after ``state``."""
    wanted = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1])
    return wanted if wanted == follows(state) or (wanted, state) == (SYSTEM, START) else None


def choices(state: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """Edits up to and including one turn as (letters, next state, cost), in the letters' order.

    A turn may be preceded by up to two inserted ones. None are inserted before a deleted turn:
    the same letters come earlier in order behind it.
    """
    found = [(DELETE, state, 3)]
    if fault not in ("blank", "duplicate"):
        before = [state, follows(state), follows(follows(state))]
        for n, now in enumerate(before):
            cost = 2 * n + (fault == "truncated")
            found.append((n * INSERT + REROLE, follows(now), cost + 2))
            if (kept := speaker(initial, now)) is not None:
                found.append((n * INSERT + KEEP, kept, cost))
    return sorted(found)


def best(options: list[tuple[int, int, object]]) -> tuple[Paths, int, list]:
    """The cheapest option for each state that may still win, the first of those that cost the same.

    Options are (state, cost, how) in the order of their letters. Returns the paths left as
    (state, cost above the cheapest), what the cheapest costs, and how each path came about.
    """
    kept: dict[int, tuple[int, int]] = {}
    for i, (state, cost, _) in enumerate(options):
        if state not in kept or cost < kept[state][0]:
            kept[state] = cost, i
    least = min(cost for cost, _ in kept.values())
    order = sorted(((state, found) for state, found in kept.items() if found[0] <= least + DETOUR), key=lambda item: item[1][1])
    return tuple((state, cost - least) for state, (cost, _) in order), least, [options[i][2] for _, (_, i) in order]


def step(paths: Paths, initial: str, fault: str) -> tuple[Paths, int, list]:
    """Lead all paths past one turn; how: the index of the path that it continues, and its letters.

    ``paths`` stand in the order of all their letters. Two of them differ before either ends, as
    both hold an edit for each turn and end with it. So ties are settled by that order first, then
    by the new letters, which compares complete paths without reading them again.
    """
    return best([(after, cost + more, (i, letters)) for i, (state, cost) in enumerate(paths)
                 for letters, after, more in choices(state, initial, fault)])


class Steps(dict):
    """Each step that a task has met, by its arguments; few differ."""

    def __missing__(self, key: tuple[Paths, str, str]) -> tuple[Paths, int, list]:
        self[key] = found = step(*key)
        return found


class Search:
    """The edits of one stretch of a conversation that starts in ``state``."""

    def __init__(self, state: int, steps: Steps) -> None:
        self._steps = steps
        self._paths: Paths = ((state, 0),)
        self._tips: list[list] = [[None, "", 0]]  # nodes: parent, letters (None: dropped), paths that rest on it
        self._open: deque = deque()  # turns not settled, each with its nodes

    def add(self, turn: tuple, initial: str, fault: str) -> Iterator[tuple[tuple, str]]:
        """Take the next turn; yields the turns that are settled by it, each with its letters."""
        self._paths, _, how = self._steps[self._paths, initial, fault]
        tips = []
        for i, letters in how:
            self._tips[i][2] += 1
            tips.append([self._tips[i], letters, 0])
        self._drop(self._tips)
        self._tips = tips
        self._open.append((turn, tips))
        return self._settled()

    def end(self, state: int | None) -> tuple[Iterator[tuple[tuple, str]], str]:
        """Settle all turns, so that the stretch ends in ``state``; with None, so that the conversation
        ends properly. Returns them and the letters of turns that are inserted at the end."""
        if state is None:
            costs = [cost + ENDINGS[last][1] for last, cost in self._paths]
            chosen = costs.index(min(costs))
        else:
            chosen = [last for last, _ in self._paths].index(state)
        self._drop([tip for i, tip in enumerate(self._tips) if i != chosen])
        return self._settled(), ENDINGS[self._paths[chosen][0]][0] if state is None else ""

    @staticmethod
    def _drop(tips: list[list]) -> None:
        for node in tips:
            while node[2] == 0 and node[0] is not None:
                parent, node[1] = node[0], None
                parent[2] -= 1
                node = parent

    def _settled(self) -> Iterator[tuple[tuple, str]]:
        while self._open:
            turn, nodes = self._open[0]
            left = [node for node in nodes if node[1] is not None]
            if len(left) > 1:
                return
            self._open.popleft()
            left[0][0] = None
            yield turn, left[0][1]


def with_faults(chats: DataFrame, block: int) -> DataFrame:
    """Turns with ``block``, and ``fault``: blank, duplicate (said before in an earlier turn), truncated or none."""
    turns = chats.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = turns.withColumn("said", F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))
    # Nulls come before all turns, so the least of a turn's values is the earliest.
    when = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    said = (turns.groupBy("conv_id", "said").agg(F.min(when).alias("first"), F.count("*").alias("n"))
            .where("n > 1").select(F.col("conv_id").alias("c"), F.col("said").alias("s"), "first"))
    turns = turns.join(said, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")), "left")
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(trimmed == "", "blank").when(when > F.col("first"), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return turns.select("conv_id", F.floor(F.col("turn") / block).alias("block"), "turn", "role", "text", fault.alias("fault"))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, tuple]]:
    """Sorted rows (conv_id, block, turn, role, text, fault, ...) one by one, as (key of a new stretch or None, row).

    The second of two equal rows in a turn is a duplicate too.
    """
    key, before = (), None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            new = row[:2] != key
            if not new and row[2:5] == before and row[5] != "blank":
                row = (*row[:5], "duplicate", *row[6:])
            key, before = row[:2], row[2:5]
            yield key if new else None, row


def in_order(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")


def entries(turns: DataFrame) -> DataFrame:
    """How each stretch of the conversations that were cut begins (``state``) and ends (``until``).

    Each stretch is searched from every state at once, which takes no tree: only what the paths
    cost, and their order, is needed to join the stretches of a conversation.
    """
    cut = turns.groupBy("conv_id").agg(F.min("block").alias("a"), F.max("block").alias("b"), F.count_if(
        F.col("block").isNull()).alias("n")).where("a < b or n > 0").select(F.col("conv_id").alias("c"))
    turns = turns.join(cut, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            flat = [[value for path in paths for value in (path[0], path[1] + cost)] for paths, cost in ways]
            return pa.RecordBatch.from_pylist([{"conv_id": key[0], "block": key[1], "ways": flat}], schema)

        schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("ways", pa.list_(pa.list_(pa.int64())))])
        key, steps = None, Steps()
        for new, row in stretches(batches):
            if new:
                if key:
                    yield found()
                key, ways = new, [(((state, 0),), 0) for state in range(4)]
            for state, (paths, cost) in enumerate(ways):
                paths, more, _ = steps[paths, row[3][:1], row[5]]
                ways[state] = paths, cost + more
        if key:
            yield found()

    def chain(stretch: pd.DataFrame) -> pd.DataFrame:
        stretch = stretch.sort_values("block", na_position="first", ignore_index=True)
        paths, backs = ((START, 0),), []
        for ways in stretch["ways"]:
            paths, _, how = best([(int(after), cost + int(more), i) for i, (state, cost) in enumerate(paths)
                                  for after, more in zip(ways[state][::2], ways[state][1::2])])
            backs.append(([state for state, _ in paths], how))
        costs = [cost + ENDINGS[state][1] for state, cost in paths]
        at, bounds = costs.index(min(costs)), []
        for states, how in reversed(backs):
            bounds.append(states[at])
            at = how[at]
        bounds = [START, *reversed(bounds)]
        stretch["state"], stretch["until"] = bounds[:-1], pd.array([*bounds[1:-1], None], "Int64")
        return stretch[["conv_id", "block", "state", "until"]]

    ways = in_order(turns).mapInArrow(search, "conv_id long, block long, ways array<array<long>>")
    return ways.groupBy("conv_id").applyInPandas(chain, "conv_id long, block long, state int, until int")


def repair_conversations(chats: DataFrame, block: int = BLOCK) -> DataFrame:
    """The cheapest edits that give each conversation (conv_id, turn, role, text) a proper structure.

    Turns are taken in the order of ``turn`` (nulls first, ties by role and text). Keeping a turn
    costs 0, giving it to the user or assistant 2, deleting it 3, inserting an empty one 2. Blank
    turns, and those that repeat an earlier one's role and text, must be deleted; one that doesn't
    end a sentence costs 1 if it stays. Of edits that cost the same, those whose letters (D, I, K,
    R) come first in the alphabet are taken. A role counts by its first letter: s, u or a.

    Returns a row per edit: ``conv_id``, ``block`` and ``place`` (their order), ``edit`` (its
    letter), ``cost``, ``role`` and ``text`` after the edit (null if deleted), and of the original
    turn ``turn``, ``old_role`` and ``fault`` (null if inserted; '' without a fault). A null role
    or text counts as empty. Other columns are ignored; an empty table gives no edits.

    Long conversations are cut every ``block`` turns. Their parts are searched side by side from
    each state they may begin in, then joined, and so no task reads a long conversation whole.
    """
    turns = with_faults(chats, block)
    bounds = entries(turns).select(F.col("conv_id").alias("c"), F.col("block").alias("b"), "state", "until")
    turns = turns.join(bounds, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")), "left").drop("c", "b")
    names = ["conv_id", "block", "place", "edit", "cost", "role", "text", "turn", "old_role", "fault"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits(settled: Iterator[tuple[tuple, str]]) -> Iterator[tuple]:
            nonlocal state, place
            for (_, _, turn, role, text, fault, *_), letters in settled:
                for letter in letters:
                    said = ["", "system", "user", "assistant"][follows(state)]
                    place += 1
                    if letter == INSERT:
                        yield *key, place, letter, 2, said, "", None, None, None
                    elif letter == DELETE:
                        yield *key, place, letter, 3, None, None, turn, role, fault
                    else:
                        yield (*key, place, letter, 2 * (letter == REROLE) + (fault == "truncated"),
                               role if letter == KEEP else said, text, turn, role, fault)
                    if letter != DELETE:
                        state = speaker(role, state) if letter == KEEP else follows(state)

        def rows() -> Iterator[tuple]:
            nonlocal key, state, place
            search = until = None
            for new, row in stretches(batches):
                if new:
                    if search:
                        yield from finished(search, until)
                    key, place, until = new, -1, row[7]
                    state = row[6] or START
                    search = Search(state, steps)
                yield from edits(search.add(row, row[3][:1], row[5]))
            if search:
                yield from finished(search, until)

        def finished(search: Search, until: int | None) -> Iterator[tuple]:
            settled, inserted = search.end(until)
            yield from edits(settled)
            yield from edits(iter([((None,) * 6, inserted)]))

        key, state, place, steps = (), START, -1, Steps()
        held, size = [], 0
        for row in rows():
            held.append(row)
            size += len(row[6] or "")
            if len(held) == BATCH_ROWS or size > BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return in_order(turns).mapInArrow(work, "conv_id long, block long, place long, edit string, cost long, role string, "
                                            "text string, turn long, old_role string, fault string")


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in order without holding its texts.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns by fault), ``illegal`` (neighbours whose speakers can't follow each other),
    ``cost``, ``audit`` (all edits' letters) and ``repaired_sha256``, of the repaired turns as
    ``role:text``, one per line.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            gaps = last - first + 1 - distinct if distinct else 0
            values = [conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, "".join(audit), digest.hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int64() if i < 7 else pa.string()) for i, v in enumerate(values)],
                                              ["conv_id", *numbers, "audit", "repaired_sha256"])

        audit: list[str] = []
        for batch in batches:
            for conv_id, edit, more, role, text, turn, old_role, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if not audit or conv_id != conv:
                    if audit:
                        yield found()
                    conv, audit, digest, spoken = conv_id, [], hashlib.sha256(), False
                    first = last = before = None
                    distinct = illegal = cost = 0
                    counts = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
                audit.append(edit)
                cost += more
                if role is not None:
                    digest.update(f"{chr(10) * spoken}{role}:{text}".encode())
                    spoken = True
                if fault is not None:
                    counts[fault] += 1
                    illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1]
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
        if audit:
            yield found()

    edits = edits.select("conv_id", "edit", "cost", "role", "text", "turn", "old_role", "fault", "block", "place")
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place").drop("block", "place")
    return ordered.mapInArrow(work, "conv_id long, " + ", ".join(f"{n} long" for n in numbers) + ", audit string, repaired_sha256 string")

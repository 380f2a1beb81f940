"""Search for benchmark passages in documents, allowing for edits.

With a budget of k edits, one of k + 1 pieces of an item must occur unchanged wherever the
item does. All pieces are looked for in one pass over a text; each hit is then verified by
bit-parallel edit distance. Short items must occur unchanged, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.llm.components import stored

#: Characters of benchmark text that are sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000
#: Letters of scripts that write words without spaces between them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def folded(text: str) -> str:
    """The text in lower case with runs of white space as one space."""
    return " ".join(text.lower().split())


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn the item into a part of the text, and where that part ends.

    Bit vectors hold a column of the distance table (Myers 1999). None if over ``most``.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits, best = full, 0, len(item), None
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        carry = ((equal & up) + up ^ up) | equal | down
        plus, minus = down | ~(carry | up) & full, up & carry
        edits += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(carry | plus) & full, plus & carry
        if edits <= most and (best is None or edits < best[0]):
            best = edits, at
    return best


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item cut into ``edits`` + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def _spaced(c: str) -> bool:
    """Whether a character belongs to a word that white space or signs set apart; Chinese, Japanese, Thai and the like have none."""
    return (c.isalnum() or unicodedata.category(c)[0] == "M") and not UNSPACED.match(c)


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether neither end of a part of the text lies within a word."""
    return not (start > 0 and _spaced(text[start - 1]) and _spaced(text[start])
                or end < len(text) and _spaced(text[end - 1]) and _spaced(text[end]))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.toLocalIterator():
        item = folded(text or "")
        if not item:
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, item))
        size += len(item)
    if block:
        yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 24) -> DataFrame:
    """Find where documents (doc_id, text) hold benchmark items (item_id, text), in whole texts.

    An item may differ by ``error_rate`` edits per character; case and the amount of white
    space don't count. Items with fewer than ``min_chars`` characters are found only without
    edits and where they don't begin or end within a word. Returns a row for each document and item that
    meet: ``doc_id``, ``item_id``, ``edits`` (of the best match) and ``end``, the number of
    characters of the folded text up to the end of that match.

    Null texts are empty. Rows that repeat an id are each searched. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, edits int, end long"
    kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64()
    found = None
    for block in _blocks(benchmark.select("item_id", "text")):
        def search(batches: Iterator[pa.RecordBatch], items: list = block) -> Iterator[pa.RecordBatch]:
            places: dict[str, list[tuple[int, int]]] = {}
            budgets = [int(len(item) * error_rate) if len(item) >= min_chars else 0 for _, item in items]
            for n, (_, item) in enumerate(items):
                for at, piece in pieces(item, budgets[n]):
                    places.setdefault(piece, []).append((n, at))
            finder = ahocorasick.Automaton()
            for piece, where in places.items():
                finder.add_word(piece, (len(piece), where))
            finder.make_automaton()
            for batch in batches:
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                    text = folded(text or "")
                    best: dict[int, tuple[int, int]] = {}
                    tried = set()
                    for end, (length, where) in finder.iter(text):
                        for n, at in where:
                            item = items[n][1]
                            start, most = end + 1 - length - at, budgets[n]
                            if best.get(n, (1,))[0] == 0 or (n, start) in tried:
                                continue
                            if len(item) < min_chars:
                                if stands_alone(text, start, end + 1):
                                    best[n] = 0, end + 1
                                continue
                            tried.add((n, start))
                            if start >= 0 and text.startswith(item, start):
                                best[n] = 0, start + len(item)
                                continue
                            low = max(0, start - most)
                            match = best_match(item, text[low:start + len(item) + most], most)
                            if match and match[0] < best.get(n, (most + 1,))[0]:
                                best[n] = match[0], low + match[1]
                    rows += [(doc_id, items[n][0], *match) for n, match in best.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, kinds)],
                    ["doc_id", "item_id", "edits", "end"])

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null id stay."""
    hits = stored(find_benchmark(docs, benchmark).select("doc_id").distinct())
    return docs.join(hits, "doc_id", "left_anti")

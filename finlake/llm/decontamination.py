"""Benchmark decontamination by pigeonhole edit matching.

A test item of n characters may appear with up to k edits. Split into k + 1 pieces, at least one
piece of such a copy is untouched, so one Aho-Corasick pass over a text for all pieces finds every
place worth looking at. Myers' bit-parallel edit distance then decides each of them. Short items must
appear unchanged and as whole words. Case and runs of white space are levelled first, on both sides.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import read_table

#: Edits allowed per character of an item.
EDIT_SHARE = 0.05
#: Items shorter than this many characters may have no edits and must not begin or end within a word.
SHORT_CHARS = 40
#: Characters of scripts that are written without spaces between words, or with endings attached.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Characters of test items that one automaton holds; larger benchmarks take several passes.
BLOCK_CHARS = 20_000_000


def levelled(text: str | None) -> str:
    """Lower case, with single spaces for runs of white space."""
    return " ".join((text or "").lower().split())


def is_word_edge(text: str, at: int) -> bool:
    """Whether no word goes on across position ``at``."""
    around = text[max(0, at - 1):at + 1]
    return not 0 < at < len(text) or not all(c.isalnum() for c in around) or bool(_UNSPACED.search(around))


def within_distance(item: str, text: str, most: int) -> int | None:
    """Edits between ``item`` and the closest substring of ``text``, or None if above ``most``.

    Myers' algorithm: one Python integer holds a whole column of the edit matrix.
    """
    size = len(item)
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = every, 0, size, size
    for char in text:
        match = masks.get(char, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(zero | plus) & every, plus & zero
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & every, down << 1 & every
        plus, minus = down | ~(zero | up) & every, up & zero
        best = min(best, score)
        if not best:
            break
    return best if best <= most else None


class ItemMatcher:
    """Finds items (id, text) in texts, each with up to ``edit_share`` edits per character."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self._items, pieces = [], {}
        for item_id, text in items:
            text = levelled(text)
            if not text:
                continue
            edits = int(len(text) * edit_share) if len(text) >= SHORT_CHARS else 0
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((len(self._items), begin))
            self._items.append((item_id, text, edits))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        self._pieces.make_automaton()

    def found(self, text: str | None) -> list[int]:
        """Ids of the items that ``text`` holds, in ascending order."""
        if not self._items or not text:
            return []
        text, found, tried = levelled(text), set(), set()
        for end, (length, places) in self._pieces.iter(text):
            for number, begin in places:
                start = end + 1 - length - begin  # where the item would start without edits
                if number in found or (number, start) in tried:
                    continue
                tried.add((number, start))
                _, item, edits = self._items[number]
                if len(item) < SHORT_CHARS:  # its only piece is the whole item
                    if is_word_edge(text, start) and is_word_edge(text, end + 1):
                        found.add(number)
                elif start >= 0 and text.startswith(item, start) or within_distance(
                        item, text[max(0, start - edits):start + len(item) + edits], edits) is not None:
                    found.add(number)
        return sorted({self._items[number][0] for number in found})


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size. Items without an id or a text are left out."""
    block, chars = [], 0
    for item_id, text in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block or not chars:
        yield block


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``leaked_items``: ids of the test items that each text holds.

    A benchmark above one block takes one more pass over the texts per block. Null and empty texts
    hold nothing. A column of that name in ``docs`` is replaced.
    """
    found = F.array().cast("array<long>")
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = F.array_union(found, _finder(shared)(F.col("text")))
    return docs.withColumn("leaked_items", found)


_MATCHERS: dict[str, ItemMatcher] = {}


def _matcher(key: str, items: Broadcast) -> ItemMatcher:
    """The matcher of a broadcast block, built once per Python worker."""
    if key not in _MATCHERS:
        _MATCHERS.clear()
        _MATCHERS[key] = ItemMatcher(items.value)
    return _MATCHERS[key]


def _finder(items: Broadcast):
    key = uuid.uuid4().hex

    def leaked(texts: pa.Array) -> pa.Array:
        matcher = _matcher(key, items)
        return pa.array([matcher.found(text.as_py()) for text in texts], pa.list_(pa.int64()))

    return F.arrow_udf(leaked, "array<long>").asNondeterministic()


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document with the benchmark items it holds: ``doc_id, contaminated, leaked_items``."""
    found = find_items(read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark"))
    return found.select("doc_id", (F.size("leaked_items") > 0).alias("contaminated"), "leaked_items")

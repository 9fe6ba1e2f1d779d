"""Groups words with their spelling variants, one edit apart.

The vocabulary is kept as sorted lists, and each word looks up its neighbours by dynamic programming
along such a list. The rows of the edit matrix, three cells wide, are reused for all words that share
a beginning. Once a shared beginning is more than one edit away, all words that have it are skipped.

Of two words one edit apart, the first or the second half stays the same. A list of the words and
one of the reversed words therefore suffice, in which a word only visits the words that begin with
the same half. The lists are cut into ranges of bounded size, one at a time per task; a frequent
beginning just spans more ranges.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import kept, read_table

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: One in so many words of a document loses a letter.
SLIP_RATE = 97
#: Words of a sorted range, at least. Above MOST_RANGES ranges they grow instead, which bounds the
#: list of range ends that every task holds.
RANGE_WORDS = 5_000
MOST_RANGES = 100_000
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

_LATIN = bytearray(b" " * 256)
_LATIN[0xC0:] = range(0xC0, 0x100)
_LATIN[0x61:0x7B] = _LATIN[0x41:0x5B] = range(0x61, 0x7B)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of five letters or more in all texts, and how often they occur.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case. A CRC-32 of document id
    and word picks the words that lose a letter, the same one throughout a document. Null texts have
    no words; a null id counts as the text ``null``.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def batch() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for rows in batches:
            for doc_id, text in zip(rows.column("id").to_pylist(), rows.column("text")):
                # One byte per letter; all else, also beyond Latin-1, becomes a space.
                words = Counter(text.as_py().encode("latin-1", "replace").translate(bytes(_LATIN)).split())
                start = zlib.crc32(f"{doc_id}:".encode())
                for word in [w for w in words if len(w) > LEAST_LENGTH]:
                    code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if not code % SLIP_RATE:
                        at = code % len(word)
                        counts[word[:at] + word[at + 1:]] += words.pop(word)
                for word, n in words.items():
                    if len(word) > LEAST_LENGTH or len(word) == LEAST_LENGTH and zlib.crc32(
                            word if word.isascii() else word.decode("latin-1").encode(), start) % SLIP_RATE:
                        counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield batch()
                    counts.clear()
        yield batch()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("id"), "text").filter("text is not null")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _next_rows() -> tuple[int, ...]:
    """The edit-matrix row after one more letter, for every row and every set of matching cells.

    A row holds the edits that turn a word's first ``n - 1``, ``n`` and ``n + 1`` letters into the
    ``n`` letters read so far, 2 standing for more than one. It is kept as a number, eight times its
    digits in base 3; the next row stands at that number plus 1, 2 and 4 for the cells whose letter
    matches.
    """
    rows = []
    for row in range(27):
        left, middle, right = row // 9, row // 3 % 3, row % 3
        for same in range(8):
            a = min(left + (not same & 1), middle + 1, 2)
            b = min(middle + (not same & 2), right + 1, a + 1, 2)
            c = min(right + (not same & 4), b + 1, 2)
            rows.append(8 * (9 * a + 3 * b + c))
    return tuple(rows)


NEXT_ROW = _next_rows()
#: Rows of equal beginnings (1, 0, 1), and of beginnings more than one edit apart (2, 2, 2).
EQUAL, FAR = 8 * 10, 8 * 26


def padded(word: str) -> str:
    """``word`` such that the cells for its ``n``-th letter match at ``n``, ``n + 1`` and ``n + 2``."""
    return f"\0{word}\0\0\0\0"


class SortedRange:
    """A range of a sorted list of different words, with the letters that each shares with the one before it."""

    def __init__(self, words: list[str]):
        self.words = words
        self.shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:])), -1]
        # The next word that shares fewer letters: links over which whole ranges are skipped.
        self.link = [len(words)] * len(words)
        open_: list[int] = []
        for i, shared in enumerate(self.shared):
            while open_ and self.shared[open_[-1]] > shared:
                self.link[open_.pop()] = i
            open_.append(i)

    def near(self, word: str, same: int) -> Iterator[int]:
        """Places of the words one edit from ``word`` that begin with its first ``same`` letters."""
        words, shared, start, wanted = self.words, self.shared, word[:same], padded(word)
        i, end = bisect_left(words, start), bisect_right(words, start + "\U0010ffff")
        rows = {same: EQUAL}  # by letters read
        depth = same
        while i < end:
            other = words[i]
            row = rows[depth]
            for letter in other[depth:]:
                row = NEXT_ROW[row + (wanted[depth] == letter) + 2 * (wanted[depth + 1] == letter) + 4 * (wanted[depth + 2] == letter)]
                depth += 1
                if row == FAR:
                    break
                rows[depth] = row
            if row == FAR:  # nothing that begins like this is near
                i += 1
                while shared[i] >= depth:
                    i = self.link[i]
            else:
                longer = len(other) - len(word)
                if -2 < longer < 2 and row // 8 // 3 ** (longer + 1) % 3 == 1:
                    yield i
                i += 1
            depth = min(depth, max(shared[i], same))


def _half(length: int) -> int:
    """Letters at one end that a word of ``length`` shares with any near word, at the end without the edit."""
    return (length - 1) // 2


def _near_in_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours found within ranges; each range's words come first, then the words that look it up."""
    current, words, counts, listed = None, [], [], None
    for batch in batches:
        out = []
        for part, asks, backward, key, n in zip(*(column.to_pylist() for column in batch.columns)):
            if (part, backward) != current:
                current, words, counts, listed = (part, backward), [], [], None
            if not asks:
                words.append(key)
                counts.append(n)
                continue
            listed = listed or SortedRange(words)
            number, best = 0, None
            for i in listed.near(key, _half(len(key))):
                other = words[i]
                pair = (key[::-1], other[::-1]) if backward else (key, other)
                # Where both halves agree, both lists hold the pair: the forward one counts it.
                if (len(commonprefix(pair)) >= min(len(key), len(other)) // 2) != backward:
                    number += 1
                    best = min(best or (0, ""), (-counts[i], pair[1]))
            out.append((key[::-1] if backward else key, n, number, best and {"minus_n": best[0], "form": best[1]}))
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in out], kind) for i, kind in enumerate(
                [pa.string(), pa.int64(), pa.int64(), pa.struct([("minus_n", pa.int64()), ("form", pa.string())])])],
            ["word", "n", "n_near", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best``: how many words are one edit away, and the most frequent of them.

    ``words`` (``word, n``) has different words of two letters or more. Of equally frequent ones
    the first in code-point order is best; ``best`` has its name (``form``) and ``minus_n``.
    """
    spark = words.sparkSession
    listed = (words.select(F.lit(False).alias("backward"), F.col("word").alias("key"), "n")
              .unionByName(words.select(F.lit(True).alias("backward"), F.reverse("word").alias("key"), "n")))
    total = 2 * words.count()
    number = max(1, min(MOST_RANGES, -(-total // RANGE_WORDS)))
    entries = kept(listed.repartitionByRange(number, "backward", "key").withColumn("part", F.spark_partition_id()), "spelling-ranges")
    ends = sorted((r.backward, r.low, r.high, r.part) for r in entries.groupBy("backward", "part").agg(
        F.min("key").alias("low"), F.max("key").alias("high")).toLocalIterator())
    shared = spark.sparkContext.broadcast({side: [end[1:] for end in ends if end[0] == side] for side in (False, True)})

    def visited(sides: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for side, key in zip(sides.to_pylist(), keys.to_pylist()):
            ranges, start = shared.value[side], key[:_half(len(key))]
            first = bisect_left(ranges, start, key=lambda of: of[1])
            last = bisect_right(ranges, start + "\U0010ffff", key=lambda of: of[0])
            rows.append([part for low, high, part in ranges[first:last] if may_hold(low, high, key, len(start))])
        return pa.array(rows, pa.list_(pa.int32()))

    parts = F.arrow_udf(visited, "array<int>").asNondeterministic()
    lookups = entries.select(F.explode(parts("backward", "key")).alias("part"), F.lit(True).alias("asks"), "backward", "key", "n")
    rows = entries.select("part", F.lit(False).alias("asks"), "backward", "key", "n").unionByName(lookups)
    found = (rows.repartition(number, "part").sortWithinPartitions("part", "backward", "asks", "key")
             .mapInArrow(_near_in_ranges, "word string, n long, n_near long, best struct<minus_n: long, form: string>"))
    return found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def may_hold(low: str, high: str, word: str, same: int) -> bool:
    """Whether words from ``low`` to ``high`` can be one edit from ``word`` and begin with its first ``same`` letters."""
    row, wanted = EQUAL, padded(word)
    for at, letter in enumerate(commonprefix((low, high))[same:], same):
        row = NEXT_ROW[row + (wanted[at] == letter) + 2 * (wanted[at + 1] == letter) + 4 * (wanted[at + 2] == letter)]
        if row == FAR:
            return False
    return True


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for different ``words`` (``word, n``).

    ``form`` is the most frequent word one edit away, if it occurs at least twice as often. ``root`` is
    where the forms lead in the end. Counts double along the way, so it takes few steps, and each
    round of following links doubles the steps.
    """
    best_n = -F.col("best.minus_n")
    form = F.when(best_n >= 2 * F.col("n"), F.col("best.form"))
    forms = kept(near_words(words).select("word", form.alias("form"), "n", "n_near", F.when(form.isNotNull(), best_n).alias("form_n")),
                 "spelling-forms")
    links, moved = forms.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), True
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = kept(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = bool(links.filter("moved").take(1))
    return forms.join(links.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_root: str) -> DataFrame:
    """The frequent words of all documents with their usual forms: ``word, form, root, n, n_near, form_n``."""
    counts = count_words(read_table(spark, tables_root, "documents"))
    return spelling_forms(kept(counts.filter(F.col("n") >= LEAST_COUNT), "spelling-words"))

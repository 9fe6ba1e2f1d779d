"""Removal of repeated passages by a common-prefix-aware merge sort of suffixes.

Every byte is removed that a string of ``LENGTH`` bytes covers which also starts earlier: in a
document with a smaller id, or earlier in the same one. Documents are taken as UTF-8 bytes, and
strings never cross documents.

Not every suffix needs sorting. Each window of ``LENGTH`` bytes picks an anchor, the piece of
``PIECE`` bytes with the smallest hash in it; equal windows pick equal anchors. A window whose anchor
occurs once in the corpus is not repeated. The others are sorted as suffixes from their anchors,
followed by the text before the anchor read backwards, so one key holds all windows of an anchor.
Tasks sort their suffixes into runs, settle equal ones on the spot and exchange the rest
front-coded: common prefix length and remainder. A loser tree merges the runs; it compares two keys
only from the length on that both are known to share with the last winner. An anchor that occurs too
often for one task is not merged: its windows are hashed and grouped, and the first place of each
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import in_bitmap, kept, read_table, slot, slot_bitmap, slots_set
from finlake.llm.hashing import BASE, SubstringHash, mixed, powers

#: Bytes of a repeated string.
LENGTH = 100
#: Bytes of an anchor.
PIECE = 32
#: Bytes before its anchor that a window can reach.
BEFORE = LENGTH - PIECE
#: A key: up to LENGTH bytes from the anchor on and up to BEFORE bytes backwards, each with an end
#: mark that no UTF-8 text has.
WIDTH = LENGTH + BEFORE + 2
END = 0xFF
#: Size of the bitmap of repeated anchors, as a power of two.
ANCHOR_BITS = 26
#: Keys that a task sorts at a time, and keys that a merge task gets on average.
RUN_KEYS = 120_000
BUCKET_KEYS = 40_000
#: Keys of one anchor that a merge task can take; the windows of more frequent anchors are grouped.
CROWDED_KEYS = 40_000
#: Keys that are unpacked, or whose windows are hashed, at a time.
HASH_KEYS = 2_000
#: Windows of a text that are searched for anchors at a time.
PART_WINDOWS = 1 << 16

_PLACE = [("doc", np.int64), ("text_hash", np.int64), ("at", np.int64), ("low", np.int16), ("high", np.int16)]
_PIECES = "kind int, bucket int, doc long, text_hash long, start long, end long, shared binary, rests binary, places binary, windows array<long>"


class Anchors(NamedTuple):
    """Anchors of a text: position, hash, and how far before it the windows that pick it start."""

    at: np.ndarray
    hashes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_anchors(raw: np.ndarray, hasher: SubstringHash) -> Anchors:
    """The anchor of every window, each anchor once; long texts are hashed part by part."""
    windows = len(raw) - LENGTH + 1
    turns = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for begin in range(0, windows, PART_WINDOWS):
        part = raw[begin:min(begin + PART_WINDOWS, windows) + LENGTH - 1]
        begins = np.arange(len(part) - PIECE + 1)
        hashes = hasher(part, begins, begins + PIECE)
        # High half hash, low half position: the smallest is the leftmost of equal hashes.
        least = (hashes >> np.uint64(32) << np.uint64(32)) | begins.astype(np.uint64)
        span = 1
        while span < BEFORE + 1:
            step = min(span, BEFORE + 1 - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        picked = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
        turns.append((begin + first, begin + picked[first], hashes[picked[first]]))
    first, at, hashes = map(np.concatenate, zip(*turns))
    new = np.diff(at, prepend=-1) != 0  # windows of two parts can share an anchor
    first, at, hashes = first[new], at[new], hashes[new]
    last = np.r_[first[1:], windows][:len(first)] - 1
    return Anchors(at, hashes, at - last, at - first)


def anchor_keys(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sort keys of anchors, one row of ``WIDTH`` bytes each."""
    padded = np.concatenate([np.zeros(BEFORE + 1, np.uint8), raw, np.zeros(LENGTH + 1, np.uint8)])
    padded[BEFORE], padded[BEFORE + 1 + len(raw)] = END, END
    keys = np.empty((len(at), WIDTH), np.uint8)
    keys[:, :LENGTH] = sliding_window_view(padded, LENGTH)[at + BEFORE + 1]
    keys[:, LENGTH] = END
    keys[:, LENGTH + 1:-1] = sliding_window_view(padded, BEFORE)[at + 1][:, ::-1]
    keys[:, -1] = END
    return keys


def _shared_prefixes(keys: np.ndarray) -> np.ndarray:
    """Common prefix of each key with the one before it."""
    differs = keys[1:] != keys[:-1]
    return np.r_[0, np.where(differs.any(1), differs.argmax(1), WIDTH)].astype(np.uint8)


class Run:
    """A sorted run that unpacks its front-coded keys one by one."""

    __slots__ = ("key", "shared", "number", "_rest", "_prefixes", "_at", "_first")

    def __init__(self, prefixes: bytes, rests: bytes, first: int):
        self._prefixes, self._rest, self._at = prefixes, rests, 0
        self.key, self.shared, self.number, self._first = b"", 0, first - 1, first
        self.advance()

    def advance(self) -> None:
        """Go to the next key; ``shared`` is then its common prefix with the key before."""
        self.number += 1
        index = self.number - self._first
        if index == len(self._prefixes):
            self.key = None
            return
        self.shared = self._prefixes[index]
        end = self._at + WIDTH - self.shared
        self.key = self.key[:self.shared] + self._rest[self._at:end]
        self._at = end


def _common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two different keys that share ``known`` bytes."""
    low, high = known, WIDTH
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, int]]:
    """Merge runs with a loser tree: number of each key and its common prefix with the key before.

    All waiting keys know their common prefix with the last winner. Of two keys the one that shares
    more is the smaller; only with equal lengths are bytes compared, from there on. Equal keys come
    in the order of the runs.
    """
    size = 1
    while size < len(runs):
        size *= 2
    runs = runs + [None] * (size - len(runs))
    losers: list[Run | None] = [None] * size

    def play(a: Run | None, b: Run | None) -> tuple[Run | None, Run | None]:
        """Winner and loser; the loser then knows its common prefix with the winner."""
        if b is None or b.key is None:
            return a, b
        if a is None or a.key is None:
            return b, a
        if a.shared != b.shared:
            return (a, b) if a.shared > b.shared else (b, a)
        if a.key == b.key:
            winner, loser = (a, b) if a.number < b.number else (b, a)
            loser.shared = WIDTH
            return winner, loser
        winner, loser = (a, b) if a.key < b.key else (b, a)
        loser.shared = _common_prefix(a.key, b.key, a.shared)
        return winner, loser

    level = runs
    node = size
    while len(level) > 1:
        node -= len(level) // 2
        pairs = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node:node + len(pairs)] = [loser for _, loser in pairs]
        level = [winner for winner, _ in pairs]
    leaf = {id(run): size + i for i, run in enumerate(runs) if run is not None}
    winner = level[0]
    while winner is not None and winner.key is not None:
        yield winner.number, winner.shared
        node = leaf[id(winner)]
        winner.advance()
        while node > 1:
            node //= 2
            winner, losers[node] = play(winner, losers[node])


def _window_hashes(keys: np.ndarray) -> np.ndarray:
    """Hashes of all windows of some keys; column x is the window that starts x bytes before the anchor."""
    up, reach = powers(BASE, LENGTH + 1), np.arange(BEFORE + 1)
    ahead = np.cumsum((keys[:, :LENGTH] + np.uint64(1)) * up[:LENGTH], axis=1)
    back = np.zeros((len(keys), BEFORE + 1), np.uint64)
    np.cumsum((keys[:, LENGTH + 1:-1] + np.uint64(1)) * up[1:BEFORE + 1], axis=1, out=back[:, 1:])
    return mixed(mixed(ahead[:, LENGTH - 1 - reach]) + mixed(back + reach.astype(np.uint64)))


def _picked(places: np.ndarray) -> np.ndarray:
    """Which windows around each anchor pick it, by the same columns."""
    reach = np.arange(BEFORE + 1)
    return (places["low"][:, None] <= reach) & (reach <= places["high"][:, None])


def repeated_windows(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For keys in document order, which of their windows occur under an earlier key.

    Row i, column x stands for the window that starts x bytes before anchor i.
    """
    picked = _picked(places)
    names = [np.zeros(0, np.uint64)]
    for begin in range(0, len(keys), HASH_KEYS):
        names.append(_window_hashes(keys[begin:begin + HASH_KEYS])[picked[begin:begin + HASH_KEYS]])
    _, first = np.unique(np.concatenate(names), return_index=True)
    later = np.ones(int(picked.sum()), bool)
    later[first] = False
    repeated = np.zeros(picked.shape, bool)
    repeated[picked] = later
    return repeated


def _spans(repeated: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the bytes that runs of repeated windows cover."""
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, near = np.nonzero(edges == 1)
    far = np.nonzero(edges == -1)[1] - 1
    return row, places["at"][row] - far, places["at"][row] - near + LENGTH


def _rows(**columns) -> pa.RecordBatch:
    count = len(next(iter(columns.values())))
    types = {"kind": pa.int32(), "bucket": pa.int32(), "shared": pa.binary(), "rests": pa.binary(), "places": pa.binary(),
             "windows": pa.list_(pa.int64())}
    names = [field.split()[0] for field in _PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], types.get(n, pa.int64())) if n in columns else pa.nulls(count, types.get(n, pa.int64()))
         for n in names], names)


def _span_rows(places: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return _rows(kind=np.zeros(len(start), np.int32), doc=places["doc"], text_hash=places["text_hash"], start=start, end=end)


def _in_document_order(places: np.ndarray) -> np.ndarray:
    """Order of the places, each once: a row that repeats an id and a text brings the same places again."""
    order = np.lexsort((places["at"], places["text_hash"], places["doc"]))
    return order[np.r_[True, places[order[1:]] != places[order[:-1]]][:len(order)]]


def _window_rows(keys: np.ndarray, places: np.ndarray, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The hashed windows of each key, in the order of the text."""
    for begin in range(0, len(keys), HASH_KEYS):
        part = places[begin:begin + HASH_KEYS]
        windows = _window_hashes(keys[begin:begin + HASH_KEYS])[:, ::-1][_picked(part)[:, ::-1]]
        ends = np.cumsum(np.r_[0, part["high"].astype(np.int64) - part["low"] + 1])
        yield _rows(kind=np.full(len(part), 2, np.int32), bucket=buckets[begin:begin + HASH_KEYS].astype(np.int32),
                    doc=part["doc"], text_hash=part["text_hash"], start=part["at"] - part["high"],
                    windows=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(windows.view(np.int64))))


def _sorted_runs(waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Spans of keys that repeat within the run, and one front-coded run per bucket of the others.

    Negative buckets name crowded anchors, whose keys become windows.
    Takes the keys, places and buckets out of ``waiting``, so that nothing holds them twice.
    """
    keys, places, buckets = map(np.concatenate, zip(*waiting))
    waiting.clear()
    order = _in_document_order(places)
    order = order[np.argsort(keys[order].view(f"S{WIDTH}").ravel(), kind="stable")]
    keys, places, buckets = keys[order], places[order], buckets[order]
    again = _shared_prefixes(keys) == WIDTH
    rest = places[again]
    yield _span_rows(rest, rest["at"] - rest["high"], rest["at"] - rest["low"] + LENGTH)
    keys, places, buckets = keys[~again], places[~again], buckets[~again]
    crowded = np.flatnonzero(buckets < 0)
    yield from _window_rows(keys[crowded], places[crowded], buckets[crowded])
    order = np.argsort(buckets, kind="stable")[len(crowded):]
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        shared = _shared_prefixes(keys[rows])
        rests = keys[rows][np.arange(WIDTH) >= shared[:, None]]
        yield _rows(kind=[1], bucket=[int(buckets[rows[0]])], shared=[shared.tobytes()], rests=[_compressed(rests)],
                    places=[_compressed(places[rows])])


def _compressed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _decompressed(run: dict) -> dict:
    """A run as its task had it; the prefix lengths tell the sizes."""
    shared = np.frombuffer(run["shared"], np.uint8)
    sizes = {"rests": len(shared) * WIDTH - int(shared.sum(dtype=np.int64)), "places": len(shared) * np.dtype(_PLACE).itemsize}
    return {"shared": run["shared"]} | {name: pa.decompress(run[name], size, "zstd", asbytes=True) for name, size in sizes.items()}


def _merged_spans(runs: list[dict]) -> pa.RecordBatch:
    """Spans of the repeated windows among all runs of a bucket."""
    runs = [_decompressed(run) for run in runs]
    places = np.concatenate([np.frombuffer(run["places"], _PLACE) for run in runs])
    starts = np.cumsum([0, *(len(run["shared"]) for run in runs)])
    merged = np.array(list(merge_runs([Run(r["shared"], r["rests"], int(s)) for r, s in zip(runs, starts)])), np.int64)
    numbers, shared = merged[:, 0], merged[:, 1]
    # Keys that share an anchor with a neighbour are the only ones with repeated windows.
    company = shared >= PIECE
    company[:-1] |= company[1:]
    numbers = np.sort(numbers[company])
    keys = np.concatenate([_unpacked(run) for run in runs])[numbers]
    places = places[numbers]
    order = _in_document_order(places)
    row, start, end = _spans(repeated_windows(keys[order], places[order]), places[order])
    return _span_rows(places[order][row], start, end)


def _unpacked(run: dict) -> np.ndarray:
    """All keys of a front-coded run: each byte is where its column was last spelled out."""
    prefixes, rests = np.frombuffer(run["shared"], np.uint8), np.frombuffer(run["rests"], np.uint8)
    keys, before, at = np.empty((len(prefixes), WIDTH), np.uint8), np.zeros(WIDTH, np.uint8), 0
    for begin in range(0, len(prefixes), HASH_KEYS):
        spelled = np.arange(WIDTH) >= prefixes[begin:begin + HASH_KEYS, None]
        ends = np.cumsum(spelled).reshape(spelled.shape)
        known = np.concatenate([before, rests[at:at + ends[-1, -1]]])
        where = np.where(spelled, WIDTH - 1 + ends, np.arange(WIDTH))
        keys[begin:begin + HASH_KEYS] = known[np.maximum.accumulate(where, axis=0)]
        before, at = keys[begin + len(spelled) - 1], at + ends[-1, -1]
    return keys


def _crowded_spans(pieces: DataFrame) -> DataFrame:
    """Spans of the windows of crowded anchors that have an earlier place.

    Only the first place of each window is kept per group, so no task holds an anchor. Joining these
    back by place leaves the repeated windows of every place, and neighbours among them form a span.
    """
    place = ["doc", "text_hash", "start"]
    first = (pieces.select("bucket", *place, F.posexplode("windows").alias("step", "window"))
             .groupBy("bucket", "window").agg(F.min(F.struct(*place, "step")).alias("first")).select("first.*"))
    new = first.groupBy(*place).agg(F.collect_list("step").alias("new"))
    again = F.expr("array_except(sequence(0, steps - 1), coalesce(new, cast(array() as array<int>)))")
    return (pieces.select(*place, F.size("windows").alias("steps")).distinct().join(new, place, "left")
            .withColumn("again", again)
            .select("doc", "text_hash", "start", F.expr("""inline(arrays_zip(
                filter(again, x -> not array_contains(again, x - 1)),
                filter(again, x -> not array_contains(again, x + 1))))""").alias("from", "to"))
            .select("doc", "text_hash", (F.col("start") + F.col("from")).alias("start"),
                    (F.col("start") + F.col("to") + LENGTH).alias("end")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove: ``doc, text_hash, start, end``; they can overlap.

    ``docs`` has ``doc`` (long), ``text`` and ``text_hash``. Rows that repeat an id and a text are
    one document; of rows that repeat only the id, the one with the smaller hash comes first.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHash()
        for batch in batches:
            found = [find_anchors(_bytes(text), hasher).hashes for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))], ["anchor"])

    anchors = docs.select("text").mapInArrow(hashes, "anchor long").groupBy("anchor").count().filter("count > 1")
    anchors = kept(anchors, "anchors")
    total = anchors.agg(F.sum("count")).first()[0] or 0
    buckets = max(1, total // BUCKET_KEYS)
    anchor_slot = F.col("anchor").bitwiseAND(F.lit((1 << ANCHOR_BITS) - 1)).alias("slot")
    shared_anchors = slot_bitmap(anchors.select(anchor_slot), ANCHOR_BITS)
    crowded_anchors = slot_bitmap(anchors.filter(F.col("count") > CROWDED_KEYS).select(anchor_slot), ANCHOR_BITS)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting, count = SubstringHash(), [], 0
        for batch in batches:
            for doc, text_hash, text in zip(batch.column("doc").to_pylist(), batch.column("text_hash").to_pylist(), batch.column("text")):
                raw = _bytes(text)
                found = find_anchors(raw, hasher)
                slots = (found.hashes & np.uint64((1 << ANCHOR_BITS) - 1)).astype(np.int64)
                chosen = np.flatnonzero(slots_set(shared_anchors.value, slots))
                for part in np.split(chosen, range(RUN_KEYS, len(chosen), RUN_KEYS)):
                    if len(part):
                        places = np.empty(len(part), _PLACE)
                        places["doc"], places["text_hash"], places["at"] = doc, text_hash, found.at[part]
                        places["low"], places["high"] = found.low[part], found.high[part]
                        names = found.hashes[part]
                        bucket = np.where(slots_set(crowded_anchors.value, slots[part]), -1 - (names >> np.uint64(33)).astype(np.int64),
                                          ((names >> np.uint64(ANCHOR_BITS)) % np.uint64(buckets)).astype(np.int64))
                        waiting.append((anchor_keys(raw, found.at[part]), places, bucket))
                        count += len(part)
                    if count >= RUN_KEYS:
                        yield from _sorted_runs(waiting)
                        count = 0
        if waiting:
            yield from _sorted_runs(waiting)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, waiting = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket and waiting:
                    yield _merged_spans(waiting)
                    waiting = []
                bucket = row["bucket"]
                waiting.append(row)
        if waiting:
            yield _merged_spans(waiting)

    pieces = kept(docs.select("doc", "text_hash", "text").mapInArrow(runs, _PIECES), "suffix-runs")
    merged = (pieces.filter("kind = 1").repartition(int(buckets), "bucket").sortWithinPartitions("bucket")
              .mapInArrow(merge, _PIECES))
    return (pieces.filter("kind = 0").unionByName(merged).select("doc", "text_hash", "start", "end")
            .unionByName(_crowded_spans(pieces.filter("kind = 2"))))


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) without its repeated bytes.

    Columns: ``doc_id, n_bytes, n_removed, n_spans, kept_bytes``. Null texts count as empty; documents
    without an id come first in order. Only texts that lose something are shuffled.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = kept(repeated_spans(rows).groupBy("doc", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    touched = slot_bitmap(spans.select(slot("doc", "text_hash").alias("slot")))

    def is_touched(slots: pa.Array) -> pa.Array:
        return in_bitmap(touched.value, slots)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, texts = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                raw = _bytes(text)
                marks = np.zeros(len(raw) + 1, np.int64)
                for span in found or []:
                    marks[span["start"]] += 1
                    marks[span["end"]] -= 1
                gone = np.cumsum(marks)[:-1] > 0
                sizes.append(len(raw))
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(np.r_[0, gone.astype(np.int8)]) == 1)))
                texts.append(raw[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(runs, pa.int64()), pa.array(texts, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    rows = rows.withColumn("touched", F.arrow_udf(is_touched, "boolean").asNondeterministic()(slot("doc", "text_hash")))
    # Texts that lose nothing need no Python, so no task runs two Python workers at once.
    whole = rows.filter("not touched").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parted = (rows.filter("touched").join(spans, ["doc", "text_hash"], "left").select("doc_id", "text", "spans")
              .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_bytes binary"))
    return whole.unionByName(parted)


def documents_without_repeats(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of every document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = remove_repeats(read_table(spark, tables_root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))

"""Find benchmark items inside documents, exactly or with a few edits.

An item of ``n`` characters may differ by a fixed share of them, its error budget ``k``. Cut into ``k + 1`` pieces,
at least one piece must then occur unchanged (the pigeonhole principle), so one pass over a text for all pieces
finds every place worth a look, and Myers' bit-parallel edit distance decides there. Letters and digits count, in
lower case, with one space between words.

Items of fewer than ``EXACT_BELOW`` characters count only where they stand unchanged between whole words. Null and empty
texts hold no item, and items without a letter or digit are in none. A repeated item or document gives a row for each distinct pair of ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_SHARE, EXACT_BELOW = 0.08, 20
# Items are searched for in blocks of about this many characters, each in a pass of its own.
BLOCK_CHARACTERS = 4_000_000
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


class Item:
    """An item's text, ready for approximate search."""

    def __init__(self, item_id: int, text: str, error_share: float):
        self.item_id, self.text, self.size = item_id, text, len(text)
        self.budget = int(len(text) * error_share) if len(text) >= EXACT_BELOW else 0
        self.places: dict[str, int] = {}
        for i, character in enumerate(text):
            self.places[character] = self.places.get(character, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        cuts = [self.size * i // (self.budget + 1) for i in range(self.budget + 2)]
        yield from ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def distance(self, window: str) -> int:
        """Fewest edits that turn the item into some part of the window (Myers 1999)."""
        if self.text in window:
            return 0
        full, last = (1 << self.size) - 1, 1 << (self.size - 1)
        up, down, score, least = full, 0, self.size, self.size
        for character in window:
            equal = self.places.get(character, 0)
            across = ((equal & up) + up ^ up) | equal
            vertical = equal | down
            grows, falls = down | full & ~(across | up), up & across
            score += bool(grows & last) - bool(falls & last)
            least = min(least, score)
            grows, falls = grows << 1 & full, falls << 1 & full
            up, down = falls | full & ~(vertical | grows), grows & vertical
        return least


@lru_cache(maxsize=2)
def _search(items: tuple[tuple[int, str], ...], error_share: float) -> ahocorasick.Automaton:
    """An automaton over the pieces of all items; each piece knows its items and its places in them."""
    pieces: dict[str, list[tuple[Item, int]]] = {}
    for item in (Item(*pair, error_share) for pair in items):
        for start, piece in item.pieces():
            pieces.setdefault(piece, []).append((item, start + len(piece) - 1))
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, owners)
    automaton.make_automaton()
    return automaton


def items_in(text: str, automaton: ahocorasick.Automaton) -> dict[int, int]:
    """Items that occur in a normalised text, with their edit distance."""
    found: dict[int, int] = {}
    checked: set[tuple[Item, int]] = set()
    for end, owners in automaton.iter(text):
        for item, place in owners:
            if item.size < EXACT_BELOW:
                if text[max(0, end - place - 1) : end - place].strip() == text[end + 1 : end + 2].strip() == "":
                    found[item.item_id] = 0
                continue
            # One window serves a stretch of starts. Hits come in no order of starts: a piece may recur inside its item.
            stretch = 2 * item.budget + 1
            first = (end - place) // stretch * stretch
            if found.get(item.item_id) == 0 or (item, first) in checked:
                continue
            checked.add((item, first))
            distance = item.distance(text[max(0, first - item.budget) : first + stretch + item.size + item.budget])
            if distance <= item.budget:
                found[item.item_id] = min(distance, found.get(item.item_id, distance))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    block, size = set(), 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").dropna().toLocalIterator():
        if text := normalise(text):
            block.add((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield tuple(sorted(block))
            block, size = set(), 0
    yield tuple(sorted(block))


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item in it: doc_id, item_id and edits.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. The benchmark is the query set: it passes through
    the driver block by block, and each block meets every document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    leaks = None
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = _search(shared.value, error_share) if shared.value else None
            for batch in batches if automaton else ():
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    rows += [(doc_id, *pair) for pair in items_in(normalise(text.as_py()), automaton).items()]
                if rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        part = docs.mapInArrow(run, "doc_id long, item_id long, edits int")
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)

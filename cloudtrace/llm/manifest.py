"""A hash tree over a dataset, by which single rows of a copy can be checked against one root digest.

Every row is a leaf: the SHA-256 of its fields. Each group of rows (a source) has a tree in which every three nodes in a
row have one parent, and the roots of all groups are the leaves of one more such tree, whose root stands for the dataset.

Trees are stored as aligned subtrees of a few levels, each built by one task; their roots are the leaves of the next
tier, until one subtree is left. Inside, nodes lie in van Emde Boas order: the upper half of the levels first, then each
subtree of the lower half, both again laid out so. Any path from a leaf upward then touches few blocks of memory of any
size. The place of a node follows from its level and index alone, for building as for finding the siblings of a proof.

Rows of a group stand in the order of their ids, those without an id first; rows with equal ids follow their digest. A null
group comes before all others. An empty table has no rows to prove.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudtrace.llm.tables import stored

# Children of a node, levels of a stored subtree, and bytes of a digest.
FAN, LEVELS = 3, 8
_DIGEST = 32

# The way up from a node: digests left and right of it among its siblings, and the rest of the way.
Path = tuple[str, str, "Path"] | None


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def place(level: int, index: int, levels: int) -> int:
    """Where a full tree of ``levels`` levels keeps the node ``index`` of ``level`` (the root's is 0)."""
    if levels == 1:
        return 0
    upper = levels // 2
    if level < upper:
        return place(level, index, upper)
    tree, within = divmod(index, FAN ** (level - upper))
    return _size(upper) + tree * _size(levels - upper) + place(level - upper, within, levels - upper)


@lru_cache(maxsize=64)
def _places(level: int, levels: int) -> list[int]:
    """Byte positions of all nodes of a level."""
    return [_DIGEST * place(level, i, levels) for i in range(FAN**level)]


def _levels(leaves: int) -> int:
    """Levels of the lowest tree with so many leaves."""
    levels = 1
    while FAN ** (levels - 1) < leaves:
        levels += 1
    return levels


class Subtree:
    """The digests of some neighbouring nodes and of everything above them, up to one root."""

    def __init__(self, nodes: bytearray | bytes, leaves: int, levels: int):
        self.nodes, self.levels = nodes, levels
        self.counts = [leaves]  # by level, the root's first
        while len(self.counts) < levels:
            self.counts.insert(0, -(-self.counts[0] // FAN))

    @classmethod
    def build(cls, digests: list[str], levels: int) -> Subtree:
        tree = cls(bytearray(_DIGEST * _size(levels)), len(digests), levels)
        for level in range(levels - 1, -1, -1):
            for at, own in zip(_places(level, levels), digests):
                tree.nodes[at : at + _DIGEST] = bytes.fromhex(own)
            digests = [digest(*digests[i : i + FAN]) for i in range(0, len(digests), FAN)]
        return tree

    def node(self, level: int, index: int) -> str:
        at = _places(level, self.levels)[index]
        return self.nodes[at : at + _DIGEST].hex()

    def paths(self, above: Path) -> list[Path]:
        """The way up from each leaf, on to the path of the root."""
        paths = [above]
        for level in range(1, self.levels):
            wider = []
            for first in range(0, self.counts[level], FAN):
                run = [self.node(level, i) for i in range(first, min(first + FAN, self.counts[level]))]
                above = paths[first // FAN]
                wider += [("".join(run[:i]), "".join(run[i + 1 :]), above) for i in range(len(run))]
            paths = wider
        return paths


def _path(steps: list[dict]) -> Path:
    path = None
    for step in reversed(steps):
        path = (step["left"], step["right"], path)
    return path


def _steps(path: Path) -> Iterator[tuple[str, str]]:
    while path:
        yield path[:2]
        path = path[2]


def fold(own: str, path: Path) -> str:
    """The root that a leaf leads to by its siblings."""
    for left, right in _steps(path):
        own = digest(left, own, right)
    return own


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their index in their tree and its number of leaves (total); a large tree spreads over many tasks."""
    sort = [F.asc_nulls_first(column) for column in ("tree", *order)]
    spread = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    spread = stored(spread.withColumn("place", F.monotonically_increasing_id()), "ranked")
    spread = spread.withColumn("part", F.shiftright("place", 33))
    # One row for each tree in each range.
    runs = spread.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return spread.join(runs, ["tree", "part"]).withColumn("index", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Stored subtrees of all trees, those of the leaves first; ``top`` marks the one that ends its tree."""
    width = FAN ** (levels - 1)

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        tree, index, total = (rows.column(c)[0].as_py() for c in ("tree", "index", "total"))
        built = Subtree.build(rows.column("digest").to_pylist(), levels if total > width else _levels(total))
        own = (tree, index // width, total, total <= width, len(rows), built.levels, bytes(built.nodes), built.node(0, 0))
        return pa.Table.from_arrays([pa.array([value]) for value in own], names)

    names = [column.split()[0] for column in _SUBTREE.split(", ")]
    most, tiers = nodes.agg(F.max("total")).first()[0] or 0, []
    while most:
        blocks = nodes.select("tree", "index", "total", "digest").groupBy("tree", F.floor(F.col("index") / width))
        tiers.append(stored(blocks.applyInArrow(build, _SUBTREE), "subtrees"))
        total = F.ceil(F.col("total") / width).alias("total")
        nodes = tiers[-1].where("NOT top").select("tree", F.col("block").alias("index"), total, F.col("root").alias("digest"))
        most = -(-most // width) if most > width else 0
    return tiers


_SUBTREE = "tree string, block long, total long, top boolean, leaves long, levels long, nodes binary, root string"
_PATHS = "tree string, block long, subroot string, steps array<struct<left: string, right: string>>"


def _ways(block: dict) -> list[Path]:
    """The way up from each leaf of a stored subtree, whose own is in ``steps``."""
    above = None
    for step in reversed(block["steps"]):
        above = (step["left"], step["right"], above)
    return Subtree(block["nodes"], block["leaves"], block["levels"]).paths(above)


def _descend(tiers: list[DataFrame], subroots: DataFrame, levels: int) -> DataFrame:
    """The way up from every leaf of these tiers; ``subroots`` has that of each tree's root, as block 0."""

    width = FAN ** (levels - 1)

    def run(blocks: pa.Table) -> pa.Table:
        rows = []
        for block in blocks.to_pylist():
            for i, way in enumerate(_ways(block), block["block"] * width):
                steps = [{"left": left, "right": right} for left, right in _steps(way)]
                rows.append({"tree": block["tree"], "block": i, "subroot": block["subroot"], "steps": steps})
        return pa.Table.from_pylist(rows, schema)

    step = pa.struct([("left", pa.string()), ("right", pa.string())])
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("subroot", pa.string()), ("steps", pa.list_(step))])
    paths = subroots.limit(0)
    for blocks in reversed(tiers):
        joined = _with_paths(blocks, paths, subroots)
        paths = joined.groupBy("tree", "block").applyInArrow(run, _PATHS)
    return paths


def _with_paths(blocks: DataFrame, paths: DataFrame, subroots: DataFrame) -> DataFrame:
    """Subtrees with their way up: that of the tree's root where they are its top, else from the tier above."""
    return blocks.where("top").join(subroots.drop("block"), "tree").unionByName(
        blocks.where("NOT top").join(paths, ["tree", "block"])
    )


def prove(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of some rows and check a copy of each against it.

    ``rows`` has group, id, leaf and copy: the digests of the row and of its copy. Returns id, leaf, subroot (of the group),
    root, proof_sha256 (digest of all siblings on the way up), folded_root (where the copy's digest leads by them) and
    verified (whether that is the root). A stored subtree has ``levels`` levels, two or more.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = _ranked(rows.select(tree.alias("tree"), "id", F.col("leaf").alias("digest"), "copy"), ["id", "digest"])
    tiers = _tiers(leaves, levels)
    tops = [blocks.where("top").select(F.lit("").alias("tree"), F.col("tree").alias("id"), "root") for blocks in tiers]
    if not tops:
        return rows.sparkSession.createDataFrame([], _schema(rows))
    groups = _ranked(reduce(DataFrame.unionByName, tops).withColumnRenamed("root", "digest"), ["id"])
    upper = _tiers(groups, levels)
    root = upper[-1].first()["root"]
    start = rows.sparkSession.createDataFrame([("", 0, "", [])], _PATHS)
    ways = _descend(upper, start, levels).select(F.col("block").alias("index"), "steps")
    groups = groups.select("index", F.col("id").alias("tree"), F.col("digest").alias("subroot"))
    subroots = groups.join(ways, "index").select("tree", F.lit(0).cast("long").alias("block"), "subroot", "steps")

    def check(members: pa.Table, block: pa.Table) -> pa.Table:
        block = block.to_pylist()[0]
        ways, out = _ways(block), []
        members = members.sort_by("index")
        for way, own, copy in zip(ways, *(members.column(c).to_pylist() for c in ("digest", "copy"))):
            folded = fold(copy, way)
            out.append((block["subroot"], root, digest(*(side for step in _steps(way) for side in step)), folded, folded == root))
        columns = [members.column("id"), members.column("digest"), *(pa.array(c) for c in zip(*out))]
        return pa.Table.from_arrays(columns, _RESULT)

    above = _descend(tiers[1:], subroots, levels) if len(tiers) > 1 else subroots.limit(0)
    block = F.floor(F.col("index") / FAN ** (levels - 1)).alias("block")
    members = leaves.select("tree", block, "index", "id", "digest", "copy").groupBy("tree", "block")
    return members.cogroup(_with_paths(tiers[0], above, subroots).groupBy("tree", "block")).applyInArrow(check, _schema(rows))


_RESULT = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def _schema(rows: DataFrame) -> str:
    texts = ", ".join(f"{name} string" for name in _RESULT[1:-1])
    return f"id {rows.schema['id'].dataType.simpleString()}, {texts}, verified boolean"


def check_documents(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Check documents against the manifest of their table; ``received`` is the text as a copy of the table has it.

    The other columns are doc_id, source (the group), lang, n_chars and text. Returns doc_id and the columns of ``prove``.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    digests = [leaf([F.col(name) for name in [*fields[:-1], text]]).alias(alias) for text, alias in (("text", "leaf"), ("received", "copy"))]
    rows = docs.select(F.col("source").alias("group"), F.col("doc_id").cast("long").alias("id"), *digests)
    return prove(rows, levels).withColumnRenamed("id", "doc_id")

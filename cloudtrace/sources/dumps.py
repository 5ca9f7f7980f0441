"""Database backups: the snapshot catalog and row extraction from SQL dump files.

A backup is a ``mysqldump`` text file (plain, gzip or bzip2) holding several databases: ``USE `db`;``
switches the database, each table is a ``CREATE TABLE`` block (one line per column) followed by
``INSERT INTO `t` VALUES (...),(...);`` lines. Instead of restoring every backup into a database server,
the rows of the wanted tables are read directly from the text with Spark:

1. lines are read with their file and position (bzip2 files split across tasks; the position is the split
   start plus the line's order within the split) and filtered to ``USE``, ``CREATE TABLE``, column and
   ``INSERT`` lines before anything is shuffled;
2. the current database and table definition of every line is the last ``USE`` / ``CREATE TABLE`` before it
   in the same file (a segmented scan per file and split, so a large file is not one task);
3. column names come from each file's own ``CREATE TABLE`` (the schema drifts between backups);
4. ``INSERT`` lines are split into tuples and fields, strings are unescaped and ``NULL`` becomes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cloudtrace.operators.history import last_before, materialize

# One parenthesised tuple of an extended INSERT (quoted strings may hold parentheses, commas and escapes).
TUPLE_PATTERN = r"\((?:[^()']++|'(?:[^'\\]++|\\.)*+')*+\)"
# One field of a tuple: a quoted string or a bare token.
FIELD_PATTERN = r"'(?:[^'\\]++|\\.)*+'|[^,]+"
USE_PATTERN = r"^USE `([^`]+)`"
CREATE_PATTERN = r"^CREATE TABLE `([^`]+)`"
COLUMN_PATTERN = r"^\s+`([^`]+)`\s"
INSERT_PATTERN = r"^INSERT INTO `([^`]+)` VALUES "
# Trailer line written by mysqldump when a dump finished; a file without it was cut short.
COMPLETED_PATTERN = r"^-- Dump completed"
# Lines of a stored backup that are searched for their database and table as one piece.
LINES_AT_ONCE = 1000


def snapshot_catalog(
    spark: SparkSession,
    folder: str,
    name_regex: str,
    time_format: str | None = None,
) -> DataFrame:
    """Backup files whose name matches ``name_regex`` (anchored at the start), ordered into snapshots.

    ``snapshot_time`` is the file's modification time, or, with ``time_format``, the regex groups of the
    name joined by ``-`` and parsed with that format (copying files changes their modification times).
    ``snapshot_id`` numbers the files in (snapshot_time, path) order; ``next_time`` is the following
    snapshot's time. Contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    anchored = f"^(?:{name_regex})"
    matched = files.withColumn("name", name).where(F.col("name").rlike(anchored))
    if time_format:
        groups = [F.regexp_extract("name", anchored, i + 1) for i in range(_group_count(name_regex))]
        stamp = F.to_timestamp_ntz(F.concat_ws("-", *groups), F.lit(time_format))
    else:
        stamp = F.col("modificationTime").cast("timestamp_ntz")
    w = Window.orderBy("snapshot_time", "path")
    return matched.select("path", "name", "length", stamp.alias("snapshot_time")).select(
        F.row_number().over(w).alias("snapshot_id"), "path", "name", "length", "snapshot_time",
        F.lead("snapshot_time").over(w).alias("next_time"),
    )


def _group_count(regex: str) -> int:
    import re

    return re.compile(regex).groups


def _unescape(quoted: Column) -> Column:
    """MySQL string literal (with quotes) -> its text."""
    body = F.regexp_extract(quoted, r"(?s)^'(.*)'\z", 1)
    escapes = (("n", "\n"), ("r", "\r"), ("t", "\t"), ("0", "\u0000"), ("Z", "\u001a"), ("b", "\b"), ("'", "'"), ('"', '"'))

    def decode(part: Column) -> Column:
        for letter, character in escapes:
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    # Between escaped backslashes, every backslash begins an escape.
    decoded = F.array_join(F.transform(F.split(body, r"\\\\"), decode), "\\")
    return F.when(body.contains("\\"), decoded).otherwise(body)


def _field_value(token: Column) -> Column:
    t = F.trim(token)
    return F.when(t.startswith("'"), _unescape(t)).when(t == "NULL", F.lit(None)).otherwise(t)


def read_dump_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The structural lines of dump files with (path, split start, position in split)."""
    lines = spark.read.option("ignoreCorruptFiles", True).text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    return structural_lines(lines)


def structural_lines(lines: DataFrame) -> DataFrame:
    """The lines that name databases, tables and columns, hold rows or end a dump."""
    keep = (
        F.col("line").rlike(USE_PATTERN) | F.col("line").rlike(CREATE_PATTERN)
        | F.col("line").rlike(COLUMN_PATTERN) | F.col("line").rlike(INSERT_PATTERN)
        | F.col("line").rlike(COMPLETED_PATTERN)
    )
    return lines.where(keep)


def _scan_context(lines: DataFrame) -> DataFrame:
    """Each structural line with the database and table definition in force at it."""
    is_use = F.col("line").rlike(USE_PATTERN)
    is_create = F.col("line").rlike(CREATE_PATTERN)
    return last_before(
        lines,
        ["path"],
        ["split", "pos"],
        {
            "database": F.when(is_use, F.regexp_extract("line", USE_PATTERN, 1)),
            "table_def": F.when(is_create, F.struct(F.regexp_extract("line", CREATE_PATTERN, 1).alias("name"), F.col("split"), F.col("pos"))),
        },
        F.col("split"),
        inclusive=True,
    )


def backup_readability(lines: DataFrame, tables: Mapping[str, Sequence[str]], any_database: bool = False) -> DataFrame:
    """(path, readable) of the backups with any structural line: a backup is readable when it finished (dump trailer
    present) and defines every wanted table, or with ``any_database`` all those of one database at least. An unreadable
    backup is skipped as a snapshot; a present but empty table is not."""
    scanned = _scan_context(lines)
    wanted_pairs = [(db, t) for db, names in tables.items() for t in names]
    for db, t in wanted_pairs:
        cond = (F.col("database") == db) & F.col("line").rlike(CREATE_PATTERN) & (F.col("table_def.name") == t)
        scanned = scanned.withColumn(f"_has_{db}_{t}", cond)
    flags = [F.max(F.col(f"_has_{db}_{t}").cast("int")).alias(f"_has_{db}_{t}") for db, t in wanted_pairs]
    per_file = scanned.groupBy("path").agg(F.max(F.col("line").rlike(COMPLETED_PATTERN).cast("int")).alias("_done"), *flags)
    databases = [reduce(and_, (F.col(f"_has_{db}_{t}") == 1 for t in names)) for db, names in tables.items()]
    readable = (F.col("_done") == 1) & reduce(or_ if any_database else and_, databases)
    return per_file.select("path", readable.alias("readable"))


def dump_table_rows(
    spark: SparkSession, paths: Sequence[str], tables: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rows of the wanted ``{database: [tables]}`` from dump files (see :func:`rows_of_lines`)."""
    return rows_of_lines(read_dump_lines(spark, paths), tables)


def rows_of_lines(lines: DataFrame, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows of the wanted ``{database: [tables]}`` from structural lines: (path, database, table, row, values).

    ``lines`` has path, split, pos and line. ``values`` maps each column name (from the file's own ``CREATE TABLE``)
    to the field text; ``row`` orders the rows of a table within the file.
    """
    scanned = _scan_context(lines)
    is_create = F.col("line").rlike(CREATE_PATTERN)
    wanted = None
    for db, names in tables.items():
        cond = (F.col("database") == db) & F.col("_table").isin(*names)
        wanted = cond if wanted is None else (wanted | cond)

    columns = (
        scanned.where(F.col("line").rlike(COLUMN_PATTERN) & ~is_create & F.col("table_def").isNotNull())
        .withColumn("_table", F.col("table_def.name"))
        .where(wanted)
        .groupBy("path", "table_def")
        .agg(F.array_sort(F.collect_list(F.struct("split", "pos", F.regexp_extract("line", COLUMN_PATTERN, 1).alias("col")))).alias("_cols"))
        .select("path", "table_def", F.transform("_cols", lambda c: c["col"]).alias("columns"))
    )
    inserts = (
        scanned.where(F.col("line").rlike(INSERT_PATTERN))
        .withColumn("_table", F.regexp_extract("line", INSERT_PATTERN, 1))
        .where(wanted)
        .where(F.col("table_def.name") == F.col("_table"))
        .select("path", "database", "_table", "table_def", "split", "pos", F.posexplode(F.regexp_extract_all("line", F.lit(TUPLE_PATTERN), 0)).alias("i", "tuple"))
    )
    fields = inserts.withColumn(
        "fields",
        F.transform(
            F.regexp_extract_all(F.regexp_extract("tuple", r"(?s)^\((.*)\)\z", 1), F.lit(FIELD_PATTERN), 0),
            _field_value,
        ),
    )
    rows = fields.join(columns, ["path", "table_def"], "inner")
    return rows.select(
        "path", "database", F.col("_table").alias("table"),
        F.struct("split", "pos", "i").alias("row"),
        F.map_from_arrays("columns", "fields").alias("values"),
    )


def readable_catalog(
    spark: SparkSession, catalog: DataFrame, tables: Mapping[str, Sequence[str]], any_database: bool = False
) -> DataFrame:
    """The catalog restricted to readable backups (see :func:`backup_readability`), with ``next_time`` recomputed over
    them, so that a snapshot difference compares consecutive readable backups."""
    paths = [r["path"] for r in catalog.select("path").collect()]
    if not paths:
        return catalog
    return _readable(catalog, backup_readability(read_dump_lines(spark, paths), tables, any_database))


def _readable(catalog: DataFrame, readability: DataFrame) -> DataFrame:
    kept = catalog.drop("next_time").join(readability.where("readable").select("path"), "path")
    return kept.withColumn("next_time", F.lead("snapshot_time").over(_series(kept)))


def _series(catalog: DataFrame) -> WindowSpec:
    """The order of a catalog's backups; stored backups have a series for each server."""
    order = ("snapshot_time", "path")
    return Window.partitionBy("server").orderBy(*order) if "server" in catalog.columns else Window.orderBy(*order)


def stored_backups(spark: SparkSession, data_dir: str, table: str, name_regex: str = "") -> tuple[DataFrame, DataFrame]:
    """Catalog and structural lines of SQL backups that are kept line by line in a table of the data folder.

    The table has file_name, modified_at, line_id and line, and perhaps server. The catalog is like that of
    :func:`snapshot_catalog`, with the server of each backup ('' if the table names none), whose backups are a series of
    their own; the number ``snapshot_id`` counts within it.
    """
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
    server = F.coalesce("server", F.lit("")) if "server" in raw.columns else F.lit("")
    raw = raw.where(F.col("file_name").rlike(f"^(?:{name_regex})")).select(
        server.alias("server"), F.concat(server, F.lit("/"), "file_name").alias("path"), F.col("file_name").alias("name"),
        F.col("modified_at").alias("snapshot_time"), F.col("line_id").alias("pos"), "line",
    )
    files = raw.groupBy("server", "path", "name", "snapshot_time").agg(F.sum(F.octet_length("line") + 1).alias("length"))
    series = _series(files)
    catalog = files.select(
        F.row_number().over(series).alias("snapshot_id"), "server", "path", "name", "length", "snapshot_time",
        F.lead("snapshot_time").over(series).alias("next_time"),
    )
    return catalog, structural_lines(raw.select("path", F.floor(F.col("pos") / LINES_AT_ONCE).alias("split"), "pos", "line"))


def stored_table_rows(
    catalog: DataFrame, lines: DataFrame, tables: Mapping[str, Sequence[str]], any_database: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The readable backups of :func:`stored_backups`, and their rows of the wanted tables, as from :func:`dump_table_scan`."""
    readable = materialize(_readable(catalog, backup_readability(lines, tables, any_database)))
    entries = readable.select("path", "server", "snapshot_id", "snapshot_time")
    rows = rows_of_lines(lines.join(entries.select("path"), "path", "left_semi"), tables).join(entries, "path")
    return readable, rows.select("server", "snapshot_id", "snapshot_time", "database", "table", "row", "values")


def dump_table_scan(
    spark: SparkSession, catalog: DataFrame, tables: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rows of the wanted tables of every cataloged backup, tagged with the snapshot's id and time.

    The catalog holds one row per backup file, so its paths are collected to list the files to read.
    Pass :func:`readable_catalog` to skip unreadable backups.
    """
    entries = catalog.select("path", "snapshot_id", "snapshot_time")
    paths = [r["path"] for r in entries.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], "snapshot_id int, snapshot_time timestamp_ntz, database string, table string, row struct<split: bigint, pos: bigint, i: int>, values map<string,string>")
    rows = dump_table_rows(spark, paths, tables)
    return rows.join(entries, "path", "inner").select("snapshot_id", "snapshot_time", "database", "table", "row", "values")

"""Removing repeated blocks of lines, cut where their content says and not where they happen to stand.

A rolling hash runs over the hashes of a text's lines, and a chunk ends wherever it has a local minimum. A cut thus
depends only on the few lines around it: a block is cut alike wherever it appears, and an inserted line disturbs only
the chunks next to it. In a run of equal lines the hash is level, and there a chunk ends every ``min_lines`` lines,
counted from where it levels off. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_of
from tierlake.llm.documents import join_findings, document_key, bloom_join, unpack_rows
from tierlake.llm.expressions import let, prefix_scan
from tierlake.sources.workspace import ScratchDir, scratch


@dataclass(frozen=True)
class ChunkSettings:
    """The rolling hash covers ``window_lines``. Chunks have ``min_lines`` at least and about twice that on average."""

    window_lines: int = 2
    min_lines: int = 2
    keep_first: bool = True

    def __post_init__(self):
        if self.min_lines < 2 or not 1 <= self.window_lines <= 64:
            raise ValueError("a chunk has at least two lines, and the window 1 to 64")


def line_chunks(text: Column, settings: ChunkSettings = ChunkSettings()) -> Column:
    """A text's chunks. Joined by line feeds they are the text again; null has none."""

    def chunks(lines: Column) -> Column:
        def between(cuts: Column) -> Column:
            stops = F.slice(cuts, 2, F.size(cuts))
            return F.transform(
                stops,
                lambda stop, n: F.array_join(
                    F.slice(lines, cuts[n] + 1, stop - cuts[n]), "\n"
                ),
            )

        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        rolling = let(
            hashes, lambda bound: _rolling_hashes(bound, settings.window_lines)
        )
        return let(
            let(
                rolling, lambda bound: _find_chunk_boundaries(bound, settings.min_lines)
            ),
            between,
        )

    return F.when(text.isNotNull(), let(F.split(text, "\n"), chunks))


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Every row, its ``text`` without repeated chunks, with ``n_chunks_removed`` and ``n_lines_removed``.

    Of chunks with the same bytes, in one document or in several, the first by id (null last) and position stays,
    unless ``keep_first`` is off. Chunks of white space and texts of too few lines stay. A text that loses all its
    chunks is empty, and null stays null. Rows that repeat both id and text count as one document.
    """
    result = ScratchDir(docs.sparkSession, "line-chunks")
    with scratch(docs.sparkSession, "line-chunks") as work:
        repeats = _find_duplicate_chunks(docs, work, settings)
        removals = result.store(
            repeats.groupBy("key").agg(F.collect_set("position").alias("removed"))
        )

    def without_removed(chunks: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), "removed")
        n_lines = F.aggregate(
            "removed",
            F.lit(0),
            lambda total, n: total + F.size(F.split(chunks[n], "\n")),
        )
        text = F.array_join(F.transform(staying, lambda n: chunks[n]), "\n")
        return F.struct(
            text.alias("text"),
            F.size("removed").alias("n_chunks"),
            n_lines.alias("n_lines"),
        )

    untouched = F.struct(
        F.col("row.text").alias("text"),
        F.lit(0).alias("n_chunks"),
        F.lit(0).alias("n_lines"),
    )
    rewritten = let(line_chunks(F.col("row.text"), settings), without_removed)
    rows = join_findings(docs, removals).withColumn(
        "new", F.when(F.isnull("removed"), untouched).otherwise(rewritten)
    )
    new = F.col("new")
    return unpack_rows(
        rows, text=new.text, n_chunks_removed=new.n_chunks, n_lines_removed=new.n_lines
    )


def _find_duplicate_chunks(
    docs: DataFrame, work: ScratchDir, settings: ChunkSettings
) -> DataFrame:
    """The ``key`` and ``position`` of each chunk to remove. Hashes are counted first, so unique text stays put."""
    chunks = docs.select(
        document_key(),
        F.posexplode(line_chunks(F.col("text"), settings)).alias("position", "chunk"),
    )
    long_enough = F.substring_index("chunk", "\n", settings.min_lines - 1) != F.col(
        "chunk"
    )
    chunks = chunks.where(long_enough & F.col("chunk").rlike(r"\S")).withColumn(
        "hash", F.xxhash64("chunk")
    )
    repeated = work.store(
        chunks.groupBy("hash").count().where("count > 1").select("hash")
    )
    suspects = work.store(bloom_join(chunks, repeated, "hash"))

    place = F.struct("key", "position")
    extremes = suspects.groupBy("hash", "chunk").agg(
        F.min(place).alias("first"), F.max(place).alias("last")
    )
    copies = suspects.join(
        work.store(extremes.where("first != last").drop("last")), ["hash", "chunk"]
    )
    return copies.where(place != F.col("first")) if settings.keep_first else copies


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """The cyclic polynomial of the last ``window`` line hashes: each is rotated by its age, and all are XORed."""

    def rotated(value: Column, bits: int) -> Column:
        return F.coalesce(
            F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)),
            F.lit(0),
        )

    def ending_at(own: Column, line: Column) -> Column:
        older = (rotated(F.get(hashes, line - age), age) for age in range(1, window))
        return reduce(lambda a, b: a.bitwiseXOR(b), older, own)

    return F.transform(hashes, ending_at)


def _find_chunk_boundaries(rolling: Column, min_lines: int) -> Column:
    """The numbers of lines before each cut, from none to all."""
    n_lines = F.size(rolling)

    def is_cut(before: Column, level_since: Column) -> Column:
        own = F.get(rolling, before - 1)
        steps = range(1, min_lines)
        fallen = all_of(own < F.get(rolling, before - 1 - step) for step in steps)
        n_level = before - 1 - F.get(level_since, before - 1)
        due = (n_level > 0) & (n_level % min_lines == 0)
        least = (fallen | due) & all_of(
            own <= F.get(rolling, before - 1 + step) for step in steps
        )
        return (
            (before == 0)
            | (before == n_lines)
            | (before.between(min_lines, n_lines - min_lines) & least)
        )

    places = F.sequence(F.lit(0), n_lines)
    return let(
        _equal_hash_run_starts(rolling),
        lambda since: F.filter(places, lambda before: is_cut(before, since)),
    )


def _equal_hash_run_starts(rolling: Column) -> Column:
    """For each hash, the line at which its run of equal hashes begins; null if no hash repeats."""
    changes = F.transform(
        rolling,
        lambda own, line: F.when(own == F.get(rolling, line - 1), 0).otherwise(line),
    )
    return F.when(
        F.size(F.array_distinct(rolling)) < F.size(rolling),
        prefix_scan(changes, lambda a, b: F.greatest(a, b)),
    )

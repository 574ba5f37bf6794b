"""Deduplicate runs of consecutive lines across a corpus using winnowing (Schleimer et al., 2003).

A *window* is a minimal run of lines that meets the length threshold. Each window's minimum line hash is a fingerprint,
so two copies of a qualifying run are guaranteed to share one. Only positions with a duplicate fingerprint become
candidates. These are expanded into their surrounding windows, and each window is compared with the earliest identical
one. Since windows overlap, the later occurrences cover each duplicate run in full, without any pairwise comparison.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from partpulse.functions.arrays import let
from partpulse.functions.columns import with_columns_computed_once, record
from partpulse.llm.corpus import document_key, text_or_empty, join_results
from partpulse.operators.joins import compute_key_salts, salted_join
from partpulse.sinks.scratch import Materializer, eager_checkpoint, scratch_tables

MIN_LINES = 3
MIN_CHARS = 200


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and list their zero-based line numbers in ``removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, so a single paragraph can be
    a run. Lines are trimmed and compared by 64-bit hash. Blank lines do not count towards a run and are kept or
    removed with the preceding line. Occurrences are ordered by ``doc_id`` (nulls last, ties broken by a hash of the
    text), then by position in the text. The first occurrence of every line is always kept.

    Rows with the same ID and text are treated as one document and get the same result. Null and empty texts are
    unchanged, and a text with all its lines removed becomes blank. Texts are compared in full, regardless of length.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    windows = _Windows(min_lines, min_chars)
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_line_hashes(docs))
        matched = lines.join(
            _shared_fingerprints(lines, windows, materialize), "document"
        )
        expanded = materialize(
            matched.select(
                "document", inline(flatten(transform("positions", windows.around)))
            )
        )
        removed = array_sort(
            array_distinct(flatten(collect_list(sequence("first", "last"))))
        )
        duplicates = eager_checkpoint(
            _find_duplicate_windows(expanded, materialize)
            .groupBy("document")
            .agg(removed.alias("removed_lines"))
        )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda i: all_lines[i]), "\n")

    text = when(col("removed_lines").isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    return join_results(docs, duplicates).withColumns(
        {"text": text, "removed_lines": coalesce("removed_lines", array())}
    )


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Return the ``hashes``, ``sizes`` and line ``numbers`` of each document's non-blank lines.

    The total line count is appended to ``numbers`` as an end sentinel.
    """
    trimmed = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    metadata = transform(
        trimmed,
        lambda line, pos: record(number=pos, hash=xxhash64(line), size=length(line)),
    )
    lines = with_columns_computed_once(
        docs.select("doc_id", "text"), document=document_key(), lines=metadata
    )
    non_blank = F.filter("lines", lambda line: line["size"] > 0)
    return lines.select(
        "document",
        non_blank["hash"].alias("hashes"),
        non_blank["size"].alias("sizes"),
        array_append(non_blank["number"], size("lines")).alias("numbers"),
    ).dropDuplicates(["document"])


@dataclass(frozen=True)
class _Windows:
    """Column expressions for winnowing a row of ``_line_hashes``.

    A window is the shortest qualifying run that starts or ends at a given line.
    """

    min_lines: int
    min_chars: int

    def selects(self, pos: Column) -> Column:
        """Return whether the line at ``pos`` has the minimum hash in at least one window."""
        return reduce(
            operator.or_, (self._is_least(pos, offsets) for offsets in self._shapes)
        )

    def around(self, pos: Column) -> Column:
        """Return the windows with their minimum at ``pos``: content hash (``run``), ``first`` and ``last`` line."""

        def build_window(offsets: range) -> Column:
            run_hash = xxhash64(*(get("hashes", pos + offset) for offset in offsets))
            start, end = (
                get("numbers", pos + offset) for offset in (offsets.start, offsets.stop)
            )
            return when(
                self._is_least(pos, offsets),
                record(run=run_hash, first=start, last=end - 1),
            )

        return array_compact(array(*map(build_window, self._shapes)))

    @property
    def _shapes(self) -> list[range]:
        """All offset ranges that a window can cover, relative to one of its lines."""
        return [
            range(-before, count - before)
            for count in range(1, self.min_lines + 1)
            for before in range(count)
        ]

    def _is_long(self, pos: Column, offsets: range) -> Column:
        if len(offsets) in (0, self.min_lines):
            return lit(bool(offsets))
        return sum(get("sizes", pos + offset) for offset in offsets) >= self.min_chars

    def _is_least(self, pos: Column, offsets: range) -> Column:
        """Return whether ``offsets`` covers a window in which ``pos`` is the rightmost line with the minimum hash."""
        in_bounds = (pos + offsets.start >= 0) & (pos + offsets.stop <= size("hashes"))
        is_shortest = ~(
            self._is_long(pos, offsets[1:]) & self._is_long(pos, offsets[:-1])
        )
        current = get("hashes", pos)
        others = {offset: get("hashes", pos + offset) for offset in offsets if offset}
        comparisons = (
            current <= other if offset < 0 else current < other
            for offset, other in others.items()
        )
        return reduce(
            operator.and_,
            comparisons,
            in_bounds & self._is_long(pos, offsets) & is_shortest,
        )


def _shared_fingerprints(
    lines: DataFrame, windows: _Windows, materialize: Materializer
) -> DataFrame:
    """Return, per document, the ``positions`` of fingerprints that occur more than once in the corpus."""
    indexed_hashes = transform(
        "hashes", lambda line_hash, pos: record(fingerprint=line_hash, at=pos)
    )
    fingerprints = lines.select(
        "document",
        inline(F.filter(indexed_hashes, lambda _, pos: windows.selects(pos))),
    )
    shared = materialize(
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    matches = salted_join(
        fingerprints,
        shared.drop("count"),
        "fingerprint",
        compute_key_salts(shared, "fingerprint"),
    )
    return matches.groupBy("document").agg(collect_list("at").alias("positions"))


def _find_duplicate_windows(windows: DataFrame, materialize: Materializer) -> DataFrame:
    position = struct("document", "first")
    run_stats = materialize(
        windows.groupBy("run").agg(
            F.min(position).alias("earliest"), F.count("*").alias("count")
        )
    )
    joined = salted_join(
        windows,
        run_stats.filter("count > 1"),
        "run",
        compute_key_salts(run_stats, "run"),
    )
    return joined.filter(position > col("earliest"))

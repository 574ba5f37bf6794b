from __future__ import annotations

import random

import pytest

from partpulse.llm.corpus import read_table
from partpulse.llm.line_dedup import MIN_CHARS, MIN_LINES, remove_repeated_lines
from partpulse.llm.queries import deduplicated_lines
from tests.llm.support import collect_sorted, create_docs_with_ids, random_text, table


def reference_line_dedup(texts: list[str], min_lines: int, min_chars: int) -> list[str]:
    """Hash every run of non-blank lines and remove repeats that reach ``min_lines`` or ``min_chars``."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (number, line.strip(" \t\r"))
            for number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        line_numbers, removed = [number for number, _ in non_blank] + [
            len(lines)
        ], set()
        for first in range(len(non_blank)):
            run_hash, run_chars = 0, 0
            for last in range(first, len(non_blank)):
                run_hash = hash((run_hash, non_blank[last][1]))
                run_chars = run_chars + len(non_blank[last][1])
                if run_hash in seen and (
                    last - first + 1 >= min_lines or run_chars >= min_chars
                ):
                    removed.update(range(line_numbers[first], line_numbers[last + 1]))
                seen.add(run_hash)
        results.append(
            "\n".join(
                line for number, line in enumerate(lines) if number not in removed
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 200), (1, 200), (4, 12)])
def test_winnowing_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "cc",
        "dddd",
        "eeeeeee",
        "f" * 12,
        "g" * 150,
        "h" * 200,
    ]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 12)))
        for n in range(150)
    ]
    rows = collect_sorted(
        remove_repeated_lines(create_docs_with_ids(spark, texts), min_lines, min_chars)
    )
    assert (
        [row.text for row in rows]
        == reference_line_dedup(texts, min_lines, min_chars)
        != texts
    )


def test_keeps_only_first_occurrence_of_frequent_paragraph(spark):
    paragraph = random_text(random.Random(4), 60)
    rows = collect_sorted(
        remove_repeated_lines(
            create_docs_with_ids(
                spark, [f"head {n}\n{paragraph}\nfoot {n}" for n in range(1500)]
            )
        )
    )
    assert paragraph in rows[0].text and rows[0].removed_lines == []
    assert all(
        (row.text, row.removed_lines) == (f"head {row.doc_id}\nfoot {row.doc_id}", [1])
        for row in rows[1:]
    )


def test_handles_nulls_duplicate_ids_and_duplicate_rows(spark):
    repeated = "a\nb\nc"
    rows = [
        (5, repeated),
        (5, repeated),
        (None, repeated),
        (7, None),
        (8, ""),
        (9, "x\ny\nz\n1"),
        (9, "x\ny\nz\n2"),
    ]
    result = [
        (row.doc_id, row.text)
        for row in remove_repeated_lines(table(spark, rows)).collect()
    ]
    assert sorted(len(text) for doc_id, text in result if doc_id == 9) == [1, 7]
    other_rows = sorted((row for row in result if row[0] != 9), key=str)
    assert other_rows == [(5, repeated), (5, repeated), (7, None), (8, ""), (None, "")]


def test_sample_deduplication_matches_brute_force(spark, sample):
    texts = [row.text for row in collect_sorted(read_table(spark, sample, "documents"))]
    deduplicated = [
        row.text for row in collect_sorted(deduplicated_lines(spark, sample))
    ]
    assert deduplicated == reference_line_dedup(texts, MIN_LINES, MIN_CHARS) != texts

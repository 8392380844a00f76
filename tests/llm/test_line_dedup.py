import random

import pytest

from tarmac.llm.line_dedup import dedup_lines
from tests.llm.corpus import documents, keeps_extra_columns, random_text


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force(rows, max_edits):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        output_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if not line.strip():
                output_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                abs(len(line) - len(prev)) <= max_edits
                and edit_distance(line, prev) <= max_edits
                for prev in seen
            ):
                n_near += 1
            else:
                output_lines.append(line)
            seen.add(line)
        result[doc_id] = (
            "\n".join(output_lines),
            text.count("\n") + 1,
            n_exact,
            n_near,
        )
    return result


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def run_line_dedup(spark, rows, **options):
    result = dedup_lines(documents(spark, rows), **options).collect()
    assert len(result) == len(rows) and keeps_extra_columns(result)
    return {
        row.doc_id: (row.text, row.n_lines, row.n_exact, row.n_near) for row in result
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abé 😀", k=rng.randint(0, 30))) for _ in range(70)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(300)
    ]
    rows = [(7 * i - 90, "\n".join(lines[5 * i : 5 * i + 5])) for i in range(60)]
    expected = brute_force(rows, max_edits)
    assert run_line_dedup(spark, rows, max_edits=max_edits) == expected
    assert (sum(n_near for *_, n_near in expected.values()) > 40) == (max_edits > 0)


def test_edge_case_rows(spark):
    long_line = random_text(random.Random(0), 40_000)
    repeated_char_line = "=" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "same\n\n \t\nsame\n"),
        (3, "same\n\n \t\nsame\n"),
        (None, "sane\nits own"),
        (4, f"{long_line}\n{repeated_char_line}"),
        (
            5,
            f"{long_line[:150_000]}#{long_line[150_000:]}\n{repeated_char_line[1:]}\n#{long_line}#",
        ),
    ]
    assert run_line_dedup(spark, rows) == {
        1: (None, 0, 0, 0),
        2: ("", 1, 0, 0),
        3: ("same\n\n \t\n", 5, 1, 0),
        None: ("its own", 2, 0, 1),
        4: (rows[5][1], 2, 0, 0),
        5: (f"#{long_line}#", 3, 0, 2),
    }


def test_handles_hot_key_and_large_near_duplicate_cluster(spark):
    rows = [
        (
            i,
            f"Subscribe to our letter\nThis page was made for visitor {chr(0x4E00 + i)}",
        )
        for i in range(5000)
    ]
    result = run_line_dedup(spark, rows)
    assert result.pop(0) == (rows[0][1], 2, 0, 0)
    assert set(result.values()) == {("", 2, 1, 1)}


def test_empty_table(spark):
    assert run_line_dedup(spark, []) == {}

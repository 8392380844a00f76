import random
from collections import Counter

from tarmac.llm import decontamination, queries
from tarmac.llm.decontamination import build_contamination_report, decontaminate
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, keeps_extra_columns, random_text, table, words

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(text, items, ngram_size=13):
    tokens = words(text)
    matched = set()
    item_ids = set()
    for item_id, item in items:
        length = min(len(item := words(item)), ngram_size)
        ngrams = (
            {tuple(item[i : i + length]) for i in range(len(item) - length + 1)}
            if item
            else ()
        )
        for start in range(len(tokens)):
            if tuple(tokens[start : start + length]) in ngrams:
                matched.update(range(start, start + length))
                item_ids.add(item_id)
    spans = zip(
        sorted(pos for pos in matched if pos - 1 not in matched),
        sorted(pos + 1 for pos in matched if pos + 1 not in matched),
    )
    contaminated = bool(matched) and 20 * len(matched) >= len(tokens)
    return (
        len(tokens),
        len(matched),
        tuple(spans),
        tuple(sorted(item_ids - {None})),
        contaminated,
    )


def test_report_matches_brute_force_across_item_lengths_and_edge_cases(
    spark, either_join
):
    rng = random.Random(5)
    items = [(n, random_text(rng, n)) for n in [*range(1, 16), 30, 60]]
    items += [
        (70, "la " * 20),
        (71, None),
        (72, "?!"),
        (73, items[-1][1]),
        items[3],
        (None, "Item without ÄN id"),
    ]
    rows = [
        (1000, None),
        (1001, ""),
        (1002, "la " * 50),
        (None, "item WITHOUT Än id"),
        (1003, "item without än id"),
    ]
    for doc_id in range(150):
        item = words(rng.choice(items)[1])
        start = rng.choice([0, 0, rng.randint(0, 20)])
        excerpt = (
            rng.choice([" ", ", ", "\n"])
            .join(item[start : start + rng.choice([12, 13, 14, 40])])
            .title()
        )
        rows.append(
            (
                doc_id,
                f"{random_text(rng, rng.choice([0, 3, 200]))} {excerpt} {random_text(rng, rng.choice([0, 2, 50]))}",
            )
        )
    rows += [
        rows[2],
        (7, "another text under a used id"),
        (2000, f"{random_text(rng, 20_000)} {items[15][1]}"),
    ]

    report = build_contamination_report(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids), row.contaminated)
        for row in report
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force(text, items)) for doc_id, text in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = random_text(random.Random(0), 13)
    docs = documents(
        spark,
        [
            (1, item + " x" * 247),
            (2, item + " x" * 248),
            (3, None),
            (None, item),
            (1, "clean"),
        ],
    )
    result = decontaminate(docs, table(spark, [(1, item)], ITEMS_SCHEMA))
    assert result.columns == docs.columns and keeps_extra_columns(
        result := result.collect()
    )
    assert {(row.doc_id, len(words(row.text))) for row in result} == {
        (2, 261),
        (3, 0),
        (1, 1),
    }


def test_shared_ngrams_match_once_and_report_all_item_ids(spark, monkeypatch):
    rng = random.Random(1)
    instructions = random_text(rng, 20)
    items = [
        (n, f"{instructions} question{n} {random_text(rng, 15)}") for n in range(200)
    ]
    rows = [(i, f"{instructions} answer{i}") for i in range(30)] + [
        (30, items[7][1][len(instructions) :])
    ]
    original_overlaps = decontamination._overlaps
    n_occurrences = []

    def overlaps_spy(occurrences):
        n_occurrences.append(occurrences.filter("document.id < 30").count())
        return original_overlaps(occurrences)

    monkeypatch.setattr(decontamination, "_overlaps", overlaps_spy)
    report = build_contamination_report(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert {row.doc_id: tuple(row.item_ids) for row in report} == {
        i: brute_force(text, items)[3] for i, text in rows
    }
    assert n_occurrences == [30 * (20 - 12)]


def test_empty_tables(spark):
    assert (
        build_contamination_report(
            documents(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    report = build_contamination_report(
        documents(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert list(map(tuple, report.collect())) == [(1, 2, 0, [], [], False)]


def test_query_matches_reference_sql(spark, data_dir, duck):
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir),
        duck.sql(queries.BENCHMARK_CONTAMINATION_SQL),
    )

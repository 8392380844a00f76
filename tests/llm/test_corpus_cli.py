"""End-to-end tests for the corpus CLI. All text, including the toxic word, is synthetic."""

import random
import shlex

import numpy as np
import pytest

from tarmac.llm import cli
from tests.llm.corpus import documents, random_text, table
from tests.llm.test_revisits import response, revisit

RNG = random.Random(0)
ESSAY = random_text(RNG, 3_000)
ITEM = random_text(RNG, 20)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job, writes to a directory named after it and returns the given columns as sorted rows."""

    def run_job(command, *columns, subdir=""):
        job, *options = shlex.split(command.replace("~", str(tmp_path)))
        cli.main([job, *options, "--to", f"{tmp_path}/{job}"])
        if columns:
            return sorted(
                map(
                    tuple,
                    spark.read.parquet(f"{tmp_path}/{job}/{subdir}")
                    .selectExpr(*columns)
                    .collect(),
                )
            )

    return run_job


def test_fitted_models_apply_to_new_documents(spark, tmp_path, run):
    lang_syllables = [("en", "ka lo mi ne"), ("ru", "ка ло ми не")] * 100
    rows = [
        (i, random_text(RNG, 30, syllables) + " grobnik" * (i < 50), lang)
        for i, (lang, syllables) in enumerate(lang_syllables)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    table(
        spark, [(i, int(i < 50)) for i in range(200)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels")
    documents(spark, [(1, "kalo grobnik mine"), (2, "кало мине")]).write.parquet(
        f"{tmp_path}/new"
    )

    run("fit-toxicity --docs ~/docs --labels ~/labels")
    assert run(
        "score-toxicity --docs ~/new --model ~/fit-toxicity", "doc_id", "rejected"
    ) == [(1, True), (2, False)]
    assert run("drop-toxic --docs ~/new --model ~/fit-toxicity", "doc_id") == [(2,)]
    run("fit-languages --docs ~/docs --max-rows 100")
    predictions = run(
        "identify-languages --docs ~/new --model ~/fit-languages", "doc_id", "lang_pred"
    )
    assert predictions == [(1, "en"), (2, "ru")]


def test_chained_jobs_read_upstream_output(spark, tmp_path, run):
    rows = [
        (1, ESSAY),
        (2, f"a preface {ESSAY}"),
        (3, ITEM),
        (4, "Under the MIT License\nUnder the MIT License."),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/items"
    )

    assert run("dedup-lines --docs ~/docs", "doc_id", "n_near") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert run("drop-near-duplicates --docs ~/dedup-lines", "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert run(
        "decontaminate --docs ~/drop-near-duplicates --benchmark ~/items", "doc_id"
    ) == [(1,), (4,)]
    assert run("find-licences --docs ~/decontaminate", "doc_id", "matches.label") == [
        (1, []),
        (4, ["mit"]),
    ]
    assert run(
        "fingerprint --docs ~/decontaminate --window 1", "size(fingerprints)"
    ) == [(1,), (2_996,)]
    run("encode --docs ~/decontaminate")
    spark.read.parquet(f"{tmp_path}/encode").drop("text").write.parquet(
        f"{tmp_path}/ids"
    )
    assert run("decode --encoded ~/ids", "doc_id", "text") == [
        (1, ESSAY),
        (4, "Under the MIT License"),
    ]


def test_counts_tokens_per_document_in_binary_shards(tmp_path, run):
    np.array([5, 6, 70_000, 7], "<u4").tofile(tmp_path / "shard.bin")
    token_counts = run(
        "count-tokens --files ~/*.bin --separator 70000 --dtype <u4",
        "document_no",
        "n_tokens",
    )
    assert token_counts == [(0, 2), (1, 1)]


def test_restores_revisits_across_files_and_reports_corrupt_records(
    spark, tmp_path, run
):
    (tmp_path / "old.warc").write_bytes(
        response("page", "http://example.com/", 0, 'ETag: "1"')
    )
    (tmp_path / "new.warc").write_bytes(
        revisit("again", "http://example.com/", 5, 'ETag: "1"') + b"cut off"
    )
    assert run(
        "restore-revisits --files ~/*.warc", "resolution", "payload", subdir="revisits"
    ) == [("resolved", b"page")]
    (error_row,) = spark.read.parquet(f"{tmp_path}/restore-revisits/faults").collect()
    assert error_row.path.endswith("new.warc")

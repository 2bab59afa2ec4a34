"""Tests for the text operators' CLI. All documents, pages and chat turns are synthetic."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tagtrail.llm import jobs, queries
from tests.llm.support import random_text


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / f"table-{index}") for index in count())


@pytest.fixture
def stored(paths):
    def write_table(**columns):
        pq.write_table(pa.table(columns), path := next(paths))
        return path

    return write_table


@pytest.fixture
def job(spark, paths):
    def run_job(name, input_path, *options):
        jobs.main([name, input_path, output_path := next(paths), *options])
        return output_path

    return run_job


def column(path, name):
    return pq.read_table(path).sort_by("doc_id")[name].to_pylist()


def test_jobs_can_be_chained(job, stored):
    passage = f"[{random_text(90, 30)}]"
    item = random_text(91, 25)
    texts = [
        random_text(1) + passage,
        random_text(1) + passage,
        passage + random_text(2),
        f"{random_text(3)} {item}",
    ]
    pages_path = stored(
        doc_id=range(4),
        html=[f"<nav>Home</nav><article><p>{text}</article>" for text in texts],
    )
    ranks_option = f"--ranks={Path(os.environ['TOKENIZER_DIR']) / queries.RANK_FILE}"
    docs_path = job(
        "remove_repeats", job("drop_near_duplicates", job("extract_html", pages_path))
    )
    docs_path = job(
        "decontaminate", docs_path, f"--benchmark={stored(item_id=[1], text=[item])}"
    )
    assert column(
        job("decode", job("encode", docs_path, ranks_option), ranks_option), "decoded"
    ) == [texts[0].encode(), random_text(2).encode()]


def test_models_train_on_separate_tables(job, stored):
    def make_low_quality_text(seed):
        return random_text(seed).upper().replace(" ", "!! ")

    clean_texts = [random_text(seed) for seed in range(20)]
    labelled_path = stored(
        doc_id=range(40),
        text=clean_texts + [make_low_quality_text(seed) for seed in range(20, 40)],
    )
    labels_path = stored(doc_id=range(40), quality=[1] * 20 + [0] * 20)
    docs_path = stored(doc_id=[1, 2], text=[make_low_quality_text(50), random_text(51)])
    assert column(
        job(
            "filter_quality",
            docs_path,
            f"--labels={labels_path}",
            f"--labelled={labelled_path}",
        ),
        "doc_id",
    ) == [2]
    scores_path = job(
        "score_language",
        docs_path,
        f"--training={stored(text=clean_texts)}",
        "--depth=2",
    )
    low_quality_bpb, clean_bpb = column(scores_path, "bits_per_byte")
    assert low_quality_bpb > 2 * clean_bpb


def test_fingerprint_license_scan_and_chat_format_jobs(job, stored):
    docs_path = stored(
        doc_id=[1, 2], text=["Released under the MIT License.", random_text(1)]
    )
    assert list(
        map(len, column(job("fingerprint", docs_path, "--samples=16"), "signature"))
    ) == [16, 16]
    assert column(job("scan_licenses", docs_path), "labels") == [["mit"], []]
    turns_path = stored(
        conv_id=[1, 1], turn=[0, 1], role=["user", "bot"], text=["Hi", "Hello"]
    )
    (row,) = pq.read_table(
        job("format_chats", turns_path, "--linear", "--trained-roles=bot")
    ).to_pylist()
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Hello"
    ]


def test_job_does_not_overwrite_existing_output(spark, stored):
    docs_path = stored(doc_id=[1], text=["kept"])
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.main(["fingerprint", docs_path, docs_path])
    assert column(docs_path, "text") == ["kept"]

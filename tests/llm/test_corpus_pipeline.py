"""End-to-end tests for the chained stages of the corpus pipeline. All documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tagtrail.llm import bpe, queries
from tests.llm.support import random_text
from tests.support.logs import collect_sorted_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_tables(folder, docs, labels, items):
    documents = [(doc_id, text, "mine", len(text or "")) for doc_id, text in docs]
    tables = [
        ("documents", documents, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
        ("benchmark", items, ITEM_SCHEMA),
    ]
    for name, rows, schema in tables:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    passage = f"[{random_text(90, 60)}]"
    item = random_text(91, 25)
    long_text = random_text(92, 3_000)
    clean_docs = [(seed, random_text(seed)) for seed in range(20)]
    clean_docs += [
        (50, long_text),
        (52, f"{random_text(52)} {passage}"),
        (None, random_text(60)),
    ]
    low_quality_docs = [
        (seed, random_text(seed).upper().replace(" ", "!! ")) for seed in range(20, 40)
    ]
    dirty_docs = [
        clean_docs[0],
        (49, random_text(1)),
        (51, long_text + " again"),
        (53, passage + random_text(53)),
        (54, f"{random_text(54)} {item}"),
    ]
    labels = [(seed, int(seed < 20)) for seed in range(2, 38)]
    data_dir = write_tables(
        tmp_path,
        [*clean_docs, *low_quality_docs, *dirty_docs, (55, None), (56, "")],
        labels,
        [(1, item)],
    )

    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [*DOCUMENT_SCHEMA.names, "token_ids", "n_tokens"]
    rows = collect_sorted_rows(
        bpe.with_decoded_bytes(result_df, queries.load_default_vocabulary())
    )
    assert {row[:2] for row in rows if row[1]} == {*clean_docs, (53, random_text(53))}
    assert len(rows) == len({row[1] for row in rows})
    for _, text, passthrough, n_chars, ids, n_tokens, decoded in rows:
        assert (passthrough, n_chars, n_tokens, decoded) == (
            "mine",
            len(text),
            len(ids),
            text.encode(),
        )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()

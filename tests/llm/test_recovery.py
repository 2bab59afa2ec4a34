"""Test that operators return the same rows when some shuffle output is lost and recomputed. Texts are synthetic."""

import pytest

from tagtrail.llm import repeats, simhash
from tests.llm.support import make_documents, random_text

OPERATORS = {
    "repeats": lambda docs: repeats.find_repeated_spans(
        docs, 20, repeats.PartitionSizing(chunk_bytes=4000, hot_runs=5)
    ),
    "near_duplicates": simhash.drop_near_duplicates,
}


def get_shuffle_ids(tracker):
    return {
        int(shuffle_id)
        for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
    }


def drop_alternate_map_outputs(tracker, shuffle_ids):
    """Unregister every other map output to simulate executor loss, and return the number dropped."""
    n_dropped = 0
    for shuffle_id in shuffle_ids:
        for map_index, status in list(
            enumerate(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        )[::2]:
            tracker.unregisterMapOutput(shuffle_id, map_index, status.location())
            n_dropped += 1
    return n_dropped


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_partial_shuffle_recomputation(
    spark, configure, name
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rows = [
        (doc_id, f"{random_text(doc_id % 40, 30)} {random_text(100 + doc_id % 4, 20)}")
        for doc_id in range(60)
    ]
    result = OPERATORS[name](make_documents(spark, rows))
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    existing_shuffle_ids = get_shuffle_ids(tracker)
    expected = sorted(result.collect())
    assert (
        drop_alternate_map_outputs(
            tracker, get_shuffle_ids(tracker) - existing_shuffle_ids
        )
        > 1
    )
    assert sorted(result.collect()) == expected

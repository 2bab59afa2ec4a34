"""Top-N join against a ranking, where each request row specifies its own N (``depth``).

The top ten products that a customer has not seen are among the overall top ``10 + seen``. Fetching that many
gives the exact result without a cross join of customers and products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tagtrail.operators import ordered
from tagtrail.sources.scratch import materialize

FIRST_TIER_BITS = 3
HEAD_ENTRIES = 256


def join_top_ranked(
    requests: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    by: str,
    item: str,
    is_stored: bool = False,
) -> DataFrame:
    """Join each request to the top ``depth`` entries for its keys, ranked by the integer column ``by`` descending.

    Ties are broken by a hash of ``item``. Ranks are bucketed into tiers that double in size, and the tier is part
    of the join key, so a request matches at most about twice its depth in entries, regardless of the ranking's
    length. The entries are materialized unless ``is_stored`` indicates that they already are.
    """
    stored = entries if is_stored else materialize(entries, "entries")
    sortable = stored.withColumns({"_descending": -col(by), "_tie": xxhash64(item)})
    ranked = ordered.scan(
        sortable, keys, ["_descending", "_tie"], _rank=ordered.row_number()
    )
    ranked = materialize(
        ranked.select(*entries.columns, "_rank", _tier("_rank").alias("_tier")),
        "ranking",
    )
    if not keys:
        return _join_global_ranking(requests, ranked.drop("_tier"), entries.columns)
    return (
        requests.withColumn("_tier", explode(sequence(lit(1), _tier("depth"))))
        .join(ranked, [*keys, "_tier"])
        .filter(col("_rank") <= col("depth"))
        .drop("_tier", "_rank")
    )


def _join_global_ranking(
    requests: DataFrame, ranked: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join requests to a single global ranking, avoiding the skew of every request matching the first tier.

    The top ``HEAD_ENTRIES`` entries are sent to every task as a scalar subquery. Only requests with a greater
    depth need a join, which uses the rank as its key.
    """
    sorted_entries = sort_array(collect_list(struct("_rank", *columns)))
    head = ranked.filter(col("_rank") <= HEAD_ENTRIES).agg(sorted_entries).scalar()
    with_head = requests.withColumn(
        "_head", F.slice(head, 1, least("depth", lit(HEAD_ENTRIES)).cast("int"))
    )
    overflow = requests.filter(col("depth") > HEAD_ENTRIES)
    tail = overflow.withColumn(
        "_rank", explode(sequence(lit(HEAD_ENTRIES + 1), "depth"))
    ).join(ranked, "_rank")
    return (
        with_head.select(*requests.columns, inline("_head"))
        .unionByName(tail)
        .drop("_rank")
    )


def _tier(rank_col: str) -> Column:
    return length(F.bin(shiftright(rank_col, FIRST_TIER_BITS)))

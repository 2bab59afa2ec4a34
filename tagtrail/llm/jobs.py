"""Run a text operator on a Parquet table and write the result to a new table.

Jobs write the data needed downstream, such as texts, token ids or loss masks, whereas ``queries`` reports digests.
A job's CLI options are the keyword parameters of its function. Additional input tables are passed as paths.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tagtrail.llm import (
    bpe,
    chat,
    decontamination,
    fingerprints,
    html_extraction,
    language_model,
    licenses,
    quality,
    repeats,
    reply_trees,
    simhash,
)
from tagtrail.options import add_commands, get_keyword_parameters, values
from tagtrail.session import build_session
from tagtrail.sources import scratch


def extract_html(
    pages: DataFrame, *, labelled: str | None = None, main_text: str | None = None
) -> DataFrame:
    """Replace each page's HTML with its extracted main text.

    Weights are fitted on the ``labelled`` table, which defaults to the input. ``main_text`` names its ground-truth
    text column. If omitted, labels are derived from pages that have an article or main landmark.
    """
    weights = html_extraction.fit(
        _read(pages, labelled) if labelled else pages, main_text
    )
    return html_extraction.with_main_text(pages, weights).drop("html")


def filter_quality(
    docs: DataFrame, *, labels: str, labelled: str | None = None, threshold: float = 0.3
) -> DataFrame:
    """Keep documents with a quality score at or above the threshold.

    The classifier is trained on the ``labels`` for the ``labelled`` documents, which default to the input.
    """
    model = quality.fit(
        _read(docs, labelled) if labelled else docs, _read(docs, labels)
    )
    return quality.drop_low_quality(docs, model, threshold)


def drop_near_duplicates(
    docs: DataFrame, *, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints connected within the Hamming radius."""
    return simhash.drop_near_duplicates(docs, shingle, radius)


def remove_repeats(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """Remove substrings of at least ``length`` bytes that also appear in an earlier document."""
    return repeats.remove_repeats(docs, length)


def decontaminate(
    docs: DataFrame, *, benchmark: str, mark_only: bool = False
) -> DataFrame:
    """Drop documents that contain a benchmark item or, with ``mark_only``, annotate them with the matched items."""
    operator = (
        decontamination.with_contamination
        if mark_only
        else decontamination.drop_contaminated
    )
    return operator(docs, _read(docs, benchmark))


def fingerprint(docs: DataFrame, *, samples: int = 128, seed: int = 0) -> DataFrame:
    """Add a weighted MinHash signature to each document for estimating weighted Jaccard similarity."""
    return fingerprints.with_signature(docs, fingerprints.Sampler(samples, seed=seed))


def score_language(docs: DataFrame, *, training: str, depth: int = 4) -> DataFrame:
    """Compute each document's code length under a context tree model fitted on the training documents."""
    return language_model.score(
        docs, language_model.fit(_read(docs, training), depth)
    ).drop("row")


def scan_licenses(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """List the license notices in each document, with their positions."""
    return licenses.scan(docs, threshold=threshold)


def format_chats(
    messages: DataFrame,
    *,
    linear: bool = False,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
) -> DataFrame:
    """Format the top-ranked paths of reply trees as training text with a loss mask.

    With ``linear``, the input contains conversations keyed by ``conv_id`` and ``turn`` instead of trees.
    """
    trees_df = reply_trees.from_turns(messages) if linear else messages
    return chat.format_trees(trees_df, branches, trained_roles, train_on_end)


def encode(docs: DataFrame, *, ranks: str) -> DataFrame:
    """Add each text's token ids, using a BPE rank file local to the driver."""
    return bpe.with_token_ids(docs, bpe.Vocabulary.load(ranks))


def decode(rows: DataFrame, *, ranks: str) -> DataFrame:
    """Add the bytes decoded from each row's token ids."""
    return bpe.with_decoded_bytes(rows, bpe.Vocabulary.load(ranks))


JOBS = {
    job.__name__: job
    for job in (
        extract_html,
        filter_quality,
        drop_near_duplicates,
        remove_repeats,
        decontaminate,
        fingerprint,
        score_language,
        scan_licenses,
        format_chats,
        encode,
        decode,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tagtrail.llm", description=__doc__.splitlines()[0]
    )
    for command in add_commands(parser, JOBS):
        command.add_argument("input", help="the Parquet table to work on")
        command.add_argument("result", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tagtrail {args.name}", dict(args.conf))
    job = JOBS[args.name]
    with scratch.scope():
        job(
            spark.read.parquet(args.input), **values(args, get_keyword_parameters(job))
        ).write.parquet(args.result)


def _read(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)

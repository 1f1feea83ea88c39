"""Quality rules per document, and a verdict per host from its documents' failures.

A document fails the base rules when it is too short or repeats itself.  A
host (the document's source) is judged by the failure rate of all its
documents, shrunk towards the rate that is usual among hosts, so that a host
with three documents is not condemned by one failure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from clickflow.config import ensure_checkpoint_dir
from clickflow.functions.joins import sent_if_small
from clickflow.llm.textblock import TextBlock, mix, sequence_hashes, with_text_columns

#: Characters that prose seldom needs.
SYMBOLS = "#*$%&|<>"
#: A run of this many words that occurs twice in a text counts as repeated.
REPEAT_WINDOW = 8

_is_symbol = np.zeros(128, bool)
_is_symbol[[ord(c) for c in SYMBOLS]] = True

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _seen_before(text_index: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item equals an earlier one of its text, and whether it equals any other."""
    keys = mix(hashes + mix(text_index.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return earlier, shared


def text_statistics(texts: list[str | None]) -> list[np.ndarray]:
    """The five counts of ``STATISTICS`` for each text."""
    block = TextBlock(texts)
    symbols = np.flatnonzero(_is_symbol[np.minimum(block.codes, 127)])

    line_ends = np.flatnonzero(block.codes == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    has_word = np.searchsorted(block.word_starts, line_ends) > np.searchsorted(block.word_starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = block.text_of(line_starts)
    repeated_line, _ = _seen_before(line_text, block.span_hashes(line_starts, line_ends))

    windows = block.windows(REPEAT_WINDOW)
    _, shared = _seen_before(
        block.word_text[windows], sequence_hashes(block.word_hashes(), windows, REPEAT_WINDOW))
    covered = np.zeros(len(block.word_text) + 1, np.int64)
    np.add.at(covered, windows[shared], 1)
    np.add.at(covered, windows[shared] + REPEAT_WINDOW, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0

    return [
        block.word_counts,
        block.count(block.word_text, block.word_ends - block.word_starts),
        block.count(block.text_of(symbols)),
        block.count(line_text[repeated_line]),
        block.count(block.word_text[in_repeat]),
    ]


def base_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` with the text counts and ``base_failed``; a NULL text has no words and fails."""
    counted = with_text_columns(docs, STATISTICS, text_statistics)
    return counted.withColumn(
        "base_failed",
        (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )


def host_verdicts(judged: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``host_rejected``.

    The beta prior is fitted to the hosts' own rates by their mean and
    variance.  When hosts do not differ (or there is only one), the prior
    weighs as much as 100 documents.  Rows without a host are left out.
    """
    hosts = (
        judged.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    )
    ensure_checkpoint_dir(judged.sparkSession)
    hosts = hosts.checkpoint()
    rate = F.col("failures") / F.col("documents")
    usual, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    strength = max(1.0, usual * (1 - usual) / variance - 1) if variance else 100.0
    shrunk = (F.col("failures") + (usual or 0.0) * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn(
        "host_rejected", F.col("failure_rate") > max_failure_rate)


def judge_documents(docs: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """``docs`` with the text counts, ``base_failed``, ``host_rejected`` and ``kept``.

    A document is kept when it passes the base rules and its host is not
    rejected.  Documents without a host are judged by the base rules alone.
    An input column with the name of a result column is replaced; repeated
    rows are judged (and counted for their host) one by one.
    """
    judged = base_rules(docs.drop("host_rejected", "kept"))
    rejected = (
        host_verdicts(base_rules(docs.select(host, "text")), host, max_failure_rate)
        .where("host_rejected")
        .select(F.col("host").alias("_rejected_host"))
    )
    rejected = sent_if_small(rejected)
    return (
        judged.join(rejected, judged[host] == rejected["_rejected_host"], "left")
        .withColumn("host_rejected", F.col("_rejected_host").isNotNull())
        .drop("_rejected_host")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )

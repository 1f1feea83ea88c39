"""Group spelling variants: words of a corpus that differ by one edit.

The vocabulary is an acceptor: a graph whose paths from the first state to a
final one spell its words, with equal ends shared.  Composing it with a
one-edit transducer and with itself again accepts exactly the pairs of words
one edit apart.  An edit touches one block of a word, so words are first
brought together by everything outside that block.  Each such context leads
to one first state, and its pairs are listed apart from all others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickflow.config import ensure_checkpoint_dir
from clickflow.llm.textblock import text_blocks

LETTER = "[A-Za-zÀ-ÿ]"
#: Shorter words are left out: most of their neighbours are words of their own.
LEAST_LETTERS = 7
#: Words are cut into blocks of about four letters, long ones into this many blocks.
MOST_BLOCKS = 16
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all runs of enough letters.

    Only A to Z are put in lower case.  A NULL text has no words.
    """
    run = re.compile(f"{LETTER}{{{least_letters},}}")

    def emit(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for _, texts in text_blocks(batches):
            for found in texts:
                if found:
                    counts.update(run.findall(found.encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield emit(counts)
                counts = Counter()
        yield emit(counts)

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


_ACCEPTED: dict = {}


def minimal_acceptor(words: list[str]) -> dict:
    """The smallest acceptor of some distinct words in ascending order.

    A state maps letters to the next states; the key "" marks a final one.
    """
    known: dict[tuple, dict] = {}
    path, last = [{}], ""

    def settle(depth: int) -> None:
        """Share the states below ``depth`` with earlier ones that lead to the same ends."""
        while len(path) > depth + 1:
            state = path.pop()
            same = tuple((letter, id(after)) for letter, after in state.items())
            path[-1][last[len(path) - 1]] = known.setdefault(same, state)

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared)
        for letter in word[shared:]:
            path[-1][letter] = {}
            path.append(path[-1][letter])
        path[-1][""] = _ACCEPTED
        last = word
    settle(0)
    return path[0]


def _common_ends(one: dict, other: dict) -> Iterator[str]:
    """The strings that lead from both states to final ones."""
    open_pairs = [(one, other, "")]
    while open_pairs:
        one, other, so_far = open_pairs.pop()
        for letter in one.keys() & other.keys():
            if letter:
                open_pairs.append((one[letter], other[letter], so_far + letter))
            else:
                yield so_far


def one_edit_pairs(acceptor: dict, insert_at_end: bool = True) -> Iterator[tuple[str, str]]:
    """All pairs of accepted words with one letter replaced, or inserted in the second word.

    The edit is made where the words first differ, so each pair comes once.
    """
    states = [(acceptor, "")]
    while states:
        state, start = states.pop()
        letters = [letter for letter in state if letter]
        states.extend((state[letter], start + letter) for letter in letters)
        for one, other in combinations(letters, 2):
            for end in _common_ends(state[one], state[other]):
                yield start + one + end, start + other + end
        for letter in letters:
            for end in _common_ends(state, state[letter]):
                if end[:1] != letter and (end or insert_at_end):
                    yield start + end, start + letter + end


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``near`` and ``near_n``.

    ``words`` holds distinct words (``word``) of at least two letters, with their counts (``n``).
    """
    # A pair is looked for by the length of its shorter word, so each word takes part with two lengths.
    size = F.length("word")
    blocks = F.least(F.lit(MOST_BLOCKS), F.greatest(F.lit(2), F.floor(F.col("length") / 4))).cast("int")
    start, end = (F.floor((F.col("block") + k) * F.col("length") / F.col("blocks")).cast("int") for k in (0, 1))
    parts = (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
        .withColumn("blocks", blocks)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"start": start, "end": end + size - F.col("length"), "room": end - start})
    )
    around = F.concat(F.substring("word", F.lit(1), F.col("start")), F.substring("word", F.col("end") + 1, size))
    groups = (
        parts.select(
            "length", "block", (F.col("block") == F.col("blocks") - 1).alias("is_last"), "room",
            F.when(F.length(around) > 40, F.sha2(around, 256)).otherwise(around).alias("around"),
            F.struct(F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")).alias("part"), "word", "n")
            .alias("member"))
        .groupBy("length", "block", "is_last", "room", "around").agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1).select("is_last", "room", "members")
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            members = batch.column("members")
            part, word, n = (members.flatten().field(k).to_pylist() for k in range(3))
            at = 0
            for is_last, room, held in zip(batch.column("is_last").to_pylist(), batch.column("room").to_pylist(),
                                           members.value_lengths().to_pylist()):
                group = {part[k]: k for k in range(at, at + held)}
                at += held
                if min(map(len, group)) > room:
                    continue  # only longer words, which meet under their own length
                for one, other in one_edit_pairs(minimal_acceptor(sorted(group)), insert_at_end=is_last):
                    if len(one) == room:
                        i, j = group[one], group[other]
                        rows += [(word[i], word[j], n[j]), (word[j], word[i], n[i])]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                ["word", "near", "near_n"])

    return groups.mapInArrow(pairs, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text: str = "text", least_count: int = 2, dominance: int = 10) -> DataFrame:
    """The words of all texts with the usual spelling of each: ``word, form, root, n, n_near, form_n``.

    Words of seven letters and more take part when they occur ``least_count``
    times.  ``form`` is the most frequent word one edit away (the first in
    code point order among equals), if it is ``dominance`` times as frequent
    as the word itself, else NULL.  ``root`` follows the forms to the last.
    Texts without such words, or no rows at all, give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text).where(F.col("n") >= least_count).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best"))
    is_form = -F.col("best.least") >= dominance * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.least")).alias("form_n")).checkpoint()
    roots = _last_forms(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form.

    Each round doubles the steps taken.  Counts grow along the way, so it ends.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")).checkpoint()

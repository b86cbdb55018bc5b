"""Evaluates text quality with two fixed checks and a learned decision list, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tagmill.functions.arrays import bind_once
from tagmill.llm.columns import with_struct_fields
from tagmill.llm.decision_list import Rule, first_match, learn_decision_list
from tagmill.llm.examples import sample_labelled_documents
from tagmill.llm.words import WORD, null_to_empty, words
from tagmill.sinks.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
# A window's sort key is one long: its start offset in these low bits, and a truncated hash above.
_START_BITS = 31
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echo_words",
)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort `items` and return those that share a `key` with an adjacent item."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows beginning at `starts`, which must be sorted."""
    # Exclude overlap with the previous window. The first window's gap is null, which `least` skips.
    increments = transform(
        starts, lambda s, i: least(s - get(starts, i - 1), lit(_WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Hashes prefilter most windows. Only the remaining candidates are compared by their full text.
    """

    def get_window(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(_WINDOW_WORDS)]

    def extract_hash(key: Column) -> Column:
        return shiftright(key, _START_BITS)

    def build_candidate(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        text = concat_ws(" ", *get_window(start))
        # With the hash as the first field, the structs are already sorted except for collisions.
        return struct(extract_hash(key), text.alias("text"), start.alias("start"))

    def count_repeats(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda value, start: shiftleft(value, _START_BITS) + start
        )
        candidates = transform(_find_duplicates(keys, extract_hash), build_candidate)
        starts = sort_array(
            _find_duplicates(candidates, lambda window: window["text"])["start"]
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(has_duplicates, bind_once(starts, _count_covered_words)).otherwise(
            0
        )

    first_words = F.slice(tokens, 1, greatest(size(tokens) - _WINDOW_WORDS + 1, lit(0)))
    return bind_once(
        transform(first_words, lambda _, start: xxhash64(*get_window(start))),
        count_repeats,
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of `COUNT_COLUMNS` for a text. All counts are zero for null or blank text.

    - `n_words`: words. `word_chars`: code points in those words.
    - `n_symbols`: characters in `#*$%&|<>`. `n_capitals`: upper-case letters.
    - `n_lines`: lines containing a word. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in any repeated five-word window, including its first occurrence.
    - `n_echo_words`: words equal to the preceding word.
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_echo_words": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
        }
        return struct(
            *(values[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            nonblank_lines, lambda lines: build_counts(tokens, lines)
        ),
    )


def _compute_statistics(counts: Column) -> Column:
    """Compute the rule features as ratios, so they are comparable across lengths and languages."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "echo_word_share": ("n_echo_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
    }
    return struct(
        *(
            (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
            for name, (numerator, denominator) in ratios.items()
        )
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn rules that reject low-quality text (label 0) from up to `max_examples` hash-sampled ids.

    Null ids and labels are ignored, and an id with multiple labels uses the lowest. Returns no
    rules unless both classes are present.
    """
    is_low_quality = col(label_column).cast("int") == 0
    examples = sample_labelled_documents(
        docs, labels, is_low_quality, max_examples, id_column, text_column
    ).select(
        bind_once(text_counts("text"), _compute_statistics).alias("statistics"),
        "positive",
        (pmod(xxhash64("id"), lit(3)) == 0).alias("held_back"),
    )
    return learn_decision_list(materialize(examples, "examples"))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_column: str = "text",
) -> DataFrame:
    """Add the `text_counts` fields, `base_failed`, `rule` and `kept` to `docs`.

    `base_failed` is true if a text has fewer than `min_words` words (null and empty texts have
    none) or more than `max_repeat_percent` percent of its words are in repeated windows. `rule` is
    the first rule that rejects the text, or null. `kept` is true if neither applies.
    """

    def evaluate_quality(counts: Column) -> Column:
        n_words = counts["n_words"]
        is_repetitive = 100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        base_failed = (n_words < min_words) | is_repetitive
        rule = first_match(rules, _compute_statistics(counts))
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            rule.alias("rule"),
            (~base_failed & rule.isNull()).alias("kept"),
        )

    return with_struct_fields(
        docs, bind_once(text_counts(text_column), evaluate_quality)
    )

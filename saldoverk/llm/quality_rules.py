"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs on executors. A text of n words costs O(n log n).
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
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

from saldoverk.llm.corpus import WORD_PATTERN, null_to_empty, with_struct_fields, words

SYMBOL = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from or have not
    der die und den von das zu mit sich für des auf ist im dem nicht eine ein als
    de la le et les en un du une pour que est par dans qui pas sur au avec
    el y los se las del por con no una para su es al lo
    """.split())


@dataclass(frozen=True)
class Threshold:
    """A rule requiring `least <= count <= most`. If `per` is set, the bounds are percentages of that count.

    Integer percentages avoid rounding errors, so a text exactly at a bound always passes. A `base`
    rule flags text that is unusable in any corpus; the other rules are subjective.
    """

    name: str
    count: str
    per: str | None = None
    least: int | None = None
    most: int | None = None
    base: bool = False

    def is_broken(self, counts: Column) -> Column:
        value, scale = (
            (100 * counts[self.count], counts[self.per])
            if self.per
            else (counts[self.count], 1)
        )
        too_low = lit(False) if self.least is None else value < self.least * scale
        too_high = lit(False) if self.most is None else value > self.most * scale
        return too_low | too_high


THRESHOLDS = (
    Threshold("too_short", "n_words", least=50, base=True),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", most=50, base=True),
    Threshold("word_length", "word_chars", per="n_words", least=200, most=1200),
    Threshold("symbols", "n_symbols", per="n_words", most=10),
    Threshold("few_stop_words", "n_stop_words", per="n_words", least=2),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often the body or its lambdas reference it."""
    return transform(array(value), body)[0]


def _find_duplicates(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return all elements that have a duplicate under `are_equal`. Duplicates must be adjacent when sorted."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: are_equal(x, get(sorted_values, i - 1))
            | are_equal(x, get(sorted_values, i + 1)),
        )

    return _let(sort_array(values), filter_adjacent_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as longs, with a hash in the high bits and the position in the low bits. Only
    the few with matching hashes are then sorted as strings, which is several times more expensive.
    """

    def encode_trigram(third_token: Column, index: Column) -> Column:
        return shiftleft(
            xxhash64(tokens[index], tokens[index + 1], third_token), 32
        ).bitwiseOR(index)

    def decode_trigram(key: Column) -> Column:
        index = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", tokens[index], tokens[index + 1], tokens[index + 2]).alias(
                "gram"
            ),
            index.alias("at"),
        )

    keys = transform(F.slice(tokens, 3, size(tokens)), encode_trigram)
    candidates = _find_duplicates(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    duplicates = _find_duplicates(
        transform(candidates, decode_trigram), lambda a, b: a["gram"] == b["gram"]
    )
    return size(
        array_distinct(
            flatten(transform(duplicates["at"], lambda i: array(i, i + 1, i + 2)))
        )
    )


def with_capitalised(stop_words: Collection[str]) -> list[str]:
    return sorted({form for word in stop_words for form in (word, word.capitalize())})


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts that thresholds can reference. Capitalised stop words also count."""
    stop_word_forms = with_capitalised(stop_words)

    def build_counts(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        words(text),
        lambda tokens: _let(
            lines_with_words, lambda lines: build_counts(tokens, lines)
        ),
    )


def apply_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, `failed_rules` (names, in `thresholds` order), `base_failed` and `kept`.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines with a
    word), `n_dup_lines` (duplicates of an earlier line), `n_repeat_words` and `n_stop_words`.

    All counts are zero for null or empty text. Texts are not truncated and rows are evaluated independently,
    so duplicate rows get the same result and empty input gives empty output. Other columns pass through
    unchanged, including nulls, unless an output column overwrites them.
    """

    def evaluate_rules(counts: Column) -> Column:
        def get_failed_rules(rules: Sequence[Threshold]) -> Column:
            names = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
            return array_compact(names.cast("array<string>"))

        return (
            counts.withField(
                "base_failed",
                size(get_failed_rules([rule for rule in thresholds if rule.base])) > 0,
            )
            .withField("kept", size(get_failed_rules(thresholds)) == 0)
            .withField("failed_rules", get_failed_rules(thresholds))
        )

    return with_struct_fields(
        docs, _let(text_counts(null_to_empty(), stop_words), evaluate_rules)
    )

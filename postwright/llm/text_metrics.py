"""Length, symbol and repetition counts of single texts, in built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.llm.columns import WORD_PATTERN, let, sanitized_text, temp_column_names

SYMBOL_PATTERN = "[#*$%&|<>]"

# The low bits of a window's number hold its place in the text, and the others a hash of its words.
_PLACE_BITS = 31

(_WORDS,) = temp_column_names("words")


def _filter_duplicate_keys(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array whose key occurs more than once."""

    def tied(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, at: key(item).isin(
                key(F.get(items, at - 1)), key(F.get(items, at + 1))
            ),
        )

    return let(ordered, tied)


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """How many words lie in a window of `width` words that occurs more than once.

    Sorting numbers is far cheaper than sorting words, so only windows whose hashes tie are compared word by word.
    """

    def window(place: Column) -> list[Column]:
        return [words[place + step] for step in range(width)]

    def numbered(place: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(place)), _PLACE_BITS).bitwiseOR(place)

    def spelled_out(number: Column) -> Column:
        place = F.pmod(number, 1 << _PLACE_BITS).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(place)).alias("window"), place.alias("place")
        )

    numbers = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - width), numbered)
    )
    suspects = _filter_duplicate_keys(
        numbers, lambda number: F.shiftright(number, _PLACE_BITS)
    )
    repeats = _filter_duplicate_keys(
        F.sort_array(F.transform(suspects, spelled_out)), lambda item: item["window"]
    )
    covered = F.flatten(
        F.transform(
            repeats, lambda item: F.sequence(item["place"], item["place"] + width - 1)
        )
    )
    return F.when(F.size(words) > width, F.size(F.array_distinct(covered))).otherwise(0)


def with_text_metrics(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add counts over the whole text, and `base_failed` for texts that are too short or too repetitive.

    The counts are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the lines with a word
    that equal an earlier line; and `n_repeat_words`, the words in three-word windows that occur more than once.
    All are 0 for a null or empty text. A long one has its words held and sorted by one task. Rows are judged singly,
    so nothing is shuffled, and an empty table gives an empty result.
    """
    text, words = sanitized_text(), F.col(_WORDS)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            worded_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_ngram_words(words, 3),
    }
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    return (
        documents.withColumn(_WORDS, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("base_failed", (F.col("n_words") < min_words) | repetitive)
        .drop(_WORDS)
    )

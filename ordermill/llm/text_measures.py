"""Text metrics computed with Spark SQL expressions, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.steps import projection_barrier
from ordermill.llm.rows import WORD_PATTERN, let, null_to_empty

WINDOW_WORDS = 5

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)


def with_measures(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``MEASURES`` columns, which are all 0 for null or empty text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by 5-grams that occur more than once. The
    other metrics count words or characters within words.
    """
    text = null_to_empty("text")
    other_cols = [name for name in df.columns if name != "text"]
    base_exprs = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, r"\n"), lambda line: line.rlike(WORD_PATTERN)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
    }
    derived_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    metrics = {
        name: derived_exprs.get(name, F.col(name)).cast("long") for name in MEASURES
    }
    return df.select(*other_cols, projection_barrier(base_exprs)).select(
        *other_cols, projection_barrier(metrics)
    )


def _count_repeated_words(words: Column) -> Column:
    ngram_count = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    # If all hashes are distinct, no n-gram repeats and the costlier string comparison is skipped.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    repeat_starts = let(
        F.sort_array(F.transform(starts, build_ngram_struct)), _find_repeat_starts
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(let(repeat_starts, _count_covered_words))
    )


def _find_repeat_starts(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(sorted_ngrams, index - 1)
        next_ngram = F.get(sorted_ngrams, index + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(WINDOW_WORDS), start - F.get(starts, index - 1))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )

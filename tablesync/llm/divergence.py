"""Quality filtering by distribution divergence, using only built-in Spark functions.

Each language has a reference: the distributions of its character classes and common words, computed
over a whole corpus. A document is rejected if the Jensen-Shannon distance between either of its two
histograms and the reference is too large. Short texts have noisy histograms, so the thresholds are
relaxed by the expected sampling error, and below a minimum length the histogram check is skipped.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from math import log, log2, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    nvl,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tablesync.functions.columns import quoted_col, make_unique_name
from tablesync.llm.execution import sanitize_text, expand_struct
from tablesync.session import collect_small, materialized

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LOWERCASE_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
SYMBOLS = r"[#*$%&|<>]+"

# Character classes. An additional implicit class covers all other characters.
CHARACTER_CLASSES = (
    WHITE_SPACE,
    LOWERCASE_LETTERS,
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"[.,;:]+",
    SYMBOLS,
)

MAX_LANGUAGES = 1000

_REFERENCES_SCHEMA = """array<struct<
    lang: string, classes: array<double>, words: array<string>, shares: array<double>, far: double
>>"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and common ``words`` plus an "other" bin."""

    lang: str
    classes: list[float]
    words: list[str]
    shares: list[float]

    @property
    def far(self) -> float:
        """The word distance of a text that contains none of the common words."""
        other_share = self.shares[-1]
        other_plogp = other_share * log2(other_share) if other_share else 0
        return sqrt(
            max(1 + (other_plogp - (1 + other_share) * log2(1 + other_share)) / 2, 0)
        )


@dataclass(frozen=True)
class FilterRules:
    """Thresholds that a document must meet to pass the filter.

    The base rules require ``min_words`` words, of which at most ``max_repeat_percent`` are part of
    repeated trigrams. Common-word coverage varies by language, so the word distance threshold is a
    fraction of ``LanguageReference.far``. A histogram with fewer observations than
    ``judged_from_characters`` or ``judged_from_words`` always passes. ``noise`` is the multiple of
    the expected sampling error that is tolerated on top of a threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance_share: float = 0.75
    judged_from_characters: int = 200
    judged_from_words: int = 80
    noise: float = 1.5


def build_language_references(
    docs: DataFrame,
    num_common_words: int = 24,
    min_words: int = 1000,
    text: str = "text",
    lang: str = "lang",
) -> list[LanguageReference]:
    """Build a reference from all of ``docs`` for each language with at least ``min_words`` words.

    Rows with a null language are ignored. Only words made of lowercase or caseless letters qualify
    as common words; frequency ties are broken lexicographically.
    """
    labeled_df = docs.select(
        quoted_col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labeled_df = labeled_df.where("lang IS NOT NULL")
    candidate = when(col("word").rlike(rf"^{LOWERCASE_LETTERS}\z"), col("word"))
    words_df = labeled_df.select(
        "lang", explode(_split_words(col("text"))).alias("word")
    )
    with materialized(
        words_df.groupBy("lang", candidate.alias("word")).count()
    ) as word_counts_df:
        totals_df = word_counts_df.groupBy("lang").agg(F.sum("count").alias("n_words"))
        eligible_df = totals_df.where(col("n_words") >= min_words)
        n_words = dict(collect_small(eligible_df, "languages", MAX_LANGUAGES))
        is_eligible = col("lang").isin(*n_words)
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "word")
        )
        ranked_df = word_counts_df.where(is_eligible).dropna().withColumn("rank", rank)
        top_words_df = ranked_df.where(col("rank") <= num_common_words)
        common_counts = {name: {} for name in n_words}
        for name, word, count, _ in sorted(
            collect_small(top_words_df, "words", len(common_counts) * num_common_words)
        ):
            common_counts[name][word] = count

    class_sums = array(
        *(F.sum(col("classes")[i]) for i in range(len(CHARACTER_CLASSES) + 1))
    )
    class_counts_df = (
        _with_character_classes(labeled_df.where(is_eligible))
        .groupBy("lang")
        .agg(class_sums)
    )
    return [
        _build_reference(name, class_counts, n_words[name], common_counts[name])
        for name, class_counts in sorted(
            collect_small(class_counts_df, "languages", MAX_LANGUAGES)
        )
    ]


def apply_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: FilterRules = FilterRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add quality metrics computed on each full text, and the ``base_failed`` and ``kept`` flags.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``class_distance`` and ``word_distance`` are relative to ``reference_lang``:
    the document's language or, if that is null, unknown or too divergent, the best match.

    Null text is treated as empty: all counts are 0, the distances are null and the base rules fail.
    Without references, only the base rules apply. A value equal to its threshold passes.
    Duplicate rows are preserved, empty input gives empty output, and input columns with the same
    names as the new ones are replaced. Does not shuffle.
    """
    original_col = make_unique_name("original", docs.columns)
    df = docs.select(
        struct("*").alias(original_col),
        sanitize_text(text).alias("text"),
        quoted_col(lang).cast("string").alias("lang"),
    )
    df = _with_columns_once(
        _with_character_classes(df), words=_split_words(col("text"))
    )
    words = col("words")
    vocabulary = {word for ref in references for word in ref.words}
    df = _with_columns_once(
        df,
        windows=_sorted_trigrams(words),
        lines=_sorted_lines(col("text")),
        common=sort_array(F.filter(words, lambda word: word.isin(*sorted(vocabulary)))),
    )
    df = _with_columns_once(df, common=_value_counts(col("common")))
    df = _with_columns_once(
        df,
        n_words=size("words").cast("long"),
        word_chars=(
            col("n_chars") - col("classes")[CHARACTER_CLASSES.index(WHITE_SPACE)]
        ).cast("long"),
        n_symbols=col("classes")[CHARACTER_CLASSES.index(SYMBOLS)].cast("long"),
        n_dup_lines=_count_duplicates(col("lines")).cast("long"),
        n_repeat_words=_count_repeated_trigram_words(col("windows")).cast("long"),
        nearest=when(size("words") > 0, _nearest_reference(references, rules)),
    )

    n_words = col("n_words")
    nearest = col("nearest")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    result_col = make_unique_name("outcome", docs.columns)
    result_struct = struct(
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~coalesce(nearest.diverges, lit(False))).alias("kept"),
        nearest.lang.alias("reference_lang"),
        nearest.class_distance.alias("class_distance"),
        nearest.word_distance.alias("word_distance"),
    )
    result_df = df.select(f"{original_col}.*", result_struct.alias(result_col))
    return expand_struct(result_df, col(result_col)).drop(result_col)


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between arrays of counts and probabilities."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / total
        return (
            _plogp(observed) + _plogp(expected) - 2 * _plogp((observed + expected) / 2)
        )

    term_sum = aggregate(
        zip_with(counts, shares, divergence_term), lit(0.0), lambda acc, x: acc + x
    )
    return F.sqrt(greatest(term_sum / 2, lit(0.0)))


def _with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once, even if later lambdas reference them repeatedly."""
    return expand_struct(
        df, struct(*(value.alias(name) for name, value in columns.items()))
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, WHITE_SPACE), "")


def _sorted_lines(text: Column) -> Column:
    """Return the non-blank lines in sorted order."""
    blank_pattern = rf"^({WHITE_SPACE})?\z"
    return sort_array(
        F.filter(split(text, "\n"), lambda line: ~line.rlike(blank_pattern))
    )


def _count_duplicates(sorted_values: Column) -> Column:
    return size(
        F.filter(sorted_values, lambda value, i: value == get(sorted_values, i - 1))
    )


def _value_counts(sorted_values: Column) -> Column:
    """Return a map from each value in a sorted array to its number of occurrences."""

    def is_run_end(index: Column) -> Column:
        return ~sorted_values[index].eqNullSafe(get(sorted_values, index + 1))

    def build_count_map(run_ends: Column) -> Column:
        run_starts = transform(
            run_ends, lambda _, i: nvl(get(run_ends, i - 1) + 1, lit(0))
        )
        lengths = zip_with(run_starts, run_ends, lambda start, end: end + 1 - start)
        return map_from_arrays(
            transform(run_ends, lambda end: sorted_values[end]), lengths
        )

    return _let(
        F.filter(_index_range(size(sorted_values)), is_run_end), build_count_map
    )


def _with_character_classes(df: DataFrame) -> DataFrame:
    """Add ``n_chars`` and ``classes``. Spaces and a-z are stripped first to reduce regex work."""
    n_chars, rest = col("n_chars"), col("rest")
    df = _with_columns_once(
        df,
        n_chars=length("text"),
        spaces=octet_length("text") - octet_length(replace("text", lit(" "))),
        rest=regexp_replace("text", "[a-z ]+", ""),
    )
    counts = {
        pattern: length(rest) - length(regexp_replace(rest, pattern, ""))
        for pattern in CHARACTER_CLASSES
    }
    counts[WHITE_SPACE] += col("spaces")
    counts[LOWERCASE_LETTERS] += n_chars - col("spaces") - length(rest)
    df = _with_columns_once(df, classes=array(*counts.values()))
    return _with_columns_once(df, classes=_append_other_count(col("classes"), n_chars))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    shifted = (F.slice(words, start, count) for start in (1, 2, 3))
    return sort_array(arrays_zip(*shifted, _index_range(count)))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        last, middle, first = (
            trigrams[index][field] == trigrams[index + 1][field] for field in "210"
        )
        return last & middle & first

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index + shift]["3"] + offset
                for shift in (0, 1)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(
        _index_range(greatest(size(trigrams) - 1, lit(0))), equals_next
    )
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def _index_range(count: Column) -> Column:
    return F.slice(sequence(lit(0), count), 1, count)


def _append_other_count(counts: Column, total: Column) -> Column:
    return array_append(
        counts, aggregate(counts, total, lambda remaining, count: remaining - count)
    )


def _nearest_reference(
    references: Sequence[LanguageReference], rules: FilterRules
) -> Column:
    """Compare a row to its language's reference, or to the best match if missing or divergent."""
    references_json = json.dumps([asdict(ref) | {"far": ref.far} for ref in references])
    all_refs = from_json(lit(references_json), _REFERENCES_SCHEMA)
    same_lang_refs = F.filter(all_refs, lambda ref: ref.lang == col("lang"))

    def find_best_match(candidates: Column) -> Column:
        return array_min(
            transform(candidates, lambda ref: _compare_to_reference(ref, rules))
        )

    return _let(
        find_best_match(same_lang_refs),
        lambda best: when(~best.diverges, best).otherwise(find_best_match(all_refs)),
    )


def _compare_to_reference(reference: Column, rules: FilterRules) -> Column:
    n_words = size("words")
    n_chars = col("n_chars")
    common_counts = transform(
        reference.words, lambda word: nvl(col("common")[word], lit(0))
    )
    word_counts = _let(
        common_counts, lambda counts: _append_other_count(counts, n_words)
    )
    distances_expr = array(
        jensen_shannon_distance(word_counts, n_words, reference.shares),
        jensen_shannon_distance(col("classes"), n_chars, reference.classes),
    )

    def exceeds_threshold(
        distance: Column, threshold: Column, shares: Column, sample_size: Column
    ) -> Column:
        sampling_error = (size(shares) - 1) / (8 * log(2) * sample_size)
        return (
            distance * distance > threshold * threshold + rules.noise * sampling_error
        )

    def build_result(distances: Column) -> Column:
        word_threshold = rules.max_word_distance_share * reference.far
        words_diverge = exceeds_threshold(
            distances[0], word_threshold, reference.shares, n_words
        )
        classes_diverge = exceeds_threshold(
            distances[1], lit(rules.max_class_distance), reference.classes, n_chars
        )
        words_diverge &= n_words >= rules.judged_from_words
        classes_diverge &= n_chars >= rules.judged_from_characters
        return struct(
            (words_diverge | classes_diverge).alias("diverges"),
            distances[0].alias("word_distance"),
            distances[1].alias("class_distance"),
            reference.lang.alias("lang"),
        )

    return _let(distances_expr, build_result)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once within an expression that references it several times."""
    return transform(array(value), body)[0]


def _build_reference(
    lang: str, class_counts: list[int], n_words: int, common_counts: dict
) -> LanguageReference:
    word_counts = [*common_counts.values(), n_words - sum(common_counts.values())]
    class_shares = [count / sum(class_counts) for count in class_counts]
    return LanguageReference(
        lang,
        class_shares,
        list(common_counts),
        [count / n_words for count in word_counts],
    )


def _plogp(p: Column) -> Column:
    return when(p > 0, p * F.log2(p)).otherwise(0.0)

"""Filter out documents whose text statistics are outliers for their language and source.

Implemented entirely in Spark SQL. The texts are scanned once, and robust estimation then runs on
a materialized table with a few statistics per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedweir.cluster import write_aside
from feedweir.functions.values import let
from feedweir.llm.corpus import WORD_PATTERN, fill_null_id, join_packed
from feedweir.llm.robust import chi_square_quantile, mcd_estimates, squared_distance
from feedweir.operators.joins import Lookup

# Each feature is a transformed statistic divided by the smallest deviation relevant to quality.
# Proportions use the arcsine square root transform to stabilize their variance. Document length
# is excluded because being long does not imply low quality.
# Most texts have no repetition, so the last two scales are often those features' only variance.
# They allow a third of the lines to be duplicates, as can happen in good prose, but not half.
_FEATURE_EXPRS = (
    "ln(word_chars / n_words) / 0.1",
    "asin(sqrt(n_symbols / word_chars)) / 0.05",
    "asin(sqrt(n_capitals / word_chars)) / 0.1",
    "asin(sqrt(n_non_letters / word_chars)) / 0.1",
    "asin(sqrt(n_dup_lines / n_lines)) / 0.15",
    "asin(sqrt(n_repeat_words / n_words)) / 0.2",
)
# Grouping levels in fallback order. A document is scored against the first large enough group.
_SCOPES = {"own": ("lang", "source"), "language": ("lang",), "corpus": ()}
_REPEAT_WINDOW_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``least_words`` and ``most_repeat_percent`` define the base rules.

    A document that passes the base rules is rejected if its squared distance exceeds the
    chi-square quantile at ``level``. A group needs at least ``least_group`` documents that pass
    the base rules to be scored against its own estimates.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    level: float = 0.999
    least_group: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance``.

    ``distance`` is the Mahalanobis distance under the minimum covariance determinant estimates for
    the document's ``lang`` and ``source``. Groups that are too small fall back to language-level
    estimates, then to corpus-level ones. Documents that fail a base rule have a null distance and
    are excluded from estimation.

    Null text has no words, and text with no words always fails. A null language or source forms
    its own group. Duplicate rows are all counted and get the same result. Other columns are
    ignored.
    """
    return _with_quality_verdicts(docs, rules).drop(*_row_key_columns())


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    join_keys = _row_key_columns()
    rejected = Lookup(
        _with_quality_verdicts(docs, rules)
        .filter("NOT kept")
        .select(*join_keys)
        .distinct(),
        *join_keys,
    )
    return join_packed(docs, rejected, "left_anti", **join_keys).select("row.*")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words. Blank lines are ignored, and ``n_dup_lines`` counts
    lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by any trigram
    that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column, residual_chars: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(residual_chars, f"[^{char_class}]+", ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _REPEAT_WINDOW_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_non_letters": length(residual_chars) - count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    parts = struct(
        array_remove(split(text, r"\s"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Removing whitespace and lowercase ASCII letters leaves few characters to scan.
        regexp_replace(text, r"[\sa-z]+", "").alias("marks"),
    )
    return let(parts, lambda p: build_counts(p["words"], p["lines"], p["marks"]))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting the n-grams, each suffixed with its position, makes duplicates adjacent. A first pass
    sorts all n-grams by hash, and a second compares the words of the few with matching hashes.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *[words[start + offset] for offset in range(1, _REPEAT_WINDOW_SIZE)],
        ]

    def build_sort_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def find_candidate_starts(keys: Column) -> Column:
        def get_matching_starts(key: Column, next_key: Column) -> Column:
            same_hash = shiftrightunsigned(key.bitwiseXOR(next_key), 32) == 0
            pair_starts = array(
                *[k.bitwiseAND(2**31 - 1).cast("int") for k in (key, next_key)]
            )
            return when(same_hash, pair_starts).otherwise(array())

        return array_distinct(
            flatten(zip_with(keys, F.slice(keys, 2, size(keys)), get_matching_starts))
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prefix = concat(substring_index(entry, " ", _REPEAT_WINDOW_SIZE), lit(" "))
            prev_entry = get(entries, index - 1)
            next_entry = get(entries, index + 1)
            return prev_entry.startswith(prefix) | next_entry.startswith(prefix)

        duplicates = F.filter(entries, is_duplicate)
        return transform(
            duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda s, i: least(lit(_REPEAT_WINDOW_SIZE), s - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    keys = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW_SIZE), build_sort_key
    )
    candidate_starts = let(sort_array(keys), find_candidate_starts)
    candidate_ngrams = transform(
        candidate_starts, lambda start: concat_ws(" ", *get_ngram(start), start)
    )
    return let(
        sort_array(let(sort_array(candidate_ngrams), find_duplicate_starts)),
        count_covered_words,
    )


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns along with their null flags, since Spark's hash functions skip nulls."""
    return xxhash64(
        lit(len(columns)), *[part for c in columns for part in (isnull(c), col(c))]
    )


def _row_key_columns() -> dict[str, Column]:
    """Return the row key expressions. Rows with equal keys get the same quality result."""
    return {"id": fill_null_id(), "content": _null_safe_hash("text", "lang", "source")}


def _with_quality_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keys = {
        **_row_key_columns(),
        **{name: _null_safe_hash(*columns) for name, columns in _SCOPES.items()},
    }
    counts = inline(array(text_statistics(col("text"))))
    doc_stats = write_aside(
        docs.select("doc_id", counts, *[v.alias(k) for k, v in keys.items()])
    )

    too_short = f"n_words < {max(rules.least_words, 1)}"
    too_repetitive = f"100 * n_repeat_words > {rules.most_repeat_percent} * n_words"
    df = doc_stats.withColumn(
        "base_failed", expr(f"{too_short} OR {too_repetitive}")
    ).withColumn(
        "x", expr(f"IF(base_failed, NULL, array({', '.join(_FEATURE_EXPRS)}))")
    )
    dims = len(_FEATURE_EXPRS)
    scope = explode(array(*_SCOPES)).alias("scope")
    estimates = mcd_estimates(
        df.filter("NOT base_failed").select("id", "x", scope), dims
    )

    for name, columns in _SCOPES.items():
        meets_min_size = col("members") >= (rules.least_group if columns else 0)
        df = (
            estimates.renamed(scope=name)
            .join(df, stored=True)
            .withColumn(name, when(meets_min_size, squared_distance(dims)))
            .drop("members", "centre", "precision")
        )
    distance_sq = coalesce(*_SCOPES)
    is_outlier = coalesce(
        distance_sq > chi_square_quantile(rules.level, dims), lit(False)
    )
    result_columns = {
        "kept": ~col("base_failed") & ~is_outlier,
        "distance": sqrt(distance_sq),
    }
    return df.withColumns(result_columns).drop("x", *_SCOPES)

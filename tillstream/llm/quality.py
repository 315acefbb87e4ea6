"""Filter out low-quality documents using threshold rules compiled into a single expression, with no shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import WORD_PATTERN, let, extract_matches, shingles

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"
_REPEAT_NGRAM_SIZE = 3

# Common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on or that the this to was with
    au avec dans de des du en est et la le les ne par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    al como con del el es las lo los no para por se su una y
""".split())


@dataclass(frozen=True)
class QualityRule:
    """A document passes if the metric ``measure``, divided by the metric ``per`` if set, is within the bounds."""

    name: str
    measure: str
    per: str | None = None
    least: float = -inf
    most: float = inf

    def broken_by(self, metrics: Column) -> Column:
        value = (
            F.try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        return ~value.between(self.least, self.most)


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", per="n_words", most=0.5)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("odd_word_length", "word_chars", per="n_words", least=2, most=12),
    QualityRule("many_symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("many_capitals", "n_capitals", per="word_chars", most=0.4),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_list", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, failed rule names (``broken_rules``) and ``kept`` flag.

    Rows are evaluated independently, including duplicates and rows with a null id. Null text is treated as empty,
    and long texts are not truncated. A ratio with a zero denominator never fails a rule. Other columns are ignored,
    and empty input produces empty output.
    """

    def build_report(metrics: Column) -> Column:
        return F.array(
            F.struct(
                metrics.alias("measures"),
                _failed_rule_names(rules, metrics).alias("broken_rules"),
            )
        )

    # Use a generator so that predicate pushdown does not copy the expression into downstream filters.
    assessed = docs.select(
        "doc_id", F.inline(let(_compute_metrics(stop_words), build_report))
    )
    return assessed.select(
        "doc_id",
        "measures.*",
        "broken_rules",
        (F.size("broken_rules") == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    return docs.where(
        let(
            _compute_metrics(stop_words),
            lambda metrics: F.size(_failed_rule_names(rules, metrics)) == 0,
        )
    )


def _failed_rule_names(rules: Sequence[QualityRule], metrics: Column) -> Column:
    names = F.array(*[F.when(rule.broken_by(metrics), rule.name) for rule in rules])
    return F.array_compact(names.cast("array<string>"))


def _compute_metrics(stop_words: Sequence[str]) -> Column:
    """Return a struct of the metrics that rules can reference. Line counts exclude lines with no words."""
    text = F.coalesce("text", F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(extract_matches(text, _SYMBOL_PATTERN)),
            "n_capitals": F.size(extract_matches(text, r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    content_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(content_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["run"].isin(
                F.get(sorted_ngrams, index - 1)["run"],
                F.get(sorted_ngrams, index + 1)["run"],
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["first"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = shingles(words, _REPEAT_NGRAM_SIZE)
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, start: F.struct(ngram.alias("run"), start.alias("first"))
    )
    return let(F.sort_array(indexed_ngrams), count_covered_words)

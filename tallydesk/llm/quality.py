"""Text quality classification using weighted rules over text statistics. Scoring is one expression with no shuffle."""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

from tallydesk.llm.expressions import bind
from tallydesk.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tallydesk.llm.shuffles import sample_by_hash, materialize_and_release_shuffles

MIN_QUALITY_SCORE = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """A rule ensemble fitted on `text_statistics` features. Print `rules` to inspect the model."""

    rules: RuleEnsemble

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""
        return bind(text_statistics(text), self.rules.probability)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows whose text scores at least `min_score`, preserving all columns and duplicate rows."""
        return docs.filter(self.score(col("text")) >= min_score)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityClassifier:
    """Fit a classifier on the documents labeled 0 or 1 in `labels` (doc_id, quality), using only their text.

    At most `max_examples` documents are sampled by id hash, and only their statistics are collected to the driver.
    Other label values and null ids are ignored. Duplicate rows count once, and a document with both labels counts as
    one example of each. With no examples, every text scores 0.5. Other columns of either table are ignored.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    stats = materialize_and_release_shuffles(
        examples.select(
            "doc_id", "quality", inline(array(text_statistics(col("text"))))
        )
    )
    sample = (
        stats.distinct()
        .orderBy(*stats.columns)
        .limit(max_examples)
        .drop("doc_id")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    targets = features.pop("quality")
    return QualityClassifier(fit_rule_ensemble(features, targets))


def text_statistics(text: Column) -> Column:
    """Return a struct of features that apply to any space-delimited language. All are 0 for null or empty text."""
    non_null_text = coalesce(text, lit(""))
    parts = struct(
        # Most characters are spaces or a-z. Strip them first so the expensive character classes only scan the rest.
        regexp_replace(non_null_text, f"[ {ascii_lowercase}]+", "").alias("unusual"),
        F.length(non_null_text).alias("length"),
        regexp_extract_all(non_null_text, lit(r"\S+"), 0).alias("words"),
        array_remove(split(non_null_text, "\n"), "").alias("lines"),
    )
    return bind(
        parts,
        lambda bound: _build_feature_struct(
            bound["unusual"], bound["length"], bound["words"], bound["lines"]
        ),
    )


def _build_feature_struct(
    remaining_chars: Column, length: Column, words: Column, lines: Column
) -> Column:
    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_class_ratio(char_class: str) -> Column:
        return safe_divide(
            F.length(
                array_join(
                    regexp_extract_all(remaining_chars, lit(f"{char_class}+"), 0), ""
                )
            ),
            length,
        )

    def duplicate_ratio(items: Column) -> Column:
        return safe_divide(size(items) - size(array_distinct(items)), size(items))

    num_words = size(words)
    features = {
        "words": num_words.cast("double"),
        "characters_per_word": safe_divide(length, num_words),
        "words_per_line": safe_divide(num_words, size(lines)),
        "short_word_share": safe_divide(
            size(F.filter(words, lambda word: F.length(word) <= 3)), num_words
        ),
        "stutter_share": safe_divide(
            size(F.filter(words, lambda word, i: word == get(words, i + 1))), num_words
        ),
        "repeated_word_share": duplicate_ratio(words),
        "repeated_line_share": duplicate_ratio(lines),
        "capital_share": char_class_ratio(r"\p{Lu}"),
        "digit_share": char_class_ratio("[0-9]"),
        "punctuation_share": char_class_ratio("[.,]"),
        "symbol_share": char_class_ratio(r"[^\p{L}\s.,0-9]"),
    }
    return struct(*[feature.alias(name) for name, feature in features.items()])

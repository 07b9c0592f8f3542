"""A quality classifier whose rules over text statistics run as Spark column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.llm.frames import sanitize_text
from skysieve.llm.rule_fit import RuleEnsemble, fit_rules
from skysieve.primitives.shaping import prevent_filter_pushdown, alias_columns


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.05,
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` (0 or 1 per doc_id) from text statistics.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, and only their
    statistics are collected to the driver. Candidate rules come from ``trees`` boosted trees of
    the given ``depth``. The L1 regularization strength is ``penalty / sqrt(n_examples)``.

    Null labels and labels with no matching document are ignored, and multiple labels for one
    document are averaged. Duplicate documents count once. With no labels, every text scores 0.5.
    """
    doc_labels = labels.filter(F.isnotnull("quality")).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg(F.col("quality").cast("double")).alias("label"))
    doc_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = F.broadcast(
        doc_labels.orderBy(id_hash, "doc_id").limit(max_examples)
    )
    examples = _with_text_statistics(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    examples = examples.select("row.doc_id", "row.label", "statistics.*").distinct()
    sample = examples.orderBy(id_hash, *examples.columns).limit(max_examples).toArrow()
    statistics = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return fit_rules(statistics, sample["label"].to_numpy(), trees, depth, penalty)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, *, cutoff: float = 0.3
) -> DataFrame:
    """Add a quality ``score`` and a ``predicted`` label, which is 1 if ``score >= cutoff``.

    The score is the probability that the whole ``text`` is high quality. Scoring runs in the JVM
    without a shuffle. All rows are preserved, including duplicates. Null text is scored as an
    empty string, whose statistics are 0. Existing columns with the same names are replaced.
    """
    with_statistics = _with_text_statistics(documents.drop("score", "predicted"))
    scored = with_statistics.select(
        "row.*", model.probability(F.col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def _with_text_statistics(documents: DataFrame) -> DataFrame:
    """Return two structs per document: the original ``row`` and its text ``statistics``."""
    text = F.col("text")
    text_parts = {
        "words": F.array_remove(F.split(text, r"\s"), ""),
        "lines": F.array_remove(F.split(text, "\n"), ""),
        "marks": F.regexp_replace(text, r"[ a-z\p{Ll}\p{Lo}\p{M}\s]+", ""),
    }
    df = documents.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    df = prevent_filter_pushdown(
        df.select("row", F.length(text).alias("chars"), *alias_columns(text_parts))
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", ""))

    counts = {
        "words": F.size("words"),
        "distinct_words": F.size(F.array_distinct("words")),
        "lines": F.size("lines"),
        "distinct_lines": F.size(F.array_distinct("lines")),
        "marks": F.length("marks"),
        "capitals": count_chars(r"\p{L}"),
        "digits": count_chars(r"\p{N}"),
        "stops": count_chars(".。"),
        "pauses": count_chars(",;:、，"),
        "exclamations": count_chars("!?"),
    }
    df = prevent_filter_pushdown(df.select("row", "chars", *alias_columns(counts)))
    return prevent_filter_pushdown(
        df.select(
            "row", F.struct(*alias_columns(_text_statistics())).alias("statistics")
        )
    )


def _text_statistics() -> dict[str, Column]:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.expr(f"({numerator}) / greatest({denominator}, 1)")

    return {
        "n_words": F.col("words").cast("double"),
        "chars_per_word": safe_divide("chars", "words"),
        "letters_per_word": safe_divide("chars - marks + capitals", "words"),
        "words_per_line": safe_divide("words", "lines"),
        "repeated_word_share": safe_divide("words - distinct_words", "words"),
        "vocabulary_growth": F.expr("ln(1 + distinct_words) / ln(2 + words)"),
        "repeated_line_share": safe_divide("lines - distinct_lines", "lines"),
        "capital_share": safe_divide("capitals", "chars"),
        "digit_share": safe_divide("digits", "chars"),
        "symbols_per_word": safe_divide(
            "marks - capitals - digits - stops - pauses", "words"
        ),
        "stops_per_word": safe_divide("stops", "words"),
        "pauses_per_word": safe_divide("pauses", "words"),
        "exclamations_per_word": safe_divide("exclamations", "words"),
    }

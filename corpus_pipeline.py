"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.frames import saved
from skysieve.llm.jaccard import drop_near_duplicates
from skysieve.llm.language import fit_language_model, identify_languages
from skysieve.llm.quality import fit_quality_model, score_quality
from skysieve.llm.queries import packing_manifest
from skysieve.llm.tables import read_documents, read_table


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on documents with a language label. If there are none, every document
    containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(_prefix_document_columns(docs), model)
        .filter("NOT ambiguous")
        .select("document.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model fit on the labels table; keep all if unlabelled."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_prefix_document_columns(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8, 5-word shingles), keeping the lowest doc_id."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language", keep_identified_language),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


def _prefix_document_columns(docs: DataFrame) -> DataFrame:
    """Nest the document columns in a struct to avoid name collisions with classifier output."""
    return docs.select("text", F.struct("*").alias("document"))

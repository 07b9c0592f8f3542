"""Predefined jobs over the corpus tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.chat import ChatTemplate, format_conversations, turns_to_events
from skysieve.llm.exact_search import exact_top_k, quantize_vectors
from skysieve.llm.graph_search import build_index, search_index
from skysieve.llm.jaccard import jaccard_components
from skysieve.llm.language import fit_language_model, identify_languages
from skysieve.llm.packing import pack_sequences
from skysieve.llm.piece_codec import encode_pieces
from skysieve.llm.quality import fit_quality_model, score_quality
from skysieve.llm.tables import read_documents, read_table, get_tokenizer_path
from skysieve.llm.token_counts import count_tokens
from skysieve.llm.token_pieces import tokenize_into_pieces
from skysieve.llm.urls import UrlRule, filter_urls
from skysieve.primitives.shaping import prevent_filter_pushdown

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a row is in ``fold`` by the CRC32 of its doc_id string. Nulls match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    groups = jaccard_components(read_documents(spark, data_dir), width=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id")


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum replacing its token ids."""
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(BYTE_VOCABULARY), max_tokens=SEQUENCE_TOKENS
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(with_checksums, SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 4,096-token context limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_VOCABULARY)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    model_path = get_tokenizer_path(PIECE_VOCABULARY)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    text = F.col("formatted")
    parsed = format_conversations(turns_to_events(turns), template).select(
        "conv_id",
        template.turns(text).alias("turns"),
        F.concat_ws("", template.masked_texts(text, F.col("loss_mask"))).alias(
            "learnt"
        ),
        F.length(text).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return prevent_filter_pushdown(parsed).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying `URL_RULES` to its URL, falling back to its aliases."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by quantized inner product for every 50th vector id."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find 20 approximate neighbours by inner product for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20)

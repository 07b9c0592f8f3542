"""Near-duplicate detection using an exact Jaccard self-join on word shingles."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skysieve.llm.batches import slice_texts
from skysieve.llm.components import with_component
from skysieve.llm.frames import saved, sanitize_text, with_salted_aggregate
from skysieve.llm.heavy_light import build_inverted_lists
from skysieve.llm.list_scan import find_set_components, find_similar_pairs
from skysieve.llm.shingles import to_list_array, iter_shingle_sets

SETS_PER_BLOCK = 512

# Caps the broadcast bitmap at 64 million bits. A prime spreads evenly spaced ids over all words.
_BITMAP_WORDS = 1_000_003

# Maximum fingerprints cached per task to avoid writing the shingles of identical sets repeatedly.
_MAX_CACHED_SETS = 200_000


def jaccard_components(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the doc_id, n_shingles and component_id of each row.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``; component_id is the minimum doc_id in the connected component. The join is exact:

    1. Documents with too many unique shingles to match any other are pruned.
    2. Identical sets are deduplicated.
    3. Sets smaller than ``boundary`` (chosen by cost by default) are indexed by pairs of their
       rarest shingles, and the rest by single shingles; see `build_inverted_lists`.
    4. The lists are scanned in blocks of about ``block_sets`` sets; see `find_set_components`.

    A null text or one without words has no shingles and no matches. Texts are never truncated.
    Rows that share a doc_id are each compared by their own text. A null doc_id can match but is
    never chosen as a component's id. Other columns are ignored. Empty input gives empty output.
    """
    stages = _JoinStages(documents, width, threshold, boundary, block_sets)
    return stages.with_cleared(stages.components(), "component_id")


def jaccard_pairs(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_sets: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of classes (groups of identical sets), and the class members.

    A pair has class_a, class_b and the sizes of their intersection and union. A member has doc_id,
    n_shingles and class_id, the minimum doc_id of its class. A cluster of distinct near-duplicates
    has quadratically many pairs; `jaccard_components` avoids them. Both handle edge cases alike.
    """
    stages = _JoinStages(documents, width, threshold, boundary, block_sets)
    pairs = find_similar_pairs(stages.sets, stages.lists, stages.share, block_sets)
    classes = saved(stages.classes())
    for side in "ab":
        pairs = pairs.join(
            classes.selectExpr(f"set_id AS {side}", f"class_id AS of_{side}"), side
        )
    class_ids = F.array_sort(F.array("of_a", "of_b"))
    class_ids = class_ids[0].alias("class_a"), class_ids[1].alias("class_b")
    members = stages.with_cleared(
        stages.suspects.join(classes, "fingerprint"), "class_id"
    )
    return pairs.select(*class_ids, "intersection", "union"), members


def drop_near_duplicates(
    documents: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum doc_id in each component of `jaccard_components`.

    All columns are preserved. Rows with equal doc_id and text are deduplicated deterministically.
    """
    components = _JoinStages(
        documents, width, threshold, None, SETS_PER_BLOCK
    ).components()
    by_document = components.groupBy(
        "doc_id", "text_hash", F.expr("doc_id <=> component_id AS stays")
    )
    duplicates = saved(by_document.count().filter("NOT stays OR count > 1"))

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    key = F.struct(doc_id, F.xxhash64(sanitize_text()).alias("text_hash"))
    rows = documents.select(doc_id, key.alias("key"), F.struct("*").alias("row"))
    candidates, unaffected = _split_by_bitmap(rows, _build_bitmap(duplicates))
    dedup_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduped = candidates.withColumn("copy", F.row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    drop_keys = duplicates.filter("NOT stays").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    return (
        deduped.join(drop_keys, "key", "anti")
        .select("row.*")
        .union(unaffected.select("row.*"))
    )


class _JoinStages:
    """Materialized intermediate results of a Jaccard join.

    ``cleared`` holds the documents pruned as unmatchable, and ``suspects`` the remaining candidates
    with their set fingerprints. ``sets`` holds the distinct sets, and ``lists`` their inverted lists.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        threshold: float,
        boundary: int | None,
        block_sets: int,
    ) -> None:
        self.share = Fraction(threshold).limit_denominator(10_000)
        self.block_sets = block_sets
        if not 0 < self.share <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, the width at least 1"
            )
        texts = documents.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        pruned = saved(_find_unmatchable_documents(texts, width, self.share))
        bitmap = _build_bitmap(texts.select("doc_id").join(pruned, "doc_id", "anti"))
        candidates = _split_by_bitmap(texts, bitmap)[0]
        false_positives = _split_by_bitmap(pruned, bitmap)[0]
        if not false_positives.isEmpty():
            candidates = candidates.join(false_positives, "doc_id", "anti")
        self.suspects = saved(_fingerprint_shingle_sets(candidates, width))
        self.cleared = pruned.union(
            self.suspects.filter("n_shingles = 0").select(pruned.columns)
        )

        with_shingles = self.suspects.filter(F.size("shingles") > 0).select(
            "fingerprint", "shingles"
        )
        distinct_sets = with_shingles.dropDuplicates(["fingerprint"])
        self.sets = saved(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        self.lists = saved(build_inverted_lists(self.sets, self.share, boundary))

    def classes(self) -> DataFrame:
        """Return each set's fingerprint, set_id and class_id."""
        class_ids = self.suspects.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id")
        )
        return self.sets.drop("shingles").join(class_ids, "fingerprint")

    def components(self) -> DataFrame:
        """Return the candidate documents that have shingles, with their component_id."""
        set_components = find_set_components(
            self.sets, self.lists, self.share, self.block_sets
        )
        classes = with_component(self.classes(), "set_id", set_components)
        labelled = with_salted_aggregate(
            classes, "component", "component_id", F.min, "class_id", "set_id"
        )
        return self.suspects.join(
            saved(labelled.select("fingerprint", "component_id")), "fingerprint"
        )

    def with_cleared(self, labelled: DataFrame, label_col: str) -> DataFrame:
        """Union labelled candidates with the pruned documents, each labelled by its own doc_id."""
        singletons = self.cleared.withColumn(label_col, F.col("doc_id"))
        return labelled.select(singletons.columns).union(singletons)


def _find_unmatchable_documents(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Find documents with too many unique shingles to reach the similarity threshold.

    Document frequencies are counted over all documents, but only for a hash range twice as wide
    as the fraction of a set that may differ. The resulting lower bound on unique shingles prunes
    most non-duplicates without shuffling all shingles.
    """
    max_hash = np.uint64(min(2**64 - 1, int(2 * (1 - threshold) * 2**64)))

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (
                (len(hashes), hashes[hashes <= max_hash])
                for hashes in iter_shingle_sets(batch["text"], width)
            )
            sizes, shingles = zip(*sets)
            columns = [batch["doc_id"], pa.array(sizes), to_list_array(shingles)]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "shingles"])

    sampled = texts.mapInArrow(
        sample_shingles, "doc_id long, n_shingles long, shingles array<long>"
    )
    doc_cols = ["doc_id", "n_shingles"]
    by_shingle = sampled.select(
        *doc_cols, F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    frequencies = by_shingle.agg(
        F.count("*").alias("holders"), *(F.min(c).alias(c) for c in doc_cols)
    )
    unique_counts = frequencies.filter("holders = 1").groupBy(doc_cols).count()
    size = F.col("n_shingles")
    is_unmatchable = (
        size - F.col("count")
    ) * threshold.denominator < size * threshold.numerator
    unique_ids = texts.groupBy("doc_id").count().filter("count = 1")
    return (
        unique_counts.filter(is_unmatchable)
        .select(doc_cols)
        .join(unique_ids, "doc_id", "semi")
    )


def _word_and_bit() -> tuple[Column, Column]:
    doc_id = F.coalesce("doc_id", F.lit(0))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(doc_id, 6), F.lit(_BITMAP_WORDS)).alias("word"), bit


def _build_bitmap(doc_ids: DataFrame) -> DataFrame:
    """Build a doc_id bitmap of at most `_BITMAP_WORDS` words. Distant ids may collide on a bit."""
    word, bit = _word_and_bit()
    return saved(doc_ids.groupBy(word).agg(F.bit_or(bit).alias("bits")))


def _split_by_bitmap(rows: DataFrame, bitmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by doc_id into bitmap hits (possibly false) and misses, without a shuffle."""
    word, bit = _word_and_bit()
    joined = rows.select("*", word).join(F.broadcast(bitmap), "word", "left")
    is_set = F.zeroifnull("bits").bitwiseAND(bit) != 0
    return joined.filter(is_set).select(rows.columns), joined.filter(~is_set).select(
        rows.columns
    )


def _fingerprint_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each set's size and fingerprint, omitting shingles for cached fingerprints."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for span in slice_texts(batch["text"]):
                sets, output_sets = (
                    list(iter_shingle_sets(batch["text"][span], width)),
                    [],
                )
                fingerprints = [xxh3_128_digest(shingles) for shingles in sets]
                for fingerprint, shingles in zip(fingerprints, sets):
                    output_sets.append(
                        shingles[:0] if fingerprint in seen else shingles
                    )
                    if len(seen) < _MAX_CACHED_SETS:
                        seen.add(fingerprint)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][span],
                        "text_hash": batch["text_hash"][span],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "fingerprint": fingerprints,
                        "shingles": to_list_array(output_sets),
                    }
                )

    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        fingerprint_batches,
        "doc_id long, text_hash long, n_shingles long, fingerprint binary, shingles array<long>",
    )

"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so the metric is containment: the fraction of the
item's shingles that appear in the document.

Items are partitioned by shingle count, in powers of two. A partition's upper bound determines how many shingles a
matching document may be missing. Its items get bottom-k MinHash sketches slightly longer than that, so every
matching document overlaps the sketch and there are no false negatives. Documents are sketched with the same hash
function, up to the largest hash in any partition whose items they are long enough to contain, so longer documents
get longer sketches. Candidate pairs with enough sketch overlap are verified against the actual shingles.

Common shingles, which many items share, are ranked last when building sketches. Otherwise a document containing
one would become a candidate for all of those items.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    select_document_texts,
    exclude_doc_ids,
)
from tillstream.llm.text import (
    TERM_PATTERN,
    let,
    extract_matches,
    runs,
    shingles,
    shingles_or_whole,
)
from tillstream.storage import materialize

# Require two hits so that a single shared phrase does not make a document a candidate.
_GUARANTEED_SKETCH_HITS = 2
_COMMON_SHINGLE_ITEM_THRESHOLD = 8


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    Words are lowercased sequences of letters and digits, so matching ignores case and punctuation. An item with
    fewer than ``shingle_words`` words is matched as a single shingle, and an item with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def needed_of(self, size: Column) -> Column:
        return F.ceil(size * Decimal(str(self.threshold))).cast("int")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return a row (``doc_id``, ``item_id``, ``containment``) for each ``benchmark`` item that a document contains.

    Each distinct (``item_id``, ``text``) is an item, even if its id is null. Null texts are treated as empty, and
    texts are never truncated. Null or duplicate document ids are handled by ``deduplicate_by_id``, and other columns
    are ignored. If either table is empty, the result is empty.
    """
    texts = select_document_texts(docs)
    items = materialize(_shingle_items(benchmark, rule))
    candidates = broadcast_if_small(
        _search(texts, materialize(_build_sketches(items, rule)))
    )

    widths = [width for (width,) in items.select("width").distinct().collect()]
    all_shingles = let(
        _normalized_words(),
        lambda words: _flatten([shingles(words, width) for width in widths], "string"),
    )
    candidate_docs = texts.join(candidates, "doc_id", "left_semi")
    doc_shingles = candidate_docs.select(
        "doc_id", F.explode(F.array_distinct(all_shingles)).alias("shingle")
    )
    item_shingles = items.select(
        "item", "item_id", "size", "needed", F.explode("shingles").alias("shingle")
    )
    matched_shingles = doc_shingles.join(
        broadcast_if_small(item_shingles.select("shingle").distinct()),
        "shingle",
        "left_semi",
    )
    overlap = matched_shingles.join(
        item_shingles.join(candidates, "item"), ["doc_id", "shingle"]
    )
    verified_pairs = (
        overlap.groupBy("doc_id", "item", "item_id", "size", "needed")
        .count()
        .where("count >= needed")
    )
    return verified_pairs.selectExpr("doc_id", "item_id", "count / size AS containment")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, rule))


def _normalized_words() -> Column:
    return extract_matches(F.lower("text"), TERM_PATTERN)


def _flatten(arrays: list[Column], element_type: str) -> Column:
    return F.flatten(F.array(*arrays).cast(f"array<array<{element_type}>>"))


def _shingle_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    def build_shingles(words: Column) -> Column:
        width = F.least(F.size(words), F.lit(rule.shingle_words))
        distinct_shingles = F.array_distinct(
            shingles_or_whole(words, rule.shingle_words)
        )
        return F.array(
            F.struct(width.alias("width"), distinct_shingles.alias("shingles"))
        )

    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", F.inline(let(_normalized_words(), build_shingles)))
        .withColumns(
            {"item": F.monotonically_increasing_id(), "size": F.size("shingles")}
        )
        .where("size > 0")
        .withColumn("needed", rule.needed_of(F.col("size")))
    )


def _build_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the item's size partition and required hit count."""
    # Hashing an array equals hashing its elements in order, which is how the documents' n-grams are hashed.
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    item_hashes = items.select(
        "item", "width", "size", "needed", F.explode(hashes).alias("hash")
    )
    common_hashes = (
        item_hashes.groupBy("hash")
        .count()
        .where(F.col("count") >= _COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    size_bound = F.pow(2, F.ceil(F.log2("size"))).cast("long")
    sketch_size = F.least(
        size_bound - rule.needed_of(size_bound) + _GUARANTEED_SKETCH_HITS, "size"
    )
    return (
        item_hashes.join(broadcast_if_small(common_hashes), "hash", "left")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("item").orderBy("count", "hash")),
        )
        .where(F.col("rank") <= sketch_size)
        .withColumns(
            {
                "size_bound": size_bound,
                "needed_hits": sketch_size - F.expr("size - needed"),
            }
        )
        .select("hash", "item", "needed_hits", "width", "size_bound", "needed")
    )


def _search(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return candidate pairs (``doc_id``, ``item``) with enough sketch hits to possibly meet the threshold."""
    # Safe to collect: there is at most one partition per power of two and shingle width.
    partitions = (
        index.groupBy("width", "size_bound")
        .agg(
            F.min("needed").alias("least_document"), F.max("hash").alias("deepest_hash")
        )
        .collect()
    )

    def build_sketch(words: Column, width: int) -> Column:
        hash_cutoffs = [
            F.when(
                F.size(words) - width + 1 >= partition.least_document,
                F.lit(partition.deepest_hash).cast("long"),
            )
            for partition in partitions
            if partition.width == width
        ]
        hashes = runs(words, width, F.xxhash64)
        return let(
            F.array_max(F.array(*hash_cutoffs)),
            lambda cutoff: F.filter(hashes, lambda value: value <= cutoff),
        )

    widths = {partition.width for partition in partitions}
    sketches = let(
        _normalized_words(),
        lambda words: _flatten(
            [build_sketch(words, width) for width in widths], "long"
        ),
    )
    doc_hashes = texts.select(
        "doc_id", F.explode(F.array_distinct(sketches)).alias("hash")
    )
    hits = doc_hashes.join(
        broadcast_if_small(index.select("hash", "item", "needed_hits")), "hash"
    )
    return (
        hits.groupBy("doc_id", "item", "needed_hits")
        .count()
        .where("count >= needed_hits")
        .select("doc_id", "item")
    )

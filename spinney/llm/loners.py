"""Use rare shingles to prove that documents are dissimilar, without pairwise comparisons.

Pages generated from one template share most of their MinHash labels, so an LSH tree cannot separate
them. They differ only in a small amount of unique text. This is prefix filtering (Xiao et al., 2008),
used to compute one overlap bound per document rather than to generate candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spinney.llm.batches import map_texts
from spinney.llm.minhash import MinHasher
from spinney.operators.lookup import lookup_join
from spinney.scratch import materialize, materialized

# Components are hashed into this many buckets (colors), one per bit of a long.
NUM_COLORS = 64
# A shingle above this document frequency occurs in most colors, so it is assumed to occur in all.
RARE_DOC_FREQUENCY = 2 * NUM_COLORS


@materialized
def find_loners(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return the ``doc_id`` of isolated documents: no two are similar unless they share a ``component``.

    A document's overlap with another is bounded by its overlap with all documents of the other's color
    combined. It is isolated if, for every color, that bound is too low to match a document of the same
    size. The smaller of two similar documents is never isolated. Cost is linear in the number of shingles,
    and frequent shingles are only counted.
    """

    def extract_shingles(doc_id: int, component: int, text: bytes) -> list[tuple]:
        return [(doc_id, component, hasher.shingles(text).view("int64"))]

    schema = "doc_id bigint, component bigint, shingles array<bigint>"
    sets = materialize(
        map_texts(docs.select("doc_id", "component", "text"), extract_shingles, schema)
    )
    exploded = sets.selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    frequent = (
        exploded.groupBy("shingle")
        .count()
        .filter(col("count") > RARE_DOC_FREQUENCY)
        .select("shingle")
    )
    rare = lookup_join(exploded, frequent, ["shingle"], "left_anti").repartition(
        "shingle"
    )

    colored = rare.withColumn(
        "bit", expr(f"shiftleft(1L, int(pmod(xxhash64(component), {NUM_COLORS})))")
    )
    is_exclusive = " = ".join(
        f"{agg}(component) OVER (PARTITION BY shingle, bit)" for agg in ("min", "max")
    )
    overlap_mask = f"bit_or(bit) OVER (PARTITION BY shingle) ^ if({is_exclusive}, bit, 0L) AS rivals"
    overlap_by_color = ", ".join(
        f"sum(getbit(rivals, {color}))" for color in range(NUM_COLORS)
    )
    bounds = (
        colored.selectExpr("doc_id", "size", overlap_mask)
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(expr(f"size - count(*) + greatest({overlap_by_color}) AS shared"))
    )
    intersection = col("shared")
    union = 2 * col("size") - col("shared")
    below_threshold = (
        intersection * hasher.similarity.denominator
        < union * hasher.similarity.numerator
    )
    return bounds.filter(below_threshold).select("doc_id")

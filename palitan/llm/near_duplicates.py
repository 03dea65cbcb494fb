"""Near-duplicate detection with MinHash LSH and exact verification on full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Build candidate groups from documents that share an LSH band and match on enough signature
   positions.
3. Re-read only the candidate documents and link them by exact Jaccard similarity.

A large group of similar documents below the threshold, such as pages that share long boilerplate,
would take quadratic time. Step 2 passes it through as one group, and step 3 splits it by prefix
filtering on its rarest shingles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    when,
    xxhash64,
)

from palitan.llm.components import connected_components
from palitan.llm.frames import join_ids, write_ids
from palitan.llm.linking import Similarity, link_groups
from palitan.llm.minhash import SHINGLE_BYTES, MinHash, shingle_items, signature_items
from palitan.runtime import checkpoint_to_parquet


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. A ``text`` that is null or has no words never matches. Each ``doc_id`` must identify one
    text, and duplicate rows get the same result. A row with a null id never matches, has a null
    component and is kept. Extra columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint").alias("node"), "text")
    with_sketch = texts.select("node", minhash.sketch(col("text")).alias("sketch"))
    sketches = checkpoint_to_parquet(with_sketch.select("node", "sketch.*"))
    unique_sketches = checkpoint_to_parquet(
        sketches.filter("n_shingles > 0 AND node IS NOT NULL")
        .groupBy("fingerprint", "signature")
        .agg(F.min("node").alias("node"))
    )
    candidates = _find_candidate_groups(unique_sketches, minhash)
    roots = connected_components(_verify_candidates(candidates, texts, minhash))

    root_by_fingerprint = unique_sketches.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    component = when(col("node").isNotNull(), least("root", "node"))
    return sketches.join(root_by_fingerprint, "fingerprint", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all columns.

    Rows that share a retained id are deduplicated to one. Rows with a null id or no words are
    never dropped as near duplicates.
    """
    doc_status = (
        near_duplicate_groups(docs, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(
        bool_and("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicates = checkpoint_to_parquet(doc_status.filter("NOT kept OR n_rows > 1"))
    unique_docs = join_ids(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_ids(docs, repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def _find_candidate_groups(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each ``node`` that has candidate matches to a ``group`` containing all of them."""
    entries = checkpoint_to_parquet(
        sketches.select(
            "node", explode(minhash.buckets(col("signature"))).alias("bucket")
        )
    )
    # Key buckets by a hash of their members, so a group colliding in many bands is compared once.
    members_hash = xxhash64(F.sum(xxhash64("node").cast("decimal(20)")))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), members_hash.alias("group")
    )
    collisions = entries.join(write_ids(buckets.filter("n > 1")), "bucket")
    groups = write_ids(collisions.select("group", "node").distinct())

    threshold = Fraction(
        minhash.min_agreement, 2 * minhash.n_hashes - minhash.min_agreement
    )
    signatures = join_ids(sketches, groups.select("node").distinct(), "left_semi")
    links, unresolved = link_groups(
        groups.selectExpr("*", f"{2 * minhash.n_hashes} AS n_bytes", "0 AS degree"),
        signatures.selectExpr("node", "signature AS payload"),
        Similarity(signature_items, threshold),
    )
    if unresolved is not None:
        links = links.union(_build_star_edges(unresolved, "group", F.min("node")))
    return _links_to_groups(links)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    candidate_texts = join_ids(texts, candidates.select("node"), "left_semi")
    shingled = candidate_texts.select(
        "node", minhash.shingles(col("text")).alias("payload")
    )
    sets = checkpoint_to_parquet(shingled.distinct())
    sizes = sets.groupBy("node").agg(F.sum(octet_length("payload")).alias("n_bytes"))
    jaccard = Similarity(
        shingle_items, Fraction(minhash.threshold).limit_denominator(10**6)
    )

    groups = candidates.join(sizes, "node").withColumn("degree", lit(0))
    links, unresolved = link_groups(groups, sets, jaccard)
    if unresolved is None:
        return links
    subgroups = _group_by_prefix_filter(
        sets.join(unresolved, "node", "left_semi"), jaccard.threshold
    )
    groups = subgroups.join(unresolved.drop("group"), "node")
    return links.union(link_groups(groups, sets, jaccard, settle_all=True).links)


def _group_by_prefix_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group shingle sets by prefix filtering, so no match spans two groups (Xiao et al., 2008).

    With shingles sorted by ascending frequency, the first shingle shared by two matching sets is
    within the first ``1 - threshold`` fraction of each set, and within the first
    ``(1 - threshold) / (1 + threshold)`` fraction of the smaller one.
    """
    starts = f"sequence(1, length(payload), {SHINGLE_BYTES})"
    hashes = (
        f"transform({starts}, i -> xxhash64(substring(payload, i, {SHINGLE_BYTES})))"
    )
    shingles = sets.filter("length(payload) > 0").selectExpr(
        "node",
        f"length(payload) div {SHINGLE_BYTES} AS size",
        f"explode({hashes}) AS shingle",
    )
    ranked = shingles.join(
        checkpoint_to_parquet(shingles.groupBy("shingle").count()), "shingle"
    ).selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY node ORDER BY count, shingle) - 1 AS n_rarer",
    )

    def is_in_prefix(fraction: Fraction) -> Column:
        return expr(
            f"n_rarer * {fraction.denominator}L <= size * {fraction.numerator}L"
        )

    prefixes = checkpoint_to_parquet(
        ranked.filter(is_in_prefix(1 - threshold)).filter("count > 1")
    )
    root_expr = F.min(
        when(is_in_prefix((1 - threshold) / (1 + threshold)), col("node"))
    )
    return _links_to_groups(_build_star_edges(prefixes, "shingle", root_expr))


def _build_star_edges(members: DataFrame, key: str, root_expr: Column) -> DataFrame:
    """Link each ``node`` to the root of its ``key`` group, given by the aggregate ``root_expr``."""
    roots = checkpoint_to_parquet(members.groupBy(key).agg(root_expr.alias("root")))
    return members.join(roots, key).select("node", "root")


def _links_to_groups(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the smallest id in its connected component as ``group``."""
    roots = connected_components(links)
    members = roots.selectExpr("root AS group", "explode(array(node, root)) AS node")
    return write_ids(members.distinct())

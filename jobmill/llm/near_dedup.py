"""Near-duplicate detection using a Chosen Path similarity join on word shingles.

Documents with identical shingle sets are deduplicated first. The trees in `chosen_paths` produce
candidate cells, overlapping cells are merged into groups, and links are verified within each group
on the full sets. Each text is shuffled once per group rather than once per pair, and only a
spanning forest of the links is written, so a large near-duplicate group has roughly linear cost.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from jobmill.llm.chosen_paths import ChosenPathConfig, find_candidate_cells
from jobmill.llm.documents import ADDRESS_SCHEMA, address, unwrap_doc, row_as_struct
from jobmill.llm.shingles import (
    find_components,
    make_jaccard_predicate,
    shingle_set,
    summarize,
)
from jobmill.llm.tasks import map_groups, map_texts, text_bytes
from jobmill.llm.union_find import find, union_find
from jobmill.operators.skew import splittable_join
from jobmill.session import broadcasts_up_to
from jobmill.sources.scratch import ScratchDirectory, materialize

_SUMMARY_SCHEMA = (
    "struct<n_shingles: long, fingerprint: binary, tokens: binary, sketch: binary>"
)
# Keep the broadcast threshold low: every table here grows with the corpus, and Spark estimates its
# size as a fraction of its compressed files. The in-memory hash table is tens of times larger.
_BROADCAST_BYTES = 256 * 1024


def near_duplicate_components(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `address` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
    too few words forms a single shingle. Documents are linked if their Jaccard similarity is at
    least `search.min_percent`. Each component is identified by its smallest document id (nulls
    last), and the document with that id is kept.

    Null, empty and whitespace-only texts are never linked and always kept. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are
    separate documents. Other columns are ignored, and empty input produces an empty result.
    """
    summary = map_texts(
        lambda: partial(summarize, shingle_words=search.shingle_words), _SUMMARY_SCHEMA
    )
    spark = docs.sparkSession
    with broadcasts_up_to(spark, _BROADCAST_BYTES), ScratchDirectory(
        spark, "near-dedup"
    ) as scratch:
        summaries = docs.select(address(), summary.alias("summary")).select(
            "address", "summary.*"
        )
        summaries = scratch.table(summaries)
        sets = scratch.table(_deduplicate_sets(summaries))
        groups = _merge_cells(find_candidate_cells(sets, search, scratch), scratch)
        candidates = _join_texts(groups, sets, docs, search, scratch)
        forest = union_find(_verify_links(candidates, search, scratch), scratch)

        roots = find(
            sets.select("fingerprint", col("address").alias("root")), "root", forest
        )
        root = coalesce("root", "address")
        components = splittable_join(summaries, roots, ["fingerprint"], "left").select(
            "address.doc_id",
            "n_shingles",
            root["doc_id"].alias("component_id"),
            (root == col("address")).alias("kept"),
            "address",
        )
        return materialize(components, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return one row per document kept by `near_duplicate_components`, with columns unchanged."""
    duplicates = near_duplicate_components(docs, search).filter(~col("kept"))
    unique_docs = docs.select(row_as_struct(), address()).dropDuplicates(["address"])
    # Avoid a broadcast: this side grows with the corpus, and the other is partitioned by address.
    duplicate_addresses = duplicates.select("address").distinct().hint("shuffle_hash")
    return unwrap_doc(unique_docs.join(duplicate_addresses, "address", "left_anti"))


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    by_fingerprint = rows.filter(col("n_shingles") > 0).groupBy("fingerprint")
    summary_aggs = [
        first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")
    ]
    sets = by_fingerprint.agg(F.min("address").alias("address"), *summary_aggs)
    return sets.withColumn("id", monotonically_increasing_id())


def _merge_cells(cells: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Group whole cells by the smallest anchor of any cell that contains their own anchor.

    The trees produce largely the same cells, which usually collapse into one `group`. A set's
    `weight` is the number of the group's cells that contain it, so central sets weigh the most.
    """
    cells = scratch.table(cells.groupBy("anchor", "id").count())
    anchor_groups = cells.groupBy("id").agg(F.min("anchor")).toDF("anchor", "group")
    grouped_cells = splittable_join(cells, anchor_groups, ["anchor"])
    return grouped_cells.groupBy("group", "id").agg(F.sum("count").alias("weight"))


def _join_texts(
    groups: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    search: ChosenPathConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add each member's text, `block` index, `pivot` flag and its group's number of `blocks`."""
    members = scratch.table(
        groups.join(sets.select("id", "address", "n_shingles"), "id")
    )
    # Break ties by id so that a retried task chooses the same pivot.
    pivot_id = max_by("id", struct("weight", "id")).alias("central")
    group_stats = members.groupBy("group").agg(
        _blocks_needed(search).alias("blocks"), pivot_id
    )
    assigned = splittable_join(members, group_stats, ["group"]).withColumns(
        {"block": _hash_partition_id("blocks"), "pivot": col("id") == col("central")}
    )
    texts = docs.select(address(), text_bytes().alias("text")).dropDuplicates(
        ["address"]
    )
    return scratch.table(assigned.drop("central", "weight").join(texts, "address"))


def _verify_links(
    candidates: DataFrame, search: ChosenPathConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return links with the same connectivity as an all-pairs comparison within each group.

    The first pass links each block together with the group's pivot. Members connected to the pivot
    form the core and need not be compared with one another. The second pass compares the non-core
    members against every block of their group.
    """
    block_ids = when(col("pivot"), _all_partition_ids("blocks")).otherwise(
        array("block")
    )
    tiles = candidates.withColumn("block", explode(block_ids)).withColumn(
        "core", col("pivot")
    )
    intra_block_links = scratch.table(_link_tiles(tiles, ["group", "block"], search))
    links = intra_block_links.select("address", "root")

    multi_block = candidates.filter(col("blocks") > 1)
    if multi_block.isEmpty():
        return links
    core_flags = intra_block_links.select("group", "address", "core")
    members = multi_block.join(core_flags, ["group", "address"], "left").fillna(
        True, ["core"]
    )
    shifts = (
        members.filter(~col("core"))
        .groupBy("group")
        .agg(_blocks_needed(search).alias("shifts"))
    )
    members = splittable_join(members, shifts, ["group"])
    replicated = members.withColumn("shift", explode(_all_partition_ids("shifts")))
    non_core = members.filter(~col("core")).withColumn(
        "shift", _hash_partition_id("shifts")
    )
    tiles = replicated.unionByName(
        non_core.withColumn("block", explode(_all_partition_ids("blocks")))
    )
    cross_block_links = _link_tiles(tiles, ["group", "block", "shift"], search)
    return links.unionByName(cross_block_links.select("address", "root"))


def _blocks_needed(search: ChosenPathConfig) -> Column:
    blocks_by_shingles = F.sum("n_shingles") / search.block_shingles
    num_blocks = ceil(greatest(count("*") / search.block_docs, blocks_by_shingles))
    return least(num_blocks, count("*"))


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64(lit(num_partitions_col), "id"), num_partitions_col)


def _all_partition_ids(num_partitions_col: str) -> Column:
    return sequence(lit(0), col(num_partitions_col) - 1)


def _link_tiles(
    tiles: DataFrame, keys: list[str], search: ChosenPathConfig
) -> DataFrame:
    output_schema = (
        f"group long, address {ADDRESS_SCHEMA}, root {ADDRESS_SCHEMA}, core boolean"
    )
    value_cols = [col("group").alias("label"), "address", "core", "text"]
    return map_groups(
        tiles, keys, value_cols, partial(_link_tile, search), output_schema
    )


def _link_tile(search: ChosenPathConfig, rows: list[tuple]) -> Iterator[tuple]:
    """Yield a link from each non-core member to its component's root, with the root's core flag."""
    groups, addresses, core_flags, texts = zip(*rows, strict=True)
    sets = [shingle_set(text, search.shingle_words) for text in texts]
    core = [member for member, is_core in enumerate(core_flags) if is_core]
    non_core = [member for member, is_core in enumerate(core_flags) if not is_core]
    for component in find_components(
        non_core, make_jaccard_predicate(sets, search.min_percent), core
    ):
        for member in component:
            if not core_flags[member]:
                yield groups[0], addresses[member], addresses[component[0]], core_flags[
                    component[0]
                ]

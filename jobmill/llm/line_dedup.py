"""Corpus-wide removal of exact and near-duplicate lines using MinHash LSH.

Each distinct line gets a MinHash signature of its character shingles, and lines that match on a
band share an LSH bucket. Candidate pairs are verified by exact Jaccard similarity, and union-find
groups the resulting edges into connected components. One line per component is kept. Everything
runs in Spark SQL.

To avoid comparing all pairs in a bucket, each line is first compared with a pivot, the bucket's
most central line. Only lines left outside the pivot's component are compared with the rest of the
bucket, in tiles, after a bitmap filter prunes dissimilar pairs with no false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_repeat,
    array_size,
    array_union,
    bit_count,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    some,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from jobmill.functions.binding import evaluate_once
from jobmill.llm.documents import address, join_by_address, unwrap_doc
from jobmill.llm.union_find import find, union_find
from jobmill.operators.membership import filter_bloom_candidates
from jobmill.operators.skew import splittable_join
from jobmill.sources.scratch import ScratchDirectory, materialize

# Two 64-bit hashes identify a line.
_KEY_COLUMNS = ["key_high", "key_low"]
_CHAR_BYTES = 4
_BITMAP_WORDS = 16
_TRIM_CHARS = " \t\r"


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Attributes:
        shingle_chars: Shingle length in characters. A shorter line forms a single shingle.
        min_percent: Minimum Jaccard similarity for a near-duplicate pair, as a percentage.
        bands, band_rows: Number of LSH bands and rows per band; see `recall`. More rows reduce
            false positives in a large corpus, but need more bands for the same recall.
        tile_lines: Approximate number of lines from one bucket that a task holds at a time.
    """

    shingle_chars: int = 8
    min_percent: int = 80
    bands: int = 10
    band_rows: int = 4
    tile_lines: int = 256

    def __post_init__(self) -> None:
        sizes = (self.shingle_chars, self.bands, self.band_rows, self.tile_lines)
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("sizes must be positive, and min_percent 1 to 100")

    @property
    def recall(self) -> float:
        """The probability that two lines at the similarity threshold share a bucket."""
        return 1 - (1 - (self.min_percent / 100) ** self.band_rows) ** self.bands


def dedup_lines(
    docs: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's `text`, and add `n_lines` and `n_removed` counts.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Each connected component keeps its first line in the document with the smallest id, null ids
    last. The similarity threshold is inclusive. Blank lines are always kept.

    A null text stays null and has no lines; an empty text has one blank line. Texts and lines are
    never truncated. A document with all lines removed is kept with an empty text. Rows with the
    same id and text count as one document and get the same result. Empty input returns no rows.
    """
    duplicates_by_doc = repeated_lines(docs, config).groupBy("address")
    removed = duplicates_by_doc.agg(collect_set("line_no").alias("removed"))
    joined = join_by_address(docs, removed, "left")
    text = col("doc.text")
    deduped_text = evaluate_once(split(text, "\n"), _join_retained_lines)
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unwrap_doc(
        joined,
        text=when(col("removed").isNull(), text).otherwise(deduped_text),
        n_lines=coalesce(newline_count + 1, lit(0)),
        n_removed=coalesce(array_size("removed"), lit(0)),
    )


def repeated_lines(
    docs: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Return the `address` and `line_no` of each line that `dedup_lines` removes.

    The `kept` column holds the position of the occurrence that is retained instead.
    """
    lines = _explode_lines(docs)
    with ScratchDirectory(docs.sparkSession, "line-dedup") as scratch:
        signatures = scratch.table(_compute_minhash_signatures(lines, config))
        members = scratch.table(_find_shared_buckets(signatures, scratch))
        occurrences = scratch.table(
            _find_candidate_occurrences(lines, signatures, members, scratch)
        )
        texts = scratch.table(
            occurrences.filter(col("line").isNotNull()).drop("place").distinct()
        )
        small_signatures = scratch.table(
            _small_set_buckets(texts.filter("maybe_small"), config)
        )
        members = members.unionByName(
            scratch.table(_find_shared_buckets(small_signatures, scratch))
        )
        forest = _link_buckets(members, texts.select("node", "line"), config, scratch)

        occurrences = find(occurrences.select("node", "place"), "node", forest)
        canonical = occurrences.groupBy("node").agg(F.min("place").alias("kept"))
        duplicates = splittable_join(occurrences, canonical, ["node"]).filter(
            col("place") != col("kept")
        )
        return materialize(duplicates.select("place.*", "kept"), "repeated-lines")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hash key and corpus position (`place`)."""
    keyed_docs = docs.select(address(), "text")
    exploded = keyed_docs.select(
        "address", posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    raw = col("raw")
    # Trimming scans the whole line, so skip it unless the line starts or ends with padding.
    trim_checks = [
        check(char) for check in (raw.startswith, raw.endswith) for char in _TRIM_CHARS
    ]
    line = when(reduce(or_, trim_checks), btrim(raw, lit(_TRIM_CHARS))).otherwise(raw)
    key_hashes = [xxhash64(lit(name), line).alias(name) for name in _KEY_COLUMNS]
    position = struct("address", "line_no").alias("place")
    return exploded.filter(line != "").select(*key_hashes, position, line.alias("line"))


def _find_candidate_occurrences(
    lines: DataFrame,
    signatures: DataFrame,
    members: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find every occurrence of exact duplicates and near-duplicate candidates.

    The `line` column is populated only for near-duplicate candidates.
    """
    colliding_nodes = members.select("node").distinct().withColumn("shares", lit(True))
    marked = signatures.drop("buckets").join(colliding_nodes, "node", "left")
    marked = marked.withColumn("candidate", col("shares") | col("maybe_small")).drop(
        "shares"
    )
    candidates = scratch.table(marked.filter(col("candidate") | (col("copies") > 1)))
    matched = splittable_join(
        filter_bloom_candidates(lines, candidates, _KEY_COLUMNS),
        candidates,
        _KEY_COLUMNS,
    )
    line = when(col("candidate"), col("line")).alias("line")
    return matched.select("node", "place", "maybe_small", line)


def _encode_fixed_width(line: Column) -> Column:
    """Encode a line as UTF-32 so that each shingle can be sliced in constant time."""
    return encode(line, "UTF-32")


def _shingle_starts(encoded: Column, config: FuzzyLineConfig) -> Column:
    last_start = greatest(
        length(encoded) - config.shingle_chars * _CHAR_BYTES + 1, lit(1)
    )
    return sequence(lit(1), last_start, lit(_CHAR_BYTES))


def _hash_shingle(encoded: Column, start: Column, config: FuzzyLineConfig) -> Column:
    return xxhash64(substring(encoded, start, config.shingle_chars * _CHAR_BYTES))


def _shingle_hashes(line: Column, config: FuzzyLineConfig) -> Column:
    def hash_all_shingles(encoded: Column) -> Column:
        return transform(
            _shingle_starts(encoded, config),
            lambda start: _hash_shingle(encoded, start, config),
        )

    return evaluate_once(_encode_fixed_width(line), hash_all_shingles)


def _shingle_set(line: Column, config: FuzzyLineConfig) -> Column:
    return array_distinct(_shingle_hashes(line, config))


def _compute_minhash_signatures(lines: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Compute a `node` id, occurrence count (`copies`) and LSH `buckets` for each distinct line.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once and binned
    by that hash, and each bin keeps its minimum. A band consists of the next `band_rows` non-empty
    bins. Lines stay partitioned by key, so shingles exist only within a single codegen loop.

    When a line has fewer shingles than bins, its bands overlap and a single differing shingle can
    change all of them. Lines that need the `_small_set_buckets` fallback are flagged `maybe_small`.
    """
    distinct = lines.groupBy(_KEY_COLUMNS).agg(
        count("*").alias("copies"), first("line").alias("line")
    )
    distinct = distinct.withColumn("wide", _encode_fixed_width(col("line")))
    starts = distinct.withColumn("start", explode(_shingle_starts(col("wide"), config)))
    shingles = starts.withColumn(
        "shingle", _hash_shingle(col("wide"), col("start"), config)
    )
    bins = [f"bin_{n}" for n in range(config.bands * config.band_rows)]
    bin_index = shiftright(shiftrightunsigned("shingle", 32) * len(bins), 32)
    binned = shingles.withColumn("bin", bin_index.cast("int"))
    min_exprs = (
        f"min(shingle) FILTER (WHERE bin = {n}) AS {name}"
        for n, name in enumerate(bins)
    )
    # Keep the grouping key minimal, since it is hashed and compared for every shingle.
    copies = expr("max(copies) FILTER (WHERE start = 1) AS copies")
    signatures = binned.groupBy(_KEY_COLUMNS).agg(
        *map(expr, min_exprs), copies, _may_be_small_set(config)
    )

    minima = array(*bins)
    compacted = when(reduce(or_, map(isnull, bins)), array_compact(minima)).otherwise(
        minima
    )
    circular_signatures = signatures.withColumn(
        "ring", flatten(array_repeat(compacted, 2))
    )
    buckets, start = [], lit(1)
    for first_bin in range(0, len(bins), config.band_rows):
        buckets.append(
            xxhash64(lit(first_bin), F.slice("ring", start, config.band_rows))
        )
        start += sum(
            isnotnull(name).cast("int") for name in bins[first_bin:][: config.band_rows]
        )
    banded = circular_signatures.select(
        *_KEY_COLUMNS, "copies", "maybe_small", array(*buckets).alias("buckets")
    )
    return banded.withColumn("node", monotonically_increasing_id())


def _small_set_limit(config: FuzzyLineConfig) -> int:
    """Return the largest shingle count that can match a line with fewer shingles than bins."""
    return (config.bands * config.band_rows - 1) * 100 // config.min_percent


def _may_be_small_set(config: FuzzyLineConfig) -> Column:
    """Build an aggregate that flags every line within `_small_set_limit`, with few false positives.

    Each leading shingle sets one bit, so the popcount is a lower bound on distinct shingles.
    """
    limit = _small_set_limit(config)
    num_words = 2 * limit // 64 + 1
    word_index = f"shiftrightunsigned(shingle, 6) % {num_words}"
    in_prefix = f"start <= {2 * (limit + 1) * _CHAR_BYTES}"
    masks = (
        f"shiftleft(bigint({word_index} = {n}), int(shingle & 63))"
        for n in range(num_words)
    )
    popcount = sum(
        expr(f"bit_count(bit_or({mask}) FILTER (WHERE {in_prefix}))") for mask in masks
    )
    return (popcount <= limit).alias("maybe_small")


def _small_set_buckets(texts: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Compute LSH `buckets` from independent MinHashes for each `node` within `_small_set_limit`.

    The limit applies to distinct shingles, so long but repetitive lines also qualify.
    """

    def keep_if_small(shingles: Column) -> Column:
        return when(size(shingles) <= _small_set_limit(config), shingles)

    small_set = evaluate_once(_shingle_set(col("line"), config), keep_if_small)
    shingles = texts.select("node", explode(small_set).alias("shingle"))
    minima = [
        F.min(xxhash64(lit(n), "shingle"))
        for n in range(config.bands * config.band_rows)
    ]
    bands = [xxhash64(*minima[band :: config.bands]) for band in range(config.bands)]
    return shingles.groupBy("node").agg(array(*bands).alias("buckets"))


def _find_shared_buckets(signatures: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return `node`, `bucket` and bucket `size` for all buckets with more than one member."""
    members = signatures.select("node", explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    shared = scratch.table(sizes.filter(col("size") > 1))
    return splittable_join(
        filter_bloom_candidates(members, shared, ["bucket"]), shared, ["bucket"]
    )


def _link_buckets(
    members: DataFrame,
    texts: DataFrame,
    config: FuzzyLineConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Build a union-find forest connecting all similar lines that share a bucket."""
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("company")
    pivot_node = max_by("node", struct("company", "node")).alias("pivot")
    pivots = members.select("*", centrality).groupBy("bucket").agg(pivot_node)
    non_pivots = splittable_join(members, pivots, ["bucket"]).filter(
        col("node") != col("pivot")
    )
    # Buckets with the same pivot mostly overlap, so treat them as one bucket from here on.
    pivot_pairs = scratch.table(
        non_pivots.groupBy("node", "pivot").agg(F.max("size").alias("size"))
    )
    forest = union_find(
        _verify_pairs(pivot_pairs.drop("size"), texts, config, scratch), scratch
    )

    labelled = pivot_pairs.filter(col("size") > 2).drop("size")
    labelled = labelled.withColumns({"component": col("node"), "core": col("pivot")})
    labelled = scratch.table(find(find(labelled, "component", forest), "core", forest))
    cross_edges = _verify_pairs(
        _find_cross_component_pairs(labelled, texts, config, scratch),
        texts,
        config,
        scratch,
    )
    merged = union_find(
        find(find(cross_edges, "one", forest), "other", forest), scratch
    )
    return find(forest, "root", merged).unionByName(merged)


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    config: FuzzyLineConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the node pairs whose lines meet the Jaccard similarity threshold."""
    df = pairs.toDF("one", "other")
    for side in ("one", "other"):
        df = splittable_join(df, texts.toDF(side, f"{side}_line"), [side])
    shingle_cols = {
        f"in_{side}": _shingle_hashes(col(f"{side}_line"), config)
        for side in ("one", "other")
    }
    df = df.withColumns(shingle_cols).withColumn(
        "common", size(array_intersect(*shingle_cols))
    )
    intersection_size = col("common").cast("long")

    def meets_threshold(union_size: Column) -> Column:
        return 100 * intersection_size >= config.min_percent * union_size.cast("long")

    # Duplicate shingles can only inflate this bound, so pairs that pass can skip the exact union.
    max_union_size = size("in_one") - intersection_size + size("in_other")
    is_similar = meets_threshold(max_union_size) | meets_threshold(
        size(array_union(*shingle_cols))
    )
    # Materialize before filtering to avoid hashing each line several times.
    compared = scratch.table(df.select("one", "other", is_similar.alias("similar")))
    return compared.filter("similar").select("one", "other")


def _find_cross_component_pairs(
    labelled: DataFrame,
    texts: DataFrame,
    config: FuzzyLineConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find candidate pairs that share a pivot and could still merge two components."""
    is_outlier = col("component") != col("core")
    pivot_stats = labelled.groupBy("pivot").agg(
        count("*").alias("size"), some(is_outlier).alias("unsettled")
    )
    members = scratch.table(
        splittable_join(labelled, pivot_stats.filter("unsettled"), ["pivot"])
    )
    bitmaps = _build_bitmaps(texts.join(members, "node", "left_semi"), config)
    members = scratch.table(members.join(bitmaps, "node"))

    num_tiles = ceil(col("size") / config.tile_lines)
    tiled_members = members.withColumn("tile", pmod(xxhash64("node"), num_tiles))
    outliers = members.filter(is_outlier).withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    pairs = outliers.alias("a").join(tiled_members.alias("b"), ["pivot", "tile"])

    # Hamming distance is a lower bound on the symmetric difference, which is small for similar lines.
    word_pairs = [
        (col(f"a.bits_{n}"), col(f"b.bits_{n}")) for n in range(_BITMAP_WORDS)
    ]
    distance = sum(bit_count(left.bitwiseXOR(right)) for left, right in word_pairs)
    total_shingles = col("a.shingles") + col("b.shingles")
    may_match = distance * (100 + config.min_percent) <= total_shingles * (
        100 - config.min_percent
    )
    in_pivot_component = col("b.component") == col("b.core")
    needs_comparison = in_pivot_component | (col("a.component") < col("b.component"))
    return (
        pairs.filter(needs_comparison & may_match).select("a.node", "b.node").distinct()
    )


def _build_bitmaps(texts: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Count each line's distinct `shingles` and build an XOR bitmap in which each flips one bit.

    See Sandes, Teodoro and Melo, "Bitmap Filter: Speeding Up Exact Set Similarity Joins" (2020).
    """
    shingles = texts.select(
        "node", explode(_shingle_set(col("line"), config)).alias("shingle")
    )
    word_index = pmod(shiftright("shingle", 6), lit(_BITMAP_WORDS)).cast("int")
    bits = shingles.withColumns(
        {"word": word_index, "bit": expr("shiftleft(1L, int(shingle & 63))")}
    )
    bitmap_words = [
        expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0) AS bits_{n}")
        for n in range(_BITMAP_WORDS)
    ]
    return bits.groupBy("node").agg(count("*").alias("shingles"), *bitmap_words)


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), col("removed"))
    return array_join(transform(retained_indices, lambda line_no: lines[line_no]), "\n")

"""Remove near-duplicate lines with an exact set-similarity join using only the DataFrame API.

Texts are split on line feeds, and a line's tokens are its distinct lowercased words. A line is
removed if its Jaccard similarity with any earlier line meets the threshold, even if that line is
also removed. Lines are ordered by `doc_id` (nulls first), then by position in the text.

The join is PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"): with
tokens sorted rarest first, similar lines must share a prefix token and pass the positional and
length filters. One earlier match is enough to remove a line, so groups of duplicates are never
expanded into all pairs: exact duplicates are aggregated, and the filters run as a semi join that
stops at a line's first match. Only the resulting candidates are read again in full.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.tables import document_key, materialize_with_metric, stored
from aerostrata.operators.dedup import first_per_key
from aerostrata.operators.lookups import join_lookup, prefilter_history
from aerostrata.session import with_defaults

# A ranked token is a 7-bit frequency level followed by this many hash bits.
_HASH_BITS = 25
# Lines with more tokens than this get a second 64-bit parity bitmap.
_LONG_LINE = 64
_FILTER_COLUMNS = ("size", "parity", "long_parity")
_TOKEN_SET_KEYS = ("set_hash", "set_check")
# A length band is wider by this factor than the range from a line's length to its longest match.
_BAND_MARGIN = 1.125
# Shuffling a pair of lines costs about as much as shuffling this many tokens.
_TOKENS_PER_PAIR = 4
# Spark interprets lambdas but generates code for unrolled per-element expressions.
_UNROLL_LIMIT = 80
# Hashes are too high-cardinality for dictionary encoding, and min/max statistics skip no data.
_VERIFICATION_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_SIGNATURE_CONF = _VERIFICATION_CONF | {
    # Size the aggregate's fast hash map to hold all of a task's counters.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A shuffled hash join avoids sorting lines if each partition of duplicates fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 2**20
) -> DataFrame:
    """Return each input `row` as a struct, with its deduplicated `text`, `n_lines` and `n_removed`.

    Blank lines are always kept, so an empty text stays empty; a null text stays null and has no
    lines. Different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and all get the same result. Empty input gives an empty result.
    """
    removed = (
        find_duplicate_lines(docs, threshold, counters)
        .groupBy("at.document.digest", F.col("at.document").alias("document"))
        .agg(F.collect_set("at.line_no").alias("removed"))
        .select("document", "removed")
        # Line numbers are much smaller than the texts, which a sort-merge join would have to sort.
        .hint("shuffle_hash")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    joined = join_lookup(keyed_docs, removed, ["document"]).withColumn(
        "lines", F.split("row.text", "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return joined.select(
        "row",
        F.coalesce(deduped_text, "row.text").alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("long").alias("n_removed"),
    )


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int = 2**20
) -> DataFrame:
    """Return duplicate line locations as `at`, a struct of `document.doc_id` and 0-based `line_no`.

    A line may appear more than once. Token frequencies are estimated with `counters` hashed
    four-byte counters; this setting affects performance but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select("doc_id", "text")
    with with_defaults(docs.sparkSession, _SIGNATURE_CONF):
        # Counting and ranking both need every token, and tokenization is the most expensive step.
        hashed = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
        try:
            lines = _build_line_signatures(
                hashed, min_similarity, max((counters - 1).bit_length(), 1)
            )
            lines = stored(
                lines.withColumn("line", F.monotonically_increasing_id()), "lines"
            )
        finally:
            hashed.unpersist(blocking=True)

    with with_defaults(docs.sparkSession, _VERIFICATION_CONF):
        candidates = _find_candidates(lines.filter("NOT is_copy"), min_similarity)
        candidates = stored(_with_tokens(candidates, lines, docs), "suspects")
        matches = stored(_verify_candidates(candidates, min_similarity), "matches")
    return lines.filter("is_copy").select("at").union(matches)


def _mapped(array_col: str, template: str) -> Column:
    """Map a SQL template over an array; only elements past `_UNROLL_LIMIT` go through a lambda."""
    unrolled = ", ".join(
        template.format(f"get({array_col}, {i})") for i in range(_UNROLL_LIMIT)
    )
    tail = f"slice({array_col}, {_UNROLL_LIMIT + 1}, size({array_col}))"
    tail = f"transform({tail}, item -> {template.format('item')})"
    return F.expr(f"concat(slice(array({unrolled}), 1, size({array_col})), {tail})")


def _xor_reduce(array_col: str, template: str) -> Column:
    """Apply a SQL template to each array element and XOR the results, unrolled as in `_mapped`."""
    terms = [template.format(f"get({array_col}, {i})") for i in range(_UNROLL_LIMIT)]
    terms = [f"coalesce({term}, 0L)" for term in terms]
    tail = f"slice({array_col}, {_UNROLL_LIMIT + 1}, size({array_col}))"
    terms.append(
        f"aggregate({tail}, 0L, (bits, item) -> bits ^ {template.format('item')})"
    )
    # Combine terms pairwise to keep the expression tree shallow.
    while len(terms) > 1:
        terms = [*terms[2:], f"({terms[0]} ^ {terms[1]})"]
    return F.expr(terms[0])


def _tokenize(lines: DataFrame) -> DataFrame:
    """Replace `content` with `tokens`, the 64-bit hashes of its distinct words."""
    tokens = F.array_except(
        _mapped("words", "xxhash64({})"), F.array(F.xxhash64(F.lit("")))
    )
    with_words = lines.withColumn("words", F.split(F.lower("content"), " "))
    return with_words.withColumn("tokens", tokens).drop("content", "words")


def _split_lines(docs: DataFrame) -> DataFrame:
    """Return each line's `content`, normalizing whitespace to spaces. Most texts skip the regex."""
    text = F.col("text")
    needs_normalizing = reduce(or_, map(text.contains, "\t\v\f\r"))
    normalized = F.when(
        needs_normalizing, F.regexp_replace(text, r"[\t\x0B\f\r]", " ")
    ).otherwise(text)
    numbered = docs.select(document_key(), "text").select(
        "document", F.posexplode(F.split(normalized, "\n")).alias("line_no", "content")
    )
    return numbered.select(F.struct("document", "line_no").alias("at"), "content")


def _ceil_product(size: Column, factor: Fraction) -> Column:
    """Compute `ceil(size * factor)` using exact integer arithmetic."""
    product = size.cast("long") * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", product, F.lit(factor.denominator)).cast("int")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute a token digest, filter columns and 32-bit token `hashes` for each non-blank line."""
    # Each token flips one of 64 parity bits, selected by its low six bits. Its sign bit assigns it
    # to one of two halves, consistently across all lines.
    parity = _xor_reduce("tokens", "shiftleft(1L, int({} & 63))")
    half_parity = _xor_reduce("tokens", "shiftleft({0} >>> 63, int({0} & 63))")
    size = F.array_size("tokens")
    return _tokenize(_split_lines(docs).filter(F.ltrim("content") != "")).select(
        "at",
        F.xxhash64("tokens").alias("set_hash"),
        F.xxhash64(size, "tokens").alias("set_check"),
        size.alias("size"),
        parity.alias("parity"),
        F.when(size > _LONG_LINE, half_parity).alias("long_parity"),
        # Spark only sorts unboxed primitives when the array elements are non-nullable.
        _mapped("tokens", "coalesce(int(shiftright({}, 32)), 0)").alias("hashes"),
    )


def _rarity_levels(hashed: DataFrame, counter_bits: int) -> Column:
    """Build a lookup array of frequency levels, indexed by the top `counter_bits` bits of a hash.

    XORing a hash's leading bits with its entry replaces them with its level, 3 * log2(count) - 64.
    Entries are one byte each so that most stay in the CPU cache.
    """
    # Each task shuffles most of the counters regardless of input size, so run one task per core.
    occurrences = hashed.coalesce(hashed.sparkSession.sparkContext.defaultParallelism)
    occurrences = occurrences.select(F.explode("hashes").alias("hash"))
    occurrences = occurrences.select(
        F.shiftrightunsigned("hash", 32 - counter_bits).alias("id")
    )
    counter_ids = hashed.sparkSession.range(2**counter_bits).select(
        F.col("id").cast("int")
    )
    counts = occurrences.union(counter_ids).groupBy("id").count()
    level = F.least(F.floor(3 * F.log2("count")), F.lit(127)) - 64
    leading_bits = F.shiftright(F.shiftleft("id", 32 - counter_bits), _HASH_BITS)
    packed = F.col("id").cast("long") * 128 + level.bitwiseXOR(leading_bits).bitwiseAND(
        127
    )
    sorted_entries = F.sort_array(F.collect_list(packed))
    levels = F.transform(sorted_entries, lambda entry: (entry % 128).cast("byte"))
    return counts.agg(levels).scalar()


def _build_line_signatures(
    hashed: DataFrame, min_similarity: Fraction, counter_bits: int
) -> DataFrame:
    """Build each line's filter signature. `is_copy` flags exact duplicates of a lower `doc_id`."""

    def rank_token(token: Column) -> Column:
        level = F.col("levels")[F.shiftrightunsigned(token, 32 - counter_bits)]
        return F.coalesce(F.shiftleft(level, _HASH_BITS), F.lit(0)).bitwiseXOR(token)

    doc_id = F.col("at.document.doc_id")
    size = F.col("size")
    token_sets = hashed.groupBy(*_TOKEN_SET_KEYS).agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
    )
    duplicate_sets = stored(token_sets.filter("first < last").drop("last"), "copies")
    tokens = F.sort_array(F.transform("hashes", rank_token))
    prefix = F.slice(tokens, 1, size - _ceil_product(size, min_similarity) + 1).alias(
        "prefix"
    )
    lines = hashed.withColumn("levels", _rarity_levels(hashed, counter_bits))
    lines = join_lookup(
        lines.select("at", *_TOKEN_SET_KEYS, *_FILTER_COLUMNS, prefix),
        duplicate_sets,
        _TOKEN_SET_KEYS,
    )
    is_copy = F.coalesce(doc_id > F.col("first"), F.lit(False))
    prefix = F.when(~is_copy, F.col("prefix")).alias("prefix")
    return lines.select("at", is_copy.alias("is_copy"), *_FILTER_COLUMNS, prefix)


def _self_join(df: DataFrame, condition: Column, how: str) -> DataFrame:
    """Self-join `df` using the aliases `own` and `other`. Both sides reuse the same shuffle."""
    return df.alias("own").join(df.alias("other"), condition, how)


def _meets_threshold(overlap: Column, min_similarity: Fraction) -> Column:
    """Check whether two lines with `overlap` shared tokens meet the Jaccard threshold."""
    total_size = F.col("own.size").cast("long") + F.col("other.size")
    return (
        overlap.cast("long") * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * min_similarity.numerator
    )


def _max_partner_size(min_similarity: Fraction) -> Column:
    """Compute `reach`, the maximum size of a match if the first shared token is at `place`."""
    max_total_size = f"bigint(size - place) * {min_similarity.numerator + min_similarity.denominator} div {min_similarity.numerator}"
    return F.expr(f"{max_total_size} - size AS reach")


def _passes_filters(min_similarity: Fraction) -> Column:
    """Check whether two prefix entries could be the first shared token of matching lines.

    The `reach` check is the positional filter and implies the length filter. The parity bitmaps
    also bound the overlap, because each differing bit requires a token found in only one line.
    """
    first_half_diff = F.zeroifnull(F.expr("own.long_parity ^ other.long_parity"))
    second_half_diff = F.expr("own.parity ^ other.parity").bitwiseXOR(first_half_diff)
    min_unshared = F.bit_count(first_half_diff) + F.bit_count(second_half_diff)
    positional_filter = F.expr(
        "own.key = other.key AND other.size <= own.reach AND own.size <= other.reach"
    )
    return (
        _meets_threshold(
            F.shiftright(F.expr("own.size + other.size") - min_unshared, 1),
            min_similarity,
        )
        & positional_filter
    )


def _build_banded_prefix_index(lines: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Key prefix entries by token and length band, so lines of very different lengths never join.

    Pairs join in the longer line's band, so entries that can match the next band go into both.
    """
    band_ratio = _BAND_MARGIN / min_similarity
    band = F.floor(F.log(band_ratio, "size")).cast("int")
    entries = (
        lines.withColumns({"band": band, "next_size": F.pow(band_ratio, band + 1)})
        .select("*", F.posexplode("prefix").alias("place", "token"))
        .select("*", _max_partner_size(min_similarity))
        .select(
            "*",
            F.expr("explode(if(reach + 1 > next_size, array(0, 1), array(0))) AS step"),
        )
    )
    return entries.select(
        "line", "reach", *_FILTER_COLUMNS, F.expr("hash(token, band + step) AS key")
    )


def _find_candidates(lines: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return each `line` that passes the filters against another, and the positions that pass.

    `places` is a bitmask of prefix positions. Those 64 apart collide, which only adds comparisons.
    """
    join_condition = _passes_filters(min_similarity) & F.expr("own.line != other.line")
    position = F.col("size") - _ceil_product(
        F.expr("size + reach"), min_similarity / (1 + min_similarity)
    )
    candidates = _self_join(
        _build_banded_prefix_index(lines, min_similarity), join_condition, "left_semi"
    )
    candidates = candidates.select("line", position.alias("place"))
    return candidates.groupBy("line").agg(
        F.expr("bit_or(shiftleft(1L, place % 64)) AS places")
    )


def _with_tokens(candidates: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each candidate's signature and full `tokens`, deduplicating repeated input rows."""

    def deduplicate(df: DataFrame, order_col: str) -> DataFrame:
        """Same-typed keys let the join reuse this shuffle, and a leading numeric key sorts fast."""
        location = F.col("at").cast(lines.schema["at"].dataType)
        df = df.withColumns({"spot": F.xxhash64("at"), "at": location})
        return first_per_key(df, join_keys, [F.col(order_col)])

    join_keys = ["spot", "at"]
    candidates, num_candidates = materialize_with_metric(
        candidates, "places", F.count("*")
    )
    signatures = prefilter_history(
        lines.drop("is_copy"), candidates, num_candidates, "line"
    ).join(candidates, "line")
    signatures = stored(
        signatures.withColumn("digest", F.col("at.document.digest")), "described"
    )
    texts = prefilter_history(
        docs.withColumn("digest", document_key()["digest"]),
        signatures,
        num_candidates,
        "digest",
    )
    joined = deduplicate(_split_lines(texts), "content").join(
        deduplicate(signatures, "line"), join_keys
    )
    return _tokenize(
        joined.select("line", "at", *_FILTER_COLUMNS, "prefix", "places", "content")
    )


def _verify_candidates(candidates: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the location (`at`) of each candidate verified to match an earlier line.

    For keys with few lines, each distinct pair is verified once. For hot keys, lines carry their
    tokens into a semi join that stops at the first match.
    """
    entries = (
        candidates.select("*", F.posexplode("prefix").alias("place", "key"))
        .filter("getbit(places, place % 64) = 1")
        .withColumn("previous", F.expr("get(prefix, place - 1)"))
    )
    # Skip keys whose lines all have the same preceding token: they are already compared there.
    is_redundant = F.expr(
        "count(previous) = count(*) AND min(previous) = max(previous)"
    ).alias("met")
    is_hot_key = (F.count("*") * _TOKENS_PER_PAIR > F.max("size")).alias("crowded")
    keys = (
        entries.groupBy("key")
        .agg(is_redundant, is_hot_key)
        .filter("NOT met")
        .drop("met")
    )
    entries = entries.select(
        "line", "at", *_FILTER_COLUMNS, _max_partner_size(min_similarity), "key"
    )
    entries = stored(join_lookup(entries, keys, ["key"], "inner"), "entries")

    is_candidate = _passes_filters(min_similarity) & F.expr("other.at < own.at")
    # Candidates share most of their tokens, so the difference is cheaper than the intersection.
    num_unshared = F.array_size(F.array_except("own.tokens", "other.tokens"))
    is_match = _meets_threshold(F.col("own.size") - num_unshared, min_similarity)
    pairs = _self_join(entries.filter("NOT crowded"), is_candidate, "inner")
    pair_matches = (
        pairs.selectExpr("own.line AS later", "other.line AS earlier")
        .distinct()
        .join(candidates.alias("own"), F.expr("later = own.line"))
        .join(candidates.alias("other"), F.expr("earlier = other.line") & is_match)
    )
    hot_key_entries = entries.filter("crowded").join(
        candidates.select("line", "tokens"), "line"
    )
    hot_key_matches = _self_join(hot_key_entries, is_candidate & is_match, "left_semi")
    return pair_matches.select("own.at").union(hot_key_matches.select("at")).distinct()

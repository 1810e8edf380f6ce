"""Near-duplicate line detection with SimHash (Charikar, 2002), using Spark expressions and joins.

A line's signature has 12 blocks of 64 bits, and each bit is a majority vote of word hashes. By the
pigeonhole principle, signatures that differ in fewer than 12 blocks share at least one block, so
lines are joined on their blocks and then filtered by Hamming distance.

If every word contributed to every bit, one edit would flip a few bits in all blocks. Each block
therefore uses a subset of the words as its features: words are placed on a hash ring, and a block
takes those that follow its own start point. An edit then changes only some of the blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode_outer,
    expr,
    least,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from moodmill.frames import columns_except
from moodmill.llm.frames import bloom_prefilter
from moodmill.llm.line_matching import LineMatching
from moodmill.workspace import Scratch

_N_BLOCKS = 12
# The ring covers the int32 range. These points are multiples of 16, so no word code equals one.
_POINTS = [
    -(2**31) + 16 * (block_id * 2**28 // _N_BLOCKS) for block_id in range(_N_BLOCKS)
]
# A block uses up to seven words, taken from an arc that covers this fraction of the ring.
_N_VOTERS, _ARC = 7, 0.6
# Unrelated lines share short words, so a block is used as a join key only if its words total at
# least this many letters or make up at least `_ARC` of the line's distinct words.
_MIN_LETTERS = 24
# Bits sampled from each block for the Hamming distance, and the maximum distance allowed.
_SAMPLED_BITS, _MAX_DISTANCE = 5, 22


def word_code(word: Column) -> Column:
    """Encode a word as an int: 28 bits of its hash, then its byte length capped at 15."""
    hashed = shiftleft(shiftright(xxhash64(word), 36).cast("int"), 4)
    return hashed.bitwiseOR(least(octet_length(word), lit(15)))


def described(lines: DataFrame) -> DataFrame:
    """Replace the non-empty ``codes`` array with the SimHash signature and two bit sketches.

    Entries of ``blocks`` that are unsuitable as join keys are null. ``sample`` holds a few bits of
    each block, and every distinct word flips one bit of ``parity``. The other columns must uniquely
    identify a row. No shuffle is needed if the input is already partitioned by one of them.
    """
    keys = [*columns_except(lines, "codes"), "parity"]
    rings = lines.withColumn("ring", sort_array(array_distinct("codes")))
    parity = expr(
        "aggregate(ring, 0L, (bits, code) -> bits ^ shiftleft(1L, code >> 4))"
    )
    blocks = _compute_block_hashes(
        _select_block_features(rings.withColumn("parity", parity), keys), keys
    )
    block_exprs = (
        f"max(IF(number = {i} AND is_telling, block, NULL))" for i in range(_N_BLOCKS)
    )
    return blocks.groupBy(keys).agg(
        array(*map(expr, block_exprs)).alias("blocks"),
        expr("bit_or(block & sampled) AS sample"),
    )


def bucket_members(
    lines: DataFrame, matching: LineMatching, scratch: Scratch
) -> list[DataFrame]:
    """Build a table with one row per line and ``bucket``, a block hash shared by several lines."""
    eligible = lines.filter(matching.allowed_edits(col("n_words") + 1) > 0)
    bucket = explode_outer(array_distinct("blocks")).alias("bucket")
    exploded = eligible.select(bucket, "node", "n_words", "sample", "parity").dropna(
        subset="bucket"
    )
    shared_buckets = scratch.table(
        exploded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = bloom_prefilter(exploded, shared_buckets, "bucket").join(
        shared_buckets.hint("shuffle_hash"), "bucket", "semi"
    )
    return [scratch.table(members)]


def are_candidates(allowed_edits: Column) -> Column:
    """Check if two bucket members are a candidate pair. An edit flips at most two parity bits."""
    distance, parity_flips = (
        expr(f"bit_count({name} ^ other_{name})") for name in ("sample", "parity")
    )
    return (distance <= _MAX_DISTANCE) & (parity_flips <= 2 * allowed_edits)


def _block_arcs() -> Column:
    """Generate each block's ``number``, arc (``point`` to ``end``) and ``sampled`` bit mask."""
    arcs = []
    for block_id, point in enumerate(_POINTS):
        end = (point + int(_ARC * 2**32) + 2**31) % 2**32 - 2**31
        mask = 2**_SAMPLED_BITS - 1 << block_id * _SAMPLED_BITS
        arcs.append(
            f"({block_id} AS number, {point} AS point, {end} AS end, {mask}L AS sampled)"
        )
    return expr(f"inline(array({', '.join(arcs)}))")


def _select_block_features(rings: DataFrame, keys: list[str]) -> DataFrame:
    """Return a row per line and block ``number`` with its word codes, or 0 for unused slots."""
    unrolled = rings.select(
        *keys,
        size("ring").alias("n"),
        concat("ring", F.slice("ring", 1, _N_VOTERS)).alias("unrolled"),
        sort_array(concat("ring", lit(_POINTS))).alias("merged"),
    )
    slice_expr = f"slice(unrolled, int(array_position(merged, point)) - number, least(n, {_N_VOTERS}))"
    arcs = unrolled.select("*", _block_arcs()).withColumn("ahead", expr(slice_expr))
    slots = range(_N_VOTERS)
    successor_exprs = (f"ifnull(get(ahead, {i}), 0) AS next{i}" for i in slots)
    # An arc that wraps around contains the codes that are not between its two endpoints.
    is_in_arc = "((next{0} >= point) = (next{0} >= end)) = (point > end)"
    feature_exprs = (
        f"IF({is_in_arc.format(i)}, next{i}, 0) AS voter{i}" for i in slots
    )
    return arcs.selectExpr("*", *successor_exprs).selectExpr(
        *keys, "number", "sampled", "n", *feature_exprs
    )


def _compute_block_hashes(block_features: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each block as the bitwise majority of its word hashes.

    Full adders count all 64 bits at once. Unused slots alternate between all ones and all zeros.
    """
    feature_cols = [f"voter{i}" for i in range(_N_VOTERS)]
    # Sum as doubles, because Spark's overflow check costs more than the integer addition itself.
    n_letters = " + ".join(f"double({name} & 15)" for name in feature_cols)
    n_features = " + ".join(f"double({name} != 0)" for name in feature_cols)
    hashed = block_features.selectExpr(
        *(*keys, "number", "sampled"),
        f"{n_letters} >= {_MIN_LETTERS} OR {n_features} >= {_ARC}D * n AS is_telling",
        *(
            f"IF({name} = 0, {i % 2 - 1}L, xxhash64({name})) AS {name}"
            for i, name in enumerate(feature_cols)
        ),
    )
    *first_six, last = map(col, feature_cols)
    sum_bits = (
        a.bitwiseXOR(b).bitwiseXOR(c) for a, b, c in (first_six[:3], first_six[3:])
    )
    carry_bits = (
        _bitwise_majority(*first_six[:3]),
        _bitwise_majority(*first_six[3:]),
        _bitwise_majority(*sum_bits, last),
    )
    return hashed.withColumn("block", _bitwise_majority(*carry_bits))


def _bitwise_majority(a: Column, b: Column, c: Column) -> Column:
    return a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(c))

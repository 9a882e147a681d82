"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

Each text is a bag of lowercase words weighted by term frequency. Two fingerprints match at each
position with a probability equal to the bags' generalised Jaccard similarity: the sum of the
minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    get,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

SAMPLES = 64

# Tokenize on ASCII whitespace. A text with no words yields a single empty token.
_WORD_PATTERN = r"\S+|\A(?=\s*\z)"

# The minimum draw is exponentially distributed with the text's total weight as its rate, so it
# exceeds this multiple of its mean with a probability of 1e-13.
_PRUNING_THRESHOLD = 30.0

# Each sample packs its index into the high bits and the ID of its draw into this many low bits.
_ID_BITS = 48


def compute_fingerprints(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    num_samples: int = SAMPLES,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and a text ``fingerprint`` of ``num_samples`` longs.

    Null, empty and blank texts share one fingerprint. Words are counted and reduced map-side, and
    there is no shuffle if ``docs`` is partitioned by ``passthrough_cols``. These columns are used
    as grouping keys, so their values should be short.
    """
    aliases = [f"carried_{index}" for index in range(len(passthrough_cols))]
    text = coalesce("text", lit(""))
    words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    bags = docs.select(
        *passthrough_cols, xxhash64(text), sort_array(transform(words, _hash))
    )
    terms = _compute_term_weights(bags.toDF(*aliases, "text_hash", "words"))

    row_count = count_if("is_first").cast("int").alias("repeats")
    by_sample = _draw_samples(terms, num_samples).groupBy(
        *aliases, "text_hash", "sample"
    )
    min_draws = by_sample.agg(F.min("draw").alias("draw"), row_count)
    # A draw depends only on the term and its quantized weight, so its value identifies that pair.
    draw_id = shiftrightunsigned(xxhash64("draw"), 64 - _ID_BITS)
    packed_sample = shiftleft(col("sample").cast("long"), _ID_BITS) + draw_id
    fingerprint = array_repeat(
        sort_array(collect_list(packed_sample)), F.max("repeats")
    )
    fingerprints = min_draws.groupBy(*aliases, "text_hash").agg(
        fingerprint.alias("copies")
    )
    return fingerprints.select(*aliases, explode("copies")).toDF(
        *passthrough_cols, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two fingerprints match."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def as_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string of 16 lowercase hex digits per sample."""
    return lower(
        array_join(transform(fingerprint, lambda s: lpad(F.hex(s), 16, "0")), "")
    )


def _hash(word: Column) -> Column:
    return xxhash64(word)


def _compute_term_weights(bags: DataFrame) -> DataFrame:
    """Return one row per term and its frequency by run-length encoding the sorted ``words``."""
    words = col("words")
    word_count = size("words")
    boundaries = F.filter(
        sequence(lit(0), word_count),
        lambda i: ~get(words, i).eqNullSafe(get(words, i - 1)),
    )
    bags = bags.withColumn("edges", boundaries)
    runs = transform(
        F.slice("edges", 1, size("edges") - 1),
        lambda start, i: struct(
            get(words, start).alias("term"),
            (get("edges", i + 1) - start).alias("weight"),
        ),
    )
    other_cols = [name for name in bags.columns if name not in ("words", "edges")]
    # Compute the total before exploding so the arrays aren't copied to every output row.
    bags = bags.select(*other_cols, word_count.alias("total"), runs.alias("runs"))
    terms = bags.select(
        *other_cols, "total", posexplode_outer("runs").alias("place", "run")
    )
    is_first = col("place") == 0
    cutoff = _PRUNING_THRESHOLD / col("total")
    return terms.select(
        *other_cols, "run.*", is_first.alias("is_first"), cutoff.alias("hopeless")
    )


def _draw_samples(terms: DataFrame, num_samples: int) -> DataFrame:
    """Compute each term's ``draw`` per ``sample``, pruning draws too large to be the minimum.

    A text's first term is never pruned.

    With r and c from Gamma(2, 1) and a uniform b, all seeded by the term and the sample, the
    weight is quantized to t = floor(log(weight) / r + b), and the draw is c / exp(r (t - b + 1)).

    A Gamma(2, 1) variate is a sum of two exponential variates, whose proportions are uniform and
    independent of the sum. Three uniform variates u, v and w therefore suffice:
    c = -log(u) - log(v), r (1 - b) = -log(-log(u) / c), and r b = -log(w). The draw is then -log(u)
    for a weight of 1, and its lower bound (1 - u) w / weight avoids computing most logarithms.
    """
    sample_indices = lit(list(range(num_samples)))
    term_samples = terms.withColumn("sample", explode(sample_indices))
    bits = xxhash64(col("term").bitwiseXOR(col("sample")))
    weight = col("weight")
    one_minus_u = _uniform_from_hash(bits, 0, 40)
    w = _uniform_from_hash(bits, 40, 24)
    lower_bound = one_minus_u * when(weight == 1, 1.0).otherwise(w / weight)
    candidates = term_samples.filter((lower_bound < col("hopeless")) | col("is_first"))

    u = 1.0 - one_minus_u
    v = _uniform_from_hash(xxhash64(bits), 0, 40)
    unit_draw, r = col("unit_draw"), col("r")
    c = unit_draw - log(v)
    t = floor(log(weight / w) / r)
    return (
        candidates.withColumn("unit_draw", -log(u))
        .withColumn("r", when(weight > 1, log(c / (unit_draw * w))))
        .withColumn("draw", unit_draw * when(weight > 1, exp(-r * t)).otherwise(1.0))
    )


def _uniform_from_hash(bits: Column, offset: int, width: int) -> Column:
    """Map ``width`` bits of a hash to a uniform value in the open interval (0, 1)."""
    return (shiftright(bits, offset).bitwiseAND(2**width - 1) + 0.5) * 2.0**-width

"""Document fingerprints based on a homomorphic multiset hash, as Spark expressions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors,
with each lane taken modulo a power of two (Bellare and Micciancio, 1997). Fingerprints are thus
independent of paragraph order and can be updated incrementally: inserting or deleting a paragraph
adds or subtracts its vector, without reading the rest of the document.

The leading hash lanes are uniformly distributed and used for equality checks. In the remaining sign
lanes each paragraph contributes +1 or -1, so their cosine similarity estimates the overlap between
two texts (Alon, Matias and Szegedy, 1996). The hash protects against accidental collisions, not
adversarial ones.

A paragraph is a non-empty line, and every occurrence counts. Null text is treated as empty and maps
to the zero vector. Texts are never truncated. Rows are processed independently, so ids, duplicate
rows and other columns have no effect, and empty input returns no rows.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_LANES, HASH_BITS = 32, 32
SIGN_LANES, SIGN_BITS = 128, 16
N_LANES = HASH_LANES + SIGN_LANES

PARAGRAPH_BREAK = r"\r?\n"


def split_paragraphs(text: Column | str, separator: str = PARAGRAPH_BREAK) -> Column:
    """Split ``text`` on the ``separator`` regex and drop empty strings."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def fingerprint(text: Column | str, separator: str = PARAGRAPH_BREAK) -> Column:
    """Compute the fingerprint of ``text`` as an array of longs."""
    return insert(F.array_repeat(F.lit(0).cast("long"), N_LANES), text, separator)


def insert(
    vector: Column | str, text: Column | str, separator: str = PARAGRAPH_BREAK
) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` added."""
    return _fold(vector, split_paragraphs(text, separator), lambda acc, x: acc + x)


def delete(
    vector: Column | str, text: Column | str, separator: str = PARAGRAPH_BREAK
) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` removed."""
    return _fold(vector, split_paragraphs(text, separator), lambda acc, x: acc - x)


def combine_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint of the multiset sum of two documents' paragraphs."""
    return _mask_lanes(F.zip_with(left, right, lambda a, b: a + b))


def estimate_cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    The standard error is below 0.09. Returns 1 for equal fingerprints, and 0 if exactly one of the
    texts is empty.
    """
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    cosine = F.try_divide(
        _dot_product(left, right),
        F.sqrt(_dot_product(left, left) * _dot_product(right, right)),
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(vector: Column | str) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""
    hex_lanes = F.transform(
        vector, lambda value, lane: F.lpad(F.hex(value), _lane_hex_width(lane), "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""

    def parse_lane(lane: Column) -> Column:
        hash_lanes = F.least(lane, F.lit(HASH_LANES))
        start = hash_lanes * (HASH_BITS // 4) + (lane - hash_lanes) * (SIGN_BITS // 4)
        return F.conv(
            F.substr(hex_string, start + 1, _lane_hex_width(lane)), 16, 10
        ).cast("long")

    return F.transform(F.sequence(F.lit(0), F.lit(N_LANES - 1)), parse_lane)


def _fold(
    vector: Column | str, paragraphs: Column, op: Callable[[Column, Column], Column]
) -> Column:
    def merge_digest(totals: Column, digest: Column) -> Column:
        return F.transform(
            totals, lambda total, lane: op(total, _lane_value(digest, lane))
        )

    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.aggregate(
        digests, F.transform(vector, _as_nullable), merge_digest, _mask_lanes
    )


def _lane_value(digest: Column, lane: Column) -> Column:
    lane_hash = F.xxhash64(lane, digest)
    sign = F.shiftright(lane_hash, 63).bitwiseOR(1)
    return F.when(
        lane < HASH_LANES, F.shiftrightunsigned(lane_hash, 64 - HASH_BITS)
    ).otherwise(sign)


def _as_nullable(value: Column) -> Column:
    """Mark a value as nullable.

    ``aggregate`` requires its initial value and merge result to have the same element nullability.
    """
    return F.when(F.lit(True), value)


def _mask_lanes(totals: Column) -> Column:
    def lane_mask(lane: Column) -> Column:
        return F.when(lane < HASH_LANES, 2**HASH_BITS - 1).otherwise(2**SIGN_BITS - 1)

    return F.transform(totals, lambda total, lane: total.bitwiseAND(lane_mask(lane)))


def _lane_hex_width(lane: Column) -> Column:
    return F.when(lane < HASH_LANES, HASH_BITS // 4).otherwise(SIGN_BITS // 4)


def _dot_product(left: Column, right: Column) -> Column:
    def sign_extend(value: Column) -> Column:
        return F.shiftright(F.shiftleft(value, 64 - SIGN_BITS), 64 - SIGN_BITS)

    sign_lanes = (F.slice(side, HASH_LANES + 1, SIGN_LANES) for side in (left, right))
    products = F.zip_with(*sign_lanes, lambda a, b: sign_extend(a) * sign_extend(b))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``k`` words gets a Karp-Rabin rolling hash. Of each ``window`` consecutive hashes the
smallest is kept, the rightmost on a tie, together with its position. Two texts that share
``window + k - 1`` consecutive words are therefore certain to share a mark inside that passage.

All of it is array expressions on a single row, so nothing is shuffled and no Python runs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_repeat,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedstrata.llm.expressions import let, find_all_matches, zip_with_offset

# Ideographs and kana count singly, and other unspaced text is cut every 32 characters.
WORD = r"[^\s⺀-鿿]{1,32}|[⺀-鿿]"

# A Mersenne prime and a primitive root of it. A product of two residues fits in a long.
MODULUS, BASE = 2**31 - 1, 48271

_LAST_POSITION = 2**31 - 1


def fingerprint_documents(
    documents: DataFrame, k: int = 5, window: int = 8
) -> DataFrame:
    """Add ``fingerprint``, the marks that ``winnow`` selects from each ``text``.

    Repeated rows get equal fingerprints, and no other column is read.
    """
    return documents.withColumn("fingerprint", winnow(col("text"), k, window))


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """A text's marks as an array of (``position``, ``hash``), positions in words from 0, ascending.

    Case and the amount of white space do not matter. The rolling hash only selects; a mark holds a
    64-bit hash of its words, so that chance matches stay rare in a large corpus. A null or blank
    text has no mark. Any other has at least one, even if it is shorter than a window or than ``k``
    words. The work is linear in the length of the text.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1.")

    def marks(words: Column) -> Column:
        positions = let(
            _rolling_hashes(words, k),
            lambda hashes: _window_min_positions(hashes, window),
        )
        only_gram = array_repeat(lit(0), least(size(words), lit(1)))
        return transform(
            when(size(words) <= k, only_gram).otherwise(positions),
            lambda at: struct(
                at.alias("position"),
                xxhash64(*[get(words, at + step) for step in range(k)]).alias("hash"),
            ),
        )

    return let(
        transform(find_all_matches(lower(text), WORD), lambda word: xxhash64(word)),
        marks,
    )


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes; 1 if both have none."""

    def jaccard(sets: Column) -> Column:
        shared = size(array_intersect(sets[0], sets[1]))
        return let(shared, lambda n: try_divide(n, size(sets[0]) + size(sets[1]) - n))

    hashes = array(array_distinct(one["hash"]), array_distinct(other["hash"]))
    return coalesce(let(hashes, jaccard), lit(1.0))


def _rolling_hashes(words: Column, k: int) -> Column:
    def rolled(head: Column, tail: Column, tail_words: int) -> Column:
        return (head * pow(BASE, tail_words, MODULUS) + tail) % MODULUS

    residues = transform(words, lambda word: pmod(word, lit(MODULUS)))
    return let(residues, lambda values: _sliding_reduce(values, k, rolled))


def _window_min_positions(hashes: Column, window: int) -> Column:
    """The positions of the window minima. Counting positions down lets the rightmost win ties."""

    def minima(keys: Column) -> Column:
        sliding = _sliding_reduce(keys, window, lambda head, tail, _: least(head, tail))
        whole = array(array_min(keys))
        return when(size(keys) <= window, whole).otherwise(array_distinct(sliding))

    keyed = transform(
        hashes, lambda value, at: shiftleft(value, 31) + (_LAST_POSITION - at)
    )
    return transform(
        let(keyed, minima),
        lambda key: (_LAST_POSITION - key.bitwiseAND(_LAST_POSITION)).cast("int"),
    )


def _sliding_reduce(
    values: Column, width: int, join: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold every ``width`` consecutive values, doubling the covered span with each pass.

    SQL has no running scan over an array, so all windows advance together instead.
    ``join(head, tail, tail_width)`` combines the results for two adjacent spans.
    """
    if width == 1:
        return values
    if width % 2:
        last = F.slice(values, width, greatest(size(values) - width + 1, lit(0)))
        return let(
            _sliding_reduce(values, width - 1, join),
            lambda heads: transform(last, lambda tail, at: join(heads[at], tail, 1)),
        )
    half = width // 2
    return let(
        _sliding_reduce(values, half, join),
        lambda halves: zip_with_offset(
            halves, half, lambda head, tail: join(head, tail, half)
        ),
    )

"""Order MinHash: locality-sensitive text fingerprints for edit distance.

Standard MinHash treats a text as a set, so it ignores repetition and ordering. Following Marçais et
al., "Locality-sensitive hashing for the edit distance" (2019), each word k-mer is tagged with its
occurrence index, and each signature entry hashes the few lowest-ranked k-mers in text order.

The k-mers are placed on a hash ring, and each entry ranks them from a different origin. Each
rotation is a uniformly random permutation, but all of them share a single sort. The implementation
uses only row-wise column expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.corpus import let, number_array

# Thai, Lao, Chinese and Japanese are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\u9fff"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"

# Each k-mer is packed into a long: hash in the high bits, 1-based position in the low bits.
POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``entries`` hashes, each over ``tuple_size`` k-mers of ``k`` words."""

    k: int = 2
    tuple_size: int = 2
    entries: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.entries) < 1:
            raise ValueError("k, tuple_size and entries must be at least 1")

    def signature(self, text: Column) -> Column:
        """Compute the signature of the full text as an array of integers.

        A text with fewer than ``k`` words forms a single k-mer, so null, empty and blank texts have
        the same signature.
        """
        words = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0
        )
        indexed_kmers = let(
            F.sort_array(let(words, self._kmers)), _hash_with_occurrence_index
        )
        step = (1 << 64) // self.entries
        origins = (
            -(1 << 63) + entry * step & ~POSITION_MASK for entry in range(self.entries)
        )
        return let(
            F.sort_array(F.concat(indexed_kmers, number_array(origins))),
            self._read_ring,
        )

    def _kmers(self, words: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            kmer_words = (
                F.get(words, position + (offset - 1)) for offset in range(self.k)
            )
            return _kmer_hash(F.xxhash64(*kmer_words)).bitwiseOR(position)

        num_kmers = F.greatest(F.size(words) - (self.k - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), num_kmers), encode_kmer)

    def _read_ring(self, ring: Column) -> Column:
        """Build the signature from a sorted ``ring`` of k-mers and rotation origins (position 0)."""
        origin_indices = F.array_compact(
            F.transform(ring, lambda x, i: F.when(_kmer_position(x) == 0, i))
        )
        return let(
            F.filter(ring, lambda x: _kmer_position(x) > 0),
            lambda kmers: F.transform(
                origin_indices, lambda ring_index, i: self._entry(kmers, ring_index - i)
            ),
        )

    def _entry(self, kmers: Column, start: Column) -> Column:
        min_kmers = [
            kmers[(start + rank) % F.size(kmers)] for rank in range(self.tuple_size)
        ]
        unpacked = (
            F.struct(_kmer_position(x).alias("at"), _kmer_hash(x).alias("kmer"))
            for x in min_kmers
        )
        return F.hash(F.sort_array(F.array(*unpacked))["kmer"])


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``signature`` column, overwriting any existing one.

    The signature depends only on the full ``text``, so identical texts get identical signatures.
    Null text is treated as empty.
    """
    return docs.withColumn("signature", hasher.signature(F.col("text")))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries in two signatures, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.array_size(matches) / F.array_size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per entry."""
    unsigned = F.transform(signature, lambda x: x.cast("long").bitwiseAND(0xFFFFFFFF))
    return F.array_join(F.transform(unsigned, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def _hash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash each k-mer with its 0-based occurrence index. ``kmers`` must be sorted."""
    size = F.size(kmers)
    run_boundaries = F.filter(
        F.sequence(F.lit(0), size),
        lambda i: ~_kmer_hash(F.get(kmers, i)).eqNullSafe(
            _kmer_hash(F.get(kmers, i - 1))
        ),
    )

    def rehash(kmer: Column, occurrence: Column) -> Column:
        return _kmer_hash(F.xxhash64(_kmer_hash(kmer), occurrence)).bitwiseOR(
            _kmer_position(kmer)
        )

    def rehash_runs(starts: Column) -> Column:
        return F.transform(
            F.slice(starts, 2, size),
            lambda end, i: F.transform(
                F.slice(kmers, starts[i] + 1, end - starts[i]), rehash
            ),
        )

    return F.flatten(let(run_boundaries, rehash_runs))


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(POSITION_MASK)

"""Tests for SimHash fingerprints, Golay bucket keys and near-duplicate groups, checked against brute force."""

import itertools
import random
from collections import defaultdict

import pytest
import xxhash

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents,
    generate_text,
    reference_connected_components,
    table,
)
from tickloom.llm import golay
from tickloom.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(*shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def test_fingerprints_match_reference_simhash(spark):
    cases = [
        (None, 0),
        (" \t\n", 0),
        ("One", reference_simhash("one")),
        (" ÉA\x0b\u00a0b ", reference_simhash("Éa \u00a0b")),
        ("a b\n\nc D", reference_simhash("a b c", "b c d")),
        ("a a a a b", reference_simhash("a a a", "a a a", "a a b")),
        ("x y z " + "w " * 200_000, reference_simhash("w w w")),
    ]
    docs = make_documents(spark, [(1, text) for text, _ in cases])
    assert collect_rows(docs.select(fingerprint())) == [(bits,) for _, bits in cases]


@pytest.mark.parametrize("length", [1, 3])
def test_shingles_span_chunk_boundaries_in_long_text(spark, length):
    words = ["a" * 65_535, "b", "c" * 200_000, "d" * 65_536, "e", "f"]
    shingles = [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]
    docs = make_documents(
        spark, [(1, separator.join(words)) for separator in (" ", "\n" * 70_000)]
    )
    assert (
        collect_rows(docs.select(fingerprint(length)))
        == [(reference_simhash(*shingles),)] * 2
    )


def test_words_within_hamming_distance_two_share_a_codeword(spark):
    centres = random.Random(0).sample(range(1 << golay.WORD_BITS), 40)
    pairs = [
        (centre, centre ^ error)
        for centre in centres
        for error in golay.bit_patterns(golay.WORD_BITS, 2)
    ]
    words = table(spark, "word long, decoded long", {(word, word) for _, word in pairs})
    keys_by_word = defaultdict(set)
    for word, index in collect_rows(golay.decode_nearby(words, "decoded")):
        keys_by_word[word].add(index)
    assert {len(indices) for indices in keys_by_word.values()} == {1, 6}
    assert all(keys_by_word[centre] & keys_by_word[word] for centre, word in pairs)


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 1000), (2, 2), (3, 4)])
def test_groups_match_brute_force_pairwise_comparison(spark, max_distance, max_bucket):
    rng, fingerprints = random.Random(max_bucket), [0, 1 << 63, (1 << 64) - 1]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(4):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints += [
        fingerprints[5] ^ sum(1 << 5 * bit for bit in rng.sample(range(13), 4))
        for _ in range(80)
    ]
    similar_pairs = [
        (i, j)
        for i, j in itertools.combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    fingerprints_df = table(
        spark, "doc_id long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    actual = dict(
        collect_rows(
            group_fingerprints(fingerprints_df, max_distance, max_bucket),
            "doc_id",
            "component_id",
        )
    )
    assert actual == reference_connected_components(
        range(len(fingerprints)), similar_pairs
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 20_000)
    short_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    duplicates = [
        (5, long_text),
        (3, long_text.upper().replace("Å", "å") + " more"),
        (None, long_text),
        (6, short_text),
        (6, short_text),
    ]
    docs = make_documents(spark, [*duplicates, (9, None), (8, ""), (None, unique_text)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [duplicates[1], (6, short_text), (8, ""), (None, unique_text)],
    )

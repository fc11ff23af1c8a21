"""Test that Golay keys cover every near-duplicate pair and that groups match brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from perkwise.llm import golay, simhash
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits))


def reference_groups(fingerprints, max_distance):
    """Map each unsigned fingerprint to its connected component under the Hamming threshold."""
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_every_word_decodes_to_a_codeword_within_three_bits():
    words = np.random.default_rng(0).integers(2**23, size=50_000)
    errors = golay.ERROR_PATTERNS[golay.syndromes(words)]
    assert not golay.syndromes(words[:, None] ^ errors).any()
    assert (
        np.bitwise_count(errors[:, 0]).max() == 3
        and np.bitwise_count(errors).max() == 4
    )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fuzzy_keys_have_full_recall_and_low_collision_rate(distance):
    rng = random.Random(distance)
    originals = [rng.getrandbits(64) for _ in range(10_000)]
    perturbed = [flip_random_bits(rng, value, distance) for value in originals]
    keyed = [
        golay.fuzzy_keys(to_signed_int64(values), distance)
        for values in (originals, perturbed)
    ]
    original_keys, perturbed_keys = (
        set(zip(keys.tolist(), indices.tolist())) for keys, indices in keyed
    )
    assert len({index for _, index in original_keys & perturbed_keys}) == len(originals)
    bucket_sizes = np.unique(keyed[0][0], return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(originals) ** 2 < (
        1e-5 if distance < 5 else 2e-4
    )


def test_near_duplicates_match_brute_force_on_edge_case_rows(shuffling_spark):
    base_texts = [generate_text(seed, 400) for seed in range(12)]
    texts = [f"{base} {generate_text(i, i)}" for base in base_texts for i in range(8)]
    texts += [None, "", " \t\n", "One", "one", "É", "é", "a b c", "a\vb\fc", "a\xa0b c"]
    texts += ["a b c d", "a b c d e"]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, base_texts[0]),
        (None, "alone"),
        (-5, base_texts[1]),
    ]
    rows.append((1_000, generate_text(99, 30_000)))
    docs = with_conflicting_columns(documents(shuffling_spark, rows))

    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([value for _, value in fingerprints], 4)
    group_ids = {
        value: min(
            (i for i, x in fingerprints if x in group and i is not None), default=None
        )
        for value, group in groups.items()
    }
    expected = [
        (doc_id, int(to_signed_int64(value)), group_ids[value])
        for doc_id, value in fingerprints
    ]
    assert to_multiset(simhash.near_duplicates(docs)) == to_multiset(expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in set(group_ids.values())
    )


def test_skewed_keys_are_tiled_and_components_are_transitive(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 100)
    rng = random.Random(0)
    values = [
        flip_random_bits(rng, 2**63 + 12_345, rng.randint(2, 6)) for _ in range(900)
    ]
    for _ in range(200):
        values.append(flip_random_bits(rng, values[-1], 4))
    values = sorted(set(values))
    fingerprints = shuffling_spark.createDataFrame(
        zip(to_signed_int64(values).tolist()), "fingerprint bigint"
    )

    tile_sizes = simhash._assign_tiles(fingerprints, 4).groupBy("key", "tile").count()
    assert (
        tile_sizes.where("tile > 0").count()
        and tile_sizes.where("count > 64").isEmpty()
    )
    roots = {
        int(to_signed_int64(x)): int(to_signed_int64([*g]).min())
        for x, g in reference_groups(values, 4).items()
    }
    components = simhash.find_hamming_components(fingerprints, 4).collect()
    assert dict(components) == {
        value: root for value, root in roots.items() if value != root
    }


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distances"):
        simhash.find_hamming_components(spark.range(1).toDF("fingerprint"), 6)

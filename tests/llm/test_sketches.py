"""The sketches of the similarity join must never lose a pair of sets that link."""

import numpy as np
import pytest

from commitwatch.llm.jaccard_join import block_sketches, may_link, parity_bits


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_at_the_threshold_share_a_sketch_and_pass_the_parity_filter(percent):
    rng = np.random.default_rng(7)
    for size in [*range(5, 60), 120, 200, 280, 400, 3000] * 4:
        shared = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        apart = size * 100 // percent - size  # as many other shingles as a link allows
        own = rng.integers(0, 1 << 63, apart, dtype=np.uint64)
        cut = int(rng.integers(0, apart + 1))
        a, b = (np.unique(np.concatenate([shared, part])) for part in (own[:cut], own[cut:]))
        assert np.intersect1d(*block_sketches([a, b], percent)).size
        assert may_link((len(a), len(b)), (parity_bits(a).tobytes(), parity_bits(b).tobytes()), percent)


def test_parity_filter_rejects_unrelated_sets():
    rng = np.random.default_rng(8)
    a, b = (rng.integers(0, 1 << 63, 300, dtype=np.uint64) for _ in range(2))
    assert not may_link((300, 300), (parity_bits(a).tobytes(), parity_bits(b).tobytes()), 85)

"""Generated images against training images: set distance and nearest image."""

import numpy as np
import pytest
from tensortables.plans import generation, jobs


@pytest.fixture(scope="module")
def images(spark, sf01):
    """Generated and training images of the sample tables, as plain arrays."""
    rows = spark.read.parquet(f"{sf01}/generated_samples.parquet").where("height = 16 and width = 16 and length(pixels) = 768").collect()
    known = jobs.passing_tensors(spark, sf01).collect()
    return [(r.sample_id, r.model_id, np.frombuffer(r.pixels, np.uint8).astype(int)) for r in rows], [(r.tensor_id, r.origin, np.array(r.image.data)) for r in known]


def test_fidelity_equals_its_formula(spark, sf01, images):
    generated, known = images
    training = np.stack([data for _, _, data in known])
    got = {r.model_id: r for r in generation.sample_fidelity_by_model(spark, sf01).collect()}
    assert set(got) == {m for _, m, _ in generated}
    for model, row in got.items():
        own = np.stack([p for _, m, p in generated if m == model]) / 255 * 2 - 1
        c1, c2 = (np.cov(x.T, bias=True) for x in (own, training))
        roots = np.sqrt(np.linalg.eigvals(c1 @ c2).astype(complex)).real.sum()
        expected = np.square(own.mean(0) - training.mean(0)).sum() + np.trace(c1) + np.trace(c2) - 2 * roots
        assert (row.n_samples, row.n_training) == (len(own), len(training))
        assert row.distance == pytest.approx(expected, rel=1e-4)


def _coverage(generated, known):
    """Precision and recall by full distance tables; ``generated`` and ``known`` are rows of bytes."""
    a, b = (np.unique(np.array(x, dtype=int), axis=0) for x in (generated, known))
    distances = lambda x, y: np.stack([np.square(y - row).sum(axis=1) for row in x])
    radius = lambda x: np.sort(distances(x, x), axis=1)[:, 3] if len(x) > 3 else None
    near = distances(a, b)
    return len(a), len(b), None if radius(b) is None else (near <= radius(b)).any(axis=1).mean(), None if radius(a) is None else (near <= radius(a)[:, None]).any(axis=0).mean()

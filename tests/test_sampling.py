"""Sampling: repeatable per seed, independent of partitioning, frames in [0, 1]."""

from pathlib import Path

import numpy as np
import pytest

from tensortables.functions import noise
from tensortables.operators import sampling
from tensortables.plans import generation
from tensortables.session import local_path


def _weights(spark):
    rows = [(7001, "scale", [1.0] * 10), (7001, "shift", [0.0] * 10), (7002, "scale", [0.5] * 10), (7002, "shift", [0.01] * 10)]
    return spark.createDataFrame(rows, "model_id bigint, name string, values array<float>")


def test_same_seed_same_image_whatever_the_partitioning(spark):
    req = spark.createDataFrame([(1, 7002, 11, 4, 4), (2, 7002, 11, 4, 4), (3, 7002, 12, 4, 4), (4, 7001, 11, 2, 6)],
                                "sample_id bigint, model_id bigint, seed bigint, height int, width int")
    a = {(r.sample_id, r.t): r.frame for r in sampling.sample(req, _weights(spark), keep_steps=(1, 0), steps=50).collect()}
    b = {(r.sample_id, r.t): r.frame for r in sampling.sample(req.repartition(3), _weights(spark), keep_steps=(1, 0), steps=50).collect()}
    assert a == b
    assert a[(1, 1)] == a[(2, 1)] and a[(1, 1)] != a[(3, 1)]
    assert len(a[(4, 0)]) == 2 * 6 * 3
    assert all(0.0 <= v <= 1.0 for f in a.values() for v in f)


def test_identity_reverse_chain_matches_numpy(spark):
    req = spark.createDataFrame([(1, 7001, 5, 2, 2)], "sample_id bigint, model_id bigint, seed bigint, height int, width int")
    got = sampling.sample(req, _weights(spark), keep_steps=(0,), steps=20).first().frame
    beta, abar = sampling._schedule_arrays("cosine", 20)
    g = np.random.Generator(np.random.Philox(key=5))
    x = g.standard_normal(12)
    for t in range(19, -1, -1):
        c = beta[t] / np.sqrt(1 - abar[t]) if 1 - abar[t] > 0 else 0.0
        mu = (x - c * x) / np.sqrt(1 - beta[t])
        x = mu + np.sqrt(beta[t]) * g.standard_normal(12) if t > 0 else mu
    assert np.allclose(got, np.clip((x + 1) / 2, 0, 1), atol=1e-6)


def test_pick_frame_truncates(spark):
    frames = spark.createDataFrame([(1, 1, [0.0, 0.5, 1.0]), (2, 0, [0.2])], "sample_id bigint, t int, frame array<float>")
    got = {r.sample_id: list(r.pixels) for r in sampling.pick_frame(frames, 1).collect()}
    assert got == {1: [0, 127, 255]}


def test_any_model_path_matches_the_stored_affine_model(spark):
    from tensortables.operators.scoring import AffinePredictor

    req = spark.createDataFrame([(1, 7002, 11, 4, 4), (2, 7002, 13, 2, 6)], "sample_id bigint, model_id bigint, seed bigint, height int, width int")
    stored = {(r.sample_id, r.t): r.frame for r in sampling.sample(req, _weights(spark), keep_steps=(5, 0), steps=40).collect()}
    model = AffinePredictor([0.5] * 10, [0.01] * 10, steps=40)
    generic = {(r.sample_id, r.t): r.frame for r in sampling.sample_with(req, model, keep_steps=(5, 0), steps=40).collect()}
    assert stored.keys() == generic.keys()
    for k in stored:
        assert np.allclose(stored[k], generic[k], atol=1e-6)


def test_request_for_an_unknown_model_is_an_error(spark):
    req = spark.createDataFrame([(1, 7002, 11, 2, 2), (2, 9999, 11, 2, 2)], "sample_id bigint, model_id bigint, seed bigint, height int, width int")
    with pytest.raises(Exception, match="no stored model 9999"):
        sampling.sample(req, _weights(spark), keep_steps=(0,), steps=5).collect()


def test_noise_blocks_are_bounded_and_go_on_where_the_last_one_ended():
    draws = lambda: [np.random.Generator(np.random.Philox(key=key)) for key in (1, 2, 3)]
    shape, steps = (64, 48), 60
    blocks = [block.copy() for block in noise.noise_blocks(draws(), shape, steps)]
    assert len(blocks) > 1 and max(block.size for block in blocks) <= noise.DRAWN_VALUES
    assert np.array_equal(np.concatenate(blocks, axis=1), np.stack([g.standard_normal((steps, *shape)) for g in draws()]))


def test_frames_do_not_depend_on_which_other_steps_are_kept(spark):
    """Steps between kept ones are added up together, so each way of splitting them must agree."""
    req = spark.createDataFrame([(i, 7002, i, 8, 8) for i in range(400)], "sample_id bigint, model_id bigint, seed bigint, height int, width int").coalesce(1)
    few, many = ({(r.sample_id, r.t): r.frame for r in sampling.sample(req, _weights(spark), keep_steps=keep, steps=30).collect()} for keep in ((0, 7), range(30)))
    assert len(few) == 800 and len(many) == 12000
    assert all(np.allclose(frame, many[key], atol=1e-6) for key, frame in few.items())


def test_every_sample_becomes_a_file_in_fewer_tasks_than_sampling_takes(spark, tmp_path):
    slots = spark.sparkContext.defaultParallelism
    count = 64 * 2 * slots + 1
    requests = spark.range(count).selectExpr("id AS sample_id", "7002L AS model_id", "id AS seed", "2 AS height", "3 AS width")
    requests.write.parquet(f"{tmp_path}/generated_samples.parquet")
    _weights(spark).write.parquet(f"{tmp_path}/model_weights.parquet")
    written = lambda: set(Path(local_path(spark.sparkContext.getCheckpointDir())).glob("tensortables/generated-images-*"))
    before = written()
    images = generation.generate_images(spark, str(tmp_path))
    (folder,) = written() - before
    assert {p.name: p.read_bytes() for p in folder.iterdir()} == {r.file_name: bytes(r.png) for r in images.collect()}
    assert images.count() == count
    assert images.rdd.getNumPartitions() < 2 * slots

"""The bottleneck network: forward pass, gradients, sampling, variations and training."""

import math

import numpy as np
import pytest

from tensortables.functions import bottleneck
from tensortables.functions.schedules import cosine_arrays
from tensortables.operators import network, network_training
from tensortables.plans import generation, jobs
from tensortables.session import read_table

TENSORS = "tensor_id long, image struct<height int, width int, channels int, data array<float>>"


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    return network.load(read_table(spark, sf01, "network_weights"), 7101)


def plain_forward(layers, image, t):
    """The network for one image, patch by patch: predicted noise and flattened bottleneck."""
    encoding = [f(t * 10000 ** (-2 * i / 256)) for f in (math.sin, math.cos) for i in range(128)]
    predicted, units = np.zeros_like(image), []
    for y in range(0, image.shape[0], 4):
        for x in range(0, image.shape[1], 4):
            v = image[y : y + 4, x : x + 4].ravel()
            h = np.maximum(0, layers["encode"] @ v + layers["encode_bias"][:, 0] + layers["time"] @ encoding)
            predicted[y : y + 4, x : x + 4] = (v + layers["decode"] @ h + layers["decode_bias"][:, 0]).reshape(4, 4, 3)
            units.append(h)
    return predicted, np.array(units).T.ravel()


def test_forward_pass_and_gradients(fitted):
    rng = np.random.default_rng(1)
    images, steps = rng.standard_normal((3, 8, 12, 3)), np.array([0, 5, 999])
    patches = bottleneck.to_patches(images)
    assert np.array_equal(bottleneck.to_images(patches, 8, 12), images)
    h = fitted.bottleneck(patches, steps)
    predicted = bottleneck.to_images(fitted.predict(patches, h), 8, 12)
    for i in range(3):
        noise, activation = plain_forward(fitted.layers, images[i], steps[i])
        assert np.allclose(predicted[i], noise) and np.allclose(bottleneck.flat_activation(h)[i], activation)
    noise = rng.standard_normal(patches.shape)
    loss, gradients = fitted.loss_and_gradients(patches, steps, noise)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        moved = {k: w.copy() for k, w in fitted.layers.items()}
        moved[name][at] += 1e-6
        changed, _ = bottleneck.BottleneckNetwork(moved).loss_and_gradients(patches, steps, noise)
        assert (changed - loss) / 1e-6 == pytest.approx(gradient[at], rel=1e-3)


def test_activations_belong_to_the_state_they_come_with(spark, sf01, fitted):
    wanted = {r.sample_id: r for r in read_table(spark, sf01, "generated_samples").collect()}
    got = generation.extract_activations(spark, sf01).collect()
    assert sorted(r.sample_id for r in got) == sorted(wanted)
    by_request = {}
    for r in got:
        w = wanted[r.sample_id]
        _, activation = plain_forward(fitted.layers, np.reshape(r.x_t, (w.height, w.width, 3)), w.hook_step)
        assert np.allclose(r.activation, activation, atol=1e-6)
        assert by_request.setdefault((w.seed, w.height, w.width, w.hook_step), r.x_t) == r.x_t
    assert len({tuple(x) for x in by_request.values()}) == len(by_request)


def test_each_step_is_worked_out_in_the_same_memory(fitted):
    x = np.random.default_rng(2).standard_normal((3, 4, 48))
    draws = lambda: [network.generator(seed) for seed in (5, 6, 7)]
    states = [(t, state, state.copy(), h) for t, state, h in network.reverse(fitted, x, draws(), 9, 0)]
    assert len({id(state) for _, state, _, _ in states}) == len({id(h) for *_, h in states[:-1]}) == 1
    beta, alpha_bar = cosine_arrays(1000)
    generators = draws()
    for t, _, state, _ in states[:-1]:
        assert np.allclose(state, x)
        predicted = fitted.predict(x, fitted.bottleneck(x, np.array([t])))
        scale = beta[t] / np.sqrt(1 - alpha_bar[t]) if alpha_bar[t] < 1 else 0.0
        x = (x - scale * predicted) / np.sqrt(1 - beta[t])
        if t > 0:
            x += np.sqrt(beta[t]) * np.stack([g.standard_normal(x.shape[1:]) for g in generators])
    assert np.allclose(states[-1][2], x)


def test_a_shared_generator_draws_as_one_made_for_each_row():
    rows = [3, 0, 2**62, 3]
    draw = lambda g: (int(g.integers(1000)), g.standard_normal(7).tolist())
    assert [draw(g) for g in network.generators(42, rows)] == [draw(network.generator(42, row)) for row in rows]


def test_impossible_requests_have_no_activation(spark, fitted):
    rows = [(1, 5, 8, 4, 999), (2, 5, 6, 4, 5), (3, 5, 0, 4, 5), (4, 5, 4, 4, 1000), (5, 5, None, 4, 5), (6, 5, 4, 4, -1)]
    got = network.sample(spark.createDataFrame(rows, "sample_id long, seed long, height int, width int, hook_step int"), fitted).collect()
    assert {r.sample_id: r.x_t is not None for r in got} == {i: i == 1 for i in range(1, 7)}
    assert [len(r.x_t) for r in got if r.sample_id == 1] == [96]
    with pytest.raises(ValueError, match="9999"):
        network.load(spark.createDataFrame([], "network_id long, layer string, n_out int, n_in int, values array<float>"), 9999)


def test_variations_stay_close_to_their_images(spark, sf01, fitted):
    tensors = jobs.passing_tensors(spark, sf01)
    images = {r.tensor_id: np.array(r.image.data) for r in tensors.collect()}

    def change(start):
        rows = network.vary(tensors, fitted, start).collect()
        assert len(rows) == len(images)
        return np.mean([np.mean((np.frombuffer(r.pixels, np.uint8) - (images[r.tensor_id] + 1) / 2 * 255) ** 2) for r in rows]) ** 0.5

    assert change(20) < change(300) < change(900)
    with pytest.raises(ValueError, match="start step"):
        network.vary(tensors, fitted, 1000)


def test_error_by_genre_counts_every_image(spark):
    # Made-up artists: one with two genres, one listed twice with the same genre, one without any.
    artists = spark.createDataFrame([(1, "Ann Lee", " Pop, Op art,Pop,, ", None), (2, "Bo", None, None)], "artist_id long, name string, genre string, nationality string")
    origins = ["x/Ann_Lee_1.jpg", "x/Ann_Lee_2.jpg", "x/Bo_1.jpg", None, "x/Cy_1.jpg"]
    tensors = spark.createDataFrame(list(enumerate(origins)), "tensor_id long, origin string")
    values = spark.createDataFrame([(i, float(i + 1)) for i in range(5)], "tensor_id long, value double")
    from tensortables.operators.coverage import mean_by_genre

    assert {tuple(r) for r in mean_by_genre(values, tensors, artists).collect()} == {("Pop", 2, 1.5), ("Op art", 2, 1.5), (None, 3, 4.0)}


def test_training_beats_the_affine_fit_and_resumes_exactly(spark, sf01, data_root, tmp_path):
    tensors = jobs.passing_tensors(spark, f"{data_root}/sf0.1")
    start = network.load(read_table(spark, sf01, "network_weights"), 7102)
    plan = lambda epochs: network_training.TrainingPlan(epochs=epochs)
    whole = network_training.train(tensors, start, str(tmp_path / "whole"), plan(12), workers=3)
    network_training.train(tensors, start, str(tmp_path / "parts"), plan(5), workers=3)
    parts = network_training.train(tensors.repartition(7), start, str(tmp_path / "parts"), plan(12), workers=5)
    assert all(np.array_equal(whole.layers[name], parts.layers[name]) for name in whole.layers)
    losses = [r.loss for r in spark.read.parquet(str(tmp_path / "parts")).orderBy("next_epoch").collect()]
    assert len(losses) == 12 and losses[-1] < losses[0]

    error = lambda net: network.errors(tensors, net, seed=9).agg({"mse": "avg"}).first()[0]
    affine = jobs.fit_affine_denoiser(spark, f"{data_root}/sf0.1").selectExpr("sum(mse * n_elements) / sum(n_elements)").first()[0]
    assert error(whole) < min(affine, error(start))
    with pytest.raises(ValueError, match="no rows"):
        network_training.train(spark.createDataFrame([], TENSORS), start, str(tmp_path / "none"), plan(1))


def test_correction_is_scaled_with_the_layers():
    """Scaling the small layers spares a pass over all patches at every step."""
    rng = np.random.default_rng(2)
    shapes = {"encode": (16, 48), "encode_bias": (16, 1), "time": (16, 8), "decode": (48, 16), "decode_bias": (48, 1)}
    network = bottleneck.BottleneckNetwork({name: rng.standard_normal(shape) for name, shape in shapes.items()})
    h = rng.random((3, 4, 16))
    assert np.allclose(network.correction(h, scale=-0.3), -0.3 * (network.predict(np.zeros((3, 4, 48)), h)), atol=1e-12)

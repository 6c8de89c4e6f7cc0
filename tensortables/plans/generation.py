"""Jobs over samples and models: neighbours, 2-D layouts, sampling, atlas, training.

Sampling jobs regenerate every recorded sample of ``generated_samples`` from its
model, seed and size, so the work grows with the sample table; the models come
from ``model_weights``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approximate_neighbours, atlas, coverage, embedding, image_sets, neighbours, network, network_training, pca, sampling, training
from ..session import materialize, read_table, work_dir
from ..sources import png_files, scans
from . import ingest
from .jobs import TABLE_SIDE, passing_tensors

#: Stored bottleneck networks: one that was fitted, and one before training.
FITTED_NETWORK = 7101
UNTRAINED_NETWORK = 7102


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "generated_samples")


def _vectors(spark: SparkSession, base: str) -> DataFrame:
    return pca.vectors_of(_samples(spark, base))


def activation_knn_graph(spark: SparkSession, base: str) -> DataFrame:
    """Exact 15 nearest neighbours of every usable activation vector."""
    return neighbours.exact_knn(_vectors(spark, base))


def approx_knn_activations(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 15 nearest neighbours of every usable activation vector."""
    return approximate_neighbours.approx_knn(_vectors(spark, base))


def pca_activations_2d(spark: SparkSession, base: str) -> DataFrame:
    """Activation vectors projected on their two leading principal components."""
    return pca.pca_2d(_vectors(spark, base))


def pca_atlas_layout(spark: SparkSession, base: str) -> DataFrame:
    """Atlas positions from the principal-component coordinates."""
    points = pca_activations_2d(spark, base).select("sample_id", F.col("x").alias("px"), F.col("y").alias("py"))
    return atlas.atlas_layout(points)


def embed_activations_2d(spark: SparkSession, base: str) -> DataFrame:
    """The UMAP-style 2-D layout of the activation vectors (15 neighbours, min_dist 0.1)."""
    return embedding.manifold_layout(_vectors(spark, base))


def sample_requests(spark: SparkSession, base: str) -> DataFrame:
    """One sampling request per recorded sample: its id, model, seed and size."""
    return _samples(spark, base).select("sample_id", "model_id", "seed", "height", "width")


def sample_trajectories(spark: SparkSession, base: str) -> DataFrame:
    """Denormalized frames of every regenerated sample at the kept steps."""
    models = read_table(spark, base, "model_weights")
    return sampling.sample_trajectories(sample_requests(spark, base), models)


def pick_generated_frame(spark: SparkSession, base: str, keep_t: int = 1) -> DataFrame:
    """The frame before the last step of every regenerated sample, as bytes."""
    models = read_table(spark, base, "model_weights")
    frames = sampling.sample(sample_requests(spark, base), models, keep_steps=(keep_t,)).select("sample_id", "t", "frame")
    return sampling.pick_frame(frames, keep_t)


def _network_samples(spark: SparkSession, base: str, network_id: int) -> DataFrame:
    """Every recorded sample's request, sampled anew with a stored bottleneck network."""
    return network.sample(_samples(spark, base), network.load(read_table(spark, base, "network_weights"), network_id))


def extract_activations(spark: SparkSession, base: str, network_id: int = FITTED_NETWORK) -> DataFrame:
    """What the network reads at each request's hook step, and its bottleneck there."""
    return _network_samples(spark, base, network_id).select("sample_id", "x_t", "activation")


def generate_images(spark: SparkSession, base: str, keep_t: int = 1, prefix: str = "sample") -> DataFrame:
    """Sample every request, keep the frame at ``keep_t`` and write one PNG per sample."""
    requests = sample_requests(spark, base)
    picked = pick_generated_frame(spark, base, keep_t)
    rows = picked.join(requests.select("sample_id", "height", "width"), "sample_id")
    out = work_dir(spark, "generated-images")
    # Sampling takes many tasks, as it is slow. A stored table is read in fewer, so the quick writing of files is, too.
    encoded = materialize(png_files.encode_pixel_rows(rows, "sample_id", prefix), "generated-rows")
    png_files.write_png_files(encoded, out)
    return encoded


def generate_atlas(spark: SparkSession, base: str, network_id: int = FITTED_NETWORK) -> DataFrame:
    """Sample images, lay them out by their bottleneck activations, and write the canvas as PNG tiles.

    Returns each image with its activation and its place on the canvas.
    """
    sizes = _samples(spark, base).select("sample_id", "height", "width")
    images = materialize(_network_samples(spark, base, network_id).where("activation is not null").join(sizes, "sample_id"), "atlas-images")
    points = embedding.manifold_layout(images.select("sample_id", F.col("activation").alias("vec")))
    layout = materialize(atlas.atlas_layout(points.select("sample_id", F.col("x").alias("px"), F.col("y").alias("py"))), "atlas-layout")
    canvas = layout.select("canvas_width", "canvas_height").first()
    if canvas:
        png_files.write_png_files(atlas.atlas_tiles(atlas.atlas_mosaic(layout, images), *canvas), work_dir(spark, "atlas"))
    return images.join(layout, "sample_id").select("sample_id", "activation", "pixels", "x", "y", "canvas_width", "canvas_height")


def train_bottleneck_network(spark: SparkSession, base: str, network_id: int = UNTRAINED_NETWORK, epochs: int = 100, folder: str | None = None) -> DataFrame:
    """Train a stored network on the valid tensors and return its layers.

    ``folder`` keeps a checkpoint of every epoch; a run that stopped there goes on.
    """
    start = network.load(read_table(spark, base, "network_weights"), network_id)
    plan = network_training.TrainingPlan(epochs=epochs)
    trained = network_training.train(passing_tensors(spark, base), start, folder or work_dir(spark, "network-training"), plan)
    return network.as_table(spark, trained)


def sample_fidelity_by_model(spark: SparkSession, base: str, side: int = TABLE_SIDE) -> DataFrame:
    """How closely the distribution of each model's images matches the training images (Fréchet distance)."""
    generated = image_sets.generated_images(_samples(spark, base), side)
    return image_sets.fidelity(generated, image_sets.training_images(passing_tensors(spark, base, side)))


def nearest_training_image(spark: SparkSession, base: str, side: int = TABLE_SIDE) -> DataFrame:
    """The training image nearest to every generated image, to see whether a model copies."""
    generated = image_sets.generated_images(_samples(spark, base), side)
    return image_sets.nearest_training_image(generated, image_sets.training_images(passing_tensors(spark, base, side)))


def sample_coverage_by_model(spark: SparkSession, base: str, side: int = TABLE_SIDE) -> DataFrame:
    """How many of each model's images look like training images, and how much of the training set they cover."""
    generated = image_sets.generated_images(_samples(spark, base), side)
    return image_sets.coverage(generated, image_sets.training_images(passing_tensors(spark, base, side)))


def vary_training_images(spark: SparkSession, base: str, start: int = 300, network_id: int = FITTED_NETWORK) -> DataFrame:
    """A variation of every valid training image: noised to step ``start``, then finished by the network."""
    return network.vary(passing_tensors(spark, base), network.load(read_table(spark, base, "network_weights"), network_id), start)


def network_error_by_genre(spark: SparkSession, base: str, network_id: int = FITTED_NETWORK) -> DataFrame:
    """How well the network predicts noise on the valid training images of each genre."""
    tensors = passing_tensors(spark, base)
    errors = network.errors(tensors, network.load(read_table(spark, base, "network_weights"), network_id))
    return coverage.mean_by_genre(errors.withColumnRenamed("mse", "value"), tensors, read_table(spark, base, "artists")).withColumnRenamed("mean", "mse")


def train_denoiser(spark: SparkSession, base: str, epochs: int = 3, batch_size: int = 256) -> DataFrame:
    """Train the affine predictor on the valid stored tensors, one checkpoint per epoch.

    Continues the most recent run in ``checkpoints`` from its latest complete state, at
    the next epoch, for ``epochs`` more; without saved states it starts anew. A state
    that isn't the affine model's 20 values is an error. AdamW's moments are not in that
    table, so these and the step count that corrects them start at zero.
    """
    rows = passing_tensors(spark, base)
    folder = work_dir(spark, "train-checkpoints")
    saved = read_table(spark, base, "checkpoints")
    from ..operators.logs import resume_points

    latest = resume_points(saved).join(saved.select("checkpoint_id", "saved_at"), "checkpoint_id").orderBy(F.desc("saved_at")).limit(1).collect()
    state = None
    if latest:
        import numpy as np

        r = latest[0]
        if len(r["model_state"]) != 2 * training.N_BUCKETS:
            raise ValueError(f"checkpoint {r['checkpoint_id']} holds {len(r['model_state'])} values, not {2 * training.N_BUCKETS}")
        state = training.TrainState(params=np.array(r["model_state"], dtype=np.float64), lr=float(r["lr"]),
                                    best_loss=float("inf") if r["best_loss"] is None else float(r["best_loss"]),
                                    bad_epochs=int(r["bad_epochs"] or 0), next_epoch=int(r["next_epoch"] or 0))
    cfg = training.TrainConfig(epochs=epochs + (state.next_epoch if state else 0), batch_size=batch_size)
    return training.train(rows, folder, run_id=int(latest[0]["run_id"]) if latest else 1, cfg=cfg, state=state)


def ingest_image_folder(spark: SparkSession, base: str, side: int = 256, target: str | None = None) -> DataFrame:
    """The tensor table built once from the image folder (side 256), after a sheet preview.

    A completed table at ``target`` is reused; without a target the table gets a new folder.
    """
    files = read_table(spark, base, "image_files")
    return ingest.ingest_image_folder(files, target or work_dir(spark, "tensors"), side, metadata=read_table(spark, base, "artists"))


def materialize_tensors_once(spark: SparkSession, base: str, side: int = 256, target: str | None = None) -> DataFrame:
    """The tensor table at ``target`` (a new folder without one), built only when no completed copy exists."""
    files = read_table(spark, base, "image_files")
    return ingest.materialize_tensors(spark, files, target or work_dir(spark, "tensors-once"), side)


def ingest_original_scans(spark: SparkSession, base: str, side: int = 256) -> DataFrame:
    """The tensor table of the original scans in all their formats; files that are no images are set aside."""
    work = work_dir(spark, "scans")
    tensors, _ = scans.ingest_scans(read_table(spark, base, "scan_files"), f"{work}/tables", f"{work}/files", side)
    return tensors


def refresh_tensor_table(spark: SparkSession, base: str, side: int = TABLE_SIDE) -> DataFrame:
    """The stored tensor table after a refresh from the image folder, and which rows it kept."""
    files, stored = read_table(spark, base, "image_files"), read_table(spark, base, "train_tensors")
    work = work_dir(spark, "refresh")
    return ingest.refresh_tensor_table(files, stored, f"{work}/tensors", f"{work}/files", side).select("origin", "image.*", "status")


def prepare_training_set(spark: SparkSession, base: str, side: int = 256) -> DataFrame:
    """Cleaning, then ingest of the kept files only."""
    files = read_table(spark, base, "image_files")
    return ingest.prepare_training_set(files, work_dir(spark, "training-set"), side, metadata=read_table(spark, base, "artists"))


def clean_duplicate_artist(spark: SparkSession, base: str) -> DataFrame:
    """The kept listing after removing the duplicate artist's files (listings written)."""
    files = read_table(spark, base, "image_files")
    return ingest.clean_duplicate_artist(files, work_dir(spark, "cleaning"))


def ingest_and_train(spark: SparkSession, base: str, side: int = 256, epochs: int = 2, batch_size: int = 256) -> DataFrame:
    """Preview the sheet, build the tensor table once (side ``side``), then train on it."""
    files = read_table(spark, base, "image_files")
    work = work_dir(spark, "ingest-and-train")
    table = ingest.ingest_image_folder(files, f"{work}/tensors", side, metadata=read_table(spark, base, "artists"), show_preview=False)
    rows = table.select(
        F.xxhash64("origin").alias("tensor_id"),
        F.struct("height", "width", "channels", "data").alias("image"),
    )
    cfg = training.TrainConfig(epochs=epochs, batch_size=batch_size)
    return training.train(rows, f"{work}/checkpoints", run_id=1, cfg=cfg)


"""Jobs of the training-data pipeline, one function of ``(spark, base)`` each.

``base`` is a folder of Parquet tables named after the pipeline tables. Every job
reads whole tables and returns a DataFrame; parameters keep the pipeline's
defaults (seed 42, T = 1000, cosine schedule, batch 16, side 16 for the stored
tensor table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import atlas, batching, cleaning, coverage, logs, metrics, models, noise, tensors
from ..operators import images as image_ops
from ..functions.schedules import sinusoidal_encoding
from ..session import read_table, work_dir
from ..sources import images as image_source
from ..sources import png_files, tables
from ..sources import tensors as tensor_store

SEED = 42
TABLE_SIDE = 16
DEFAULT_MODEL = 7002


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------- tensors and noise

def passing_tensors(spark: SparkSession, base: str, side: int = TABLE_SIDE) -> DataFrame:
    """The train_tensors rows that pass tensor-table validation."""
    rows = _t(spark, base, "train_tensors")
    return rows.where(tensors.failure_reason(F.col("image"), side) == "ok")


def diffused_tensors(spark: SparkSession, base: str, seed: int = SEED, kind: str = "cosine") -> DataFrame:
    """Usable train_tensors rows noised in one jump to their drawn step."""
    return noise.diffuse(_t(spark, base, "train_tensors"), seed=seed, kind=kind)


def draw_step_and_noise(spark: SparkSession, base: str) -> DataFrame:
    """A drawn step and one standard normal per element for every usable tensor row."""
    return noise.draw_step_and_noise(_t(spark, base, "train_tensors"), seed=SEED)


def diffuse_tensors(spark: SparkSession, base: str) -> DataFrame:
    """Every usable tensor noised to its drawn step: t, eps and x_t."""
    return diffused_tensors(spark, base)


def finite_diffused(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Noised rows of the tensors whose elements are all finite."""
    return noise.diffuse(noise.finite_tensors(_t(spark, base, "train_tensors")), seed=seed)


def step_encodings(spark: SparkSession, base: str, dim: int = 256) -> DataFrame:
    """The sinusoidal time encoding (``dim`` values) of every usable tensor's drawn step."""
    drawn = noise.draw_step_and_noise(_t(spark, base, "train_tensors"), seed=SEED).select("tensor_id", "t")
    return drawn.select("tensor_id", "t", sinusoidal_encoding(F.col("t"), dim).alias("encoding"))


def noise_error_by_step(spark: SparkSession, base: str) -> DataFrame:
    """Identity-predictor error per block of 100 steps over the finite tensor rows."""
    return metrics.error_by_step_block(finite_diffused(spark, base))


def noise_sweep(spark: SparkSession, base: str, tensor_id: int | None = None) -> DataFrame:
    """The sweep of one image (by default the smallest id with a usable image)."""
    rows = _t(spark, base, "train_tensors")
    if tensor_id is None:
        tensor_id = noise.usable_tensors(rows).agg(F.min("tensor_id")).first()[0]
    return noise.noise_sweep(rows, tensor_id, seed=SEED)


def predict_noise(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Predicted noise of a stored model (default 7002) for every noised row."""
    params = models.model_params(_t(spark, base, "model_weights"), model_id)
    return models.predict_noise(diffused_tensors(spark, base), params)


def denoise_step(spark: SparkSession, base: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """One reverse update of every noised row from a stored model's prediction."""
    diffused = diffused_tensors(spark, base)
    params = models.model_params(_t(spark, base, "model_weights"), model_id)
    return models.denoise_step(models.predict_noise(diffused, params), diffused, seed=SEED)


def evaluate_models(spark: SparkSession, base: str) -> DataFrame:
    """Noise-prediction error of every stored model on the same finite noised rows."""
    return models.evaluate_models(finite_diffused(spark, base), _t(spark, base, "model_weights"))


def evaluate_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Noise-prediction error of every saved 20-value checkpoint state."""
    return models.evaluate_checkpoints(finite_diffused(spark, base), _t(spark, base, "checkpoints"))


def fit_affine_denoiser(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares affine predictor per step bucket on the finite noised rows."""
    return models.fit_affine(finite_diffused(spark, base))


# ---------------------------------------------------------------- batching and loss

def shuffle_epochs(spark: SparkSession, base: str, epochs: int = 1) -> DataFrame:
    """A new dense order of the valid rows for each epoch."""
    return batching.shuffle_epochs(passing_tensors(spark, base), epochs=epochs, seed=SEED)


def default_shards(spark: SparkSession) -> int:
    """One shard per task slot of the session."""
    return max(1, spark.sparkContext.defaultParallelism)


def shard_rows(spark: SparkSession, base: str, shards: int | None = None) -> DataFrame:
    """A seeded, balanced shard per valid row."""
    return batching.shard_rows(passing_tensors(spark, base), shards or default_shards(spark), seed=SEED)


def minibatches(spark: SparkSession, base: str, epochs: int = 1, shards: int | None = None, batch_size: int = 16) -> DataFrame:
    """Mini-batch numbers per epoch and shard, short last batch kept."""
    rows = passing_tensors(spark, base)
    shuffled = batching.shuffle_epochs(rows, epochs=epochs, seed=SEED)
    sharded = batching.shard_rows(rows, shards or default_shards(spark), seed=SEED)
    return batching.minibatches(shuffled, sharded, batch_size)


def noise_mse(spark: SparkSession, base: str) -> DataFrame:
    """Identity-predictor error per mini-batch."""
    return metrics.noise_mse(minibatches(spark, base), diffused_tensors(spark, base))


def epoch_loss(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean of the batch errors per epoch."""
    return metrics.epoch_loss(noise_mse(spark, base))


# ---------------------------------------------------------------- tensor table

def transpose_layout(spark: SparkSession, base: str) -> DataFrame:
    """Channel-first copies of the well-shaped tensors."""
    return tensors.transpose_layout(_t(spark, base, "train_tensors"))


def read_tensor_table(spark: SparkSession, base: str) -> DataFrame:
    """The training read: channel-first data per row, nulls where the row is unusable."""
    return tensor_store.training_rows(_t(spark, base, "train_tensors"))


def denormalize_tensors(spark: SparkSession, base: str) -> DataFrame:
    """Tensor values mapped back to [0, 1], NaN kept."""
    return tensors.denormalize_tensors(_t(spark, base, "train_tensors"))


def tensor_to_pixels(spark: SparkSession, base: str) -> DataFrame:
    """Byte pixels of the denormalized tensors, truncating."""
    return tensors.tensor_to_pixels(denormalize_tensors(spark, base))


def tensor_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Row counts by the first validation rule broken (side 16)."""
    return tensors.tensor_quality_report(_t(spark, base, "train_tensors"), side=TABLE_SIDE)


def dedupe_tensor_reruns(spark: SparkSession, base: str) -> DataFrame:
    """One row per source file, the latest write winning."""
    return tensors.dedupe_reruns(_t(spark, base, "train_tensors"))


def write_tensor_table(spark: SparkSession, base: str) -> DataFrame:
    """Validate train_tensors (side 16) and write the passing rows to a fresh table."""
    target = work_dir(spark, "tensor-table")
    written = tensor_store.write_tensor_table(_t(spark, base, "train_tensors"), target, side=TABLE_SIDE)
    return written.select("tensor_id", "origin", "image", "written_at")


def export_tensor_previews(spark: SparkSession, base: str) -> DataFrame:
    """One PNG per valid tensor row, written to a fresh folder."""
    encoded = png_files.encode_tensor_previews(_t(spark, base, "train_tensors"))
    png_files.write_png_files(encoded, work_dir(spark, "tensor-previews"))
    return encoded


# ---------------------------------------------------------------- image folder

def file_artist_key(spark: SparkSession, base: str) -> DataFrame:
    """The artist key of every visible file."""
    return cleaning.file_artist_keys(_t(spark, base, "image_files"))


def distinct_artist_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct artist keys with their first path and file count."""
    return cleaning.distinct_artist_keys(file_artist_key(spark, base))


def keys_matching_needle(spark: SparkSession, base: str, needle: str = cleaning.DEFAULT_NEEDLE) -> DataFrame:
    """Artist keys containing the needle."""
    return cleaning.keys_matching(distinct_artist_keys(spark, base), needle)


def drop_duplicate_artist(spark: SparkSession, base: str, needle: str = cleaning.DEFAULT_NEEDLE, match: str = "equal") -> DataFrame:
    """Every visible file, marked when it belongs to the duplicate artist key."""
    return cleaning.mark_duplicate_artist(file_artist_key(spark, base), needle, match)


def find_identical_files(spark: SparkSession, base: str) -> DataFrame:
    """Groups of visible files with identical bytes."""
    return cleaning.identical_files(_t(spark, base, "image_files"))


def list_image_files(spark: SparkSession, base: str) -> DataFrame:
    """The visible files of the folder with their lengths."""
    return image_source.list_image_files(_t(spark, base, "image_files"))


def read_image_folder(spark: SparkSession, base: str, on_invalid: str = "drop") -> DataFrame:
    """Every decodable visible file in the image-source layout."""
    return image_source.read_image_folder(_t(spark, base, "image_files"), on_invalid)


def flatten_image_struct(spark: SparkSession, base: str) -> DataFrame:
    """The decoded-image struct expanded into columns, invalid rows kept."""
    structs = image_source.as_image_struct(read_image_folder(spark, base, on_invalid="keep"))
    return image_source.flatten_image_struct(structs)


def quarantine_bad_images(spark: SparkSession, base: str) -> DataFrame:
    """The undecodable visible files, written as a side table and read back."""
    bad = image_source.quarantine_bad_images(_t(spark, base, "image_files"))
    return tables.read_current(spark, tables.write_version(bad, work_dir(spark, "quarantine")).rsplit("/", 1)[0])


def pixels_to_array(spark: SparkSession, base: str) -> DataFrame:
    """Decoded pixel bytes as unsigned integer arrays."""
    return image_ops.pixels_to_array(read_image_folder(spark, base))


def to_rgb(spark: SparkSession, base: str) -> DataFrame:
    """Decoded images as RGB integer arrays."""
    return image_ops.to_rgb(pixels_to_array(spark, base))


def resize_images(spark: SparkSession, base: str, side: int = image_ops.DEFAULT_SIDE) -> DataFrame:
    """RGB images resized to a square side (default 256)."""
    return image_ops.resize_images(to_rgb(spark, base), side)


def normalize_pixels(spark: SparkSession, base: str) -> DataFrame:
    """Resized images scaled to [-1, 1]."""
    return image_ops.normalize_pixels(resize_images(spark, base))


# ---------------------------------------------------------------- logs and checkpoints

def epoch_history(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned epoch-log line per run and epoch."""
    return logs.epoch_history(_t(spark, base, "epoch_log"))


def training_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-run summary of the cleaned epoch history."""
    return logs.run_summary(epoch_history(spark, base))


def run_restarts(spark: SparkSession, base: str) -> DataFrame:
    """Per-run save history and restart count from checkpoints."""
    return logs.run_restarts(_t(spark, base, "checkpoints"))


def resume_training(spark: SparkSession, base: str, reset_lr: bool = False) -> DataFrame:
    """Per-run state to resume from and the epoch and rate to continue with."""
    return logs.resume_points(_t(spark, base, "checkpoints"), reset_lr=reset_lr)


# ---------------------------------------------------------------- samples and atlas

def export_png(spark: SparkSession, base: str, prefix: str = "progress") -> DataFrame:
    """One PNG per generated sample, written to a fresh folder."""
    encoded = png_files.encode_pixel_rows(_t(spark, base, "generated_samples"), "sample_id", prefix)
    png_files.write_png_files(encoded, work_dir(spark, "png-export"))
    return encoded


def atlas_layout(spark: SparkSession, base: str) -> DataFrame:
    """Integer atlas positions of the samples' stand-in 2-D points."""
    return atlas.atlas_layout(atlas.activation_points(_t(spark, base, "generated_samples")))


def atlas_mosaic(spark: SparkSession, base: str) -> DataFrame:
    """Covered canvas pixels of the atlas, later samples on top."""
    samples = _t(spark, base, "generated_samples")
    return atlas.atlas_mosaic(atlas.atlas_layout(atlas.activation_points(samples)), samples)


def export_atlas_tiles(spark: SparkSession, base: str, side: int = atlas.DEFAULT_TILE) -> DataFrame:
    """The atlas canvas cut into square PNG tiles, written to a fresh folder."""
    samples = _t(spark, base, "generated_samples")
    layout = atlas.atlas_layout(atlas.activation_points(samples))
    size = layout.select("canvas_width", "canvas_height").limit(1).collect()
    if not size:
        raise ValueError("no samples to place on the atlas")
    width, height = int(size[0][0]), int(size[0][1])
    out = work_dir(spark, "atlas-tiles")
    tiles = atlas.atlas_tiles(atlas.atlas_mosaic(layout, samples), width, height, side).checkpoint(eager=True)
    png_files.write_png_files(tiles, out)
    return tiles


def artist_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Files and training rows of every artist, and artists or keys that lack the other side."""
    return coverage.artist_coverage(_t(spark, base, "artists"), _t(spark, base, "image_files"), _t(spark, base, "train_tensors"))

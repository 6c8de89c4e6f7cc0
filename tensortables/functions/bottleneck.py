"""A small noise predictor with a bottleneck, in NumPy: forward pass, gradients, storage.

An image is cut into patches of 4 x 4 pixels, each a vector ``v`` of 48 values in the
order row, column, channel. At step ``t``, with the sinusoidal encoding ``e(t)``::

    h = max(0, encode v + encode_bias + time e(t))        16 values, the bottleneck
    predicted noise = v + decode h + decode_bias

All functions take patches of shape (images, patches, 48); ``to_patches`` and
``to_images`` change between those and images of shape (images, height, width, 3).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PATCH = 4
LAYERS = ("encode", "encode_bias", "time", "decode", "decode_bias")


def to_patches(images: np.ndarray) -> np.ndarray:
    n, height, width, channels = images.shape
    cut = images.reshape(n, height // PATCH, PATCH, width // PATCH, PATCH, channels)
    return cut.transpose(0, 1, 3, 2, 4, 5).reshape(n, -1, PATCH * PATCH * channels)


def to_images(patches: np.ndarray, height: int, width: int) -> np.ndarray:
    cut = patches.reshape(len(patches), height // PATCH, width // PATCH, PATCH, PATCH, -1)
    return cut.transpose(0, 1, 3, 2, 4, 5).reshape(len(patches), height, width, -1)


def step_encodings(steps: np.ndarray, width: int) -> np.ndarray:
    """The encoding of each step: sines, then cosines, of ``t * 10000^(-2i / width)``."""
    return np.stack([_step_encoding(t, width) for t in np.asarray(steps).tolist()])


@lru_cache(maxsize=1024)
def _step_encoding(step: float, width: int) -> np.ndarray:
    angles = float(step) * 10000.0 ** (-2.0 * np.arange(width // 2) / width)
    return np.concatenate([np.sin(angles), np.cos(angles)])


def _times(patches: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """All patches times a matrix in one product, not in one per image."""
    out = np.empty((*patches.shape[:-1], matrix.shape[1])) if out is None else out
    np.matmul(patches.reshape(-1, patches.shape[-1]), matrix, out=out.reshape(-1, matrix.shape[1]))
    return out


def _summed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The outer products of both sides' patches, added up."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


class BottleneckNetwork:
    """The network's layers by name, each a matrix of doubles."""

    def __init__(self, layers: dict[str, np.ndarray]):
        missing = set(LAYERS) - set(layers)
        if missing:
            raise ValueError(f"the network has no layer {', '.join(sorted(missing))}")
        self.layers = {name: np.asarray(layers[name], dtype=np.float64) for name in LAYERS}

    def bottleneck(self, patches: np.ndarray, steps: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """``h`` of every patch; ``steps`` has one step per image, or a single one for all."""
        w = self.layers
        timed = step_encodings(steps, w["time"].shape[1]) @ w["time"].T + w["encode_bias"][:, 0]
        h = _times(patches, w["encode"].T, out)
        h += timed[:, None, :]
        return np.maximum(h, 0.0, out=h)

    def predict(self, patches: np.ndarray, bottleneck: np.ndarray) -> np.ndarray:
        """The predicted noise of every patch from its bottleneck."""
        return patches + self.correction(bottleneck)

    def correction(self, bottleneck: np.ndarray, out: np.ndarray | None = None, scale: float = 1.0) -> np.ndarray:
        """What the predicted noise of every patch differs by from the patch, times ``scale``."""
        differs = _times(bottleneck, self.layers["decode"].T * scale, out)
        differs += self.layers["decode_bias"][:, 0] * scale
        return differs

    def loss_and_gradients(self, patches: np.ndarray, steps: np.ndarray, noise: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean squared error over all elements, and its gradient for every layer."""
        h = self.bottleneck(patches, steps)
        error = self.predict(patches, h) - noise
        out = 2.0 * error / error.size
        inner = (out @ self.layers["decode"]) * (h > 0)
        per_image = inner.sum(axis=1)
        return float(np.mean(error**2)), {
            "encode": _summed_products(inner, patches),
            "encode_bias": per_image.sum(axis=0)[:, None],
            "time": per_image.T @ step_encodings(steps, self.layers["time"].shape[1]),
            "decode": _summed_products(out, h),
            "decode_bias": out.sum(axis=(0, 1))[:, None],
        }


def flat_activation(bottleneck: np.ndarray) -> np.ndarray:
    """Each image's bottleneck as one vector: unit 0 of all patches, then unit 1, and so on."""
    return bottleneck.transpose(0, 2, 1).reshape(len(bottleneck), -1)

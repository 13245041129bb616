"""Saved image networks, applied to whole batches of photos as matrix products.

A network is a list of layers, each a matrix of one column per unit and a bias per unit. A layer of an
embedding network looks at squares that do not overlap; the side of its squares follows from its number of weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from vitreo.functions import pixels


class Layer(NamedTuple):
    weights: np.ndarray  # one column per unit
    bias: np.ndarray


def embed(tensors: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Pooled activations of (n, height, width, channels) tensors, one row per photo.

    A square's values are taken by row, column and channel. Negative sums count as zero, and the last
    layer's units are averaged over all squares. Edges that fill no square are left out.
    """
    x = np.asarray(tensors, np.float32)
    for weights, bias in layers:
        n, height, width, channels = x.shape
        side = round((len(weights) / channels) ** 0.5)
        if side * side * channels != len(weights):
            raise ValueError(f"{len(weights)} weights fit no square of {channels} channels")
        rows, columns = height // side, width // side
        squares = x[:, :rows * side, :columns * side].reshape(n, rows, side, columns, side, channels)
        flat = squares.transpose(0, 1, 3, 2, 4, 5).reshape(-1, len(weights))
        x = np.maximum(flat @ weights + bias, 0).reshape(n, rows, columns, -1)
    return x.mean(axis=(1, 2), dtype=np.float64)


def probabilities(features: np.ndarray, layer: Layer) -> np.ndarray:
    """Class probabilities (softmax) of feature vectors, one row each."""
    sums = features @ layer.weights.astype(np.float64) + layer.bias
    powers = np.exp(sums - sums.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


class PhotoEmbedding:
    """Photos -> what ``network`` gives for their normalised 224 x 224 tensors."""

    def __init__(self, network: Callable[[np.ndarray], np.ndarray]):
        self.network = network

    def __call__(self, photos: Sequence[np.ndarray]) -> np.ndarray:
        return self.network(np.stack([pixels.cnn_tensor(p).reshape(224, 224, 3) for p in photos]))


class PhotoFeatures(PhotoEmbedding):
    """Photos -> scaled embedding, colour histogram and texture histogram in one vector."""

    def __init__(self, network: Callable[[np.ndarray], np.ndarray], mean: np.ndarray, deviation: np.ndarray):
        super().__init__(network)
        self.mean, self.deviation = mean, deviation

    def __call__(self, photos: Sequence[np.ndarray]) -> np.ndarray:
        histograms = [np.r_[pixels.color_histogram(p), pixels.texture_histogram(p)] for p in photos]
        return np.hstack([(super().__call__(photos) - self.mean) / self.deviation, np.stack(histograms)])


class PhotoPixels:
    """Photos -> the first ``width`` values of their 48 x 48 pixels."""

    def __init__(self, width: int):
        self.width = width

    def __call__(self, photos: Sequence[np.ndarray]) -> np.ndarray:
        flat = np.stack([pixels.pixel_vector(p) for p in photos]).astype(np.float64)
        return np.pad(flat, ((0, 0), (0, max(0, self.width - flat.shape[1]))))[:, :self.width]


class Classified:
    """The vectors of another model, classified."""

    def __init__(self, model, layer: Layer):
        self.model, self.layer = model, layer

    def __call__(self, photos: Sequence[np.ndarray]) -> np.ndarray:
        return probabilities(self.model(photos), self.layer)

"""Brute-force, single-machine reference implementations that define the library's expected results."""

import math

import numpy as np

from tests.tables import read_rows

BGR_MEANS = (103.939, 116.779, 123.68)


def _cubic_kernel(x):
    x = abs(x)
    if x < 1:
        return 1.5 * x**3 - 2.5 * x**2 + 1
    return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0.0


def _resize_rows(image, size):
    scale = len(image) / size
    rows = []
    for row in range(size):
        weights = [
            _cubic_kernel((source + 0.5 - (row + 0.5) * scale) / max(1, scale))
            for source in range(len(image))
        ]
        total = sum(weights)
        fixed_point_weights = np.array(
            [
                int(math.copysign(math.floor(abs(w) / total * 2**22 + 0.5), w))
                for w in weights
            ]
        )
        nonzero = np.flatnonzero(fixed_point_weights)
        rows.append(
            (
                (
                    np.tensordot(
                        fixed_point_weights[nonzero], image[nonzero].astype(np.int64), 1
                    )
                    + 2**21
                )
                >> 22
            ).clip(0, 255)
        )
    return np.array(rows, np.uint8)


def resize_bicubic(rgb, height=224, width=224):
    return _resize_rows(_resize_rows(rgb.swapaxes(0, 1), width).swapaxes(0, 1), height)


def read_rgb_frames(data_dir):
    images = {}
    for frame in read_rows(data_dir, "image_frames"):
        shape = (frame["height"] or 0, frame["width"] or 0, frame["n_channels"] or 0)
        if (
            min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(frame["pixels"] or b"") == math.prod(shape)
        ):
            pixels = np.frombuffer(frame["pixels"], np.uint8).reshape(shape)
            images[frame["frame_id"]] = pixels[
                :, :, [0, 0, 0] if shape[2] == 1 else [2, 1, 0]
            ]
    return images


def read_network_layers(data_dir, model_name):
    layers = [
        layer
        for layer in read_rows(data_dir, "model_layers")
        if layer["model_name"] == model_name
    ]
    return sorted(layers, key=lambda layer: layer["layer_no"])


def compute_network_features(rgb, layers):
    activations = resize_bicubic(rgb)[:, :, ::-1] - np.array(BGR_MEANS)
    for layer in layers:
        kernel_size = layer["kernel_size"]
        stride = layer["stride"]
        padding = layer["padding"]
        output_size = (len(activations) + 2 * padding - kernel_size) // stride + 1
        padded = np.pad(activations, [(padding, padding), (padding, padding), (0, 0)])
        weights = np.reshape(
            layer["weights"], (kernel_size, kernel_size, layer["in_channels"], -1)
        )
        output = np.array(layer["bias"]) + (activations if layer["residual"] else 0)
        for dy, dx in np.ndindex(kernel_size, kernel_size):
            output = (
                output
                + padded[dy::stride, dx::stride][:output_size, :output_size]
                @ weights[dy, dx]
            )
        activations = np.maximum(output, 0)
    return activations.ravel()


def read_archive(data_dir):
    """Return the valid rows of the feature archive and their feature matrix."""
    rows = [
        row
        for row in read_rows(data_dir, "feature_vectors")
        if len(row["features"] or []) == 128
        and np.isfinite(np.array(row["features"], float)).all()
    ]
    return rows, np.array([row["features"] for row in rows])


def load_complete_feature_maps(data_dir):
    """Return the IDs of the complete feature maps and a matrix of their flattened activations."""
    maps_by_id = {}
    for row in read_rows(data_dir, "feature_maps"):
        try:
            values = np.array(row["activations"], float)
        except ValueError:
            continue
        if values.shape == (7, 7, 2048) and np.isfinite(values).all():
            maps_by_id[row["map_id"]] = values.ravel()
    return list(maps_by_id), np.array(list(maps_by_id.values()))


def axes(matrix, n_components=2, center=True):
    """Return the leading sign-normalized principal axes as rows, and their squared singular values."""
    _, singular_values, directions = np.linalg.svd(
        matrix - matrix.mean(axis=0) * center, full_matrices=False
    )
    signed_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in directions[:n_components]
    ]
    return np.array(signed_axes), singular_values[:n_components] ** 2


def squared_distances(rows, other_rows):
    return np.array([((other_rows - row) ** 2).sum(axis=1) for row in rows])


def predict_nearest_centroid(training_features, training_labels, rows):
    classes = sorted(set(training_labels))
    centroids = np.array(
        [training_features[training_labels == label].mean(axis=0) for label in classes]
    )
    return np.array(classes, object)[squared_distances(rows, centroids).argmin(axis=1)]


def neighbour_overlap(features, embedding, k=10):
    """Return the mean fraction of each row's ``k`` nearest neighbours in feature space preserved by ``embedding``."""

    def find_neighbours(rows):
        squared_norms = (rows**2).sum(axis=1)
        for chunk in np.array_split(np.arange(len(rows)), 20):
            for row_index, distances in zip(
                chunk, squared_norms - 2 * rows[chunk] @ rows.T
            ):
                distances[row_index] = np.inf
                candidates = np.flatnonzero(distances <= np.partition(distances, k)[k])
                yield candidates[np.argsort(distances[candidates], kind="stable")[:k]]

    return np.mean(
        [
            len(set(left) & set(right)) / k
            for left, right in zip(
                find_neighbours(features), find_neighbours(embedding)
            )
        ]
    )

"""PCA (centered) and truncated SVD (uncentered) for features of any width.

Up to ``moments.MAX_WIDTH`` features, the full second-moment matrix is computed in one pass. Beyond that it is
too large to materialize (80 GB at 100,352 features), so a matrix-free solver multiplies it by a few vectors
in each pass over the data. Both methods return the same axes: centering never depends on the width.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from eigenlens.operators.axes import Axes
from eigenlens.operators.matrix import FeatureMatrix, FeatureExpansion
from eigenlens.operators.moments import MAX_WIDTH, Moments, compute_global_moments

MIN_ROWS = 3

# Variances and weights below this threshold are treated as rounding error.
EPSILON = 1e-9

TOLERANCE = 1e-8
APPROX_TOLERANCE = 0.1
OVERSAMPLES = 6
# When computing a row costs far more than multiplying it, extra oversampling pays off by saving passes.
COSTLY_PASS_OVERSAMPLES = 22
BLOCKS_BEFORE_RESTART = 12
MAX_PASSES = 500

# Blocks are centered in column slices of about this many values, so that each slice fits in the CPU cache.
STRIP_VALUES = 1 << 16


class InsufficientRowsError(ValueError):
    """Raised when there are too few rows to fit a model."""

    def __init__(self, count: int, min_rows: int):
        super().__init__(
            f"a fit needs at least {min_rows} usable rows, but there are {count}"
        )
        self.count = count


@dataclass(frozen=True)
class PCAFit:
    """Axes fitted to ``count`` rows, with the sum of squares along each axis.

    Sums of squares are relative to ``origin``: the mean for a centered fit, otherwise zero.
    """

    axes: Axes
    count: int
    origin: np.ndarray
    sums_of_squares: np.ndarray
    total_sum_of_squares: float

    @property
    def variances(self) -> np.ndarray:
        """For a centered fit, the leading eigenvalues of the sample covariance."""
        return self.sums_of_squares / (self.count - 1)

    @property
    def total_variance(self) -> float:
        """For a centered fit, the total variance of all features, not just of the retained components."""
        return self.total_sum_of_squares / (self.count - 1)

    @property
    def singular_values(self) -> np.ndarray:
        return np.sqrt(self.sums_of_squares)


def _normalize_axis_signs(weights: np.ndarray) -> Axes:
    """Flip each axis so its largest-magnitude weight is positive. Ties within rounding error use the first weight."""
    magnitudes = np.abs(weights)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-12), axis=1
    )
    return Axes(
        np.ascontiguousarray(
            weights * np.sign(weights[np.arange(len(weights)), max_indices, None])
        )
    )


def _descending_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a positive semi-definite matrix in descending order, and its eigenvectors as rows."""
    if not np.isfinite(matrix).all():
        raise ValueError("the features must be finite")
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1].clip(0), np.ascontiguousarray(eigenvectors.T[::-1])


def _require_components(n_components: int, width: int) -> None:
    if not 1 <= n_components <= width:
        raise ValueError(f"cannot fit {n_components} components to {width} features")


def require_rows(count: int, min_rows: int) -> None:
    if count < min_rows:
        raise InsufficientRowsError(count, min_rows)


def fit_moments(
    moments: Moments | None,
    n_components: int = 2,
    center: bool = True,
    min_rows: int = MIN_ROWS,
) -> PCAFit:
    """Fit the leading axes from precomputed ``moments``."""
    require_rows(moments.count if moments else 0, min_rows)
    _require_components(n_components, moments.width)
    matrix = moments.scatter if center else moments.products
    eigenvalues, eigenvectors = _descending_eigenpairs(matrix)
    origin = moments.mean if center else np.zeros(moments.width)
    return PCAFit(
        _normalize_axis_signs(eigenvectors[:n_components]),
        moments.count,
        origin,
        eigenvalues[:n_components],
        np.trace(matrix),
    )


def _orthonormalize(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize the rows of ``vectors`` against ``basis``, dropping nearly linearly dependent directions."""
    for _ in range(2):
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        vectors -= (vectors @ basis.T) @ basis
        eigenvalues, eigenvectors = _descending_eigenpairs(vectors @ vectors.T)
        is_independent = eigenvalues > 1e-12
        vectors = (
            eigenvectors[is_independent] / np.sqrt(eigenvalues[is_independent, None])
        ) @ vectors
    return vectors


def _leading_eigenpairs(
    multiply: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_vectors: np.ndarray,
    n_components: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenpairs by block Krylov iteration (Musco and Musco, 2015), restarting to bound memory.

    Each pass extends the subspace with the residuals of the leading Ritz vectors. A block of vectors costs
    the same scan as a single vector, and converges in a few passes rather than dozens.
    ``multiply`` receives the vectors to multiply and an orthonormal basis of the whole subspace, as rows.
    """
    block_size, width = initial_vectors.shape
    basis = products = np.empty((0, width))
    new_vectors = _orthonormalize(initial_vectors, basis)
    if len(new_vectors) < n_components:
        random_vectors = np.random.default_rng(0).standard_normal(
            (n_components - len(new_vectors), width)
        )
        new_vectors = np.vstack(
            [new_vectors, _orthonormalize(random_vectors, new_vectors)]
        )
    for _ in range(MAX_PASSES):
        basis = np.vstack([basis, new_vectors])
        products = np.vstack([products, multiply(new_vectors, basis)])
        ritz_values, coefficients = _descending_eigenpairs(basis @ products.T)
        ritz_vectors = coefficients[:block_size] @ basis
        residuals = (
            coefficients[:block_size] @ products
            - ritz_values[:block_size, None] * ritz_vectors
        )
        unconverged = (
            np.linalg.norm(residuals, axis=1)
            > tolerance * ritz_values[:block_size] + 1e-13 * ritz_values[0]
        )
        if not unconverged[:n_components].any():
            return ritz_values[:n_components], ritz_vectors[:n_components]
        if len(basis) >= BLOCKS_BEFORE_RESTART * block_size:
            basis = coefficients[: 3 * block_size] @ basis
            products = coefficients[: 3 * block_size] @ products
        new_vectors = _orthonormalize(residuals[unconverged], basis)
    raise ArithmeticError(
        f"the axes did not settle within {MAX_PASSES} passes; allow a larger tolerance"
    )


def solve_block_cg(
    multiply: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Solve ``X @ A = rhs`` for ``X``, where the positive definite matrix ``A`` is applied by ``multiply``.

    Uses block conjugate gradients (O'Leary, 1980): all right-hand sides share each pass and the search directions.
    """
    solution = np.zeros_like(rhs)
    residuals = rhs.copy()
    directions = rhs
    for _ in range(MAX_PASSES):
        if np.linalg.norm(residuals) <= tolerance * np.linalg.norm(rhs):
            return solution
        directions = _orthonormalize(directions, directions[:0])
        products = multiply(directions)
        curvature = directions @ products.T
        step_sizes = np.linalg.solve(curvature, directions @ residuals.T).T
        solution += step_sizes @ directions
        residuals -= step_sizes @ products
        directions = (
            residuals
            - np.linalg.solve(curvature, products @ residuals.T).T @ directions
        )
    raise ArithmeticError(f"the equations were not solved within {MAX_PASSES} passes")


def _sketch_block(block: np.ndarray, size: int) -> tuple:
    """Return a block's row count, column sums, sketch coefficient sums and random sketch.

    The sketch holds random linear combinations of the rows, which are biased toward the leading axes.
    """
    block = block.astype(np.float64)
    column_sums = block.sum(axis=0)
    seed = np.linalg.norm(column_sums, keepdims=True).view(np.uint64)
    coefficients = np.random.default_rng(seed).standard_normal((size, len(block)))
    return len(block), column_sums, coefficients.sum(axis=1), coefficients @ block


def times_scatter(block: np.ndarray, vectors: np.ndarray, origin: np.ndarray) -> tuple:
    """Return the product of ``vectors`` and the block's scatter matrix about ``origin``, and that matrix's trace."""
    step = max(1, STRIP_VALUES // len(block))
    column_slices = [
        slice(start, start + step) for start in range(0, len(origin), step)
    ]

    def center_columns(columns: slice) -> np.ndarray:
        values = block[:, columns].astype(np.float64)
        return np.subtract(values, origin[columns], out=values)

    scores = np.zeros((len(vectors), len(block)))
    trace = 0.0
    for columns in column_slices:
        deviations = center_columns(columns)
        scores += vectors[:, columns] @ deviations.T
        trace += np.vdot(deviations, deviations)
    product = np.empty(vectors.shape)
    for columns in column_slices:
        np.matmul(scores, center_columns(columns), out=product[:, columns])
    return product, trace


def fit_matrix(
    matrix: FeatureMatrix,
    n_components: int = 2,
    center: bool = True,
    tolerance: float = TOLERANCE,
    min_rows: int = MIN_ROWS,
) -> PCAFit:
    """Fit the leading axes of a matrix of any width with the iterative solver.

    ``tolerance`` bounds each axis's residual, relative to its eigenvalue. The variance error is roughly
    its square, so ``APPROX_TOLERANCE`` loses about 1% of the variance and converges in a few passes.
    """
    width = matrix.width
    _require_components(n_components, width)
    n_vectors = min(width, n_components + OVERSAMPLES)
    count, column_sums, coefficient_sums, sketch = matrix.sum(
        _sketch_block, [(), (width,), (n_vectors,), (n_vectors, width)], n_vectors
    )
    require_rows(int(count), min_rows)
    origin = column_sums / count if center else np.zeros(width)
    total_sum_of_squares = 0.0

    def multiply(vectors: np.ndarray, _: np.ndarray) -> np.ndarray:
        nonlocal total_sum_of_squares
        product, total_sum_of_squares = matrix.sum(
            times_scatter, [vectors.shape, ()], vectors, origin
        )
        return product

    eigenvalues, eigenvectors = _leading_eigenpairs(
        multiply, sketch - np.outer(coefficient_sums, origin), n_components, tolerance
    )
    return PCAFit(
        _normalize_axis_signs(eigenvectors),
        int(count),
        origin,
        eigenvalues,
        float(total_sum_of_squares),
    )


def _scatter_and_shift(
    block: np.ndarray, vectors: np.ndarray, origin: np.ndarray
) -> tuple:
    return (
        *times_scatter(block, vectors, origin),
        len(block),
        block.sum(axis=0, dtype=float) - len(block) * origin,
    )


def fit_and_project(
    matrix: FeatureMatrix,
    sample: FeatureMatrix,
    n_components: int = 2,
    center: bool = True,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, PCAFit]:
    """Return the rows with their ``scores`` and the same fit as ``fit_matrix``, for rows recomputed on every pass.

    ``sample`` is a subset of the rows that is cheap to read. It is only used as a warm start: the axes are fitted
    to the full dataset and meet ``tolerance`` on it. Each pass stores the rows' coordinates in the Krylov
    subspace, so neither the mean nor the scores need an extra pass.
    """
    width = matrix.width
    _require_components(n_components, width)
    n_vectors = min(width, n_components + COSTLY_PASS_OVERSAMPLES)
    try:
        initial_fit = fit_matrix(sample, n_vectors, center, APPROX_TOLERANCE)
        initial_vectors, approx_origin = initial_fit.axes.weights, initial_fit.origin
    except InsufficientRowsError:
        initial_vectors, approx_origin = np.random.default_rng(0).standard_normal(
            (n_vectors, width)
        ), np.zeros(width)
    last_pass = ()

    def multiply(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
        nonlocal last_pass
        shapes = [vectors.shape, (), (), (width,)]
        sums, projected_df = matrix.sum_and_project(
            basis, _scatter_and_shift, shapes, vectors, approx_origin
        )
        product, sum_of_squares, count, deviation_sums = sums
        require_rows(int(count), MIN_ROWS)
        shift = deviation_sums / count if center else np.zeros(width)
        last_pass = (
            projected_df,
            basis,
            int(count),
            approx_origin + shift,
            float(sum_of_squares - count * (shift @ shift)),
        )
        return product - count * np.outer(vectors @ shift, shift)

    eigenvalues, eigenvectors = _leading_eigenpairs(
        multiply, initial_vectors, n_components, tolerance
    )
    (projected_df, basis, count, origin, sum_of_squares), axes = (
        last_pass,
        _normalize_axis_signs(eigenvectors),
    )
    return Axes(axes.weights @ basis.T).project(projected_df), PCAFit(
        axes, count, origin, eigenvalues, sum_of_squares
    )


def fit_axes(
    vectors: DataFrame,
    width: int,
    n_components: int = 2,
    center: bool = True,
    tolerance: float = TOLERANCE,
    head: FeatureExpansion | None = None,
    min_rows: int = MIN_ROWS,
) -> PCAFit:
    """Fit the leading axes of a ``features`` column, choosing the solver by feature width.

    Wide features are scanned several times: cache them, or the inputs of their ``head``, if they are expensive.
    """
    _require_components(n_components, width)
    if width <= MAX_WIDTH and not head:
        return fit_moments(
            compute_global_moments(vectors, width), n_components, center, min_rows
        )
    return fit_matrix(
        FeatureMatrix(vectors, width, head), n_components, center, tolerance, min_rows
    )

"""Ordinary least squares with an intercept, computed from means and covariances.

Spark aggregates the rows, leaving a small linear system with one equation per feature.
MLlib's solver is not used because it loses accuracy on constant and collinear features.
"""

import logging
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import combinations_with_replacement, starmap

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.measures import root_mean_square
from tallyhouse.models.moments import covariance_of, mean_of, moments_struct, varies
from tallyhouse.sources.datasets import create_small_dataframe

logger = logging.getLogger(__name__)

# Correlation matrix eigenvalues below this are rounding noise and indicate collinear features.
_RANK_TOLERANCE = 1e-12
# An MSE derived from moments is a difference of large terms. Below this fraction of those terms,
# cancellation loses too much precision and the error must be recomputed from the rows.
MIN_RELIABLE_FRACTION = 1e-6


def coefficient_names(features: Iterable[str]) -> list[str]:
    return ["intercept", *(f"coef_{name}" for name in features)]


def model_schema(features: Iterable[str]) -> str:
    """Return the DDL schema of a stored model."""
    double_cols = [*coefficient_names(features), "train_rmse"]
    return ", ".join(["n_rows bigint", *(f"`{name}` double" for name in double_cols)])


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. With no training rows, every value except ``n_rows`` is None."""

    n_rows: int
    intercept: float | None
    slopes: Mapping[str, float | None]
    train_rmse: float | None

    def prediction(self) -> Column:
        """Return the prediction column, which is null if any feature is null or the model is empty."""
        terms = (
            F.col(name).cast("double") * slope for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def as_row(self) -> dict[str, float | None]:
        """Return the model as a dict keyed by the ``model_schema`` column names."""
        coefficients = {f"coef_{name}": slope for name, slope in self.slopes.items()}
        return {
            "n_rows": self.n_rows,
            "intercept": self.intercept,
            **coefficients,
            "train_rmse": self.train_rmse,
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, [self.as_row()], model_schema(self.slopes))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "LinearModel":
        row = model_df.first().asDict()
        slopes = {
            name.removeprefix("coef_"): value
            for name, value in row.items()
            if name.startswith("coef_")
        }
        return cls(row["n_rows"], row["intercept"], slopes, row["train_rmse"])


@dataclass(frozen=True)
class LeastSquares:
    """Least squares estimator that regresses ``label`` on ``features``."""

    features: tuple[str, ...]
    label: str

    @property
    def columns(self) -> list[str]:
        return [*self.features, self.label]

    def complete_cases(self, df: DataFrame) -> DataFrame:
        """Drop rows with a missing feature or label."""
        return df.dropna(subset=self.columns)

    def moments(self, df: DataFrame, *group_cols: Column | str) -> DataFrame:
        """Aggregate the complete rows into one ``moments`` struct of sufficient statistics per group."""
        numeric_df = self.complete_cases(df).withColumns(
            {name: F.col(name).cast("double") for name in self.columns}
        )
        return numeric_df.groupBy(*group_cols).agg(
            moments_struct(self.columns, F.count("*"))
        )

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit on the complete rows in one scan. A near-perfect fit needs a second scan to compute its RMSE.

        If the solution is not unique, the minimum-norm slopes are used, so a constant feature gets 0.
        """
        moments = self.moments(df).first().moments
        if not moments.n_rows:
            return self._no_model()
        model = self._solve_moments(moments)
        variances = [covariance_of(moments, name, name) for name in self.columns]
        if model.train_rmse**2 >= MIN_RELIABLE_FRACTION * (
            np.square([*model.slopes.values(), 1]) @ variances
        ):
            return model
        residual = F.col(self.label) - model.prediction()
        return replace(
            model,
            train_rmse=self.complete_cases(df)
            .agg(root_mean_square(residual))
            .first()[0],
        )

    def fit_points(self, points_df: DataFrame) -> LinearModel:
        """Fit the same model as ``fit`` from points that each represent ``weight`` rows with identical features.

        A point's label is the mean label of its rows and ``spread`` is the variance. The points are scanned three times.
        """

        def weighted_mean(value: Column) -> Column:
            return F.sum(F.col("weight") * value) / F.sum("weight")

        means = points_df.agg(
            *(weighted_mean(F.col(name)).alias(name) for name in self.columns)
        ).first()
        if means[self.label] is None:
            return self._no_model()

        def covariance(a: str, b: str) -> Column:
            return weighted_mean((F.col(a) - means[a]) * (F.col(b) - means[b]))

        moments = moments_struct(
            self.columns, F.sum("weight"), lambda name: F.lit(means[name]), covariance
        )
        model = self._solve_moments(points_df.agg(moments).first().moments)
        residual = F.col(self.label) - model.prediction()
        return replace(
            model,
            train_rmse=points_df.agg(
                F.sqrt(weighted_mean(residual * residual + F.col("spread")))
            ).first()[0],
        )

    def exact_sums(self, df: DataFrame) -> DataFrame:
        """Return one row with the decimal sums of all pairwise products of 1 and the columns, as strings.

        This is more expensive than ``moments``, but yields both the fit and its RMSE for data that can be read only once.
        A sum that overflows 38 digits falls back to a double in scientific notation, and ``fit_sums`` logs a warning.
        """
        terms = [F.lit(1)] + [
            (
                F.col(name).cast("decimal(19,0)")
                if isinstance(df.schema[name].dataType, IntegralType)
                else F.col(name)
            )
            for name in self.columns
        ]

        def sum_of_products(a: Column, b: Column) -> Column:
            overflow_fallback = F.sum(a.cast("double") * b.cast("double"))
            return F.coalesce(
                F.try_sum(a * b).cast("string"),
                overflow_fallback.cast("string"),
                F.lit("0"),
            )

        return self.complete_cases(df).agg(
            *starmap(sum_of_products, combinations_with_replacement(terms, 2))
        )

    def fit_sums(self, sums: Row) -> LinearModel:
        """Fit the same model as ``fit`` from the row produced by ``exact_sums``."""
        if any(re.search(r"E\d", text) for text in sums):
            logger.warning(
                "A sum of products has passed 38 digits, so the model rests on rounded sums from now on"
            )
        gram_matrix = np.zeros((len(self.columns) + 1,) * 2, dtype=object)
        for (i, j), text in zip(
            combinations_with_replacement(range(len(gram_matrix)), 2), sums
        ):
            gram_matrix[i, j] = gram_matrix[j, i] = Fraction(text)
        n_rows = int(gram_matrix[0, 0])
        if not n_rows:
            return self._no_model()
        means = gram_matrix[0, 1:] / n_rows
        covariances = gram_matrix[1:, 1:] / n_rows - np.outer(means, means)
        return self._solve(n_rows, means, covariances, np.diag(covariances)[:-1] > 0)

    def _no_model(self) -> LinearModel:
        return LinearModel(0, None, dict.fromkeys(self.features), None)

    def _solve_moments(self, moments: Row) -> LinearModel:
        nonconstant_mask = [varies(moments, name) for name in self.features]
        covariances = np.array(
            [[covariance_of(moments, a, b) for b in self.columns] for a in self.columns]
        )
        return self._solve(
            moments.n_rows,
            [mean_of(moments, name) for name in self.columns],
            covariances,
            nonconstant_mask,
        )

    def _solve(
        self,
        n_rows: int,
        means: Sequence,
        covariances: np.ndarray,
        nonconstant_mask: Sequence[bool],
    ) -> LinearModel:
        """Solve from float or Fraction inputs. The intercept and error are computed at the precision of the inputs."""
        active_indices = np.flatnonzero(nonconstant_mask)
        float_covariances = covariances.astype(float)
        slopes = np.zeros(len(self.features))
        slopes[active_indices] = _min_norm_solution(
            float_covariances[np.ix_(active_indices, active_indices)],
            float_covariances[active_indices, -1],
        )
        weights = np.array([Fraction(weight) for weight in (*-slopes, 1.0)])
        rmse = math.sqrt(max(weights @ covariances @ weights, 0))
        return LinearModel(
            n_rows,
            float(weights @ means),
            dict(zip(self.features, slopes.tolist())),
            rmse,
        )


def _min_norm_solution(
    covariances: np.ndarray, label_covariances: np.ndarray
) -> np.ndarray:
    """Solve the normal equations. Rank is determined from correlations, so it is independent of feature scale."""
    std_devs = np.sqrt(np.diag(covariances))
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariances / np.outer(std_devs, std_devs)
    )
    directions = eigenvectors / std_devs[:, None]
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    solution = directions[:, is_nonzero] @ (
        label_covariances @ directions[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    null_space, _ = np.linalg.qr(directions[:, ~is_nonzero])
    return solution - null_space @ (solution @ null_space)

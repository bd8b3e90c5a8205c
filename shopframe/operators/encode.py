"""Category indexing, one-hot vectors and their principal components.

A one-hot vector has a single 1 at its category's index, so every statistic
of the one-hot table is a function of the per-category row counts: the mean
vector is the vector of category shares ``s`` and the sample covariance is
``n / (n - 1) * (diag(s) - s s^T)``, a diagonal less a matrix of rank one.
Its components follow from how many categories have each row count, so no
vector or matrix over all categories is ever needed: a component is a formula
of a category's own count and index.  The projection is not centred, like Spark
ML's ``PCAModel``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.operators.numbering import ranked
from shopframe.session import new_run_dir


def kept_categories(df: DataFrame, column: str = "category") -> DataFrame:
    """Rows with a non-null, non-empty category (compared exactly)."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != F.lit("")))


def category_index(df: DataFrame, column: str = "category") -> DataFrame:
    """``category, products, category_index``: 0-based index by descending
    row count, ties by ascending code-point order."""
    counts = kept_categories(df, column).groupBy(column).agg(
        F.count(F.lit(1)).alias("products")
    )
    order = [F.col("products").desc(), F.col(column).asc()]
    placed = ranked(counts, order, new_run_dir(df.sparkSession, "work", "category_index"))
    return placed.select(F.col(column).alias("category"), "products", F.col("number").cast("int").alias("category_index"))


@dataclass
class Component:
    """A principal component of the one-hot vectors.

    Either all categories take part, each by ``count / (count - root)`` where
    ``root`` is ``gap`` below the count ``level``, divided by ``norm``; or, among
    categories of equal counts, the ``width`` that start at index ``first`` are
    set against the one after them.
    """

    variance: float
    level: float = 0.0
    gap: float = 0.0
    norm: float = 1.0
    first: int = -1
    width: int = 0

    def entry(self, products: Column, index: Column) -> Column:
        """The component's value at a category."""
        if self.first < 0:
            return products / ((products - self.level + self.gap) * self.norm)
        scale = 1 / np.sqrt(self.width * (self.width + 1))
        last = self.first + self.width
        return (F.when((index >= self.first) & (index < last), F.lit(float(scale)))
                .when(index == last, F.lit(float(-self.width * scale))).otherwise(F.lit(0.0)))


@dataclass
class CategoryPCA:
    """Principal components of the one-hot category vectors."""

    levels: np.ndarray             # the row counts that occur, greatest first
    sizes: np.ndarray              # number of categories with each of them
    parts: list[Component]

    @property
    def n(self) -> int:
        return int((self.levels * self.sizes).sum())

    @property
    def shares(self) -> np.ndarray:
        """The mean one-hot vector, one value per category."""
        return np.repeat(self.levels, self.sizes.astype(int)) / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        """Share of the variance that each component explains."""
        n = max(self.n, 1)
        total = 1 - float((self.sizes * (self.levels / n) ** 2).sum())
        values = np.array([part.variance / n for part in self.parts])
        return np.clip(values / total, 0.0, None) if total > 1e-15 else np.zeros(len(values))

    def mean_projection(self) -> np.ndarray:
        """Mean of the projected vectors.  Components within equal counts
        cancel out."""
        return np.array([(self.sizes * self.levels ** 2 / ((self.levels - part.level + part.gap) * part.norm)).sum() / self.n
                         if part.first < 0 else 0.0 for part in self.parts])

    def row(self, products: Column, index: Column) -> Column:
        """The projection of a row whose category has this count and index."""
        return F.array(*[part.entry(products, index) for part in self.parts]).cast("array<double>")


def _root_gaps(levels: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """How far below each of the first ``k`` levels the eigenvalue lies that falls between it and
    the next one; the last eigenvalue is zero.

    With ``x`` the eigenvalue in rows, ``sum(size * level^2 / (level - x))``
    must equal the number of rows; the sum grows from minus to plus infinity
    between two levels, so bisection finds it.
    """
    gaps = np.append(levels[:-1] - levels[1:], levels[-1:])
    total = (levels * sizes).sum()
    for place, level in enumerate(levels[:-1][:k]):
        low, high = 0.0, gaps[place]
        for _ in range(200):
            middle = (low + high) / 2
            if middle in (low, high):
                break
            if (sizes * levels ** 2 / (levels - level + middle)).sum() > total:
                low = middle
            else:
                high = middle
        gaps[place] = (low + high) / 2
    return gaps[:k]


def fit_category_pca(indexed: DataFrame, k: int = 15) -> CategoryPCA:
    """Fit PCA on one-hot vectors from the output of ``category_index``.

    Only the number of categories per row count comes to the driver: with
    ``n`` rows there are fewer than ``sqrt(2 n)`` different counts.
    """
    held = sorted(indexed.groupBy("products").count().collect(), reverse=True)
    levels, sizes = (np.array([row[i] for row in held], dtype=float) for i in (0, 1))
    parts: list[Component] = []
    # only the k greatest components are wanted, and every level gives at least one
    gaps = _root_gaps(levels, sizes, k)
    first = 0
    for level, size, gap in zip(levels, sizes, gaps):
        parts += [Component(level, first=first, width=width) for width in range(1, min(int(size), k + 1))]
        norm = np.sqrt((sizes * levels ** 2 / (levels - level + gap) ** 2).sum())
        parts.append(Component(level - gap, level, gap, norm))
        first += int(size)
    return CategoryPCA(levels, sizes, parts[:k])


def one_hot_column(index: Column, width: int) -> Column:
    """``array<double>`` of ``width`` slots with 1.0 at ``index``."""
    if width == 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)),
    )

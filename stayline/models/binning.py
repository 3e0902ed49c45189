"""Split candidates for tree learners.

Each feature gets a sorted list of thresholds; a row's bin for the feature is the
number of thresholds below its value, so "value <= thresholds[b]" is the same
test as "bin <= b". Categorical features keep every distinct value as its own bin,
and so do numeric ones with at most ``max_bins`` values; other numeric features get
approximate quantiles. Learning then only needs histograms
of (feature, bin) sums, which are small whatever the number of rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# A category costs a histogram cell in every node; an id-like column is an error, not a feature.
MAX_CATEGORIES = 1000
UNKNOWN = 1 << 30


class FeatureBins:
    def __init__(self, thresholds: Sequence[Sequence[float]], values: Sequence[Sequence[float] | None]):
        self.thresholds = [list(t) for t in thresholds]
        # Distinct values of low-cardinality features (bin i holds values[i]); None otherwise.
        self.values = [list(v) if v is not None else None for v in values]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int, features: str = "features", max_bins: int = 64, categorical: Sequence[int] = ()) -> FeatureBins:
        """Thresholds from one pass of sketches: an approximate distinct count and
        approximate quantiles per feature; exact distinct values only for features
        the sketch shows to be low-cardinality (a bounded set) and for the
        ``categorical`` ones, which may have up to MAX_CATEGORIES.

        The features are unpivoted to (feature, value) rows and grouped by
        feature, so each sketch is one aggregate over a small group key instead
        of one wide aggregate with a pair of sketch buffers per feature."""
        probs = [k / max_bins for k in range(1, max_bins)]
        long = df.select(F.posexplode(F.slice(features, 1, n_features)).alias("f", "v"))
        stats = {
            r["f"]: r
            for r in long.groupBy("f").agg(
                F.approx_count_distinct("v", 0.01).alias("d"),
                F.percentile_approx("v", probs, 10000).alias("q"),
            ).collect()
        }
        wide = [i for i in categorical if i in stats and stats[i]["d"] > MAX_CATEGORIES]
        if wide:
            raise ValueError(f"categorical features {wide} have more than {MAX_CATEGORIES} values")
        small = [i for i in range(n_features) if i in stats and (i in categorical or stats[i]["d"] <= 2 * max_bins)]
        distinct = {}
        if small:
            sets = long.where(F.col("f").isin(small)).groupBy("f").agg(F.collect_set("v").alias("s")).collect()
            distinct = {r["f"]: sorted(r["s"]) for r in sets}
            distinct.update({i: [] for i in small if i not in distinct})
        row = {f"q{i}": (stats[i]["q"] if i in stats else None) for i in range(n_features)}
        thresholds, values = [], []
        for i in range(n_features):
            if i in distinct and (i in categorical or len(distinct[i]) <= max_bins):
                vals = distinct[i]
                thresholds.append(vals[:-1])
                values.append(vals)
            else:
                qs = sorted(set(row[f"q{i}"] or []))
                thresholds.append(qs)
                values.append(None)
        return cls(thresholds, values)

    def n_bins(self, f: int) -> int:
        return len(self.thresholds[f]) + 1

    def bins_column(self, features: str = "features", categorical: Sequence[int] = ()) -> Column:
        """Per-row array of bins (count of thresholds below each value), computed
        over Arrow batches with numpy's binary search. A value of a ``categorical``
        feature that was not fitted gets the bin ``UNKNOWN``, which no split sends left."""
        thresholds = [np.asarray(t, dtype=np.float64) for t in self.thresholds]
        known = {f: np.asarray(self.values[f]) for f in categorical if self.values[f]}

        @pandas_udf(T.ArrayType(T.IntegerType()))
        def to_bins(values: pd.Series) -> pd.Series:
            if len(values) == 0:
                return pd.Series([], dtype=object)
            X = np.stack(values.to_numpy())
            cols = [np.searchsorted(thresholds[f], X[:, f], side="left") for f in range(len(thresholds))]
            for f, values_of in known.items():
                cols[f] = np.where(np.isin(X[:, f], values_of), cols[f], UNKNOWN)
            B = np.stack(cols, axis=1).astype(np.int32)
            return pd.Series(list(B))

        return to_bins(F.col(features))

    def threshold(self, f: int, b: int) -> float:
        """The value test equivalent to 'bin <= b'."""
        return self.thresholds[f][b]

    def to_json(self) -> str:
        return json.dumps({"thresholds": self.thresholds, "values": self.values})

    @classmethod
    def from_json(cls, text: str) -> FeatureBins:
        d = json.loads(text)
        return cls(d["thresholds"], d["values"])

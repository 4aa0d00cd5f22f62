"""Work on all features of a series inside one task, from one row per date.

A series is the rows of one key combination and is bounded by its calendar. So
its features need not be spread into long form, and nothing but the rows
themselves is shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelab.session import ship_package


def per_series(rows: DataFrame, keys: Sequence[str], features: Sequence[str], run: Callable[[pa.Table, np.ndarray], dict],
               columns: str, others: Sequence[str] = (), inputs: Sequence[str] | None = None) -> DataFrame:
    """``run(series, values)`` for each series of ``rows``, as rows of ``keys``, ``feature`` and ``columns``.

    ``values`` holds one line of numbers per feature, or per column of ``inputs``
    when ``run`` computes the features itself. ``run`` returns arrays of
    ``columns`` with equally many entries for each feature, feature after feature.
    """
    ship_package(rows.sparkSession)
    features = list(features)
    inputs = features if inputs is None else list(inputs)
    names = pa.array(features)
    key_fields = [T.StructField(k, rows.schema[k].dataType) for k in keys]
    schema = T.StructType([*key_fields, T.StructField("feature", T.StringType()), *T.StructType.fromDDL(columns).fields])

    def group(series: pa.Table) -> pa.Table:
        found = run(series, np.stack([series[c].to_numpy() for c in inputs]))
        count = len(next(iter(found.values())))
        feature = names.take(pa.array(np.repeat(np.arange(len(features)), count // len(features))))
        return pa.table({**{k: pa.repeat(series[k][0], count) for k in keys}, "feature": feature, **found})

    return rows.select(*keys, *others, *inputs).groupBy(*keys).applyInArrow(group, schema)

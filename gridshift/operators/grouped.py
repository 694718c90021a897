"""Run a small NumPy function on each daily series, for fits that SQL cannot express."""

import sys
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_per_daily_series(
    rows: DataFrame,
    keys: Sequence[str],
    fit: Callable[..., Mapping[str, ArrayLike]],
    columns: str,
) -> DataFrame:
    """Call ``fit`` once per group and return its ``columns``, a DDL string, beside the keys.

    A group must have at most one row per ``date``, so the calendar bounds what a task holds.
    ``fit`` gets every other column as a keyword argument: an array in date order. It returns
    equally long columns by name, or an empty mapping for no rows. NaN becomes null.
    """
    keys = list(keys)
    schema = StructType([*rows.select(keys).schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        inputs = group.drop_columns(keys).sort_by("date")
        outputs = fit(**{name: inputs[name].to_numpy() for name in inputs.column_names})
        if not outputs:
            return arrow_schema.empty_table()
        length = len(next(iter(outputs.values())))
        outputs = {**{key: [group[key][0].as_py()] * length for key in keys}, **outputs}
        arrays = [
            pa.array(outputs[f.name], f.type, from_pandas=True) for f in arrow_schema
        ]
        return pa.Table.from_arrays(arrays, schema=arrow_schema)

    # The functions travel with the job, so executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return rows.groupBy(*keys).applyInArrow(fit_group, schema)

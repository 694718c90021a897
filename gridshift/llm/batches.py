"""Run vectorised kernels on texts inside tasks, a few megabytes at a time."""

import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A kernel's arrays are many times the size of its texts, so this bounds a worker's memory. A
# longer text is a slice of its own; it is never cut.
SLICE_BYTES = 1024**2


def ship_package() -> None:
    """Let the kernels travel with the job, so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of the texts or lists ``values``, of about ``SLICE_BYTES`` each."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    # Even an empty text has a result, which may be a wide one.
    ends = np.cumsum(measure(values).fill_null(0).to_numpy() + 256, dtype=np.int64)
    start = 0
    while start < len(values):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + SLICE_BYTES, "right")))
        yield slice(start, stop)
        start = stop


def map_texts(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """One value per row: ``kernel`` gets slices of ``columns``, sized by the first of them."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for rows in iter_slices(arrays[0]):
                yield kernel(*(array[rows] for array in arrays))

    ship_package()
    inputs = struct(*(column.alias(f"input_{i}") for i, column in enumerate(columns)))
    return arrow_udf(run, result_type)(inputs)


def flat_map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, ArrayLike]],
    columns: str,
) -> DataFrame:
    """Any number of rows per text: ``kernel`` gets slices of ``rows`` and returns ``columns``."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    dict(kernel(batch[part])), arrow_schema
                )

    ship_package()
    return rows.mapInArrow(run, schema)


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts end to end; text i has ``offsets[i]`` up to ``offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> WordBatch:
    """Split at ASCII white space, as ``corpus.words`` does. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return WordBatch(
        lists.flatten(),
        counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
    )


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths, each element's list and its position in that list."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def to_list_array(values: ArrayLike, counts: ArrayLike) -> pa.ListArray:
    """Cut ``values`` into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

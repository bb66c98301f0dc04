"""A per-parcel, single-process restatement of the neighbourhood sums, for testing.

It follows the definition literally: every parcel row, every region tested
against every parcel, every fact row; nothing is aggregated early.
"""

import math

import pyarrow.parquet as pq


def _isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v))

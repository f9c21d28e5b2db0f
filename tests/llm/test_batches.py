"""Long texts go to Python workers in small batches."""

from __future__ import annotations

import pyarrow as pa
import pytest

from lakecask.llm import packing

BOUND = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(("given", "most"), [("10000", 1000), ("0", 1000), ("300", 300)])
def test_operators_bound_their_batches(spark, given, most):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(BOUND)
    spark.conf.set(BOUND, given)
    try:
        packing.cut_into_pieces(spark.createDataFrame([], "doc_id long, text string"), "unread.json")
        assert max(r.n for r in spark.range(0, 4000, 1, 1).mapInArrow(sizes, "n long").collect()) == most
    finally:
        spark.conf.set(BOUND, before)

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from lodgelens.operators import segmentation
from tests.support import table, collect_tuples, words


def test_apply_in_slices_splits_batch_by_byte_size(monkeypatch):
    monkeypatch.setattr(segmentation, "SLICE_BYTES", 10)
    texts = pa.array(["abcd", None, "efgh", "x" * 50, "", "ijkl"])
    slice_sizes = []
    row_ids = segmentation.apply_in_slices(
        lambda text_slice, id_slice: slice_sizes.append(len(text_slice)) or id_slice,
        texts,
        pa.array(range(6)),
    )
    assert row_ids.to_pylist() == list(range(6))
    assert slice_sizes == [3, 2, 1]


def test_candidate_extraction_limits_python_memory_on_large_batch():
    texts = pa.array([" ".join(["s" * 99] * 100)] * 400)
    tracemalloc.start()
    try:
        candidates = segmentation._extract_candidate_compounds(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(candidates.flatten()) == 400 * (99 + 98 + 97)
    assert peak_bytes < 15e6


def test_segmentation_udf_yields_one_batch_per_slice(spark, monkeypatch):
    monkeypatch.setattr(segmentation, "SLICE_BYTES", 100)
    udf_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda f, return_type: udf_funcs.append(f) or arrow_udf(f, return_type),
    )
    texts = ["bãi biển đẹp " * 10] * 30
    texts_df = table(spark, "text string", zip(texts))
    segmented = segmentation.Segmenter(words(spark, "bãi_biển")).segment(texts_df)
    assert collect_tuples(segmented) == [(" ".join(["bãi_biển đẹp"] * 10), 20, 10)] * 30
    assert [len(batch) for batch in udf_funcs[0](iter([pa.array(texts)]))] == [1] * 30

"""Every stage of the corpus pipeline on odd rows and on none."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, small, odd_docs, no_docs, name, stage):
    got = stage(spark, odd_docs, small).collect()
    assert stage(spark, no_docs, small).count() == 0
    ids = [r.doc_id for r in got]
    if name == "mix":
        assert len(got) == odd_docs.count()
        return
    assert {f for f in got[0].asDict()} == set(odd_docs.columns)
    if name == "language":                                                # texts without a letter go
        assert not {4, 5, 6} & set(ids) and {1, 2, 3} <= set(ids)
    if name == "near duplicates":                                         # 1, 2 and 3 are alike; of equal ids one row stays
        assert sorted(i for i in ids if i is not None) == [1, 4, 5, 6, 7, 8, 9]
    if name in ("benchmark leaks", "secrets"):
        assert len(got) == odd_docs.count()

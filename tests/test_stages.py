import pytest

from cardrisk.functions.columns import NUMERIC_INPUTS
from cardrisk.plans import features as pf
from cardrisk.plans.common import history


def long(frame, names=None):
    """``{(txn_id, feature): value}`` of a table with one column for each feature."""
    return {(r[0], c if names is None else names.get(c, c)): r[c] for r in frame.collect() for c in frame.columns[1:]}


def test_configured_features_equal_those_of_the_single_jobs(spark, odd_dir):
    got = {(r.txn_id, r.feature): r.value for r in pf.configured_feature_table(spark, odd_dir).collect()}
    names = {f for _, f in got}
    assert len(got) == len(names) * history(spark, odd_dir).count()
    want = {}
    for job in (pf.time_features, pf.interaction_features, pf.amount_bin, pf.high_value_flag):
        want |= long(job(spark, odd_dir))
    want |= long(pf.amount_transforms(spark, odd_dir).select("txn_id", "amount_sqrt"))
    want |= long(pf.scale_robust(spark, odd_dir).select("txn_id", "Amount"))
    for r in pf.encode_categoricals(spark, odd_dir).collect():
        if r.kind == "frequency" and r.column == "merchant_id":
            want |= long(pf.encode_frequency(spark, odd_dir), {"merchant_freq": "merchant_id"})
        if r.kind == "binary" and r.column == "card_present":
            want |= long(pf.encode_binary(spark, odd_dir).select("txn_id", "card_present_code"), {"card_present_code": "card_present"})
        if r.kind == "one_hot" and r.column == "entry_mode":
            want |= {(x.txn_id, f"entry_mode_{x.level}"): x.indicator for x in pf.encode_one_hot(spark, odd_dir).collect()}
        assert sum(n == r.column or n.startswith(f"{r.column}_") for n in names) == r.out_columns
    assert len(want) > 10 * len(got) / len(names)
    for cell, value in want.items():
        assert got[cell] == (None if value is None else pytest.approx(value, abs=1e-9)), cell

import pytest
from cardrisk.sources.tables import read_csv, read_table, write_csv


def test_csv_gives_the_same_rows_as_parquet(spark, odd_dir, tmp_path):
    rows = read_table(spark, odd_dir, "card_txns")
    write_csv(rows.select(rows.columns[::-1]), f"{tmp_path}/txns")
    back, damaged = read_csv(spark, f"{tmp_path}/txns", "card_txns")
    assert back.dtypes == rows.dtypes and damaged.count() == 0
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_csv_keeps_text_exactly_and_sets_damaged_lines_aside(spark, tmp_path):
    texts = [None, "", " a ", 'say "x", y', "back\\slash\\", "two\nlines\r\nhere", "caf\u00e9", "\\N", '"']
    rows = spark.createDataFrame([(i, t, "1.5" if i else "n/a") for i, t in enumerate(texts + ["last"])], "txn_id long, merchant_id string, Amount string")
    write_csv(rows, f"{tmp_path}/txns")
    back, damaged = read_csv(spark, f"{tmp_path}/txns", "card_txns")
    assert {r["txn_id"]: r["merchant_id"] for r in back.collect()} == dict(list(enumerate(texts + ["last"]))[1:])
    assert [r["line"].strip() for r in damaged.collect()] == ["0,,n/a"]
    with pytest.raises(ValueError, match="V1"):
        read_csv(spark, f"{tmp_path}/txns", "card_txns", required=["Amount", "V1"])

"""Delimited text with inferred and declared types."""

from tabspark.sources.tables import load_delimited


def test_delimited_text(spark, tmp_path):
    (tmp_path / "shops.csv").write_text('id,name,size\n1,"a ""b"", c",2.5\n2,NA,NA\n3,d,\n')
    rows = [(1, 'a "b", c', 2.5), (2, None, None), (3, "d", None)]
    inferred = load_delimited(spark, str(tmp_path / "shops.csv"))
    assert inferred.dtypes == [("id", "int"), ("name", "string"), ("size", "double")]
    assert sorted(map(tuple, inferred.collect())) == rows
    declared = load_delimited(spark, str(tmp_path / "shops.csv"), "id long, name string, size float")
    assert declared.dtypes == [("id", "bigint"), ("name", "string"), ("size", "float")]
    assert sorted(map(tuple, declared.collect())) == rows

from soundledger.llm import storage
from soundledger.llm.storage import small_side


def is_broadcast(df):
    return small_side(df)._jdf.queryExecution().logical().toString().startswith("UnresolvedHint broadcast")


def test_arrays_count_towards_the_size(spark, monkeypatch):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 10)
    narrow = spark.range(10)
    assert is_broadcast(narrow) and not is_broadcast(spark.range(11))
    assert is_broadcast(narrow.limit(2).selectExpr("id", "sequence(1, 4) as places"))
    assert not is_broadcast(narrow.limit(2).selectExpr("id", "sequence(1, 5) as places"))
    assert is_broadcast(narrow.selectExpr("id", "cast(null as array<int>) as places"))
    assert is_broadcast(narrow.limit(0).selectExpr("id", "array(id) as places"))

"""Range-partitioned JDBC reads, against a stand-in reader (no database is started)."""

from types import SimpleNamespace

from commitwatch.sources.jdbc import read_table_in_ranges


class _Frame:
    def __init__(self, lo, hi):
        self.row = (lo, hi)

    def select(self, *cols):
        return self

    def first(self):
        return self.row


class _Reader:
    """Records the JDBC calls; a bounds query answers (lo, hi)."""

    def __init__(self, lo, hi):
        self.lo, self.hi, self.calls = lo, hi, []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             properties=None):
        self.calls.append(dict(table=table, column=column, lower=lowerBound, upper=upperBound,
                               parts=numPartitions, props=properties))
        return _Frame(self.lo, self.hi)


def _spark(reader):
    return SimpleNamespace(read=reader)


def test_ranges_cover_the_largest_id(spark):
    reader = _Reader(-5, 2 ** 63 - 1)
    read_table_in_ranges(_spark(reader), "jdbc:x", "overrides", "id", 8, {"user": "u"}, "id BIGINT")
    bounds, data = reader.calls
    assert "MIN(id)" in bounds["table"] and "MAX(id)" in bounds["table"]
    assert data["column"] == "id" and data["lower"] == -5 and data["upper"] == 2 ** 63 - 1
    assert data["parts"] == 8 and data["props"] == {"user": "u", "customSchema": "id BIGINT"}


def test_empty_or_single_value_tables_read_in_one_query(spark):
    for lo, hi in ((None, None), (7, 7)):
        reader = _Reader(lo, hi)
        read_table_in_ranges(_spark(reader), "jdbc:x", "overrides", "id", 8)
        assert reader.calls[-1]["column"] is None

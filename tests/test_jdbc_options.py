"""JDBC reads are described by options; no database is contacted here."""

from __future__ import annotations

from ingestguard.sources.jdbc import RangeSplit, count_query, reader_options, subquery


def test_table_read_with_split():
    opts = reader_options("jdbc:postgresql://db.example.test/app", "people",
                          {"user": "reader", "fetchsize": "10000"},
                          RangeSplit("people_id", 0, 300000, 16))
    assert opts == {"url": "jdbc:postgresql://db.example.test/app", "dbtable": "people",
                    "user": "reader", "fetchsize": "10000", "partitionColumn": "people_id",
                    "lowerBound": "0", "upperBound": "300000", "numPartitions": "16"}


def test_query_becomes_a_derived_table():
    q = 'SELECT * FROM people WHERE "people_id" > 14;'
    assert subquery(q) == '(SELECT * FROM people WHERE "people_id" > 14) data'
    opts = reader_options("jdbc:x", subquery(q))
    assert opts["dbtable"].startswith("(SELECT") and "query" not in opts


def test_count_is_left_to_the_database():
    assert count_query("people") == "SELECT COUNT(*) AS row_count FROM people"
    assert count_query("SELECT * FROM people WHERE people_id > 14") == \
        "SELECT COUNT(*) AS row_count FROM (SELECT * FROM people WHERE people_id > 14) counted"

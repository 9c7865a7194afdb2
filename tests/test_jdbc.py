"""The database merge statement (no database is opened by the tests)."""

import duckdb

from tripflow.sources.jdbc import merge_statement


def test_merge_statement_upserts_in_duckdb():
    con = duckdb.connect()
    con.execute("CREATE TABLE gold (trip_date DATE PRIMARY KEY, total_trips BIGINT, total_revenue DOUBLE, average_fare DOUBLE, average_trip_distance DOUBLE, average_tip DOUBLE, total_passengers DOUBLE)")
    con.execute("CREATE TABLE staging AS SELECT * FROM gold WHERE FALSE")
    con.execute("INSERT INTO gold VALUES ('2024-01-01', 1, 1, 1, 1, 1, 1), ('2024-01-02', 2, 2, 2, 2, 2, 2)")
    con.execute("INSERT INTO staging VALUES ('2024-01-02', 5, 5, 5, 5, 5, NULL), ('2024-01-03', 3, 3, 3, 3, 3, 3)")
    sql = merge_statement("gold", "staging")
    con.execute(sql)
    con.execute(sql)
    got = con.execute("SELECT CAST(trip_date AS VARCHAR), total_trips, total_passengers FROM gold ORDER BY 1").fetchall()
    assert got == [("2024-01-01", 1, 1.0), ("2024-01-02", 5, None), ("2024-01-03", 3, 3.0)]

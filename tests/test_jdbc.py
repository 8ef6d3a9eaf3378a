"""The merge statement of the JDBC publisher (no database is started by the tests)."""

from creatorlake.sources.jdbc import merge_statement


def test_merge_statement_overwrites_every_non_key_column():
    sql = merge_statement("t", "t_staging", ["id", "a", "b"], "id")
    assert sql == (
        "INSERT INTO t (id, a, b) SELECT id, a, b FROM t_staging "
        "ON CONFLICT (id) DO UPDATE SET a = EXCLUDED.a, b = EXCLUDED.b"
    )

"""Ready-made queries: functions of a session and a folder of the tables in ``yescast.schema``.

Beside each module, ``<module>_sql`` states the same results independently in DuckDB SQL, for the tests.
"""

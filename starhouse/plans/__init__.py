"""The warehouse as a unit and everything run over it.

* ``warehouse`` – :class:`Warehouse`, the nine tables built lazily or read from storage
* ``reports``   – dashboard reports as functions of a warehouse
* ``load``      – full refresh, key declaration, clustered storage, JDBC export
* ``jobs``      – one runnable ``(spark, source_dir)`` job per query
* ``storage``   – where jobs keep what they write
* ``report_sql`` – reference SQL of the reports (DuckDB), used by the tests
"""

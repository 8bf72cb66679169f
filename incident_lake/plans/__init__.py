"""Named queries over a directory of input tables, each callable as ``query(spark, data_dir)``.

Queries that write output also take ``output_dir``. It defaults to a new directory under the session's
``spark.checkpoint.dir``; passing the directory of an earlier run resumes from its stored state. The ``*_sql``
modules contain the equivalent DuckDB SQL, which the tests use as a reference.
"""

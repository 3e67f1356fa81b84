"""linework: batch and streaming analytics over delimited text lines, on Spark.

* :mod:`linework.sources` reads text folders and Parquet landing tables and
  applies positional layouts on read;
* :mod:`linework.functions` holds the field and text rules as column
  expressions;
* :mod:`linework.operators` composes them into counts, means, ranks,
  medians, matrix and graph operations;
* :mod:`linework.sinks` writes and reads the ``key<TAB>value`` text layout;
* :mod:`linework.plans` names the queries over the landing tables;
* :mod:`linework.streaming` runs the incremental versions with Structured
  Streaming.

Every query takes ``(spark, folder)`` and returns a DataFrame; see
:func:`linework.session.build_session` for the session settings it expects.
"""

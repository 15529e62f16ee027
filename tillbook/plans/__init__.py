"""Jobs and reports.

Each subpackage exports entry points of the form ``name(spark, data_dir, ...) -> DataFrame``. They
treat the tables in ``data_dir`` as read-only. Entry points that write output accept an ``output_dir``,
which defaults to a temporary shared folder.
"""

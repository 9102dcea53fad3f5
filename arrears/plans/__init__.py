"""Jobs over a folder of tables.

Each public function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Jobs that write (report tables,
merged status tables, streaming sinks) return the written table's contents.
"""

"""Read transaction CSV files whose headers may differ from file to file.

Spark's CSV reader maps all files to one header by position, does not number records and accepts
numbers such as ``1.5d``, so the files are parsed with column expressions instead.

Files are first split into *chunks*: rows with a file's ``file_id``, ``file_name``, ``threshold``,
``header_line`` and ``n_records``, plus consecutive ``records`` starting at ``first_row_no``. Every
file, even an empty one, has exactly one chunk that starts at record 1. An unreadable file has no
header and no records, and its ``problem`` column gives the reason.

The ``pieces`` module builds chunks from a table or a folder, ``headers`` validates their columns
and ``records`` parses them into typed rows.
"""

"""End-to-end jobs and report queries.

Each public function takes a session and the folder holding the input tables
(``<root>/<table>.parquet``), plus optional dates and parameters, and returns
a DataFrame.  Jobs that write also take an output root.
"""

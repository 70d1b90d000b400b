"""Generic DataFrame operators with no feed, invoice or experiment logic.

Most take ``keys``, the columns that identify a group or series, and process all groups in one
job. Group sizes may be heavily skewed. Rows with a missing key or value are excluded from
statistics.
"""

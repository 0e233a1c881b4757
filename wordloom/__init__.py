"""wordloom: text, log and keyed-record analytics as Spark DataFrame jobs.

Operators (``wordloom.operators``) take DataFrames of lines and return small
typed results; jobs (``wordloom.jobs``) bind them to the line tables; streams
(``wordloom.streaming``) and maintained tables (``wordloom.tables``) keep the
same counts current as data arrives.
"""

__version__ = "0.1.0"

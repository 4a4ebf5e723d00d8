"""mergeset: merge text files and tables at scale and keep each record once.

The library is a set of plain functions from DataFrame to DataFrame (and a
few jobs that read and write directories), all planned by Catalyst:

* ``sources``   - directory readers and writers for line-oriented text, file
                  listings and the tables they describe.
* ``functions`` - column expressions: visibility of file names, line bytes in a
                  file's encoding, text export and parsing, normalisation.
* ``operators`` - merge, deduplicate, group duplicates, keep latest per key,
                  rank sorted records, report statistics.
* ``plans``     - whole jobs that read a data folder or directories.
* ``streaming`` - incremental and Structured Streaming forms of the merge.

The most used entry points are re-exported here.
"""
from .operators.export import export_table_text, parse_exported_lines
from .operators.merge import merge_dedup_tables, merge_inputs
from .operators.rank import rank_within, sort_records, sorted_rank
from .plans.files import merge_dedup_files, merge_dedup_single_sorted_file, read_merged_output
from .session import build_session

__version__ = "0.1.0"

__all__ = [
    "build_session",
    "merge_inputs", "merge_dedup_tables",
     "export_table_text",
    "parse_exported_lines", "sorted_rank", "rank_within", "sort_records",
    "merge_dedup_files", "merge_dedup_single_sorted_file", "read_merged_output",
]

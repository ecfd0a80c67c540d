"""Named jobs. Each takes a SparkSession and the folder holding the tables.

Where a job's result can be stated in SQL, a ``.sql`` file with the job's
name sits beside its module and states what the job returns; ``expected_sql``
returns its text, which the tests run on DuckDB over the same tables and
compare with the job.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql`` shipped with the plans package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

"""Where the test tables are, and how results are compared."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def rows(df, order=None):
    """Rows as sorted tuples (timestamps kept as datetimes)."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
